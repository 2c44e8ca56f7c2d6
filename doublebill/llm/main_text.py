"""Main text extraction from web pages using tag-path ratios (Wu et al., 2013).

The paragraphs of an article share a tag path from the root, and that path has high text and punctuation density.

1. Sum text length and punctuation per path and combine them into one ratio (:mod:`~doublebill.llm.tag_paths`).
2. Select the path with the best ratio as the *core*. The subtree containing it and its title is the *region*.
3. Smooth scores in document order, so that headings, code and short sections benefit from the surrounding text.
4. Keep the paths whose smoothed score reaches a threshold. Drop a subheading if its entire section is dropped.

Element names weight the ratios but never exclude a path: ancestors of the core are treated as layout elements
regardless of their names.
"""

import math
from itertools import accumulate
from statistics import fmean

from pyspark.sql import DataFrame

from doublebill.llm.html_blocks import EMBEDDED_CONTENT_TAGS, HEADING_TAGS
from doublebill.llm.html_hints import (
    LAYOUT_MARKERS,
    get_content_weight,
    find_boilerplate_markers,
    extract_element_words,
    tokenize_names,
)
from doublebill.llm.tag_paths import MAX_LINKED, Page, TagPath, parse_page
from doublebill.llm.texts import map_texts

# Penalty factors for each boilerplate element along a path. The first applies during core selection, the second once
# the article is known to be elsewhere.
DOUBT, SETTLED_DOUBT = 0.1, 0.01
# Weights for text next to a headline (during core selection) and for text outside the headline's region (afterwards).
HEADLINE_WEIGHT, BEYOND_HEADLINE = 4.0, 0.5
# Minimum fraction of the core's ratio for a lead paragraph and for an additional body of text, respectively.
LEAD_SHARE, BODY_SHARE = 0.15, 0.5
# A byline makes up less than this fraction of its container's text.
BYLINE_SHARE = 0.2
# Text nested more deeply than the core gets this fraction of the best preceding and best following scores.
# At the default threshold it is therefore kept between two parts of the article and dropped at either end.
ACROSS_BOXES = 0.3
# Container elements that separate text from its neighbours.
TEXT_CONTAINER_TAGS = frozenset("article body center div form main td".split())

_SENTENCE_ENDS = tuple(".!?。！？")

_PathScores = dict[TagPath, float]
_PathWords = dict[TagPath, set[str]]


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's main text, replacing any existing one. Does not shuffle.

    A path is kept if its smoothed score reaches ``threshold`` times the core's, so tied paths are all kept.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order; ``<br>`` ends a block. Pages are never truncated. Null, empty and boilerplate-only pages produce an
    empty string. Duplicate rows get the same text, and empty input returns an empty DataFrame.
    """
    if not 0 <= threshold <= 1:
        raise ValueError("threshold must lie between 0 and 1")
    texts = map_texts(
        lambda batch: [extract_page_text(html, threshold) for html in batch],
        html_col,
        "string",
    )
    return pages.withColumn("text", texts)


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    scores = score_paths(page)
    selected_indices = [
        index
        for index, path in enumerate(page.leaves)
        if scores.get(path, -1) >= threshold
    ]
    return "\n".join(
        page.blocks[index].text
        for index in _drop_orphan_headings(page, selected_indices)
    )


def score_paths(page: Page) -> _PathScores:
    """Return each text path's smoothed score relative to the core's, or an empty dict if there is no article."""
    words = {path: extract_element_words(path.element) for path in page.paths}
    content_weights = page.hand_down(
        1.0, lambda path, inherited: max(inherited, get_content_weight(words[path]))
    )
    signals, (listings, byline_listings) = _find_boilerplate_signals(
        page, words, content_weights
    ), _find_listings(page)
    core = _find_core_path(
        page, words, {path for path in page.paths if signals[path]}, byline_listings
    )
    if not core.ratio or _is_boilerplate(core, page, signals):
        return {}

    core_lineage = set(core.lineage())
    listings -= core_lineage
    boilerplate = {path for path in page.paths if signals[path]} - core_lineage
    weights = page.hand_down(
        1.0,
        lambda path, inherited: inherited
        * (SETTLED_DOUBT if path in boilerplate else 1),
    )
    page_wrappers = {
        path
        for path in core_lineage
        if boilerplate
        and path.n_blocks == len(page.blocks)
        and content_weights[path] == 1
    }
    page_wrappers.add(page.paths[0])
    region, title = _find_article_region(page, core, weights, page_wrappers)

    def get_region_weight(path: TagPath, inherited: float) -> float:
        return (
            1.0
            if path is region
            else inherited * (SETTLED_DOUBT if path in listings else 1)
        )

    outside_weight = (
        SETTLED_DOUBT
        if core.element.in_article or core.tag == "article"
        else BEYOND_HEADLINE if title else 1.0
    )
    region_weights = page.hand_down(outside_weight, get_region_weight)
    scores = {
        path: path.ratio / core.ratio * weights[path] * region_weights[path]
        for path in page.paths
        if path.places
    }
    containers = page.hand_down(
        None,
        lambda path, inherited: path if _is_container_or_section(path) else inherited,
    )
    body_containers = {
        containers[path] for path, score in scores.items() if score >= BODY_SHARE
    }
    body_children = (
        path
        for path in page.paths
        if path.parent in body_containers and path.parent not in page_wrappers
    )
    passages = (
        {path for path in body_children if _is_passage(page, path)}
        - listings
        - core_lineage
    )
    depth_limits = dict.fromkeys(body_containers | passages, 0)
    depth_limits[title or _find_lead_paragraph(page, region, scores)] = 0
    depth_limits[region] = (
        0
        if region in page_wrappers
        else _container_depth(core) - _container_depth(region)
    )
    return _smooth_scores(
        page,
        scores,
        weights,
        _find_article_flow_paths(page, depth_limits, listings, core_lineage),
    )


def _find_boilerplate_signals(
    page: Page, words: _PathWords, content_weights: _PathScores
) -> _PathWords:
    """Collect boilerplate signals for each path's last element: names, links, and being the site header or a reply."""
    signals = {path: find_boilerplate_markers(words[path]) for path in page.paths}
    first_header = next(
        (
            path
            for path in page.paths
            if path.tag in HEADING_TAGS or "header" in words[path]
        ),
        None,
    )
    if first_header and content_weights[first_header] == 1:
        signals[first_header] |= words[first_header] & {"header"}
    for path in page.paths[1:]:
        if path.tag == "article" and path.element.in_article:
            signals[path].add("reply")
        elif path.tag == "a" and path.n_blocks > len(path.parent.places):
            signals[path].add("nav")
        elif _is_container(path) and path.linked_chars > MAX_LINKED * path.chars:
            signals[path].add("menu")
    # A form that contains the site's navigation or footer is a page wrapper.
    site_wrappers = set()
    for path in reversed(page.paths):
        if path in site_wrappers or signals[path] & {"nav", "footer"}:
            site_wrappers.add(path.parent)
            signals[path].discard("form")
    return signals


def _find_listings(page: Page) -> tuple[set[TagPath], set[TagPath]]:
    """Return all listings, and the subset whose items start with a byline.

    A listing is a run of similar containers without headings, such as comments. It is identified by its wrapper if the
    wrapper adds at most a caption. A listing without bylines must have such a wrapper.
    """
    wrapped_listings, byline_listings = set(), set()
    for path in page.paths:
        if not (
            _is_container(path)
            and 1 < path.n_elements <= path.n_blocks == path.last - path.first + 1
        ):
            continue
        first_leaf = page.leaves[path.first]
        text = page.blocks[path.first].text
        if (
            path.tag == "td"
            or first_leaf.tag in HEADING_TAGS
            or first_leaf.element.in_exhibit != path.element.in_exhibit
        ):
            continue
        has_wrapper = path.parent.n_blocks <= path.n_blocks + (
            not _starts_with_sentence(page, path.parent)
        )
        if has_wrapper:
            wrapped_listings.add(path.parent)
        is_byline_candidate = (
            len(first_leaf.places) == path.n_elements
            or len(text) < BYLINE_SHARE * path.chars / path.n_elements
        )
        if (
            path.n_blocks >= 2 * path.n_elements
            and is_byline_candidate
            and not _starts_with_sentence(page, path)
        ):
            byline_listings.add(path.parent if has_wrapper else path)
    return wrapped_listings | byline_listings, byline_listings


def _find_core_path(
    page: Page, words: _PathWords, boilerplate: set[TagPath], listings: set[TagPath]
) -> TagPath:
    """Return the path with the highest weighted ratio.

    Inside boilerplate only tag names contribute to the content weight, because teasers are also named "post".
    """
    penalties = page.hand_down(
        1.0,
        lambda path, inherited: inherited
        * DOUBT ** ((path in boilerplate) + (path in listings)),
    )
    content_weights = page.hand_down(
        1.0,
        lambda path, inherited: max(
            inherited,
            get_content_weight(words[path] if penalties[path] == 1 else {path.tag}),
        ),
    )
    headline_parents = {path.parent for path in page.paths if path.tag == "h1"}
    boosts = page.hand_down(
        1.0,
        lambda path, inherited: (
            HEADLINE_WEIGHT if path in headline_parents else inherited
        ),
    )
    return max(
        page.paths,
        key=lambda path: path.ratio
        * penalties[path]
        * content_weights[path]
        * boosts[path],
    )


def _is_boilerplate(core: TagPath, page: Page, signals: _PathWords) -> bool:
    """Check whether the core is boilerplate that was selected only because the page has no article.

    A headline or an ``article`` or ``main`` tag overrides the boilerplate signals. Signals on layout wrappers are also
    ignored: a layout container holds its text in a nested container, and a page-wide form has no input field next to it.
    """
    lineage = set(core.lineage())
    container = _find_enclosing_container(core)
    flagged_paths = [path for path in lineage if signals[path]]
    headline_parents = {
        path.parent for path in page.paths if path.tag == "h1" and path is not core
    }
    if (
        not flagged_paths
        or lineage & headline_parents
        or any(path.tag in ("article", "main") for path in lineage)
    ):
        return False

    def is_layout_wrapper(path: TagPath) -> bool:
        is_wrapper = (
            not container.element.has_field
            if path.tag == "form"
            else path in container_ancestors
        )
        return is_wrapper and signals[path] <= LAYOUT_MARKERS

    container_ancestors = set(container.lineage()) - {container}
    return any(
        path.tag == "article" and not path.n_blocks for path in page.paths
    ) or not all(map(is_layout_wrapper, flagged_paths))


def _find_article_region(
    page: Page, core: TagPath, weights: _PathScores, page_wrappers: set[TagPath]
) -> tuple[TagPath, TagPath | None]:
    """Return the subtree that contains the article, and its title if it has one.

    The region expands from the core's container to the highest-level heading before the core, and to the nearest
    ``article`` or ``main``. If neither exists, it includes the container's neighbours. ``page_wrappers`` span the whole
    page, so a heading with no closer common ancestor with the core may be the site title, unless it has a sibling
    lead paragraph.
    """
    lineage = list(_find_enclosing_container(core).lineage())
    distances = {ancestor: distance for distance, ancestor in enumerate(lineage)}
    common_ancestors = page.hand_down(
        lineage[-1], lambda path, inherited: path if path in distances else inherited
    )
    semantic_root = next(
        (ancestor for ancestor in lineage if ancestor.tag in ("article", "main")), None
    )
    lead_parents = {
        path.parent
        for path in page.paths
        if path.tag == "p" and path.ratio >= LEAD_SHARE * core.ratio
    }

    def is_near_core(heading: TagPath) -> bool:
        common_ancestor = common_ancestors[heading]
        is_headline = heading.tag == "h1"
        if (
            semantic_root
            and distances[common_ancestor] > distances[semantic_root]
            and not is_headline
        ):
            return False
        return (
            common_ancestor not in page_wrappers
            or common_ancestor is heading.parent
            or (is_headline and heading.parent in lead_parents)
        )

    headings = (
        path
        for path in page.paths
        if path.tag in HEADING_TAGS and path.first <= core.first and weights[path] == 1
    )
    candidates = (
        heading
        for heading in headings
        if is_near_core(heading) or (heading.tag == "h1" and not semantic_root)
    )
    title = max(
        candidates,
        key=lambda heading: (
            is_near_core(heading),
            -int(heading.tag[1]),
            heading.first,
        ),
        default=None,
    )
    if title or semantic_root:
        return (
            max(
                filter(None, [common_ancestors.get(title), semantic_root]),
                key=distances.get,
            ),
            title,
        )
    return (
        next(
            (
                ancestor
                for ancestor in lineage
                if ancestor not in page_wrappers
                and ancestor.n_blocks > lineage[0].n_blocks
            ),
            lineage[0],
        ),
        None,
    )


def _find_lead_paragraph(
    page: Page, region: TagPath, scores: _PathScores
) -> TagPath | None:
    """Return the path just before the region if it scores high enough and the region starts with a full sentence."""
    previous_leaf = page.leaves[region.first - 1]
    return (
        previous_leaf
        if region.first
        and _starts_with_sentence(page, region)
        and scores[previous_leaf] >= LEAD_SHARE
        else None
    )


def _is_passage(page: Page, path: TagPath) -> bool:
    """Check whether a path is a single plain ``div`` of paragraphs or lists that continues the surrounding body text.

    Multiple sentence blocks without a caption are scored by their own ratios, since replies without bylines look the same.
    """
    if (
        path.tag != "div"
        or path.n_elements > 1
        or path.places
        or not path.n_blocks
        or path.element.has_field
    ):
        return False
    is_single_passage = path.n_blocks == 1 or not _starts_with_sentence(page, path)
    return is_single_passage and not find_boilerplate_markers(
        tokenize_names(path.element.anchor)
    )


def _find_article_flow_paths(
    page: Page, depth_limits: dict, listings: set[TagPath], core_lineage: set[TagPath]
) -> set[TagPath]:
    """Return the paths in the article flow. ``depth_limits`` maps paths to the container depth allowed below them.

    A container with the same names as one in the core's lineage is a nested section and does not add to the depth.
    """
    section_names = {path.element.names for path in core_lineage} - {""}

    def get_remaining_depth(path: TagPath, inherited: float) -> float:
        if (
            path.tag in EMBEDDED_CONTENT_TAGS
            and inherited > -math.inf
            and path not in core_lineage
        ):
            inherited = max(inherited, 1)
        is_deeper = _is_container(path) and (
            path in core_lineage or path.element.names not in section_names
        )
        return max(
            depth_limits.get(path, -math.inf),
            -math.inf if path in listings else inherited - is_deeper,
        )

    return {
        path
        for path, remaining in page.hand_down(-math.inf, get_remaining_depth).items()
        if remaining >= 0
    }


def _smooth_scores(
    page: Page, scores: _PathScores, weights: _PathScores, flow_paths: set[TagPath]
) -> _PathScores:
    """Raise each path's score using the best scores before and after its blocks. The second pass builds on the first."""
    for _ in range(2):
        block_scores = [scores[path] for path in page.leaves]
        prefix_max, suffix_max = list(accumulate(block_scores, max, initial=0)), list(
            accumulate(block_scores[::-1], max, initial=0)
        )
        for path, score in scores.items():
            context_score = fmean(
                min(prefix_max[index], 1) + min(suffix_max[-2 - index], 1)
                for index in path.places
            )
            scores[path] = max(
                score,
                weights[path]
                * min(context_score * (1 if path in flow_paths else ACROSS_BOXES), 1),
            )
    return scores


def _drop_orphan_headings(page: Page, block_indices: list[int]) -> list[int]:
    """Remove subheadings whose entire section was dropped, such as "Read next" above a menu."""
    retained: list[int] = []
    for index in reversed(block_indices[1:]):
        path = page.leaves[index]
        next_tag = page.leaves[retained[-1]].tag if retained else "h1"
        had_section = path.tag in HEADING_TAGS and (
            index < path.parent.last or path.parent.element.has_field
        )
        section_dropped = (
            next_tag in HEADING_TAGS
            and next_tag <= path.tag
            and retained[-1:] != [index + 1]
        )
        if not (had_section and section_dropped):
            retained.append(index)
    return block_indices[:1] + retained[::-1]


def _starts_with_sentence(page: Page, path: TagPath) -> bool:
    return page.blocks[path.first].text.endswith(_SENTENCE_ENDS)


def _is_container(path: TagPath) -> bool:
    return path.tag in TEXT_CONTAINER_TAGS or "-" in path.tag


def _is_container_or_section(path: TagPath) -> bool:
    return _is_container(path) or path.tag == "section"


def _find_enclosing_container(path: TagPath) -> TagPath:
    return next(filter(_is_container_or_section, path.lineage()))


def _container_depth(path: TagPath) -> int:
    return sum(map(_is_container, path.lineage()))

"""Tests for main text extraction. All pages defined here, including their malformed markup, are synthetic."""

import codecs
import html
import random
import re
from collections import defaultdict
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doublebill.llm import jobs, tag_paths
from doublebill.llm import main_text as extraction
from doublebill.llm.main_text import extract_main_text, extract_page_text
from doublebill.sources.tables import create_small_dataframe
from tests.llm.support import generate_text, sample_rows, with_clashing_columns
from tests.support import assert_rows_equal, data_folder


def generate_sentences(seed, count):
    return " ".join(
        f"{generate_text(10 * seed + n, 5).capitalize()}, {generate_text(-10 * seed - n, 6)}."
        for n in range(count)
    )


BLOCKS = [
    "A title",
    generate_sentences(1, 5),
    "A heading",
    "one",
    "two",
    generate_sentences(2, 3),
    "Short.",
    "cell",
    generate_sentences(3, 6),
]
ARTICLE_HTML = (
    "<h1>{}</h1><p>{}</p><h2>{}</h2><ul><li>{}<li>{}</ul><blockquote>{}</blockquote><p>{}<table><tr><td>{}</table><p>{}"
).format(*BLOCKS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_sentences(n, 1)}</a>' for n in range(9))
    + "</ul>"
)
REPLIES = "".join(
    f"<div id=r{n}><b>Reader</b><p>{generate_sentences(20 + n, 4)}</p></div>"
    for n in range(12)
)
NOTE = generate_sentences(9, 2)
HEADLINE, BODY = ARTICLE_HTML.replace("</h1>", "</h1>\n").split("\n")
TEASER = f"<article><h1>Other news</h1><p>{NOTE}</p></article>"
HTML_FRAGMENTS = "<p> </p> <li> <td> </div> <div <b> </b> <svg> <![x]> <!-- &#0; &#xD800; a > <".split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE_HTML}<aside>{NOTE}</aside></article>"
    f'<section id="comments">{REPLIES}</section></main><footer><p>{NOTE}</footer>',
    "named": f'<body class="has-sidebar"><div class="cookieNotice">{NOTE}</div><div class="post">{ARTICLE_HTML}'
    f'<div class="ad-slot">{NOTE}</div>{LINKS}<form><p>{NOTE}</form></div><div role="complementary">{NOTE}</div>',
    "unnamed": f'<div class="q1">{LINKS}</div><div class="q2"><div class="q3">{ARTICLE_HTML}</div><div class="q4">{REPLIES}'
    f'</div></div><div class="q5"><p>{NOTE}</div>',
    "table": f'<table><tr><td class="l">{LINKS}<p>{NOTE}<td class="r">{ARTICLE_HTML}<tr><td colspan=2>{NOTE}</table>',
    "wrapped": f'<form><div class="content-sidebar-wrap"><div>{ARTICLE_HTML}</div><div class="sidebar">{NOTE}</form>',
    "bare": f"<div><p>{NOTE}</div><div>{LINKS}</div><div>{ARTICLE_HTML}</div><div><h3>Talk</h3>{REPLIES}</div><div><p>{NOTE}",
    "headline apart": f"<div><p>{NOTE}</div><div>{ARTICLE_HTML.replace('</h1>', '</h1><div>')}</div></div><div>{NOTE}",
    "site headline": f'<div id="a"><h1>Site</h1><p>A motto.</p></div><div id="b">{ARTICLE_HTML.replace("h1>", "h2>")}</div>',
    "boxed": f"<div>{NOTE}</div><div>"
    + "".join(f"<div><p>{block}</p></div>" for block in BLOCKS),
    "replies inside": f"<article>{ARTICLE_HTML}<article>{NOTE}</article><div><h3>12 Comments</h3>{REPLIES}</div></article>",
    "hidden": f'<title>T</title><div>{ARTICLE_HTML}<script>"</p>"</script><style>p{{}}</style><p hidden>{NOTE}</p>'
    f'<span style="display: none">{NOTE}</span><!-- {NOTE} --><button>Share</button></div>',
    "open for comments": f'<article class="post comments-open">{ARTICLE_HTML}</article><div id="comments">{REPLIES}</div>',
    "outweighed wrapper": f'<div class="layout-sidebar"><article>{ARTICLE_HTML}</article></div><div id="comments">{REPLIES}',
    "wrapper without headline": f'<div class="sidebar-layout"><article>{ARTICLE_HTML.replace("h1>", "h2>")}</article><aside>A',
    "unclosed header": f"<header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><footer>{NOTE}</footer>",
    "header in main": f"<header><h1>Site</h1></header><main><header>{HEADLINE}</header>{BODY}</main>",
    "post header": f'<div id="header">Site</div><div class="post"><div class="post-header">{HEADLINE}</div>{BODY}',
    "inline adverts": f'<article>{ARTICLE_HTML}<span class="advert">{NOTE}</span></p><ins class="x ad">{NOTE}</ins></article>',
    "custom elements": f"<cookie-banner><p>{NOTE}</p></cookie-banner> <my-page> <my-text>{ARTICLE_HTML}</my-text>\n"
    f"<site-footer>{NOTE}</site-footer></my-page>",
    "anchored heading": "<article>"
    + ARTICLE_HTML.replace("<h2>", '<h2 id="social-history">'),
    "teasers with headlines": f'<div class="post">{ARTICLE_HTML}</div><aside>{TEASER}</aside><div class="sidebar">{TEASER}',
    "one long reply": f'<div class="post">{ARTICLE_HTML}</div><div id="comments"><article>{REPLIES}</article></div>',
    "one long reply inside": f"<article>{ARTICLE_HTML}<article>{REPLIES}</article></article>",
    "search box": f'<article>{ARTICLE_HTML}<div role="search"><label>Find <input></label></div></article>',
    "microdata": f'<div itemprop="articleBody">{ARTICLE_HTML}<div itemprop="comment">{REPLIES}</div></div>',
    "all in a form": f'<form id="page"><nav>{LINKS}</nav><div>{ARTICLE_HTML.replace("h1>", "h2>")}</div><footer>{NOTE}',
    "form beside a notice": f'<div class="cookie">{NOTE * 3}</div><form><div>{ARTICLE_HTML.replace("h1>", "h2>")}</div>',
    "wrapped post": f'<div class="layout-sidebar"><div class="post">{ARTICLE_HTML}</div></div><div id="comments">{REPLIES}',
    "wrapped main": f'<div class="sidebar-right"><main>{ARTICLE_HTML}</main><aside>{NOTE}</div><div id="comments">{REPLIES}',
    "post in a widget": f'<div class="widget"><p>{NOTE}</div><div class="widget blog"><div class="post">'
    + ARTICLE_HTML.replace("h1>", "h2>"),
    "link left open": f'<a href="/"><img src="logo.png"><div>{ARTICLE_HTML}</div><div>{LINKS}</div>',
    "linked teasers": f"<div>{ARTICLE_HTML}"
    + f'<a href="/next"><div class="card"><p>{NOTE}</p></div></a>' * 3,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == BLOCKS


def obfuscate_names(page):
    """Apply ROT13 to double-quoted class, id, role and itemprop values to remove semantic hints."""
    return re.sub(
        r'(?:(?<=class=)|(?<=id=)|(?<=role=)|(?<=itemprop=))"[^"]*"',
        lambda match: rot13(match[0]),
        page,
    )


def rot13(text):
    return codecs.encode(text, "rot13")


def render_paragraphs(*texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def wrap_in_div(*texts):
    return f"<div>{render_paragraphs(*texts)}</div>"


# Without meaningful class names, an inline ad is indistinguishable from the surrounding text, and a teaser with a
# headline or an article-length notice is indistinguishable from an article.
NAME_DEPENDENT_CASES = {
    "inline adverts",
    "teasers with headlines",
    "form beside a notice",
}
LONG_PARAGRAPHS = [generate_sentences(30 + n, 6) for n in range(3)]
OPENING = generate_sentences(40, 1)
CLOSING = generate_sentences(41, 1)
CODE = "x = f(1)"
SHORT_REPLIES = "".join(wrap_in_div(generate_sentences(50 + n, 1)) for n in range(3))
MULTIPART_CASES = {
    "sections of unequal length": (
        f'<main><section class="intro">{render_paragraphs(OPENING)}</section><section class="method"><h2>How</h2>'
        f'{render_paragraphs(*LONG_PARAGRAPHS)}</section><section class="end">{render_paragraphs(CLOSING)}</section></main>',
        [OPENING, "How", *LONG_PARAGRAPHS, CLOSING],
    ),
    "lead beside the text": (
        f'<div><div class="lead">{OPENING}</div><div class="text">{render_paragraphs(*LONG_PARAGRAPHS)}</div></div>',
        [OPENING, *LONG_PARAGRAPHS],
    ),
    "lead and text without a wrapper": (
        f'<h1>Title</h1><div class="lead">{render_paragraphs(OPENING)}</div><div class="text">{render_paragraphs(*LONG_PARAGRAPHS)}</div>',
        ["Title", OPENING, *LONG_PARAGRAPHS],
    ),
    "lead and text alone": (
        f'<div class="lead">{render_paragraphs(NOTE)}</div><div class="text">{render_paragraphs(*LONG_PARAGRAPHS)}</div>',
        [NOTE, *LONG_PARAGRAPHS],
    ),
    "long lead under the headline": (
        f'<div class="hero"><h1>Title</h1>{render_paragraphs(NOTE)}</div>'
        f'<div class="text"><h2>How</h2>{render_paragraphs(*LONG_PARAGRAPHS)}</div>',
        ["Title", NOTE, "How", *LONG_PARAGRAPHS],
    ),
    "boxed code and notes": (
        f'<div class="post">{render_paragraphs(LONG_PARAGRAPHS[0])}<div class="note"><p>Mind this.</p></div>{render_paragraphs(LONG_PARAGRAPHS[1])}'
        f'<div class="highlight"><pre>{CODE}</pre></div>{render_paragraphs(LONG_PARAGRAPHS[2])}'
        "<div><div><pre>end</pre></div></div></div>",
        [
            LONG_PARAGRAPHS[0],
            "Mind this.",
            LONG_PARAGRAPHS[1],
            CODE,
            LONG_PARAGRAPHS[2],
            "end",
        ],
    ),
    "chapters named like furniture": (
        f'<article>{render_paragraphs(*LONG_PARAGRAPHS)}<section id="baking-the-cookies"><h2>Baking</h2>{render_paragraphs(OPENING)}</section>'
        f'<section id="discussion"><h2>Discussion</h2>{render_paragraphs(CLOSING)}</section></article>',
        [*LONG_PARAGRAPHS, "Baking", OPENING, "Discussion", CLOSING],
    ),
    "chapters within chapters": (
        f'<div class="part"><h1>Title</h1>{render_paragraphs(*LONG_PARAGRAPHS)}<div class="part" id="search"><h2>Search</h2>'
        f'<div class="part" id="legal"><h3>Legal</h3>{render_paragraphs(CLOSING)}</div></div></div>',
        ["Title", *LONG_PARAGRAPHS, "Search", "Legal", CLOSING],
    ),
    "headings named like furniture": (
        f'<div class="post">{render_paragraphs(LONG_PARAGRAPHS[0])}<h2 class="section-header">One</h2>{render_paragraphs(LONG_PARAGRAPHS[1])}'
        f'<div class="section-header"><h2>Two</h2></div>{render_paragraphs(LONG_PARAGRAPHS[2])}</div>',
        [LONG_PARAGRAPHS[0], "One", LONG_PARAGRAPHS[1], "Two", LONG_PARAGRAPHS[2]],
    ),
    "linked quotation": (
        f'<article>{render_paragraphs(*LONG_PARAGRAPHS)}<blockquote><p><a href="/source">{OPENING}</a></p></blockquote></article>',
        [*LONG_PARAGRAPHS, OPENING],
    ),
    "short responses": (
        f'<article>{render_paragraphs(*LONG_PARAGRAPHS)}<div class="responses">{SHORT_REPLIES}</div></article>',
        LONG_PARAGRAPHS,
    ),
    "unsigned responses nearly as long as the text": (
        f'<article>{render_paragraphs(*LONG_PARAGRAPHS)}<div class="responses">{wrap_in_div(LONG_PARAGRAPHS[0]) * 2}</div></article>',
        LONG_PARAGRAPHS,
    ),
    "responses that outweigh the text": (
        f"<article>{render_paragraphs(OPENING)}{wrap_in_div('Ann', LONG_PARAGRAPHS[0]) * 4}</article>",
        [OPENING],
    ),
    "long responses": (
        f'<article><div>{render_paragraphs(*LONG_PARAGRAPHS)}</div><div class="responses"><h3>Said</h3>{REPLIES}</div></article>',
        LONG_PARAGRAPHS,
    ),
    "closing note": (
        f"<article>{render_paragraphs(*LONG_PARAGRAPHS)}{wrap_in_div(CLOSING)}</article>",
        [*LONG_PARAGRAPHS, CLOSING],
    ),
    "closing chapter": (
        f'<div class="post"><h1>Title</h1>{render_paragraphs(*LONG_PARAGRAPHS)}<div><h2>End</h2>{render_paragraphs(CLOSING)}</div></div>',
        ["Title", *LONG_PARAGRAPHS, "End", CLOSING],
    ),
    "closing list and warning": (
        f'<main>{render_paragraphs(*LONG_PARAGRAPHS)}<div><ul><li>one<li>two</ul></div>{wrap_in_div("Warning", CLOSING)}</main>',
        [*LONG_PARAGRAPHS, "one", "two", "Warning", CLOSING],
    ),
    "bare responses": (
        f"<article>{render_paragraphs(*LONG_PARAGRAPHS)}{wrap_in_div(OPENING, CLOSING)}</article>",
        LONG_PARAGRAPHS,
    ),
    "one response under a caption": (
        f'<article>{render_paragraphs(*LONG_PARAGRAPHS)}<div><h3>Said</h3>{wrap_in_div("Ann", CLOSING)}</div></article>',
        LONG_PARAGRAPHS,
    ),
    "captions of menus and forms": (
        f"<article>{render_paragraphs(LONG_PARAGRAPHS[0])}<h2>Read next</h2><h3>Today</h3>{LINKS}<h2>Empty</h2><h2>Two</h2>{LINKS}"
        f"{render_paragraphs(*LONG_PARAGRAPHS[1:])}<h3>Write to us</h3><form><textarea></textarea></form></article>",
        [LONG_PARAGRAPHS[0], "Empty", "Two", *LONG_PARAGRAPHS[1:]],
    ),
    "closing heading over a picture": (
        f"<article>{render_paragraphs(*LONG_PARAGRAPHS)}<h2>Map</h2><img></article>",
        [*LONG_PARAGRAPHS, "Map"],
    ),
    "questions and answers within the text": (
        f"<article>{render_paragraphs(LONG_PARAGRAPHS[0])}{f'<div><b>Why</b>{render_paragraphs(OPENING)}</div>' * 2}"
        f"{render_paragraphs(LONG_PARAGRAPHS[1])}</article>",
        [LONG_PARAGRAPHS[0], "Why", OPENING, "Why", OPENING, LONG_PARAGRAPHS[1]],
    ),
}


def wrap_in_site_layout(content):
    return f"<header><h1>Site</h1></header><nav>{LINKS}</nav>{content}<footer>{render_paragraphs(NOTE)}</footer>"


@pytest.mark.parametrize("layout", sorted(LAYOUTS.keys() - NAME_DEPENDENT_CASES))
def test_extracts_article_with_obfuscated_names(layout):
    assert extract_page_text(obfuscate_names(LAYOUTS[layout])).split("\n") == BLOCKS


def test_constant_ratios_degrade_extraction(monkeypatch):
    monkeypatch.setattr(tag_paths, "fuse", lambda *_: 1.0)
    pages = [
        obfuscate_names(LAYOUTS[layout])
        for layout in LAYOUTS.keys() - NAME_DEPENDENT_CASES
    ]
    assert (
        sum(extract_page_text(page).split("\n") != BLOCKS for page in pages)
        > len(pages) / 3
    )


@pytest.mark.parametrize("dress", [str, wrap_in_site_layout, obfuscate_names])
@pytest.mark.parametrize("case", MULTIPART_CASES)
def test_keeps_all_article_sections_and_drops_comments(case, dress):
    page, expected_blocks = MULTIPART_CASES[case]
    assert extract_page_text(dress(page)).split("\n") == expected_blocks


@pytest.mark.parametrize(
    "name", ["sidebar", "ad-free", "comment", "cookie-recipe", "site-footer-wrap"]
)
def test_high_ratios_offset_boilerplate_class_penalty(name):
    assert (
        extract_page_text(
            wrap_in_site_layout(
                f'<div class="{name}">{ARTICLE_HTML}</div><div>Made with care</div>'
            )
        ).split("\n")
        == BLOCKS
    )
    page = tag_paths.parse_page(
        f'<article>{ARTICLE_HTML}<div class="{name}">{NOTE}</div></article>'
    )
    assert 0 < extraction.score_paths(page)[page.leaves[-1]] < 0.5


@pytest.mark.parametrize("length", [5, 100, 399, 401, 5000])
@pytest.mark.parametrize(
    "frame",
    [
        '<form><input type="hidden"><nav><a href="/">Home</a><input></nav><div>{}</div><footer>Imprint</footer></form>',
        "<form>{}</form>",
        '<div class="layout-sidebar"><div>{}</div><div class="sidebar">More</div></div>',
    ],
)
def test_keeps_unmarked_article_of_any_length_inside_page_wrapper(frame, length):
    text = generate_sentences(1, 100)[: length - 1].strip() + "."
    assert extract_page_text(frame.format(render_paragraphs(text))) == text


def reference_ratios(page):
    """Yield the texts and fused ratio for each tag/class path. Assumes a well-formed page without links."""
    nodes_by_path = defaultdict(list)

    def visit(element, parent, path):
        path = (*path, element.tag, element.get("class"))
        if element.text:
            nodes_by_path[path].append((element.text, parent))
        for child in element:
            visit(child, element, path)

    visit(ElementTree.fromstring(page), None, ())
    for nodes in nodes_by_path.values():
        joined_text = "".join(text for text, _ in nodes)
        char_count = len(joined_text)
        punctuation_count = joined_text.count(".") + joined_text.count(",")
        dispersion = (
            max(len({parent for _, parent in nodes if len(parent) > 1}), 1) ** 0.5
        )
        ratios = (
            char_count / len(nodes),
            char_count / dispersion,
            1 + punctuation_count / len(nodes),
            1 + punctuation_count / dispersion,
        )
        yield [text for text, _ in nodes], (
            ratios[0] * ratios[1] * ratios[2] * ratios[3]
        ) ** 0.25


@pytest.mark.parametrize("seed", range(20))
def test_matches_reference_implementation_on_pages_without_hints(seed):
    rng, texts, page = random.Random(seed), [], ""
    for _ in range(rng.randint(2, 9)):
        paragraphs = [
            generate_sentences(100 + len(texts) + n, rng.choice([1, 1, 2, 9]))
            for n in range(rng.randint(1, 3))
        ]
        texts, page = (
            texts + paragraphs,
            f'{page}<div class="{rng.choice("klmnopq")}">{render_paragraphs(*paragraphs)}</div>',
        )
    paths = list(reference_ratios(f"<body>{page}</body>"))
    max_ratio = max(ratio for _, ratio in paths)
    scores = {
        text: ratio / max_ratio for paragraphs, ratio in paths for text in paragraphs
    }
    lead_text = [None, *texts][[scores[text] for text in texts].index(1)]
    smoothing_weights = {
        text: 1 if score >= (0.15 if text == lead_text else 0.5) else 0.3
        for text, score in scores.items()
    }
    for _ in range(2):
        ordered_scores = [scores[text] for text in texts]
        context_scores = {
            text: max([0, *ordered_scores[:n]]) + max([0, *ordered_scores[n + 1 :]])
            for n, text in enumerate(texts)
        }
        for paragraphs, _ in paths:
            smoothed_score = min(
                max(map(smoothing_weights.get, paragraphs))
                * sum(map(context_scores.get, paragraphs))
                / len(paragraphs),
                1,
            )
            scores |= dict.fromkeys(
                paragraphs, max(scores[paragraphs[0]], smoothed_score)
            )
    parsed_page = tag_paths.parse_page(page)
    assert list(
        map(extraction.score_paths(parsed_page).get, parsed_page.leaves)
    ) == pytest.approx([scores[text] for text in texts])
    assert extract_page_text(page).split("\n") == [
        text for text in texts if scores[text] >= 0.5
    ]


def test_prefers_short_article_over_surrounding_unmarked_text():
    short_article = "<article><h1>A title</h1><p>Brief.</p></article>"
    for page in (
        f"<div>{BODY}</div>{short_article}",
        f"<main>{short_article}<section>{REPLIES}</section></main>",
    ):
        assert extract_page_text(page) == "A title\nBrief."


@pytest.mark.parametrize(
    "heading",
    ["Legal background", "2. Binary search", "Side effects", "Informed consent"],
)
def test_section_with_id_matching_heading_is_not_boilerplate(heading):
    anchor = "-".join(re.findall("[a-z]+", heading.lower()))
    section = f'<section id="{anchor}"><h2>{heading}</h2><p>{NOTE}</p></section>'
    boilerplate = f'<div id="share-this"><h2>Share this</h2>{NOTE}</div><div id="legal-notice"><h2>Legal notice</h2>{NOTE}'
    assert extract_page_text(f"<article>{ARTICLE_HTML}{section}{boilerplate}").split(
        "\n"
    ) == [*BLOCKS, heading, NOTE]


@pytest.mark.parametrize(
    "inside",
    [render_paragraphs(CLOSING), f"<h3>Said</h3>{render_paragraphs(OPENING, CLOSING)}"],
)
def test_class_name_distinguishes_flat_comments_from_closing_note(inside):
    assert (
        extract_page_text(
            f'<article>{render_paragraphs(*LONG_PARAGRAPHS)}<div class="responses">{inside}</div></article>'
        ).split("\n")
        == LONG_PARAGRAPHS
    )


def test_drops_trailing_div_with_input_or_boilerplate_id():
    boilerplate = f'<div id="share-this"><h2>Share</h2>{render_paragraphs(CLOSING)}</div><div>{render_paragraphs(OPENING)}<input></div>'
    assert (
        extract_page_text(
            f"<article>{render_paragraphs(*LONG_PARAGRAPHS)}{boilerplate}</article>"
        ).split("\n")
        == LONG_PARAGRAPHS
    )


def test_form_only_page_yields_empty_text():
    assert (
        extract_page_text(
            "<form><h2>Sign in</h2><p>Please enter your name, then your password.</p><input></form>"
        )
        == ""
    )


def test_prefers_short_article_over_long_forms_and_sidebar_posts():
    for boilerplate in (
        f"<form>{BODY}</form>",
        f'<div class="sidebar"><div class="post">{BODY}</div></div>',
    ):
        assert (
            extract_page_text(f"<div><h1>A title</h1><p>Brief.</p></div>{boilerplate}")
            == "A title\nBrief."
        )
        assert (
            extract_page_text(f'<div class="content"><p>Brief.</p></div>{boilerplate}')
            == "Brief."
        )
        assert extract_page_text(f"<article></article>{boilerplate}") == ""
    assert (
        extract_page_text(f'<div id="comments"><div class="post">{BODY}</div></div>')
        == ""
    )


def test_keeps_custom_elements_and_highlighted_code_inline():
    page = '<div>Seen <time-ago>today</time-ago>: <code>x = 1 <span class="comment"># one</span></code>.</div>'
    assert extract_page_text(page) == "Seen today: x = 1 # one."


def test_removes_inline_ad_without_splitting_sentence():
    assert (
        extract_page_text(
            f'<p>One, <span class="ad">buy <b>now</b></span> two. {NOTE}</p>'
        )
        == f"One, two. {NOTE}"
    )


def test_selects_by_ratios_when_markup_has_no_hints():
    long_part, short_part = (
        f"<p>{generate_sentences(n, count)}</p>" * 2 for n, count in ((1, 9), (2, 1))
    )
    for first, second in ((long_part, short_part), (short_part, long_part)):
        page = f'<div class="x">{first}</div><div class="y">{second}</div>'
        assert extract_page_text(page).split("\n") == [generate_sentences(1, 9)] * 2
        assert len(extract_page_text(page, threshold=0).split("\n")) == 4
    assert (
        extract_page_text('<div class="x">Tied.</div><div class="y">Also.</div>')
        == "Tied.\nAlso."
    )


def test_handles_character_references_whitespace_and_inline_markup():
    page = "<article><p> a&amp;b &#233;&#x1F3AC;\n\t<b>bo<i>ld</b> <a href=x>link</a> &lt;p&gt;<br>next</i><p>&amp;lt;"
    assert extract_page_text(page) == "a&b é🎬 bold link <p>\nnext\n&lt;"


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_markup_does_not_raise(fragments):
    extract_page_text("".join(fragments)).encode()


@pytest.mark.parametrize("junk", ["<a ", "<!--", '<a b="', "<![", "&#1", "<a b= "])
def test_parses_long_unterminated_markup_in_one_pass(junk):
    assert extract_page_text("<p>Text.<nav>" + junk * 200_000) == "Text."


def test_handles_overlong_character_references():
    assert extract_page_text(f"&#{'0' * 5000}65;&#{'9' * 5000};&#0066;") == "A\ufffdB"


def test_handles_edge_case_rows(spark):
    expected_by_page = {
        None: "",
        "": "",
        "<nav>Home</nav>": "",
        "bare": "bare",
        "<div><b>" * 20_000 + "deep": "deep",
    }
    expected_by_page["<p>Word." * 30_000] = "\n".join(["Word."] * 30_000)
    pages = [(page, "old") for page in [*expected_by_page, "bare"]]
    pages = with_clashing_columns(
        create_small_dataframe(spark, pages, "html string, text string")
    )
    assert_rows_equal(
        extract_main_text(pages).select("text", "key"),
        ((text, "mine") for text in [*expected_by_page.values(), "bare"]),
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def extract_article_text(page):
    blocks = re.split(
        "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<.*?>", "", block)).split()) for block in blocks
    )
    return "\n".join(filter(None, texts))


def test_extracts_exact_article_text_from_sample_pages(spark):
    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in sample_rows("pages")
    ]
    assert_rows_equal(
        jobs.html_extraction(spark, data_folder("sf0.01")),
        ((*row, len(row[2])) for row in expected),
    )


def test_extracts_sample_articles_without_semantic_tags_or_names():
    def strip_semantic_hints(page):
        page = re.sub("<(article|footer|nav)>", r'<div class="\1">', page)
        return obfuscate_names(re.sub("</(?:article|footer|nav)>", "</div>", page))

    pages = [row["html"] for row in sample_rows("pages")]
    assert sum(
        extract_page_text(strip_semantic_hints(page)) == extract_article_text(page)
        for page in pages
    ) > 0.95 * len(pages)

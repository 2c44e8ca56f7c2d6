"""Heuristics that flag elements as content or boilerplate by tag and attributes. They only adjust scoring weights."""

import re

from doublebill.llm.html_blocks import HEADING_TAGS, Element

# Tags, and words or substrings in a class, role or id attribute, that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    "ad ads adv aside comment complementary consent contentinfo copyright dialog disclaimer form gdpr legal login "
    "masthead modal nav notice overlay pager pagination popup promo recommended related replies reply respond "
    "responses search share sharing signup social subscribe toolbar topbar topnav widget".split()
)
BOILERPLATE_STEM_PATTERN = re.compile(
    "adsby|advert|banner|breadcrumb|commentlist|comments|cookie|disqus|footer|menu|navbar|navigation|newsletter|"
    "sidebar|sponsor"
)
# Boilerplate markers that can also appear on a page-level wrapper, e.g. "content-sidebar-wrap".
LAYOUT_MARKERS = frozenset("form header menu sidebar sidebars widget".split())
# Tags and words that indicate main content, mapped to the score multiplier for paths under them.
CONTENT_WEIGHTS = {
    "article": 6.0,
    "main": 3.0,
    "content": 3.0,
    "entry": 3.0,
    "post": 3.0,
    "story": 3.0,
}

_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" and "comments-open" describe the page rather than the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|no|with|without|tag|category)[-_]\S*|(?:comments?|share)[-_](?:open|closed|enabled|disabled))"
)


def extract_element_words(element: Element) -> set[str]:
    """Return the words in an element's tag, class, role and id.

    Headings are skipped because their attributes do not indicate which part of the page they belong to. A container
    that starts with a heading often uses the heading text as its anchor id, so that id is included only if every word
    in it matches a boilerplate stem.
    """
    if element.tag in HEADING_TAGS:
        return set()
    id_words = tokenize_names(element.anchor)
    is_heading_slug = element.opener in HEADING_TAGS and not all(
        map(BOILERPLATE_STEM_PATTERN.search, id_words)
    )
    return tokenize_names(f"{element.tag} {element.names}") | (
        set() if is_heading_slug else id_words
    )


def find_boilerplate_markers(words: set[str]) -> set[str]:
    """Return the subset of ``words`` that indicate boilerplate."""
    return {
        word
        for word in words
        if word in BOILERPLATE_WORDS or BOILERPLATE_STEM_PATTERN.search(word)
    }


def get_content_weight(words: set[str]) -> float:
    """Return the score multiplier for text under an element with these words, or 1 if none indicates main content."""
    return max((CONTENT_WEIGHTS.get(word, 1.0) for word in words), default=1.0)


def tokenize_names(names: str) -> set[str]:
    """Split tag names and attribute values into lowercase words, ignoring modifier classes."""
    return {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    }

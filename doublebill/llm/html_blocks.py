"""Parse HTML into a tree of block elements and their text blocks. Malformed markup is parsed on a best-effort basis."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
EMBEDDED_CONTENT_TAGS = frozenset("blockquote figure pre table".split())
CONTAINER_TAGS = frozenset("article body div main section".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
FORM_FIELD_TAGS = frozenset("input select textarea".split())
RAW_TEXT_TAGS = frozenset("script style textarea title".split())
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"},
}

# Matches a comment, tag or declaration. Unterminated markup consumes the rest of the page, so nothing is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Matches character references far beyond the Unicode range, and leading zeros. int() rejects thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*+(?:[0-9]{9,}+|(?<=00))")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_AD_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:ads?|adsby\S+|advert\S*|sponsored\S*)(?!\S)", re.IGNORECASE
)
_DIGITS_PATTERN = re.compile(r"\d+")
_LINK_TAG_PATTERN = re.compile(r"<(?P<closing>/?)a(?=[\s>])|\Z", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """An element containing text blocks. ``anchor`` is its id; ``names`` joins its class, role and itemprop attributes.

    ``opener`` is the tag of its first child, and ``has_field`` indicates whether any descendant is a form field.
    """

    tag: str
    parent: "Element | None"
    names: str = ""
    anchor: str = ""
    in_article: bool = False
    in_exhibit: bool = False
    quoted: bool = False
    opener: str = ""
    has_field: bool = False

    def add_child(self, tag: str, attrs: dict[str, str]) -> "Element":
        """Create a child element with a normalized id.

        Heading ids are dropped because they only repeat the heading text. Digits are stripped from other ids so that
        serial numbers do not distinguish otherwise similar elements.
        """
        self.opener = self.opener or tag
        names = " ".join(
            filter(None, [attrs["class"], attrs["role"], attrs["itemprop"]])
        )
        normalized_id = (
            "" if tag in HEADING_TAGS else _DIGITS_PATTERN.sub("", attrs["id"])
        )
        in_article = self.in_article or self.tag == "article"
        in_blockquote = self.quoted or tag == "blockquote"
        return Element(
            tag,
            self,
            names,
            normalized_id,
            in_article,
            self.in_exhibit or tag in EMBEDDED_CONTENT_TAGS,
            in_blockquote,
        )


class Block(NamedTuple):
    """Text between two block boundaries. ``linked`` is its link density, the fraction of characters inside links."""

    text: str
    linked: float
    element: Element


class _OpenTag(NamedTuple):
    """An open tag and the innermost block element. An inline ad gets its own element, stored in ``insert``."""

    tag: str
    element: Element
    unread: bool
    insert: Element | None = None


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements and visible text blocks, both in document order. The first element is the root."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : markup.start()])
        tag = (markup["tag"] or "").lower()
        position = markup.end()
        if markup["closing"]:
            builder.close(tag)
        elif tag in IGNORED_TAGS and markup["attributes"].endswith("/"):
            continue
        elif tag in RAW_TEXT_TAGS:
            builder.note_field(tag)
            position = (
                re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
                .search(html, position)
                .start()
            )
        elif tag == "a":
            builder.open_link(
                markup["attributes"],
                has_end_tag=bool(_LINK_TAG_PATTERN.search(html, position)["closing"]),
            )
        elif tag and tag not in ("html", "head", "body"):
            builder.open(tag, markup["attributes"])
    builder.add_text(html[position:])
    builder.end_block()
    return builder.elements, builder.blocks


class _TreeBuilder:
    """Builds the element tree in constant time per tag, regardless of nesting depth or missing end tags."""

    def __init__(self) -> None:
        self.elements = [Element("body", None)]
        self.blocks: list[Block] = []
        self._stack = [_OpenTag("body", self.elements[0], False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked_chars = 0
        self._in_link = self._link_left_open = False

    def open_link(self, raw_attrs: str, has_end_tag: bool) -> None:
        """Open a link. An unclosed link ends at the next link or block instead of spanning the rest of the page."""
        self.open("a", raw_attrs)
        self._link_left_open = not has_end_tag

    def open(self, tag: str, raw_attrs: str) -> None:
        """Open an element, first closing any elements that its start tag implicitly closes."""
        if (tag in BLOCK_TAGS or tag in ("br", "hr")) and not self._stack[-1].unread:
            self.end_block()
        if tag in VOID_TAGS and tag not in FORM_FIELD_TAGS:
            return
        attr_pairs = _ATTRIBUTE_PATTERN.findall(raw_attrs)
        attrs = defaultdict(
            str, ((name.lower(), value.strip("'\"")) for name, value in attr_pairs)
        )
        if attrs["type"].lower() not in ("hidden", "submit"):
            self.note_field(tag)
        if tag in VOID_TAGS:
            return
        in_link = self._in_link
        while tag in IMPLICITLY_CLOSED_BY.get(self._stack[-1].element.tag, ()):
            self.close(self._stack[-1].element.tag)
        _, element, is_ignored, inline_ad = self._stack[-1]
        if tag in BLOCK_TAGS or self._is_custom_block(tag):
            element = self._add_element(inline_ad or element, tag, attrs)
            inline_ad = None
        elif _AD_CLASS_PATTERN.search(attrs["class"]):
            inline_ad = self._add_element(element, tag, attrs)
        is_hidden = (
            "hidden" in attrs
            or attrs["aria-hidden"] == "true"
            or _HIDDEN_STYLE_PATTERN.search(attrs["style"])
        )
        self._in_link = "href" in attrs if tag == "a" else in_link
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenTag(
                tag,
                element,
                is_ignored or tag in IGNORED_TAGS or bool(is_hidden),
                inline_ad,
            )
        )

    def note_field(self, tag: str) -> None:
        """If the tag is a form field, set ``has_field`` on all its ancestors."""
        element = self._stack[-1].element if tag in FORM_FIELD_TAGS else None
        while element and not element.has_field:
            element.has_field, element = True, element.parent

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. A misnested inline end tag does not close a block."""
        self._in_link &= tag != "a"
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        open_tag = self._stack[depth]
        is_block = open_tag.element is not self._stack[depth - 1].element
        contains_block = open_tag.element is not self._stack[-1].element
        if not open_tag.unread and (is_block or contains_block):
            if not is_block and not open_tag.insert:
                return
            self.end_block()
        while len(self._stack) > depth:
            popped_tag = self._stack.pop().tag
            self._depths[popped_tag].pop()
            self._in_link &= popped_tag != "a"

    def add_text(self, raw_text: str) -> None:
        """Append a text node to the current block. Hidden text is skipped, and inline ad text gets its own block."""
        _, _, is_ignored, inline_ad = self._stack[-1]
        if not raw_text or is_ignored or (raw_text.isspace() and not self._pieces):
            return
        text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub("&#0", raw_text))
        if not inline_ad:
            self._pieces.append(text)
            self._linked_chars += len(text.strip()) * self._in_link
        elif text := " ".join(text.split()):
            self.blocks.append(Block(text, float(self._in_link), inline_ad))

    def end_block(self) -> None:
        """Flush the text buffered since the last boundary into a block, unless it is only whitespace."""
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(
                    text,
                    min(1.0, self._linked_chars / len(text)),
                    self._stack[-1].element,
                )
            )
        self._pieces, self._linked_chars = [], 0
        self._in_link &= not self._link_left_open

    def _add_element(self, parent: Element, tag: str, attrs: dict[str, str]) -> Element:
        self.elements.append(parent.add_child(tag, attrs))
        return self.elements[-1]

    def _is_custom_block(self, tag: str) -> bool:
        """Return whether the tag is a custom element (hyphenated name) used as a block rather than inline in text."""
        parent_tag = self._stack[-1].element.tag
        return (
            "-" in tag
            and not self._pieces
            and (parent_tag in CONTAINER_TAGS or "-" in parent_tag)
        )

"""Group the text blocks of an HTML page by tag path and compute text and punctuation statistics per path."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple, TypeVar

from doublebill.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks

# A block is treated as a link if its link density exceeds this threshold.
MAX_LINKED = 0.7

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")

Value = TypeVar("Value")


@dataclass(eq=False, slots=True)
class TagPath:
    """A group of elements with the same sequence of tags and names from the root; ``element`` is the first one.

    ``places`` holds the indices of the blocks that end at this path, and ``ratio`` is their fused score. The remaining
    fields also include all descendant paths: block count, first and last block index, and character counts.
    """

    element: Element
    parent: "TagPath | None"
    n_elements: int = 0
    places: list[int] = field(default_factory=list)
    ratio: float = 0.0
    n_blocks: int = 0
    first: float = math.inf
    last: int = -1
    chars: int = 0
    linked_chars: float = 0.0

    @property
    def tag(self) -> str:
        return self.element.tag

    def lineage(self) -> Iterator["TagPath"]:
        """Yield this path and its ancestors, ending with the root."""
        path = self
        while path:
            yield path
            path = path.parent


class Page(NamedTuple):
    """A parsed page: its tag paths (parents first), its blocks in document order, and the leaf path of each block."""

    paths: list[TagPath]
    blocks: list[Block]
    leaves: list[TagPath]

    def hand_down(
        self, start: Value, func: Callable[[TagPath, Value], Value]
    ) -> dict[TagPath, Value]:
        """Propagate values top-down as ``func(path, parent_value)``, with ``start`` as the root's parent value."""
        values = {}
        for path in self.paths:
            values[path] = func(path, values.get(path.parent, start))
        return values


def parse_page(html: str) -> Page:
    """Parse a page, group its blocks by tag path, and aggregate statistics for each path.

    A path segment is a tag and its names. Unnamed elements are distinguished by the tag they open with, and a block
    that is mostly link text gets an extra trailing ``a`` segment.
    """
    elements, blocks = parse_blocks(html)
    paths: dict[tuple, TagPath] = {}
    path_by_element: dict[Element | None, TagPath | None] = {None: None}

    def register_element(element: Element) -> TagPath:
        parent = path_by_element[element.parent]
        key = parent, element.tag, element.anchor, element.names or element.opener
        if key not in paths:
            paths[key] = TagPath(element, parent)
        paths[key].n_elements += 1
        return paths[key]

    for element in elements:
        path_by_element[element] = register_element(element)
    leaves = [
        (
            register_element(Element("a", block.element))
            if _is_link(block)
            else path_by_element[block.element]
        )
        for block in blocks
    ]
    for block_index, path in enumerate(leaves):
        path.places.append(block_index)
    child_counts = Counter(element.parent for element in elements) + Counter(
        block.element for block in blocks
    )
    for path in reversed(paths.values()):
        _accumulate_path_stats(
            path, [blocks[block_index] for block_index in path.places], child_counts
        )
    return Page(list(paths.values()), blocks, leaves)


def fuse(
    n_chars: float, n_punctuation: float, n_blocks: int, n_containers: int
) -> float:
    """Return the geometric mean of four ratios: text and punctuation, each per block and per ``sqrt(n_containers)``.

    This penalizes text that is spread across many containers, as is typical of comments and teasers.
    """
    dispersion = math.sqrt(n_containers)
    return (
        n_chars
        / dispersion
        * n_chars
        / n_blocks
        * (1 + n_punctuation / dispersion)
        * (1 + n_punctuation / n_blocks)
    ) ** 0.25


def _is_link(block: Block) -> bool:
    """Check if a block is a link. Headings and quotes are exempt, as they often link to themselves or their source."""
    return (
        block.linked > MAX_LINKED
        and block.element.tag not in HEADING_TAGS
        and not block.element.quoted
    )


def _accumulate_path_stats(
    path: TagPath, blocks: list[Block], child_counts: Counter[Element]
) -> None:
    """Score a path's non-link text and roll its stats up to the parent. Single-child wrappers are not containers."""
    if blocks:
        n_chars = sum(len(block.text) * (1 - block.linked) ** 2 for block in blocks)
        n_punctuation = sum(
            len(_PUNCTUATION.findall(block.text)) * (1 - block.linked)
            for block in blocks
        )
        containers = {
            block.element.parent
            for block in blocks
            if child_counts[block.element.parent] > 1
        }
        path.ratio = fuse(n_chars, n_punctuation, len(blocks), len(containers) or 1)
        path.first, path.last = min(path.first, path.places[0]), max(
            path.last, path.places[-1]
        )
        path.n_blocks += len(blocks)
        path.chars += sum(len(block.text) for block in blocks)
        path.linked_chars += sum(
            len(block.text) * block.linked for block in blocks if path.tag == "a"
        )
    if parent := path.parent:
        parent.first, parent.last = min(parent.first, path.first), max(
            parent.last, path.last
        )
        parent.n_blocks += path.n_blocks
        parent.chars += path.chars
        parent.linked_chars += path.linked_chars

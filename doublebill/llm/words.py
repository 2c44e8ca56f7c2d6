"""Vectorized word tokenization and 64-bit hashing for batches of texts.

A word is a run of letters, digits and combining marks, compared in lower case. Punctuation and whitespace are ignored.
Chinese and Japanese are written without spaces, so each of their characters is treated as a word.
"""

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from doublebill.llm.arrays import lengths_to_offsets, ragged_indices, mix64

# Long texts are scanned in chunks of about this many characters, split at whitespace.
STRETCH_CHARS = 1 << 16

# Start and end code points of the kana, ideograph and compatibility ideograph ranges and the two ideographic planes.
_UNSPACED_BOUNDS = np.array(
    [0x3040, 0x3100, 0x3400, 0xA000, 0xF900, 0xFB00, 0x20000, 0x40000], np.uint64
)

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_SPACE = re.compile(r"\s|\Z")


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` spans word indices ``bounds[i]`` to ``bounds[i + 1]``.

    ``owners`` holds each word's text index; ``starts`` and ``ends`` hold its code point offsets within that text.
    ``forms`` has one row of hashes for the full words, plus one row for each requested prefix length.
    """

    bounds: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    forms: np.ndarray

    def neighbours(self, offset: int) -> np.ndarray:
        """Return the hash of the word ``offset`` positions from each word, or 0 if that falls outside its text."""
        positions = np.arange(len(self.owners)) + offset
        in_bounds = (positions >= self.bounds[self.owners]) & (
            positions < self.bounds[self.owners + 1]
        )
        return np.roll(self.forms[0], -offset) * in_bounds

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles within each text, and the shingle count per text."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0)
        n_windows = max(len(self.owners) - width + 1, 0)
        hashes = np.zeros(n_windows, np.uint64)
        for offset in range(width):
            hashes = hashes * _BASE + self.forms[0, offset : offset + n_windows]
        return (
            mix64(hashes[self.owners[:n_windows] == self.owners[width - 1 :]]),
            counts,
        )


def to_folded_code_points(text: str, categories: str) -> np.ndarray:
    """Return the text's lower-case code points, with 0 for those outside the given major Unicode categories."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    lookup_table = np.bincount(code_points).astype(np.uint64)
    for code_point in np.flatnonzero(lookup_table).tolist():
        lookup_table[code_point] = (
            ord(chr(code_point).lower()[0])
            if unicodedata.category(chr(code_point))[0] in categories
            else 0
        )
    return lookup_table[code_points]


def scan_words(texts: Sequence[str], prefixes: Sequence[int] = ()) -> Words:
    """Split complete texts into words, and hash each word and its prefixes of the given lengths."""
    joined = "\n".join(texts) + "\n"
    chunks, position = [], 0
    while position < len(joined):
        stop = _SPACE.search(joined, position + STRETCH_CHARS).end()
        boundaries, hashes = _hash_words(joined[position:stop], prefixes)
        chunks.append((boundaries + position, hashes))
        position = stop
    (starts, ends), hashes = (np.concatenate(arrays, axis=1) for arrays in zip(*chunks))
    text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    bounds = np.searchsorted(starts, text_starts)
    text_idx, _ = ragged_indices(np.diff(bounds))
    return Words(
        bounds,
        text_idx,
        starts - text_starts[text_idx],
        ends - text_starts[text_idx],
        hashes,
    )


def _find_word_boundaries(code_points: np.ndarray) -> np.ndarray:
    """Return the start and end offsets of the words in an array of case-folded code points."""
    boundaries = np.flatnonzero(np.diff(code_points > 0, prepend=False, append=False))
    if code_points.max() >= _UNSPACED_BOUNDS[0]:
        is_unspaced = np.searchsorted(_UNSPACED_BOUNDS, code_points, "right") % 2 == 1
        splits = (
            np.flatnonzero(
                (is_unspaced[:-1] | is_unspaced[1:])
                & (code_points[:-1] > 0)
                & (code_points[1:] > 0)
            )
            + 1
        )
        boundaries = np.sort(np.concatenate([boundaries, splits, splits]))
    return boundaries.reshape(-1, 2).T


def _hash_words(text: str, prefixes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hash words with a polynomial rolling hash, which gives the hash of any substring from two cumulative sums."""
    code_points = to_folded_code_points(text, "LMN")
    starts, ends = boundaries = _find_word_boundaries(code_points)
    rolling_hash = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(
        code_points * np.full(len(code_points), _BASE, np.uint64).cumprod(),
        out=rolling_hash[1:],
    )
    inverse_powers = np.full(len(code_points), _INVERSE_BASE, np.uint64).cumprod()[
        starts
    ]
    stops = np.stack(
        [ends, *(np.minimum(ends, starts + length) for length in prefixes)]
    )
    salts = mix64(np.arange(len(stops), dtype=np.uint64))[:, None]
    return boundaries, mix64(
        (rolling_hash[stops] - rolling_hash[starts]) * inverse_powers + salts
    )

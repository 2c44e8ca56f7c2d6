"""Tokenize documents and split them into chunks that fit a training sequence."""

import codecs
import json
import re
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from doublebill.llm.arrays import lengths_to_offsets, ragged_indices
from doublebill.llm.texts import text_or_empty, iter_text_batches

# Limits for the per-task token cache: maximum number of entries and maximum word length.
CACHED_WORDS, CACHED_CHARS = 170_000, 32

_PIECE_COLUMNS = "piece int, start long, length long, ids binary"
# Byte-level tokenizers end a token where an ASCII letter is followed by one of these bytes.
WORD_ENDS = b"\n!\"#$%&'()*,-.:;?"
# Byte-level pre-tokenization never splits a run of letters. All Unicode versions in use agree on letters below U+0530.
_PLAIN_WORD = re.compile(f" ?[{''.join(filter(str.isalpha, map(chr, range(0x530))))}]+")
# Byte-level vocabularies map bytes that are not printable in Latin-1 to characters starting at U+0100.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
BYTE_SPELLINGS = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_WIDE_SPACE_ENDS = [
    int.from_bytes(chr(code_point).encode()[-2:])
    for code_point in range(128, 0x3001)
    if chr(code_point).isspace()
]


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of at most ``max_length`` tokens.

    Returns the id, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and ``ids``
    (token ids as little-endian 32-bit integers). Only a document's first chunk can be shorter than ``max_length``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, read on the driver and shipped to the executors. Special tokens,
    truncation and padding are disabled. A null or empty text produces one chunk containing only ``end_id``. Every row
    is tokenized, including rows with null or duplicate ids. Other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    by_word = can_split_at_word_boundaries(json.loads(tokenizer_json))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_cache = Spellings.of_tokenizer(
            Tokenizer.from_str(tokenizer_json), by_word
        )
        for batch in batches:
            for row_slice, texts in iter_text_batches(batch["text"]):
                tokens, lengths = token_cache.encode(texts)
                tokens_with_eos = np.insert(tokens, np.cumsum(lengths), end_id)
                yield _split_into_chunks(
                    batch["id"][row_slice], tokens_with_eos, lengths + 1, max_length
                )

    texts_df = docs.select(
        col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    chunks_df = texts_df.mapInArrow(
        tokenize,
        f"id {texts_df.schema['id'].dataType.simpleString()}, {_PIECE_COLUMNS}",
    )
    return chunks_df.withColumnRenamed("id", id_col)


def can_split_at_word_boundaries(config: dict) -> bool:
    """Check that tokens never cross word boundaries, so tokenizing word by word gives the same result."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            re.fullmatch(r"<[|/]?\w+\|?>", token["content"]) for token in added_tokens
        )
    )


class Spellings(dict):
    """A cache that maps words to packed token ids, calling ``tokenize`` on a miss.

    Set ``by_word`` only if tokens never cross word boundaries. Otherwise, ``tokenize`` receives whole texts.
    """

    def __init__(self, tokenize: Callable[[str], list[int]], by_word: bool) -> None:
        self.spell, self.by_word = tokenize, by_word

    @classmethod
    def of_tokenizer(cls, tokenizer: Tokenizer, by_word: bool) -> "Spellings":
        """Create a cache backed by a ``tokenizers.Tokenizer``, disabling its truncation and padding."""
        tokenizer.no_truncation()
        tokenizer.no_padding()
        model = tokenizer.model

        def tokenize(word: str) -> list[int]:
            if by_word and _PLAIN_WORD.fullmatch(word):
                # Fast path: calling the model directly is three times as fast.
                byte_level_word, _ = codecs.charmap_decode(
                    word.encode(), "strict", BYTE_SPELLINGS
                )
                return [token.id for token in model.tokenize(byte_level_word)]
            return tokenizer.encode(word, add_special_tokens=False).ids

        return cls(tokenize, by_word)

    def __missing__(self, word: str) -> bytes:
        packed_ids = array("I", self.spell(word)).tobytes()
        if len(self) < CACHED_WORDS and len(word) <= CACHED_CHARS:
            self[word] = packed_ids
        return packed_ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        words, text_offsets = (
            _split_words(texts)
            if self.by_word
            else (pa.array(texts), np.arange(len(texts) + 1))
        )
        words = words.dictionary_encode()
        packed_ids = list(
            map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False))
        )
        lengths = np.fromiter(map(len, packed_ids), int) // 4
        flat_ids = np.frombuffer(b"".join(packed_ids), np.uint32)
        tokens = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), flat_ids
        ).take(words.indices)
        return tokens.values.to_numpy(), np.diff(
            tokens.offsets.to_numpy()[text_offsets]
        )


def _split_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries. Return the words and each text's offsets into them."""
    encoded = [text.encode() for text in texts]
    text_offsets = lengths_to_offsets(np.array([len(text) for text in encoded]))
    data = np.frombuffer(b"".join(encoded), np.uint8)
    spaces = np.flatnonzero((data[1:] == ord(" ")) & (data[:-1] > ord(" "))) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~np.isin(
        data[spaces - 2].astype(np.uint16) << 8 | data[spaces - 1], _WIDE_SPACE_ENDS
    )
    is_letter = (data | 32) - ord("a") < 26
    word_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & ~is_boundary[1:-1]) + 1
    is_boundary[word_ends] = np.isin(data[word_ends], list(WORD_ENDS))
    # A single newline between a period and a letter is a separate token.
    is_boundary[2:-1] |= (
        (data[:-2] == ord(".")) & (data[1:-1] == ord("\n")) & is_letter[2:]
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def _split_into_chunks(
    ids: pa.Array, tokens: np.ndarray, lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_indices, chunk_indices = ragged_indices(-(-lengths // max_length))
    ends = ((lengths - 1) % max_length + 1)[doc_indices] + chunk_indices * max_length
    starts = np.maximum(ends - max_length, 0)
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_offsets(ends - starts)),
        pa.py_buffer(tokens.astype("<u4")),
    ]
    packed_tokens = pa.Array.from_buffers(
        pa.large_binary(), len(chunk_indices), buffers
    ).cast(pa.binary())
    columns = [
        ids.take(doc_indices),
        chunk_indices.astype(np.int32),
        starts,
        ends - starts,
        packed_tokens,
    ]
    return pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])

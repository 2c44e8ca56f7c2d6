"""Align two tokenizers, A and B, for transferring a model from one vocabulary to another.

Both encode the text with a leading space. Their shared token boundaries split the tokens into *groups*, computed by
:mod:`~doublebill.llm.merge_path`. Each A token is *linked* with each B token in its group, and the corpus-wide counts
of linked ids show which B tokens an A token usually maps to.

A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip its exact bytes. Texts are never
truncated. Every row is treated as a document, even if its id is null or duplicated. Other columns are ignored, and
empty input produces empty output.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
)

from doublebill.llm.arrays import lengths_to_offsets, ragged_indices, segment_sums
from doublebill.llm.merge_path import Groups, align_ends
from doublebill.llm.texts import text_or_empty, iter_text_batches
from doublebill.llm.tokens import Spellings
from doublebill.llm.vocabularies import Vocabulary
from doublebill.operators.ranking import first_n
from doublebill.operators.skew import join_evenly
from doublebill.scratch import materialize, materialize_with_size

# A pair of ids is packed into one integer, with this many bits per id.
ID_BITS = 20
# Groups with more links than this have their ids deduplicated before the cross product is taken.
WIDE_GROUP_LINKS = 1024
# Maximum number of pair counts to broadcast, at 17 bytes each. Less frequent pairs are looked up with a join.
BROADCAST_PAIRS = 900_000

_GROUPS = "group long, start long, end long, a_ids array<int>, b_ids array<int>"
_DOCUMENTS = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"
_SCORES = "n_best long, count_sum long, rare array<struct<pair: long, times: long>>"


class _Alignment(NamedTuple):
    """The concatenated tokens and groups of a batch of texts, with their counts per text."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    groups: Groups
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray


def align_token_groups(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per group: the id, zero-based ``group``, ``a_ids``, ``b_ids``, ``start`` and ``end``.

    ``start`` and ``end`` are byte offsets that include the leading space; ``end`` is exclusive. Requires no shuffle.
    See the module docstring for edge cases.
    """

    def build_columns(doc_ids: pa.Array, aligned: _Alignment) -> list:
        (doc_indices, group_indices), groups = (
            ragged_indices(aligned.n_groups),
            aligned.groups,
        )
        starts = lengths_to_offsets(groups.byte_counts)[:-1]
        starts = starts - starts[np.arange(len(group_indices)) - group_indices]
        sides = (aligned.a_ids, groups.a_counts), (aligned.b_ids, groups.b_counts)
        tokens = (
            pa.ListArray.from_arrays(
                lengths_to_offsets(counts), token_ids.astype(np.int32)
            )
            for token_ids, counts in sides
        )
        return [
            doc_ids.take(doc_indices),
            group_indices,
            starts,
            starts + groups.byte_counts,
            *tokens,
        ]

    return _map_alignments(docs, a, b, build_columns, _GROUPS, id_col, text_col)


def align_documents(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Align each document and return one row per document.

    The columns are the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``pairs`` and ``times``.
    ``groups`` formats the alignment as token ids, e.g. ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds the distinct linked
    pairs, packed as ``a_id << ID_BITS | b_id``, and ``times`` their link counts; both are little-endian int64 buffers.
    Requires no shuffle. Texts with no tokens (see the module docstring) get zeros and empty values.
    """
    vocab_size = max(len(a.token_bytes), len(b.token_bytes))
    if vocab_size > 1 << ID_BITS:
        raise ValueError(f"a vocabulary may have {1 << ID_BITS} tokens at most")
    id_strings = pa.array(
        [
            f"{token_id}{sep}"
            for token_id in range(vocab_size)
            for sep in (",", "|", ";", "")
        ]
    )

    def build_columns(doc_ids: pa.Array, aligned: _Alignment) -> list:
        keys, link_counts = _extract_links(aligned)
        offsets = np.searchsorted(keys, np.arange(len(doc_ids) + 1) << 2 * ID_BITS)
        counts = (
            aligned.n_a,
            aligned.n_b,
            aligned.n_groups,
            segment_sums(link_counts, np.diff(offsets)),
        )
        pairs = keys & (1 << 2 * ID_BITS) - 1
        return [
            doc_ids,
            *counts,
            _format_groups(aligned, id_strings),
            _pack_numbers(pairs, offsets),
            _pack_numbers(link_counts, offsets),
        ]

    return _map_alignments(docs, a, b, build_columns, _DOCUMENTS, id_col, text_col)


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the ``documents`` that link each ``a_id`` and ``b_id``, and flag the top pairs with ``is_best``.

    A pair is best if it has the highest count for its A id, including ties. ``aligned`` is the output of
    :func:`align_documents`. Only partial counts are shuffled.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*np.unique(_unpack_numbers(batch["pairs"])[0], return_counts=True)],
                ["pair", "documents"],
            )

    pair = col("pair")
    id_cols = shiftright(pair, ID_BITS).cast("int").alias("a_id"), (
        pair % (1 << ID_BITS)
    ).cast("int").alias("b_id")
    partial_counts = aligned.select("pairs").mapInArrow(
        count_pairs, "pair long, documents long"
    )
    counts = materialize(
        partial_counts.groupBy(*id_cols).agg(F.sum("documents").alias("documents"))
    )
    max_counts = materialize_with_size(
        counts.groupBy("a_id").agg(F.max("documents").alias("highest"))
    )
    is_best = col("documents") == col("highest")
    return join_evenly(counts, max_counts, "a_id").select(
        "a_id", "b_id", "documents", is_best.alias("is_best")
    )


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each document's links by frequency, replacing ``pairs`` and ``times`` with ``n_best`` and ``count_sum``.

    ``counts`` is the output of :func:`count_links`. ``n_best`` is the number of the document's links flagged as best
    there, and ``count_sum`` is the sum of the counts of all its links. Pairs missing from ``counts`` contribute zero.
    All other columns are preserved.

    The most frequent pairs, which would be hot keys in a join, are broadcast. Only links of rarer pairs are shuffled.
    """
    pair = shiftleft(col("a_id").cast("long"), ID_BITS) + col("b_id")
    pair_counts = materialize_with_size(
        counts.select(pair.alias("pair"), "documents", "is_best")
    )
    has_rare = pair_counts.rows > BROADCAST_PAIRS
    frequent_pairs = first_n(
        pair_counts.table,
        [desc("documents"), "pair"],
        BROADCAST_PAIRS if has_rare else None,
    ).toArrow()
    # Append a sentinel greater than any pair so that the binary search always returns a valid index.
    columns = (column.to_numpy() for column in frequent_pairs.sort_by("pair").columns)
    broadcast_counts = aligned.sparkSession.sparkContext.broadcast(
        list(map(np.append, columns, (1 << 2 * ID_BITS, 0, False)))
    )

    def score_batch(packed_pairs: pa.Array, packed_counts: pa.Array) -> pa.Array:
        (pairs, lengths), (link_counts, _) = _unpack_numbers(
            packed_pairs
        ), _unpack_numbers(packed_counts)
        known_pairs, doc_counts, is_best = broadcast_counts.value
        indices = np.searchsorted(known_pairs, pairs)
        is_rare = known_pairs[indices] != pairs
        indices[is_rare] = -1
        rare_pairs = pa.record_batch(
            {"pair": pairs[is_rare], "times": link_counts[is_rare]}
        ).to_struct_array()
        sums = (
            segment_sums(link_counts * values[indices], lengths)
            for values in (is_best, doc_counts)
        )
        rare_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(segment_sums(is_rare, lengths)), rare_pairs
        )
        return pa.record_batch(
            [*sums, rare_lists], ["n_best", "count_sum", "rare"]
        ).to_struct_array()

    passthrough = (
        struct("*").dropFields("pairs", "times", "n_best", "count_sum").alias("row")
    )
    scored = aligned.select(
        passthrough, arrow_udf(score_batch, _SCORES)("pairs", "times").alias("sums")
    ).select("row", "sums.*")
    if not has_rare:
        return scored.select("row.*", "n_best", "count_sum")
    scored = materialize(scored.withColumn("serial", monotonically_increasing_id()))
    rare_links = join_evenly(
        scored.select("serial", inline("rare")), pair_counts, "pair"
    )
    link_count = col("times")
    sums = {
        "n_best": F.sum(link_count * col("is_best").cast("long")),
        "count_sum": F.sum(link_count * col("documents")),
    }
    rare_scores = materialize_with_size(
        rare_links.groupBy("serial").agg(
            *(total.alias(f"more_{name}") for name, total in sums.items())
        )
    )
    totals = (
        (col(name) + coalesce(f"more_{name}", lit(0))).alias(name) for name in sums
    )
    return scored.join(rare_scores.lookup, "serial", "left").select("row.*", *totals)


def _map_alignments(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    build_columns: Callable[[pa.Array, _Alignment], list],
    columns: str,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Align texts in batches. ``build_columns`` maps each batch's ids and alignment to the id and ``columns``."""
    column_names = ["id", *(column.split()[0] for column in columns.split(","))]

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = [
            (vocabulary.open(), vocabulary.token_bytes) for vocabulary in (a, b)
        ]
        for batch in batches:
            for rows, text_batch in iter_text_batches(batch["text"]):
                yield pa.record_batch(
                    build_columns(
                        batch["id"][rows], _align_texts(tokenizers, text_batch)
                    ),
                    column_names,
                )

    texts = docs.select(col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    aligned = texts.mapInArrow(
        align_partition, f"id {texts.schema['id'].dataType.simpleString()}, {columns}"
    )
    return aligned.withColumnRenamed("id", id_col)


def _align_texts(
    tokenizers: list[tuple[Spellings, pa.Array]], texts: list[str]
) -> _Alignment:
    """Align all texts in a single merge, which is safe because each text ends on a boundary of both tokenizers."""
    prefixed_texts = [text and f" {text}" for text in texts]
    expected_bytes, encoded, is_lossless = (
        pa.array(prefixed_texts, pa.large_binary()),
        [],
        True,
    )
    for tokenizer, token_bytes in tokenizers:
        ids, lengths = tokenizer.encode(prefixed_texts)
        decoded = token_bytes.take(ids)
        is_lossless &= pc.equal(
            _concat_strings(decoded, lengths), expected_bytes
        ).to_numpy(zero_copy_only=False)
        encoded.append((ids, pc.binary_length(decoded).to_numpy(), lengths))

    def filter_lossless(
        ids: np.ndarray, byte_lengths: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        token_mask = is_lossless.repeat(lengths)
        return (
            ids[token_mask].astype(np.int64),
            byte_lengths[token_mask].cumsum(),
            lengths * is_lossless,
        )

    (a_ids, a_ends, n_a), (b_ids, b_ends, n_b) = (
        filter_lossless(*encoding) for encoding in encoded
    )
    groups = align_ends(a_ends, b_ends)
    n_groups = np.diff(
        np.searchsorted(lengths_to_offsets(groups.a_counts), lengths_to_offsets(n_a))
    )
    return _Alignment(a_ids, b_ids, groups, n_a, n_b, n_groups)


def _extract_links(aligned: _Alignment) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct keys and their link counts. A key is a packed pair with its text index in the high bits."""
    a_counts, b_counts, _ = aligned.groups
    a_keys = (
        np.arange(len(aligned.n_a)).repeat(aligned.n_a) << ID_BITS | aligned.a_ids
    ) << ID_BITS
    a_offsets = lengths_to_offsets(a_counts)
    b_offsets = lengths_to_offsets(b_counts)
    is_wide = a_counts * b_counts > WIDE_GROUP_LINKS
    fanout = (b_counts * ~is_wide).repeat(a_counts)
    index_shifts = (
        b_offsets[:-1].repeat(a_counts) - lengths_to_offsets(fanout)[:-1]
    ).repeat(fanout)
    links = (
        a_keys.repeat(fanout)
        | aligned.b_ids[index_shifts + np.arange(len(index_shifts))]
    )
    partial_counts = [np.unique(links, return_counts=True)]
    for group in np.flatnonzero(is_wide):
        a_unique, a_freqs = np.unique(
            a_keys[a_offsets[group] : a_offsets[group + 1]], return_counts=True
        )
        b_unique, b_freqs = np.unique(
            aligned.b_ids[b_offsets[group] : b_offsets[group + 1]], return_counts=True
        )
        partial_counts.append(
            (
                np.bitwise_or.outer(a_unique, b_unique).ravel(),
                np.outer(a_freqs, b_freqs).ravel(),
            )
        )
    keys, link_counts = map(np.concatenate, zip(*partial_counts))
    if not is_wide.any():
        return keys, link_counts
    unique_keys, run_lengths = np.unique(keys, return_counts=True)
    return unique_keys, segment_sums(link_counts[np.argsort(keys)], run_lengths)


def _format_groups(aligned: _Alignment, id_strings: pa.Array) -> pa.Array:
    """Format each text's groups as a delimited string of token ids.

    ``id_strings`` has four entries per id: with a trailing comma, pipe or semicolon, and with no separator.
    """
    counts = np.column_stack(aligned.groups[:2]).ravel()
    is_a = np.tile([True, False], len(counts) // 2).repeat(counts)
    last_indices = counts.cumsum() - 1
    string_indices = np.empty(len(is_a), np.int64)
    string_indices[is_a], string_indices[~is_a] = 4 * aligned.a_ids, 4 * aligned.b_ids
    lengths = aligned.n_a + aligned.n_b
    string_indices[last_indices[::2]] += 1
    string_indices[last_indices[1::2]] += 2
    string_indices[lengths.cumsum()[lengths > 0] - 1] += 1
    return _concat_strings(id_strings.take(string_indices), lengths)


def _concat_strings(parts: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Concatenate runs of ``lengths`` strings without copying their bytes. ``parts`` must be a new, unsliced array."""
    offset_dtype = np.int64 if parts.type == pa.large_binary() else np.int32
    _, offsets, data = parts.buffers()
    merged_offsets = np.frombuffer(offsets, offset_dtype, len(parts) + 1)[
        lengths_to_offsets(lengths)
    ]
    return pa.Array.from_buffers(
        parts.type, len(lengths), [None, pa.py_buffer(merged_offsets), data]
    )


def _pack_numbers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(8 * offsets), pa.py_buffer(values.astype("<i8"))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _unpack_numbers(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened int64 values of all rows and the number of values per row."""
    return (
        np.frombuffer(b"".join(packed.to_pylist()), "<i8"),
        pc.binary_length(packed).to_numpy() // 8,
    )

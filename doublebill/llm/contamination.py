"""Benchmark decontamination by size-partitioned MinHash containment search (based on Zhu et al., 2016).

MinHash estimates Jaccard similarity, which is low between a short item and a long document even if the document
contains the whole item. Items are therefore partitioned by size, and each partition is compared with document windows
of about that size. Within a partition, a containment threshold implies a lower bound on similarity, which determines
how many min-hashes an item gets and how many of them must match.

The signatures, and everything else that grows with the benchmark, are stored as tables. The corpus is scanned once to
produce window min-hashes, which are joined with the signatures to generate candidates, and shingles, which are used to
verify them. A bounded-size Bloom filter drops hashes that cannot match before they reach the joins.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from doublebill.llm.arrays import (
    lengths_to_offsets,
    ragged_indices,
    group_indices_by_key,
    segment_sums,
)
from doublebill.llm.signatures import (
    MatchCriteria,
    SizePartition,
    bloom_filter_bits,
    get_partition_level,
    bloom_might_contain,
)
from doublebill.llm.texts import build_row_key, text_or_empty, iter_text_batches
from doublebill.llm.words import scan_words
from doublebill.operators.skew import join_evenly
from doublebill.scratch import (
    MaterializedTable,
    lookup,
    materialize,
    materialize_with_size,
    spread,
)

# The Bloom filter grows with the benchmark up to this size. Beyond it, false positives increase but no match is lost.
FILTER_BYTES = 12 << 20
# A shingle that occurs in more items than this is considered frequent. It would make all of those items candidates for
# every document that contains it, so it is excluded from their signatures.
STOCK_ITEMS = 4
# A signature still covers enough shingles that a document containing the item must have at least this fraction of them.
LEAST_SIGNED_SHARE = 0.25

_POSTINGS = "item long, width long, size long, shingle long"
_SIGNED = "item long, width long, level long, agreeing long, keys array<long>"


@dataclass(frozen=True)
class BenchmarkIndex:
    """A benchmark search index that can be reused across corpora. Identical texts are deduplicated into one ``item``.

    ``names`` holds each item's ids, ``postings`` its distinct shingles, and ``signatures`` its min-hashes as join keys.
    """

    matching: MatchCriteria
    names: MaterializedTable
    postings: MaterializedTable
    signatures: MaterializedTable
    partitions: list[SizePartition]
    filter_words: np.ndarray

    def search(
        self, docs_df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Find the indexed items contained in each document. See :func:`find_contamination`."""
        doc_hashes_df = self.traces(
            docs_df.select(
                col(id_col).alias("id"), text_or_empty(text_col).alias("text")
            )
        )
        candidate_shingles_df = join_evenly(
            materialize(self.candidates(doc_hashes_df)), self.postings, "item"
        )
        doc_shingles_df = doc_hashes_df.select(
            "row", explode("shingles").alias("shingle")
        )
        overlap_df = (
            candidate_shingles_df.join(doc_shingles_df, ["row", "shingle"])
            .groupBy("row", "id", "item", "size")
            .count()
        )
        containment = col("count") / col("size")
        matches_df = materialize(
            overlap_df.filter(containment >= self.matching.min_containment)
        )
        result_df = join_evenly(matches_df, self.names, "item").select(
            "id", "item_id", "count", "size", containment
        )
        return result_df.toDF(
            id_col, "item_id", "shared_shingles", "item_shingles", "containment"
        )

    def traces(self, texts_df: DataFrame) -> DataFrame:
        """Return the min-hash ``keys`` and ``shingles`` that pass the Bloom filter for each (``id``, ``text``) row.

        Texts with no remaining key are dropped, and the rest are assigned a unique ``row`` id.
        """
        bloom_broadcast = texts_df.sparkSession.sparkContext.broadcast(
            self.filter_words
        )
        partitions = self.partitions

        def extract_hashes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, texts in iter_text_batches(batch["text"]):
                    keys, shingles = _extract_keys_and_shingles(
                        texts, partitions, bloom_broadcast.value
                    )
                    hash_batch = pa.record_batch(
                        {"id": batch["id"][rows], "keys": keys, "shingles": shingles}
                    )
                    yield hash_batch.filter(pc.greater(keys.value_lengths(), 0))

        schema = f"id {texts_df.schema['id'].dataType.simpleString()}, keys array<long>, shingles array<long>"
        return materialize(
            texts_df.mapInArrow(extract_hashes, schema).withColumn(
                "row", monotonically_increasing_id()
            )
        )

    def candidates(self, doc_hashes_df: DataFrame) -> DataFrame:
        """Return the (``row``, ``id``, ``item``) candidates with at least the item's required min-hash matches."""
        matches_df = join_evenly(
            doc_hashes_df.select("row", "id", explode("keys").alias("key")),
            self.signatures,
            "key",
        )
        match_counts_df = matches_df.groupBy("row", "id", "item", "agreeing").count()
        return match_counts_df.filter(col("count") >= col("agreeing")).select(
            "row", "id", "item"
        )


def index_benchmark(
    items_df: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> BenchmarkIndex:
    """Index (``item_id``, ``text``) rows on the executors. Only the Bloom filter and size partitions are collected."""
    texts_df = items_df.select(
        "item_id", text_or_empty("text").alias("text")
    ).withColumn("item", xxhash64("text"))
    distinct_df = spread(texts_df.select("item", "text").distinct(), "item")
    postings = materialize_with_size(
        distinct_df.mapInArrow(
            lambda batches: _extract_shingles(batches, criteria.shingle_words),
            _POSTINGS,
        )
    )

    frequent_df = (
        postings.table.groupBy("shingle").count().filter(col("count") > STOCK_ITEMS)
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))[
        "shingle"
    ].alias("shingles")
    ranked = join_evenly(
        postings.table, materialize_with_size(frequent_df), "shingle", "left"
    ).groupBy("item", "width", "size")
    ranked = ranked.agg(rarest_first, count("count").alias("stock"))
    signatures_df = materialize(
        spread(ranked, "item").mapInArrow(
            lambda batches: _compute_signatures(batches, criteria), _SIGNED
        )
    )
    partitions = (
        signatures_df.groupBy("width", "level").agg(F.max(F.size("keys"))).collect()
    )
    return BenchmarkIndex(
        criteria,
        materialize_with_size(texts_df.select("item", "item_id").distinct()),
        postings,
        materialize_with_size(
            signatures_df.select("item", "agreeing", explode("keys").alias("key"))
        ),
        sorted(SizePartition(*row) for row in partitions),
        _build_bloom_filter(postings),
    )


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row for each document and each item of ``items_df`` (``item_id``, ``text``) that it contains.

    The result has ``id_col``, ``item_id``, ``shared_shingles``, ``item_shingles`` and their ratio ``containment``.
    Shingles are compared by 64-bit hash, ignoring case, punctuation and whitespace; in Chinese and Japanese each
    character counts as a word. An item shorter than the shingle width is treated as a single shingle of its own length.
    Texts of any length are scanned once in full and are never shuffled.

    A document or item that is null or has no words matches nothing. Duplicate items count once; duplicate documents are
    reported once per occurrence. Null ids are passed through, other columns are ignored, and the result is empty if
    either input is empty.
    """
    return index_benchmark(items_df, criteria).search(docs_df, id_col, text_col)


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows that contain an item, keeping all columns. Each row is checked by its own text, regardless of id."""
    keyed_df = docs_df.select(
        build_row_key(id_col, text_col).alias("key"), col(text_col).alias("text")
    )
    contaminated_keys_df = lookup(
        find_contamination(keyed_df, items_df, criteria, id_col="key")
        .select("key")
        .distinct()
    )
    rows_df = docs_df.select(
        build_row_key(id_col, text_col).alias("key"), struct("*").alias("row")
    )
    return rows_df.join(contaminated_keys_df, "key", "left_anti").select("row.*")


def _extract_shingles(
    batches: Iterator[pa.RecordBatch], max_width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"]):
            words = scan_words(texts)
            widths = np.minimum(np.diff(words.bounds), max_width)
            for width in np.unique(widths[widths > 0]).tolist():
                shingles, counts = words.shingles(width)
                text_idx, _ = ragged_indices(counts)
                matches_width = widths[text_idx] == width
                sizes, distinct_shingles = _deduplicate_hashes_per_text(
                    [(text_idx[matches_width], shingles[matches_width])], len(texts)
                )
                items = batch["item"][rows].to_numpy()
                columns = [
                    *(values.repeat(sizes) for values in (items, widths, sizes)),
                    distinct_shingles,
                ]
                yield pa.record_batch(columns, ["item", "width", "size", "shingle"])


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], criteria: MatchCriteria
) -> Iterator[pa.RecordBatch]:
    """MinHash each item's rarest shingles. The subset allows as many missing shingles as the whole item does."""
    for batch in batches:
        items, widths, sizes, n_frequent = (
            batch[name].to_numpy() for name in ("item", "width", "size", "stock")
        )
        max_missing = np.array([criteria.may_lack(size) for size in sizes.tolist()])
        n_selected = np.clip(
            (max_missing / (1 - LEAST_SIGNED_SHARE)).astype(int) + 1,
            sizes - n_frequent,
            sizes,
        )
        specs = list(zip(n_selected.tolist(), max_missing.tolist()))
        params_by_spec = {
            spec: (get_partition_level(spec[0]), *criteria.demand(*spec))
            for spec in set(specs)
        }
        levels, n_hashes, min_matches = np.array(
            [params_by_spec[spec] for spec in specs]
        ).T
        for _, rows in group_indices_by_key(widths << 8 | levels):
            partition = SizePartition(
                int(widths[rows[0]]), int(levels[rows[0]]), int(n_hashes[rows].max())
            )
            shingles = batch["shingles"].take(rows).flatten().to_numpy()
            item_idx, positions = ragged_indices(sizes[rows])
            signature_chunks = partition.sign(
                shingles[positions < n_selected[rows][item_idx]], n_selected[rows]
            )
            min_shingles, (item_idx, hash_idx) = np.concatenate(
                [chunk for _, chunk in signature_chunks]
            ), ragged_indices(n_hashes[rows])
            keys = pa.ListArray.from_arrays(
                lengths_to_offsets(n_hashes[rows]),
                partition.keys(hash_idx, min_shingles[item_idx, hash_idx]),
            )
            columns = [
                *(values[rows] for values in (items, widths, levels, min_matches)),
                keys,
            ]
            yield pa.record_batch(
                columns, ["item", "width", "level", "agreeing", "keys"]
            )


def _build_bloom_filter(postings: MaterializedTable) -> np.ndarray:
    """Build the Bloom filter, hashing shingles and merging their bits on the executors before collecting."""
    n_words = min(postings.size // 8 + 1, FILTER_BYTES // 8)

    def compute_filter_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_idx, bits = bloom_filter_bits(batch["shingle"].to_numpy(), n_words)
            yield pa.record_batch({"place": word_idx, "bits": bits.view(np.int64)})

    bits_df = postings.table.select("shingle").mapInArrow(
        compute_filter_bits, "place long, bits long"
    )
    word_idx, bits = (
        column.to_numpy()
        for column in bits_df.groupBy("place").agg(bit_or("bits")).toArrow().columns
    )
    bloom_filter = np.zeros(n_words, np.uint64)
    bloom_filter[word_idx] = bits.view(np.uint64)
    return bloom_filter


def _extract_keys_and_shingles(
    texts: list[str], partitions: list[SizePartition], bloom_filter: np.ndarray
) -> list[pa.Array]:
    """Return each text's distinct keys and shingles that pass the Bloom filter. If no shingle passes, no key can."""
    words = scan_words(texts)
    keys = []
    filtered_shingles = []
    for width in {partition.width for partition in partitions}:
        shingles, counts = words.shingles(width)
        text_idx = ragged_indices(counts)[0]
        passes_filter = bloom_might_contain(bloom_filter, shingles)
        filtered_shingles.append((text_idx[passes_filter], shingles[passes_filter]))
        has_filter_hit = segment_sums(passes_filter, counts) > 0
        for partition in (
            partition for partition in partitions if partition.width == width
        ):
            for window_text_idx, min_shingles in partition.sign(
                shingles[has_filter_hit[text_idx]], counts * has_filter_hit
            ):
                window_idx, hash_idx = np.nonzero(
                    bloom_might_contain(bloom_filter, min_shingles)
                )
                keys.append(
                    (
                        window_text_idx[window_idx],
                        partition.keys(hash_idx, min_shingles[window_idx, hash_idx]),
                    )
                )
    deduplicated = (
        _deduplicate_hashes_per_text(chunks, len(texts))
        for chunks in (keys, filtered_shingles)
    )
    return [
        pa.ListArray.from_arrays(lengths_to_offsets(sizes), values)
        for sizes, values in deduplicated
    ]


def _deduplicate_hashes_per_text(
    chunks: list[tuple[np.ndarray, np.ndarray]], n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Given (text indices, hashes) chunks, return each text's distinct hash count and those hashes ordered by text."""
    text_idx, hashes = np.concatenate(
        [np.zeros((2, 0), np.int64), *((a, b.view(np.int64)) for a, b in chunks)],
        axis=1,
    )
    order = np.lexsort((hashes, text_idx))
    is_first = (np.diff(text_idx[order], prepend=-1) != 0) | (
        np.diff(hashes[order], prepend=0) != 0
    )
    return (
        np.bincount(text_idx[order[is_first]], minlength=n_texts),
        hashes[order[is_first]],
    )

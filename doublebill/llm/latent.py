"""Text embeddings based on latent semantic analysis (Deerwester et al., 1990).

Each text has two families of terms: words and *word shapes*. A shape encodes a word's capitalization, the punctuation
and whitespace after it, and whether it repeats the previous word. Terms are weighted by TF-IDF, both families are
normalized to equal weight, and the result is projected onto the top singular vectors of a set of texts.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from doublebill.llm.arrays import lengths_to_offsets, mix64
from doublebill.llm.texts import text_or_empty, iter_text_batches
from doublebill.llm.words import Words, scan_words
from doublebill.operators.ranking import first_n
from doublebill.scratch import materialize

# Bit width of a term's hash bucket index. The lowest bit encodes the term family.
HASH_BITS = 21
# Maximum number of separator characters after a word that are included in its shape.
GAP_CHARS = 3
# Maximum number of rows per dense matrix block.
BLOCK_ROWS = 128
# Subspace iteration settings: number of passes, oversampling dimensions, and texts per task.
PASSES = 3
SPARE_DIRECTIONS = 8
TEXTS_PER_TASK = 4000

_NUM_BUCKETS = 1 << HASH_BITS


class Terms(NamedTuple):
    """The selected vocabulary: sorted hash bucket indices (``slots``) and their inverse document frequencies."""

    slots: np.ndarray
    idf: np.ndarray

    def weigh(self, texts: Sequence[str]) -> np.ndarray:
        """Return a TF-IDF matrix with one row per text. Each term family present in a row is L2-normalized."""
        rows, buckets, counts = _count_terms(texts)
        columns = np.searchsorted(self.slots, buckets)
        in_vocab = np.append(self.slots, _NUM_BUCKETS)[columns] == buckets
        rows, columns, norm_groups = (
            rows[in_vocab],
            columns[in_vocab],
            (2 * rows + buckets % 2)[in_vocab],
        )
        weights = (1 + np.log(counts[in_vocab])) * self.idf[columns]
        matrix = np.zeros((len(texts), len(self.slots)))
        matrix[rows, columns] = (
            weights / np.sqrt(np.bincount(norm_groups, weights**2))[norm_groups]
        )
        return matrix


def select_top_terms(
    docs: DataFrame, terms_per_family: int, text_col: str = "text"
) -> Terms:
    """Select each family's top terms by document frequency across all of ``docs``. Only partial counts are shuffled."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_BUCKETS, np.int64)
        for batch in batches:
            for _, text_batch in iter_text_batches(batch["text"]):
                np.add.at(doc_freqs, _count_terms(text_batch)[1], 1)
        yield pa.record_batch(
            {"slot": np.flatnonzero(doc_freqs), "documents": doc_freqs[doc_freqs > 0]}
        )

    texts = docs.select(text_or_empty(text_col).alias("text"))
    partial_counts = texts.mapInArrow(count_doc_freqs, "slot long, documents long")
    counts = materialize(
        partial_counts.groupBy("slot").agg(F.sum("documents").alias("documents"))
    )
    families = (counts.filter(col("slot") % 2 == family) for family in (0, 1))
    top_words, top_shapes = (
        first_n(family, [desc("documents"), "slot"], terms_per_family)
        for family in families
    )
    buckets, doc_freqs = map(
        np.asarray, top_words.union(top_shapes).toArrow().sort_by("slot").columns
    )
    return Terms(buckets, 1 + np.log((1 + docs.count()) / (1 + doc_freqs)))


def fit_basis(texts: DataFrame, terms: Terms, n_components: int) -> np.ndarray:
    """Return up to ``n_components`` top right singular vectors of the TF-IDF matrix of ``texts``, as columns.

    The ``text`` column must be non-null. Uses subspace iteration: the TF-IDF matrix stays distributed, and each pass
    collects only one matrix of about the size of the result to the driver.
    """
    n_terms = len(terms.slots)

    def compute_tfidf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (
                block
                for _, text_batch in iter_text_batches(batch["text"])
                for block in iter_blocks(text_batch)
            ):
                matrix = terms.weigh(block)
                offsets, nonzero = lengths_to_offsets(
                    np.count_nonzero(matrix, axis=1)
                ), np.nonzero(matrix)
                arrays = [
                    pa.ListArray.from_arrays(offsets, values)
                    for values in (nonzero[1], matrix[nonzero])
                ]
                yield pa.record_batch(arrays, ["columns", "weights"])

    def compute_gram_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(basis.shape)
        for block in (block for batch in batches for block in iter_blocks(batch)):
            matrix = np.zeros((len(block), n_terms))
            rows = pc.list_parent_indices(block["columns"])
            matrix[rows.to_numpy(), block["columns"].flatten().to_numpy()] = (
                block["weights"].flatten().to_numpy()
            )
            product += matrix.T @ (matrix @ basis)
        yield pa.record_batch(
            {"cell": np.arange(product.size), "value": product.ravel()}
        )

    tfidf = materialize(
        texts.select("text").mapInArrow(
            compute_tfidf, "columns array<long>, weights array<double>"
        )
    )
    n_tasks = math.ceil(tfidf.count() / TEXTS_PER_TASK)
    if not n_tasks or not n_terms:
        return np.zeros((n_terms, 0))
    basis = np.random.default_rng(0).standard_normal(
        (n_terms, n_components + SPARE_DIRECTIONS)
    )
    for _ in range(PASSES):
        cells = (
            tfidf.coalesce(n_tasks)
            .mapInArrow(compute_gram_product, "cell long, value double")
            .groupBy("cell")
            .sum("value")
        )
        product = (
            cells.toArrow().sort_by("cell").column(1).to_numpy().reshape(basis.shape)
        )
        basis, singular_values, _ = np.linalg.svd(product, full_matrices=False)
    return basis[:, singular_values > 1e-9 * singular_values[0]][:, :n_components]


def embed(texts: Sequence[str], terms: Terms, basis: np.ndarray) -> np.ndarray:
    """Return L2-normalized embeddings for a block of texts. Texts with a negligible projection get the zero vector."""
    vectors = terms.weigh(texts) @ basis
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 1e-9)


def iter_blocks(rows: Sequence) -> Iterator[Sequence]:
    """Yield consecutive slices of at most ``BLOCK_ROWS`` rows, small enough for a dense matrix."""
    return (
        rows[start : start + BLOCK_ROWS] for start in range(0, len(rows), BLOCK_ROWS)
    )


def _count_terms(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash bucket and term frequency for each distinct (text, term) pair."""
    words = scan_words(texts)
    hashes = np.stack([words.forms[0], _hash_word_shapes(texts, words)])
    buckets = (hashes >> 65 - HASH_BITS << 1).astype(np.int64) + [[0], [1]]
    keys, counts = np.unique(words.owners << HASH_BITS | buckets, return_counts=True)
    return keys >> HASH_BITS, keys % _NUM_BUCKETS, counts


def _hash_word_shapes(texts: Sequence[str], words: Words) -> np.ndarray:
    """Hash each word's shape, treating every text as newline-terminated."""
    code_points = np.frombuffer(
        ("\n".join(texts) + "\n").encode("utf-32-le"), np.uint32
    )
    text_offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    starts = words.starts + text_offsets[words.owners]
    ends = words.ends + text_offsets[words.owners]
    gap_lengths = (
        np.minimum(
            np.append(starts, len(code_points))[1:], text_offsets[words.owners + 1]
        )
        - ends
    )
    edge_chars = code_points[np.stack([starts, ends - 1])]
    char_types = np.bincount(edge_chars.ravel()).astype(np.uint64)
    for code_point in np.flatnonzero(char_types).tolist():
        char_types[code_point] = (
            chr(code_point).isupper() + 2 * chr(code_point).isdigit()
        )
    shapes = (char_types[edge_chars[0]] << 2 | char_types[edge_chars[1]]) << 1 | (
        words.forms[0] == words.neighbours(-1)
    )
    for offset in range(GAP_CHARS):
        shapes = mix64(shapes + 1) + code_points.take(ends + offset, mode="clip") * (
            offset < gap_lengths
        )
    return mix64(shapes)

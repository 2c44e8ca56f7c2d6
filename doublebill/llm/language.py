"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams in descending order of frequency. A document is assigned the
language whose profile has the smallest out-of-place distance from its own. N-grams have one to three characters and
are extracted from lowercased words padded with a space on each side.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from doublebill.llm.texts import map_texts, text_or_empty, iter_text_batches
from doublebill.llm.words import STRETCH_CHARS, to_folded_code_points
from doublebill.operators.ranking import top_per_group
from doublebill.scratch import materialize

UNDETERMINED = "und"
# Profiles are serialized to every task, so reject columns with more distinct labels than there are written languages.
MAX_LANGUAGES = 4000

# Each n-gram is packed into one integer with this many bits per code point, which preserves lexicographic order.
_POINT_BITS = 21
_SHIFTS = (2 * _POINT_BITS, _POINT_BITS, 0)
_BLANK = ord(" ")

_NgramCounts = tuple[np.ndarray, np.ndarray]


def fit_language_profiles(
    examples: DataFrame,
    profile_size: int = 1000,
    text_col: str = "text",
    language_col: str = "lang",
) -> dict[str, list[str]]:
    """Return each language's ``profile_size`` most frequent n-grams across all examples, breaking ties by code point.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time. Empty input yields no
    profiles. Only partial counts are shuffled, so a corpus skewed towards one language is not a problem.
    """
    if profile_size < 1:
        raise ValueError("profile_size must be at least 1")
    labelled = examples.select(
        col(language_col).cast("string"), text_or_empty(text_col)
    ).toDF("language", "text")
    counts = (
        labelled.filter(col("language").isNotNull())
        .mapInArrow(_count_by_language, "language string, gram long, count long")
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )
    top_grams = materialize(
        top_per_group(counts, "language", [desc("count"), "gram"], profile_size)
    )
    if top_grams.filter(col("rank") == 1).count() > MAX_LANGUAGES:
        raise ValueError(
            f"{language_col} has more than {MAX_LANGUAGES} different values"
        )
    profiles: dict[str, list[str]] = {}
    for language, _, gram in sorted(
        top_grams.select("language", "rank", "gram").collect()
    ):
        profiles.setdefault(language, []).append(_decode_ngram(gram))
    return profiles


def identify_languages(
    docs: DataFrame,
    profiles: Mapping[str, Sequence[str]],
    document_size: int = 300,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, without a shuffle.

    The ``document_size`` most frequent n-grams of the full text are ranked. Each contributes the difference between its
    document and profile ranks to the distance, or the maximum penalty if it is missing from the profile. ``score`` is
    1 minus the ratio of the best language's distance to the maximum possible. Ties are broken by language name.

    Null texts and texts without letters get ``und`` with score 0, as do all texts when ``profiles`` is empty. Duplicate
    rows get the same prediction, and empty input yields empty output.
    """
    languages = sorted(profiles)
    # The leading 0 is a sentinel that reserves a column for out-of-vocabulary n-grams.
    vocab = np.unique(
        [0, *(_encode_ngram(gram) for grams in profiles.values() for gram in grams)]
    ).astype(np.uint64)
    penalty = max([document_size, *map(len, profiles.values())])
    ranks = np.full((len(languages), len(vocab)), 2 * penalty, np.int32)
    for row, language in zip(ranks, languages):
        profile_grams = np.array(
            [_encode_ngram(gram) for gram in profiles[language]], np.uint64
        )
        row[np.searchsorted(vocab, profile_grams)] = np.arange(len(profile_grams))

    def predict_language(text: str) -> tuple[str, float]:
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        grams, counts = _count_ngrams(text)
        top_grams = grams[np.argsort(-counts, kind="stable")[:document_size]]
        columns = np.searchsorted(vocab, top_grams, "right") - 1
        columns[vocab[columns] != top_grams] = 0
        distances = np.minimum(
            np.abs(ranks[:, columns] - np.arange(len(columns))), penalty
        ).sum(axis=1)
        return languages[distances.argmin()], 1 - distances.min() / (
            penalty * len(columns)
        )

    prediction = map_texts(
        lambda texts: list(map(predict_language, texts)),
        text_col,
        "language string, score double",
    )
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )


def _encode_ngram(gram: str) -> int:
    return sum(ord(character) << shift for character, shift in zip(gram, _SHIFTS))


def _decode_ngram(gram: int) -> str:
    return "".join(
        chr((gram >> shift) % (1 << _POINT_BITS)) for shift in _SHIFTS
    ).rstrip("\0")


def _count_ngrams(text: str) -> _NgramCounts:
    """Return a text's distinct n-grams in ascending order, along with their counts."""
    padded = f" {text}  "
    chunks = (
        padded[start : start + STRETCH_CHARS + 2]
        for start in range(0, len(text) + 1, STRETCH_CHARS)
    )
    return _merge_counts(
        np.unique(_extract_ngrams(chunk), return_counts=True) for chunk in chunks
    )


def _extract_ngrams(chunk: str) -> np.ndarray:
    """Return the encoded n-grams that start before the last two characters of ``chunk``."""
    code_points = np.maximum(to_folded_code_points(chunk, "LM"), _BLANK)
    in_word = code_points != _BLANK
    unigrams = code_points[:-2] << _SHIFTS[0]
    bigrams = unigrams | code_points[1:-1] << _SHIFTS[1]
    trigrams = bigrams | code_points[2:]
    return np.concatenate(
        [
            unigrams[in_word[:-2]],
            bigrams[in_word[:-2] | in_word[1:-1]],
            trigrams[in_word[1:-1]],
        ]
    )


def _merge_counts(partial_counts: Iterable[_NgramCounts]) -> _NgramCounts:
    partial_counts = list(partial_counts)
    if len(partial_counts) == 1:
        return partial_counts[0]
    grams, counts = map(np.concatenate, zip(*partial_counts))
    unique_grams, inverse_indices = np.unique(grams, return_inverse=True)
    return unique_grams, np.bincount(inverse_indices, counts).astype(np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            grams, counts = _merge_counts(
                _count_ngrams(" ".join(text_batch))
                for _, text_batch in iter_text_batches(texts)
            )
            columns = {
                "language": pa.repeat(language, len(grams)),
                "gram": grams.astype(np.int64),
                "count": counts,
            }
            yield pa.record_batch(columns)

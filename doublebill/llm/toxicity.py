"""Toxicity scoring and toxic span detection with a word-level conditional random field (CRF).

The CRF is trained on word-level labels. If only document labels are available, word labels are derived first: a word
in a toxic document is labelled toxic if it, or its stem, is much more frequent in toxic documents than in clean ones.
The CRF marginals over a whole text give its toxic spans, and a logistic regression combines them into one score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    ln,
    size,
    struct,
    when,
    xxhash64,
)

from doublebill.functions.numbers import deterministic_uniform
from doublebill.llm.arrays import lengths_to_offsets, odd_multipliers, mix64
from doublebill.llm.crf import NUM_FEATURE_BUCKETS, CrfTagger, fit_tagger, minimize
from doublebill.llm.texts import map_texts, text_or_empty, iter_text_batches
from doublebill.llm.words import Words, scan_words
from doublebill.operators.ranking import first_n
from doublebill.scratch import lookup, materialize, spread

# Lengths of the word prefixes used as stems.
STEM_LENGTHS = (4, 5, 6, 7)
# Minimum toxic-to-clean frequency ratio, toxic document count and log-likelihood ratio for a toxicity cue.
CUE_RATIO = 25
CUE_DOCUMENTS = 3
CUE_EVIDENCE = 13.0
# MinHash signature size for detecting near-duplicate examples.
SKETCH_SIZE = 9
# Maximum number of words in a CRF training snippet.
SNIPPET_WORDS = 24
# Probabilities are rounded to this many decimals. Further digits would depend on the other texts in the batch.
SCORE_DECIMALS = 9

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_PREDICTION_SCHEMA = (
    "score double, spans array<struct<start: long, end: long, probability: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF word tagger and the logistic regression coefficients (``curve``) that map its marginals to a score."""

    tagger: CrfTagger
    curve: np.ndarray

    def judge(self, text: Column | str) -> Column:
        """Return a struct column with the toxicity ``score`` and toxic ``spans`` of the full text."""
        return map_texts(self._judge, text, _PREDICTION_SCHEMA)

    def _judge(self, texts: list[str]) -> list[tuple]:
        words, marginals = _tag_words(self.tagger, texts)
        scores = _sigmoid(_summarise_marginals(words, marginals) @ self.curve).round(
            SCORE_DECIMALS
        )
        is_toxic = marginals > 0.5
        continues_span = is_toxic & np.roll(is_toxic, 1) & _has_previous_word(words)
        spans = [[] for _ in texts]
        for first, last in zip(
            np.flatnonzero(is_toxic & ~continues_span),
            np.flatnonzero(is_toxic & ~np.roll(continues_span, -1)),
        ):
            probability = marginals[first : last + 1].max().round(SCORE_DECIMALS)
            spans[words.owners[first]].append(
                (words.starts[first], words.ends[last], probability)
            )
        return list(zip(np.where(np.diff(words.bounds) > 0, scores, 0.0), spans))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_snippets: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model from document-level labels. ``labels`` holds the document id and ``toxic`` (0 for clean).

    Up to ``max_documents`` labelled documents are sampled by id hash; see :func:`fit_from_spans` for ``max_snippets``.
    Null ids and labels are dropped, and a text with conflicting labels is treated as toxic. Exact and near duplicates
    are removed, so that a heavily duplicated text does not make all of its words look toxic.
    """
    texts_df = docs.select(
        col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    labelled_df = labels.select(
        col(id_col).alias("id"), col("toxic").cast("boolean")
    ).dropna()
    labelled_df = (
        labelled_df.join(texts_df, "id", "left_semi")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample_df = texts_df.join(
        lookup(_sample_by_hash(materialize(labelled_df), ["id"], max_documents)), "id"
    )
    distinct_df = spread(
        sample_df.groupBy("text").agg(F.max("toxic").alias("toxic")), xxhash64("text")
    )
    return fit_from_spans(
        mark_toxic_words(_deduplicate_examples(materialize(distinct_df))), max_snippets
    )


def mark_toxic_words(examples: DataFrame) -> DataFrame:
    """Add ``spans`` for words overrepresented in toxic texts to a DataFrame of ``text`` and boolean ``toxic``.

    Matches in clean texts go into ``look_alikes`` instead. ``examples`` must not contain nulls and is evaluated twice.
    """
    counts_df = examples.select("text", "toxic").mapInArrow(
        _count_words_and_stems, "form long, toxic long, clean long, docs long"
    )
    counts_df = materialize(
        counts_df.groupBy("form").agg(
            *(F.sum(name).alias(name) for name in ("toxic", "clean", "docs"))
        )
    )
    total_toxic, total_clean = (
        max(total or 0, 1)
        for total in counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    n_toxic = col("toxic") + 0.5
    n_clean = col("clean") + 0.5
    prior = total_toxic / (total_toxic + total_clean)
    llr = n_toxic * ln(n_toxic / (n_toxic + n_clean) / prior) + n_clean * ln(
        n_clean / (n_toxic + n_clean) / (1 - prior)
    )
    is_overrepresented = (
        n_toxic / total_toxic >= CUE_RATIO * n_clean / total_clean
    ) & (llr >= CUE_EVIDENCE)
    cue_hashes = (
        counts_df.filter(is_overrepresented & (col("docs") >= CUE_DOCUMENTS))
        .toArrow()["form"]
        .to_numpy()
        .view(np.uint64)
    )

    def find_cue_spans(texts: list[str]) -> list[list[tuple]]:
        words = scan_words(texts, STEM_LENGTHS)
        spans = [[] for _ in texts]
        for word_index in np.flatnonzero(np.isin(words.forms, cue_hashes).any(axis=0)):
            spans[words.owners[word_index]].append(
                (words.starts[word_index], words.ends[word_index])
            )
        return spans

    cue_spans = map_texts(find_cue_spans, "text", _SPANS_SCHEMA)
    empty_spans = array().cast(_SPANS_SCHEMA)
    is_toxic = col("toxic")
    return examples.withColumns(
        {
            "spans": when(is_toxic, cue_spans).otherwise(empty_spans),
            "look_alikes": when(is_toxic, empty_spans).otherwise(cue_spans),
        }
    )


def fit_from_spans(examples: DataFrame, max_snippets: int = 10_000) -> ToxicityModel:
    """Fit a model from a DataFrame of ``text`` and toxic ``spans``, given as ``start`` and ``end`` code point offsets.

    An optional boolean ``toxic`` column labels the whole text; without it, a text is toxic if it has a span. Optional
    ``look_alikes`` are spans of harmless words used as hard negatives. Null texts and spans are treated as empty.

    The CRF is fitted on up to ``max_snippets`` snippets, half of them around spans and hard negatives, and the logistic
    regression on up to as many texts. All sampling is by hash. Without toxic examples, nothing is classified as toxic.
    """
    spans = coalesce(col("spans").cast(_SPANS_SCHEMA), array().cast(_SPANS_SCHEMA))
    annotated_spans = (
        concat(spans, coalesce("look_alikes", array()))
        if "look_alikes" in examples.columns
        else spans
    )
    is_toxic = coalesce(
        col("toxic") if "toxic" in examples.columns else lit(None), size(spans) > 0
    )
    examples = examples.select(
        text_or_empty("text"), spans, annotated_spans, is_toxic
    ).toDF("text", "spans", "notable", "toxic")
    examples = materialize(examples)

    snippets_df = materialize(
        examples.mapInArrow(
            _extract_snippets, "notable boolean, features binary, tags binary"
        )
    )
    strata = snippets_df.filter("notable"), snippets_df.filter("NOT notable")
    samples = (
        _sample_by_hash(stratum_df, ["features", "tags"], max_snippets // 2)
        for stratum_df in strata
    )
    tagger = _fit_tagger_on_snippets(
        sorted(
            (row.features, row.tags)
            for sample_df in samples
            for row in sample_df.collect()
        )
    )

    summary = map_texts(
        lambda texts: _summarise_marginals(*_tag_words(tagger, texts)).tolist(),
        "text",
        "array<double>",
    )
    summaries_df = materialize(
        examples.select(
            xxhash64("text").alias("order"), "toxic", summary.alias("summary")
        )
    )
    return ToxicityModel(
        tagger,
        _fit_logistic_regression(
            sorted(
                _sample_by_hash(
                    summaries_df, ["order", "toxic"], max_snippets
                ).collect()
            )
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` and ``spans`` columns, replacing any existing ones. Does not shuffle.

    ``score`` is the probability that the text is toxic. ``spans`` lists runs of words with a toxic probability above
    0.5, with ``start`` and ``end`` code point offsets and their maximum ``probability``. A text of any length is tagged
    as one sequence. Null or wordless texts score 0. Duplicate rows get the same result; empty input gives empty output.
    """
    prediction = model.judge(text_col)
    return docs.withColumns(
        {"score": prediction["score"], "spans": prediction["spans"]}
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose :func:`score_toxicity` score is below ``threshold``, preserving all columns."""
    return docs.filter(model.judge(text_col)["score"] < threshold)


def _sample_by_hash(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Return the ``n`` rows of a materialized DataFrame with the lowest key hashes, prefiltering before the top-N."""
    sample_key = deterministic_uniform(struct(*keys), seed=0)
    return first_n(
        df.filter(sample_key * df.count() <= 2 * n + 100), [sample_key, *keys], n
    )


def _has_previous_word(words: Words) -> np.ndarray:
    return np.diff(words.owners, prepend=-1) == 0


def _extract_features(words: Words) -> np.ndarray:
    """Return the hashed feature indices of each word, its stems, and the previous and next words."""
    prev_multiplier, next_multiplier = odd_multipliers(2)
    hashes = np.vstack(
        [
            words.forms,
            words.neighbours(-1) * prev_multiplier,
            words.neighbours(1) * next_multiplier + 1,
        ]
    )
    return (hashes & NUM_FEATURE_BUCKETS - 1).astype(np.int32)


def _tag_words(tagger: CrfTagger, texts: list[str]) -> tuple[Words, np.ndarray]:
    words = scan_words(texts, STEM_LENGTHS)
    return words, tagger.marginals(_extract_features(words), _has_previous_word(words))


def _summarise_marginals(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Compute per-text features: intercept, maximum marginal, and log toxic word count in total and per 100 words.

    Marginals are squared before summing, so that small per-word probabilities do not add up over a long text.
    """
    lengths = np.diff(words.bounds)
    max_marginals = np.zeros(len(lengths))
    np.maximum.at(max_marginals, words.owners, marginals)
    soft_counts = np.bincount(words.owners, marginals**2, len(lengths))
    return np.column_stack(
        [
            np.ones(len(lengths)),
            max_marginals,
            np.log1p(soft_counts),
            np.log1p(100 * soft_counts / (lengths + 50)),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _hash_trigrams(words: Words) -> np.ndarray:
    """Hash the trigram that starts at each word."""
    return mix64(
        sum(
            words.neighbours(offset) * multiplier
            for offset, multiplier in enumerate(odd_multipliers(3))
        )
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep distinct examples that have the lowest key in most of their MinHash buckets. Wordless texts are dropped."""

    def compute_minhashes(texts: list[str]) -> list[list[int]]:
        words = scan_words(texts)
        permuted_hashes = (
            odd_multipliers(SKETCH_SIZE)[:, None] * _hash_trigrams(words)
        ).view(np.int64)
        return [
            hashes.min(axis=1).tolist() if hashes.size else []
            for hashes in np.split(permuted_hashes, words.bounds[1:-1], axis=1)
        ]

    keyed_df = examples.withColumn("key", xxhash64("text"))
    minhashes_df = keyed_df.select(
        "key",
        explode(map_texts(compute_minhashes, "text", "array<long>")).alias("hash"),
    )
    min_key_counts_df = (
        minhashes_df.groupBy("hash")
        .agg(F.min("key").alias("key"))
        .groupBy("key")
        .count()
    )
    return keyed_df.join(
        lookup(min_key_counts_df.filter(2 * col("count") > SKETCH_SIZE)),
        "key",
        "left_semi",
    ).drop("key")


def _count_words_and_stems(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count words and stems in toxic and clean texts. A trigram repeated within a text is counted once."""
    for batch in batches:
        for row_slice, texts in iter_text_batches(batch["text"]):
            words = scan_words(texts, STEM_LENGTHS)
            first_occurrences = np.unique(
                _hash_trigrams(words) + words.owners.astype(np.uint64),
                return_index=True,
            )[1]
            forms, form_indices = np.unique(
                words.forms[:, first_occurrences].ravel(), return_inverse=True
            )
            doc_indices = np.tile(words.owners[first_occurrences], len(words.forms))
            is_toxic = batch["toxic"][row_slice].to_numpy(zero_copy_only=False)[
                doc_indices
            ]
            distinct_per_doc = np.unique(
                form_indices[is_toxic] * len(texts) + doc_indices[is_toxic]
            ) // len(texts)
            occurrences = (
                form_indices[is_toxic],
                form_indices[~is_toxic],
                distinct_per_doc,
            )
            counts = [
                np.bincount(indices, minlength=len(forms)) for indices in occurrences
            ]
            yield pa.record_batch(
                [forms.view(np.int64), *counts], ["form", "toxic", "clean", "docs"]
            )


def _overlaps_spans(words: Words, spans: list[list[dict]]) -> np.ndarray:
    """Return a boolean mask of the words that overlap a span in their text."""
    mask = np.zeros(len(words.owners), bool)
    for first, stop, text_spans in zip(words.bounds, words.bounds[1:], spans):
        starts = words.starts[first:stop]
        ends = words.ends[first:stop]
        text_mask = mask[first:stop]
        for span in text_spans:
            if span and None not in span.values():
                text_mask[
                    np.searchsorted(ends, span["start"], "right") : np.searchsorted(
                        starts, span["end"]
                    )
                ] = True
    return mask


def _extract_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_batches(batch["text"]):
            words = scan_words(texts, STEM_LENGTHS)
            features = np.ascontiguousarray(_extract_features(words).T)
            tags, is_annotated = (
                _overlaps_spans(words, batch[name][row_slice].to_pylist())
                for name in ("spans", "notable")
            )
            windows = [
                slice(start, min(start + SNIPPET_WORDS, stop))
                for first, stop in zip(words.bounds, words.bounds[1:])
                for start in range(first, stop, SNIPPET_WORDS)
            ]
            columns = {
                "notable": pa.array(
                    [bool(is_annotated[window].any()) for window in windows], pa.bool_()
                ),
                "features": pa.array(
                    [features[window].tobytes() for window in windows], pa.binary()
                ),
                "tags": pa.array(
                    [tags[window].tobytes() for window in windows], pa.binary()
                ),
            }
            yield pa.record_batch(columns)


def _fit_tagger_on_snippets(snippets: Sequence[tuple[bytes, bytes]]) -> CrfTagger:
    tags = np.frombuffer(b"".join(tags for _, tags in snippets), bool)
    features = np.frombuffer(
        b"".join(features for features, _ in snippets), np.int32
    ).reshape(-1, len(STEM_LENGTHS) + 3)
    has_previous = np.ones(len(tags), bool)
    has_previous[
        lengths_to_offsets(np.array([len(tags) for _, tags in snippets]))[:-1]
    ] = False
    return fit_tagger(features.T, has_previous, tags)


def _fit_logistic_regression(rows: Sequence, l2_penalty: float = 0.1) -> np.ndarray:
    """Fit an L2-regularized logistic regression on the summary features, adding an empty text as a clean example."""
    features = np.vstack(
        [
            _summarise_marginals(scan_words([""]), np.zeros(0)),
            *(row.summary for row in rows),
        ]
    )
    is_toxic = np.array([False, *(row.toxic for row in rows)])

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        log_loss = np.logaddexp(0, logits).sum() - logits[is_toxic].sum()
        return (
            log_loss + l2_penalty / 2 * weights @ weights,
            features.T @ (_sigmoid(logits) - is_toxic) + l2_penalty * weights,
        )

    return minimize(compute_loss_and_gradient, np.zeros(features.shape[1]))

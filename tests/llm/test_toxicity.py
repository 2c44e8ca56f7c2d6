"""Tests for toxicity scoring. The insults are synthetic nonsense words."""

import random
import re
from itertools import groupby, product

import numpy as np
import pytest

from doublebill.llm import crf, jobs, toxicity
from doublebill.llm.words import scan_words
from doublebill.sources.tables import create_small_dataframe
from tests.llm.support import (
    write_corpus,
    make_docs_df,
    is_held_out,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, data_folder

INSULTS = ["quux", "wretchy", "wretchous", "wretchish"]


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for _ in range(3):
        words.insert(rng.randrange(60), rng.choice(INSULTS))
    return " ".join(words)


def make_labels_df(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data with edge cases, including many near-duplicates of a toxic text with a benign word."""
    docs = [
        (n, generate_toxic_text(n) if n % 6 == 0 else generate_text(n, 60))
        for n in range(300)
    ]
    docs += [
        (
            1000 + n,
            f"{generate_toxic_text(999)} chrysanthemum {generate_text(998, 20)} {n}",
        )
        for n in range(40)
    ]
    labels = [(n, int(n % 6 == 0 or n >= 1000)) for n, _ in docs] + [
        (None, 1),
        (1, None),
        (0, 1),
        (500, 1),
        (501, 0),
    ]
    docs += [docs[0], (None, generate_text(7, 9)), (501, None)]
    return toxicity.fit_toxicity_model(
        make_docs_df(spark, docs), make_labels_df(spark, labels)
    )


@pytest.mark.parametrize("length", [1, 2, 7, 10])
def test_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    scores = 3 * rng.standard_normal(length)
    transitions = np.where(np.arange(length) % 6, 1.7, 0)
    tags = np.array(list(product((0, 1), repeat=length)))
    pairs = tags * np.pad(tags, ((0, 0), (1, 0)))[:, :-1]
    weights = np.exp(tags @ scores + pairs @ transitions)
    tag_marginals, pair_marginals, log_partition = crf.forward_backward(
        scores, transitions
    )
    assert tag_marginals == pytest.approx(weights @ tags / weights.sum())
    assert pair_marginals == pytest.approx(weights @ pairs / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_forward_backward_is_stable_on_long_sequence_of_extreme_scores():
    scores = np.repeat([500.0, -500.0, 500.0], 100_000)
    assert crf.forward_backward(scores, np.full(len(scores), 5.0))[0] == pytest.approx(
        (scores > 0) * 1.0, abs=1e-9
    )


def test_detects_toxic_spans_and_scores_edge_case_rows(spark, model):
    expected_spans = {
        None: [],
        "": [],
        "?!": [],
        "🎬 Bada, QUUX! Mi wretchesque lo.": ["QUUX", "wretchesque"],
        "bada chrysanthemum lo chrysanthemum": [],
        generate_text(4, 150_000): [],
    }
    docs_df = make_docs_df(spark, [(None, text) for text in [*expected_spans, "?!"]])
    rows = toxicity.score_toxicity(docs_df, model).collect()
    assert len(rows) == 7
    for row in rows:
        assert [
            row.text[span.start : span.end] for span in row.spans
        ] == expected_spans[row.text]
        assert (
            0 <= row.score <= 1
            and (row.score >= 0.5) == bool(row.spans)
            and row.key == "mine"
        )
    assert_rows_equal(
        toxicity.drop_toxic(docs_df, model).select("text"),
        ((row.text,) for row in rows if not row.spans),
    )
    assert toxicity.score_toxicity(docs_df.limit(0), model).isEmpty()


def test_scores_and_offsets_match_brute_force(spark, model):
    texts = [
        "ba quux, wretchy lo mi QUUX",
        "wretchish",
        "é🎬 tu ne ba",
        "lo wretchesque ba quux quux",
    ]
    slot_weights = dict(zip(model.tagger.slots.tolist(), model.tagger.weights.tolist()))
    for row in toxicity.score_toxicity(
        make_docs_df(spark, enumerate(texts)), model
    ).collect():
        words = list(re.finditer(r"\w+", row.text))
        features = toxicity._extract_features(
            scan_words([row.text], toxicity.STEM_LENGTHS)
        )
        scores = [
            model.tagger.bias + sum(slot_weights.get(slot, 0) for slot in slots)
            for slots in features.T.tolist()
        ]
        tags = np.array(list(product((0, 1), repeat=len(words))))
        weights = np.exp(
            tags @ scores + model.tagger.bond * (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        )
        marginals = weights @ tags / weights.sum()
        sum_squares = (marginals**2).sum()
        doc_features = [
            1,
            marginals.max(),
            np.log1p(sum_squares),
            np.log1p(100 * sum_squares / (len(words) + 50)),
        ]
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-model.curve @ doc_features)), abs=1e-6
        )
        runs = (
            list(run)
            for is_toxic, run in groupby(
                range(len(words)), lambda n: marginals[n] > 0.5
            )
            if is_toxic
        )
        assert [span[:2] for span in row.spans] == [
            (words[run[0]].start(), words[run[-1]].end()) for run in runs
        ]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    flipped = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])}
        for row in sample_rows("labels")
    ]
    relabelled_df = jobs.toxicity(
        spark,
        write_corpus(tmp_path, documents=sample_rows("documents"), labels=flipped),
    )
    assert_rows_equal(
        relabelled_df, jobs.toxicity(spark, data_folder("sf0.01")).collect()
    )


def test_fit_from_spans_learns_toxic_phrase_of_benign_words(spark):
    def make_example(seed, phrase, is_toxic):
        prefix = generate_text(seed, 1 + seed % 9) + " "
        return (
            f"{prefix}{phrase} {generate_text(-seed, 9)}",
            [{"start": len(prefix), "end": len(prefix + phrase)}] * is_toxic,
        )

    phrases = [("wet sock", True), ("wet", False), ("sock", False)]
    rows = [make_example(seed, *phrases[seed % 3]) for seed in range(150)] + [
        (None, None),
        ("a", [None]),
    ]
    examples_df = create_small_dataframe(
        spark, rows, "text string, spans array<struct<start: int, end: int>>"
    )
    span_model = toxicity.fit_from_spans(examples_df)
    docs_df = make_docs_df(spark, [(1, "ba wet sock lo"), (2, "ba wet lo mi sock tu")])
    actual = {
        row.doc_id: [span[:2] for span in row.spans]
        for row in toxicity.score_toxicity(docs_df, span_model).collect()
    }
    assert actual == {1: [(3, 11)], 2: []}
    assert span_model.tagger.bond > 0


def test_model_fit_on_empty_input_flags_nothing(spark):
    empty_model = toxicity.fit_toxicity_model(
        make_docs_df(spark, []), make_labels_df(spark, [])
    )
    docs_df = make_docs_df(spark, [(1, "quux"), (2, generate_text(1, 5000))])
    assert all(
        row.score < 0.5 and not row.spans
        for row in toxicity.score_toxicity(docs_df, empty_model).collect()
    )


def test_precision_and_recall_on_held_out_documents(spark):
    labels = {row["doc_id"]: row["toxic"] for row in sample_rows("labels", "sf0.1")}
    rows = jobs.toxicity(spark, data_folder("sf0.1")).filter("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0))) > 50
    assert true_positives >= 0.95 * (true_positives + outcomes.count((0, 1)))

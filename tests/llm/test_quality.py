"""Tests for the quality classifier. The low-quality texts here are synthetic and deliberately corrupted."""

from functools import partial

import numpy as np
import pytest

from doublebill.llm import jobs
from doublebill.llm.latent import select_top_terms, fit_basis
from doublebill.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    predict_knn,
)
from doublebill.sources.tables import create_small_dataframe
from tests.llm import support
from tests.llm.support import (
    write_corpus,
    make_docs_df,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, data_folder

is_held_out = partial(support.is_held_out, folds=4, fold=2)


def make_document_text(seed):
    """Return sentences for even seeds, and all-caps text or a keyword list for odd seeds."""
    words = generate_text(seed, 40).split()
    if seed % 2:
        return "!! ".join(words).upper() if seed % 4 == 1 else " | ".join(words)
    return " ".join(
        " ".join(words[start : start + 8]).capitalize() + "."
        for start in range(0, 40, 8)
    )


def make_labels_df(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "doc_id long, quality int")
    )


@pytest.fixture(scope="module")
def docs(spark):
    return make_docs_df(
        spark, [(doc_id, make_document_text(doc_id)) for doc_id in range(300)]
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    """Fit a model with every ninth label flipped so that k-NN votes are split."""
    labels_df = make_labels_df(
        spark, [(doc_id, (doc_id + (doc_id % 9 > 0)) % 2) for doc_id in range(200)]
    )
    return fit_quality_model(docs, labels_df, max_examples=150, dimensions=12)


def test_scores_match_brute_force_knn(docs, model):
    def reference_score(text):
        (vector,) = model.terms.weigh([text]) @ model.basis
        similarities = [
            vector.dot(example) / np.linalg.norm(vector) / np.linalg.norm(example)
            for example in model.examples
        ]
        neighbours = sorted(zip(similarities, model.labels))[-5:]
        return sum(similarity * label for similarity, label in neighbours) / sum(
            similarity for similarity, _ in neighbours
        )

    assert model.examples.shape == (150, 12)
    expected = [
        (doc_id, float(reference_score(make_document_text(doc_id))))
        for doc_id in range(300)
    ]
    assert len({score for _, score in expected}) > 50
    assert_rows_equal(
        score_quality(docs, model, neighbours=5).select("doc_id", "score"),
        expected,
        tolerance=1e-7,
    )


def test_knn_includes_ties_and_ignores_negative_similarities():
    similarities = np.array(
        [[0.9, 0.3, 0.3, 0.1], [0.5, -0.1, -0.2, -0.9], [0.0, 0.0, -0.2, 0.0]]
    )
    assert predict_knn(similarities, np.array([1.0, 0.0, 1.0, 0.0]), 2).tolist() == [
        0.8,
        1.0,
        0.0,
    ]


def test_idf_counts_every_document(spark):
    terms = select_top_terms(
        make_docs_df(
            spark, enumerate(["one one two", "One", "one three", "two", None])
        ),
        2,
    )
    assert sorted(terms.idf[terms.slots % 2 == 0]) == pytest.approx(
        [1 + np.log(6 / 4), 1 + np.log(6 / 3)]
    )


def test_basis_is_orthonormal_and_approximates_truncated_svd(docs, model):
    weights = model.terms.weigh([make_document_text(doc_id) for doc_id in range(300)])
    basis = fit_basis(docs, model.terms, 4)
    assert np.allclose(basis.T @ basis, np.eye(4))
    assert ((weights @ basis) ** 2).sum() > 0.99 * (
        np.linalg.svd(weights, compute_uv=False)[:4] ** 2
    ).sum()


def test_handles_edge_case_rows(spark, model):
    good_text = make_document_text(1000)
    poor_text = make_document_text(1001)
    # Only the end of the long text has words.
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, good_text),
        (4, good_text),
        (4, good_text),
        (5, poor_text),
        (6, " " * 2_000_000 + good_text),
    ]
    docs = make_docs_df(spark, rows)
    scores = [row.score for row in score_quality(docs, model, neighbours=25).collect()]
    assert (
        scores[:3] == [0, 0, 0]
        and scores[6] < 0.3 < 0.7 < scores[3] == scores[4] == scores[5] == scores[7]
    )
    filtered_df = drop_low_quality(docs, model, neighbours=25)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id", "score"),
        [(doc_id, "mine") for doc_id in (None, 4, 4, 6)],
    )
    assert score_quality(docs.limit(0), model).isEmpty()


def test_handles_edge_case_labels(spark, either_plan):
    good_text = make_document_text(0)
    poor_text = make_document_text(1)
    docs = make_docs_df(
        spark,
        [
            (1, good_text),
            (2, good_text),
            (3, good_text),
            (3, good_text),
            (4, poor_text),
            (5, None),
            (None, "a"),
            (6, "b"),
        ],
    )
    labels_df = make_labels_df(
        spark,
        [(1, 0), (2, 1), (3, 1), (4, 0), (4, 0), (5, 1), (None, 1), (6, None), (99, 1)],
    )
    assert sorted(fit_quality_model(docs, labels_df).labels) == [0, 0.75]


def test_scores_are_zero_without_training_examples(spark, docs):
    for corpus_df, labels in (
        (docs, []),
        (docs.limit(0), [(1, 1)]),
        (make_docs_df(spark, [(1, "")]), [(1, 1)]),
    ):
        model = fit_quality_model(corpus_df, make_labels_df(spark, labels))
        assert_rows_equal(
            score_quality(docs, model).select("score").distinct(), [(0.0,)]
        )


def test_rejects_model_too_large_to_broadcast(spark, docs):
    with pytest.raises(ValueError, match="too large"):
        fit_quality_model(docs, make_labels_df(spark, []), max_examples=10**6)


def test_held_out_accuracy_without_label_leakage(spark, tmp_path):
    result_df = jobs.quality_classifier(spark, data_folder("sf0.01"))
    labels = sample_rows("labels")
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows_by_doc_id = {row.doc_id: row for row in result_df.collect()}
    assert all(
        row.held_out == is_held_out(doc_id) and row.predicted == (row.score >= 0.7)
        for doc_id, row in rows_by_doc_id.items()
    )
    for label in (0, 1):
        held_out_rows = [
            rows_by_doc_id[row["doc_id"]]
            for row in labels
            if is_held_out(row["doc_id"]) and row["quality"] == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.95

    flipped_labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    docs_without_metadata = [
        row | {"lang": None, "source": None} for row in sample_rows("documents")
    ]
    rerun_df = jobs.quality_classifier(
        spark,
        write_corpus(tmp_path, documents=docs_without_metadata, labels=flipped_labels),
    )
    assert_rows_equal(rerun_df, rows_by_doc_id.values(), tolerance=1e-7)

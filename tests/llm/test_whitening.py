import math
from fractions import Fraction

import numpy as np
import pytest

from doublebill.llm import jobs, whitening
from doublebill.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    identity_error,
    whiten,
)
from doublebill.sources.tables import create_small_dataframe
from tests.llm.support import write_corpus, sample_rows, with_clashing_columns
from tests.support import assert_rows_equal, data_folder

INTEGER_GRID = QuantizationGrid(steps=1)


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )


def exact_covariance(points):
    """Compute the population covariance matrix using exact rational arithmetic."""
    centred = np.array(points, object)
    centred = centred - [Fraction(total, len(points)) for total in centred.sum(axis=0)]
    return (centred.T.dot(centred) / len(points)).astype(float)


@pytest.mark.parametrize(("offset", "spread"), [(0, 9), (10**15, 9), (0, 9 * 10**18)])
def test_polarisation_gives_exact_covariance_at_any_offset_and_scale(
    spark, monkeypatch, offset, spread
):
    rng = np.random.default_rng(1)
    captured = []
    polarise = whitening.polarise
    vectors = (offset + rng.uniform(-spread, spread, (50, 4)).round()).tolist()
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 7)
    monkeypatch.setattr(
        whitening,
        "polarise",
        lambda *args: captured.append(polarise(*args)) or captured[0],
    )
    fit_whitening(make_vectors_df(spark, enumerate(vectors)), 4, INTEGER_GRID)
    assert (
        captured[0].tolist()
        == exact_covariance([[int(entry) for entry in row] for row in vectors]).tolist()
    )


def test_whitening_matches_numpy_on_sample_embeddings(spark):
    rows = sorted(sample_rows("embeddings"), key=lambda row: row["vec_id"])
    points = np.array(
        [
            [math.floor(64 * entry) + 1_000_000 for entry in row["embedding"]]
            for row in rows
        ]
    )
    n = len(points)
    centred = points - points.mean(axis=0)
    eigenvalues, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / n)
    )
    result_df = jobs.embedding_whitening(spark, data_folder("sf0.01"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    table = result_df.toArrow().sort_by(
        [("vec_id", "ascending"), ("component", "ascending")]
    )
    actual = {
        name: table[name].to_numpy().reshape(n, 32) for name in table.column_names
    }
    assert (actual["vec_id"].T == [row["vec_id"] for row in rows]).all()
    assert (actual["component"] == np.arange(1, 33)).all() and (actual["n"] == n).all()
    assert (
        actual["deviation"].T == ((n * points - points.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    expected = centred @ eigenvectors[:, :32] / np.sqrt(eigenvalues[:32])
    assert np.allclose(
        actual["whitened"],
        expected * np.sign(actual["whitened"][0] * expected[0]),
        atol=1e-7,
    )
    assert np.allclose(
        actual["explained"], eigenvalues[:32] / eigenvalues.sum(), rtol=1e-9, atol=0
    )
    assert (
        len(np.unique(actual["identity_error"])) == 1
        and 0 < actual["identity_error"][0, 0] < 1e-12
    )


def test_identity_error_uses_covariance_of_whitened_rows(spark):
    rng = np.random.default_rng(2)
    train_df, test_df = (
        make_vectors_df(spark, enumerate(rng.normal(mean, 1, (40, 3)).tolist()))
        for mean in (0, 5)
    )
    whitened_df = whiten(test_df, fit_whitening(train_df, 2))
    covariance = np.cov(
        np.array([row.whitened for row in whitened_df.collect()]).T, bias=True
    )
    assert identity_error(whitened_df) == pytest.approx(
        np.abs(covariance - np.eye(2)).max()
    )


def test_handles_repeated_eigenvalues_and_drops_zero_variance_components(spark):
    corners = [[x, y, 7.0, x] for x in (-1.0, 1.0) for y in (-(2**0.5), 2**0.5)]
    df = make_vectors_df(spark, enumerate(corners))
    whitened_df = whiten(df, fit_whitening(df, 32))
    assert all(
        row.explained == pytest.approx([0.5, 0.5], abs=1e-5)
        for row in whitened_df.collect()
    )
    assert identity_error(whitened_df) < 1e-9


def test_handles_edge_case_rows(spark):
    unusable = [None, [], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0], [1e300, 1.0]]
    rows_2d = [(1, [0.0, 0.0]), (1, [0.0, 0.0]), (None, [4.0, 0.5]), (2, [4.5, 0.0])]
    df = make_vectors_df(
        spark,
        [
            *rows_2d,
            (3, [-1.0]),
            (4, [5.0]),
            (5, [1.0, 2.0, 3.0]),
            *enumerate(unusable, 10),
        ],
    )
    model = fit_whitening(df, 32, INTEGER_GRID)
    whitened_df = whiten(df.withColumn("whitened", df.key), model)
    assert set(whitened_df.columns) > set(df.columns)
    expected = [(1, 4, 64, [-1.0])] * 2 + [(None, 4, 64, [1.0]), (2, 4, 64, [1.0])]
    expected += [(3, 2, 36, [-1.0]), (4, 2, 36, [1.0]), (5, 1, 0, [])]
    assert_rows_equal(
        whitened_df.selectExpr("vec_id", "n", "bigint(deviation)", "whitened"), expected
    )
    assert identity_error(whitened_df) == 0
    assert whiten(make_vectors_df(spark, [(1, [1.0] * 5)]), model).isEmpty()
    assert whiten(df, fit_whitening(df.limit(0), 32)).isEmpty()


def test_job_handles_empty_input_and_deviation_overflow(spark, tmp_path):
    assert jobs.embedding_whitening(
        spark, write_corpus(tmp_path / "none", embeddings=[])
    ).isEmpty()
    rows = [{"vec_id": 1, "embedding": [-1e17]}, {"vec_id": 2, "embedding": [1e17]}]
    result_df = jobs.embedding_whitening(
        spark, write_corpus(tmp_path / "far", embeddings=rows)
    )
    assert_rows_equal(
        result_df, [(1, 1, 2, None, -1.0, 1.0, 0.0), (2, 1, 2, None, 1.0, 1.0, 0.0)]
    )

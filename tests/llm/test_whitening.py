"""Spectrum slicing finds and ranks the leading eigenpairs, and whitened vectors have identity covariance."""

import math

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.errors import ModelError
from riskloom.llm import queries
from riskloom.llm.spectrum import EigenvalueCounter, leading_eigenpairs
from riskloom.llm.whitening import MAX_DIMENSIONS, fit_whitening, identity_error, whiten
from riskloom.models import vectors as sums
from riskloom.sources.tables import create_small_df
from tests.llm.corpus import collect_sorted_by_id, with_conflicting_columns
from tests.rows import read_table_rows

EIGENVALUES = st.sampled_from([0, 1e-6, 0.5, 1, 1, 1 + 1e-13, 1 + 1e-9, 3]) | st.floats(
    0.01, 9
)


def make_matrix_with_spectrum(eigenvalues, seed):
    """Build a symmetric matrix with the given eigenvalues.

    Seed 0 gives a diagonal matrix, which can be exactly singular when shifted.
    """
    size = len(eigenvalues)
    basis = (
        np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
        if seed
        else np.eye(size)
    )
    return basis @ np.diag(eigenvalues) @ basis.T


def make_embeddings_df(spark, vectors, element_type="float"):
    return create_small_df(
        spark, enumerate(vectors), f"vec_id bigint, embedding array<{element_type}>"
    ).repartition(5)


@given(st.lists(EIGENVALUES, min_size=1, max_size=20), st.integers(0, 5))
@example([1 + 1e-13, 0.93359375, 0, 1 + 1e-13, 0.5, 3, 3, 2.46875], 1)
@settings(max_examples=400, deadline=None, database=None)
def test_eigenpairs_with_ties_clusters_and_zeros(spectrum, seed):
    matrix = make_matrix_with_spectrum(spectrum, seed)
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 8)
    assert eigenvalues == pytest.approx(
        sorted(filter(None, spectrum), reverse=True)[:8], abs=1e-11
    )
    assert eigenvectors @ eigenvectors.T == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-12
    )
    assert eigenvectors @ matrix == pytest.approx(
        eigenvalues[:, None] * eigenvectors, abs=1e-10
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_counts_eigenvalues_above_shift(seed):
    counter = EigenvalueCounter.of(make_matrix_with_spectrum([-2, 0, 1, 1, 4], seed))
    assert [
        counter.count_above(shift) for shift in (-3, -1, 0.5, 1 - 1e-9, 1 + 1e-9, 5)
    ] == [5, 4, 3, 3, 1, 0]


def test_eigensolver_converges_in_few_linear_solves(monkeypatch):
    calls, original_solve = [], np.linalg.solve
    monkeypatch.setattr(
        np.linalg, "solve", lambda *args: calls.append(1) or original_solve(*args)
    )
    leading_eigenpairs(np.cov(np.random.default_rng(1).normal(size=(64, 500))), 8)
    assert len(calls) <= 8 * 5


def test_whitening_preserves_precision_with_large_offset(
    spark, small_batches, monkeypatch
):
    monkeypatch.setattr(sums, "FAN_IN", 2)
    points = np.random.default_rng(2).integers(-50, 50, (200, 5)) * np.arange(1, 6)
    df = make_embeddings_df(spark, (points + 10**12).tolist(), "bigint")
    model = fit_whitening(df, 3)
    assert model.sums == (points.sum(axis=0) + 200 * 10**12).tolist()
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1][:3], rel=1e-9
    )
    assert (
        identity_error(df, model)
        < 1e-9
        < 0.1
        < identity_error(df.where("vec_id < 9"), model)
    )


def test_whitening_handles_invalid_short_and_oversized_embeddings(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    df = with_conflicting_columns(
        make_embeddings_df(spark, [[2.0, 0.0], [2.0], [0.0, 0.0], [], *invalid_vectors])
    ).withColumn("vector", F.lit(0))
    results = collect_sorted_by_id(whiten(df, fit_whitening(df, 8)), "vec_id")
    assert [row["whitened"] for row in results] == [
        pytest.approx([value]) for value in (1, 1, -1, -1)
    ]
    assert list(results[0]) == [*df.columns, "whitened"]
    with pytest.raises(ModelError, match="dimensions"):
        fit_whitening(make_embeddings_df(spark, [[0.0] * (MAX_DIMENSIONS + 1)]), 1)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.5, 0.25]] * 3])
def test_report_is_empty_without_variance(spark, tmp_path, vectors):
    with_conflicting_columns(make_embeddings_df(spark, vectors)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert not queries.whitened_embeddings(spark, str(tmp_path)).collect()


def test_deviation_is_null_on_int64_overflow(spark, tmp_path):
    make_embeddings_df(spark, [[1e15], [-1e15], [1e30]]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    results = collect_sorted_by_id(
        queries.whitened_embeddings(spark, str(tmp_path)), "vec_id"
    )
    assert [(row["deviation"], round(row["whitened"], 9)) for row in results] == [
        (None, 1),
        (None, -1),
    ]


def test_report_matches_numpy_on_sample_embeddings(spark, larger_sample_dir):
    input_rows = sorted(
        read_table_rows(larger_sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    points = (
        np.floor(1024 * np.array([row["embedding"] for row in input_rows])).astype(
            np.int64
        )
        + 100_000
    )
    eigenvalues, basis = np.linalg.eigh(np.cov(points.T, bias=True))
    expected = ((points - points.mean(axis=0)) @ basis / np.sqrt(eigenvalues))[
        :, :-9:-1
    ]

    report_pdf = (
        queries.whitened_embeddings(spark, larger_sample_dir)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    whitened = report_pdf.whitened.to_numpy().reshape(-1, 8)
    assert whitened == pytest.approx(
        expected * np.sign((whitened * expected).sum(axis=0)), abs=1e-8
    )
    assert (
        report_pdf.deviation.tolist()[::8]
        == ((len(points) * points - points.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    assert report_pdf.explained.tolist()[:8] == pytest.approx(
        eigenvalues[:-9:-1] / eigenvalues.sum(), rel=1e-10
    )
    assert (
        set(report_pdf.n) == {len(points)} and report_pdf.identity_error.max() < 1e-10
    )

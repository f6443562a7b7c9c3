"""PCA whitening: project embeddings onto their leading principal components and scale them to unit variance.

The first pass sums the vectors and the second sums their centred outer products, so a large mean causes no loss of
precision. Each task aggregates its own partition and the partial matrices are tree-reduced, so no vectors are shuffled.
The components are computed from the resulting small covariance matrix by spectrum slicing (see ``spectrum``).

A row is *valid* unless its vector is null or contains a null, NaN or infinite element. Invalid rows are dropped.
Shorter vectors are zero-padded to the length of the longest, and rows are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from riskloom.errors import ModelError
from riskloom.llm.broadcasts import send_to_executors
from riskloom.llm.spectrum import leading_eigenpairs
from riskloom.llm.texts import to_list_array
from riskloom.models.vectors import sum_of_parts

# Caps the covariance matrix at 128 MB, since each task and the submitting machine hold a copy.
MAX_DIMENSIONS = 4_096


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted projection. Component ``i`` is the unit vector ``components[i]``, with variance ``variances[i]``."""

    n_rows: int
    sums: list[int] | list[float]
    """Per-dimension sums, which are exact for integer vectors."""
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def project(self, vectors: pa.Array) -> np.ndarray:
        """Return the whitened vectors as the rows of a matrix."""
        centred = _to_dense_matrix(vectors, len(self.sums)) - np.array(
            self.sums, float
        ) / (self.n_rows or 1)
        return centred @ self.components.T / np.sqrt(self.variances)


def fit_whitening(
    df: DataFrame, n_components: int, vector_col: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model on all valid rows, using the population covariance.

    Zero-variance components are dropped, so an empty table or a single distinct vector yields none. Components with
    equal variance are orthogonal but otherwise arbitrary. Vectors longer than ``MAX_DIMENSIONS`` raise ``ModelError``.
    """
    vectors_df = _select_valid_vectors(df, vector_col)
    n_rows, sums = _count_and_sums(vectors_df)
    mean = np.array(sums, float) / (n_rows or 1)
    covariance = _sum_outer_products(
        vectors_df,
        lambda vectors: _to_dense_matrix(vectors, len(mean)) - mean,
        len(mean),
    ) / (n_rows or 1)
    variances, components = leading_eigenpairs(covariance, n_components)
    return WhiteningModel(
        n_rows, sums, components, variances, float(np.trace(covariance))
    )


def whiten(
    df: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> DataFrame:
    """Return the valid rows with an added ``whitened`` array column holding one value per component."""
    broadcast_model = send_to_executors(df.sparkSession, model)

    @F.arrow_udf("array<double>")
    def whiten_udf(vectors: pa.Array) -> pa.Array:
        projected = broadcast_model.value.project(vectors)
        return to_list_array(
            projected.ravel(), np.full(len(projected), projected.shape[1])
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into downstream filters and re-evaluate it.
    return df.filter(_is_valid_vector(vector_col)).withColumn(
        "whitened", whiten_udf.asNondeterministic()(vector_col)
    )


def identity_error(
    df: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> float:
    """Return the maximum absolute deviation of the whitened covariance from identity; 0 with no rows or components."""
    n_components = len(model.variances)

    def project_with_intercept(vectors: pa.Array) -> np.ndarray:
        return np.column_stack([model.project(vectors), np.ones(len(vectors))])

    sums = _sum_outer_products(
        _select_valid_vectors(df, vector_col), project_with_intercept, n_components + 1
    )
    if not n_components or not sums[-1, -1]:
        return 0.0
    moments = sums / sums[-1, -1]
    return float(
        np.abs(
            moments[:-1, :-1]
            - np.outer(moments[-1, :-1], moments[-1, :-1])
            - np.eye(n_components)
        ).max()
    )


def _is_valid_vector(vector_col: str) -> Column:
    """Check that every element is finite. Spark orders NaN above infinity, so NaN fails the comparison too."""
    return F.forall(
        vector_col, lambda element: F.abs(element.cast("double")) < float("inf")
    )


def _select_valid_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    return df.filter(_is_valid_vector(vector_col)).select(
        F.col(vector_col).alias("vector")
    )


def _count_and_sums(vectors_df: DataFrame) -> tuple[int, list[int] | list[float]]:
    """Return the row count and per-dimension sums.

    A 1 is prepended to every vector to count the rows. Integers are summed as decimals to avoid overflow.
    """
    is_integral = isinstance(
        vectors_df.schema["vector"].dataType.elementType, IntegralType
    )
    exploded_df = vectors_df.select(
        F.posexplode(F.array_prepend("vector", F.lit(1).cast("tinyint")))
    )
    totals_df = exploded_df.groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(28)" if is_integral else "double"))
    )
    n_rows, *sums = [
        total
        for _, total in totals_df.orderBy("pos").limit(MAX_DIMENSIONS + 2).collect()
    ] or [0]
    if len(sums) > MAX_DIMENSIONS:
        raise ModelError(
            f"vectors of more than {MAX_DIMENSIONS} dimensions cannot be whitened"
        )
    return int(n_rows), [int(total) for total in sums] if is_integral else sums


def _to_dense_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a list array to a matrix, zero-padding or truncating each row to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten()
    return matrix[:, :width]


def _sum_outer_products(
    vectors_df: DataFrame, to_matrix: Callable[[pa.Array], np.ndarray], width: int
) -> np.ndarray:
    """Return the Gram matrix: the sum of each row's outer product with itself, after applying ``to_matrix``."""

    def sum_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        products = (
            matrix.T @ matrix
            for matrix in (to_matrix(batch["vector"]) for batch in batches)
        )
        yield TaskContext.get().partitionId(), sum(
            products, np.zeros((width, width))
        ).ravel()

    total = sum_of_parts(
        vectors_df, sum_partition, vectors_df.rdd.getNumPartitions(), width**2
    )
    return total.reshape(width, width)

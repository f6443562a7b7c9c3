"""Training rows packed into compact binary blocks, for algorithms that make many passes over the data.

Each block holds the rows of one Arrow batch. Later passes send it to Python as a single value, which avoids per-row
conversion. The twelve one-hot category flags are encoded as a single byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.operators.matrix import FillValues, Scaler, input_expressions
from riskloom.schemas import CATEGORIES, MODEL_INPUTS

NUMERIC_INPUTS = MODEL_INPUTS[: -len(CATEGORIES)]

_ONE_HOT_MATRIX = np.eye(len(CATEGORIES) + 1, len(CATEGORIES))
_WORKING_BYTES = 31 * 2**20


def select_compact_inputs(
    features: DataFrame, fills: FillValues, seed: int = 0
) -> DataFrame:
    """Select ``NUMERIC_INPUTS``, the ``category`` index, the ``label`` and ``draw``, a hash of the transaction ID."""
    inputs = input_expressions(fills)
    when_clauses = " ".join(
        f"when '{name}' then {index}" for index, name in enumerate(CATEGORIES)
    )
    return features.selectExpr(
        *(f"{inputs[name]} as {name}" for name in NUMERIC_INPUTS),
        f"tinyint(case merchant_category {when_clauses} else {len(CATEGORIES)} end) as category",
        "tinyint(y_true) as label",
        f"xxhash64({seed}L, transaction_id) as draw",
    )


def to_numeric_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert the ``NUMERIC_INPUTS`` columns from ``select_compact_inputs`` to a matrix with one row per feature."""
    return np.array([batch[name] for name in NUMERIC_INPUTS], float)


def append_one_hot(
    numeric: np.ndarray, categories: np.ndarray | pa.Array
) -> np.ndarray:
    """Append the one-hot encoded categories, returning a matrix with one row for each of the 29 features."""
    return np.vstack([numeric, _ONE_HOT_MATRIX.T.take(categories, axis=1)])


def unpack_blocks(
    batches: Iterable[pa.RecordBatch], row_type: np.dtype, min_rows: int
) -> Iterator[np.ndarray]:
    """Decode a partition's ``block`` column into arrays of at least ``min_rows`` rows. The last may be smaller."""
    buffers = []
    for batch in batches:
        for block in batch["block"]:
            buffers.append(block.as_buffer())
            if sum(map(len, buffers)) >= min_rows * row_type.itemsize:
                yield np.frombuffer(b"".join(buffers), row_type)
                buffers = []
    if buffers:
        yield np.frombuffer(b"".join(buffers), row_type)


def warm_up_allocator() -> None:
    """Allocate and free a large buffer so that the C allocator reuses smaller ones instead of mapping new pages."""
    np.empty(_WORKING_BYTES, np.uint8)


def compute_moments(inputs: np.ndarray) -> np.ndarray:
    """Compute the count, mean, sum of squared deviations, minimum and maximum of each matrix row."""
    count = inputs.shape[1]
    means = inputs.mean(axis=1)
    return np.hstack(
        [
            np.full_like(means, count),
            means,
            count * inputs.var(axis=1),
            inputs.min(1),
            inputs.max(1),
        ]
    )


def merged_moments(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Merge partial moments with the parallel variance algorithm (Chan, Golub and LeVeque, 1983)."""
    counts, means, sum_squares, mins, maxs = np.split(np.array(list(parts)), 5, axis=1)
    mean = np.average(means, axis=0, weights=counts)
    total_sum_squares = (sum_squares + counts * (means - mean) ** 2).sum(axis=0)
    return np.hstack(
        [
            counts.sum(axis=0),
            mean,
            total_sum_squares,
            mins.min(axis=0),
            maxs.max(axis=0),
        ]
    )


def scaler_from_moments(moments: np.ndarray) -> Scaler:
    """Build a scaler from means and population standard deviations. Constant features use their exact value and divisor 1."""
    counts, means, sum_squares, mins, maxs = np.split(moments, 5)
    has_variance = mins < maxs
    stds = np.sqrt(sum_squares / counts.clip(1))
    return Scaler(
        np.where(has_variance, means, mins).tolist(),
        np.where(has_variance, stds, 1).tolist(),
    )

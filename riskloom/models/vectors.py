"""Convert between Arrow batches and NumPy arrays within tasks, and aggregate the tasks' partial results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.schemas import MODEL_INPUTS

# Maximum number of vectors merged in one reduce step, and maximum total elements across them.
FAN_IN = 64
MAX_FAN_IN_ELEMENTS = 2**24


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of input vectors to a matrix with one row per vector."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), len(MODEL_INPUTS))
    )


def sum_of_parts(
    rows: DataFrame,
    parts_of: Callable[[Iterable[pa.RecordBatch]], Iterable[tuple[int, np.ndarray]]],
    n_parts: int,
    size: int = 1,
    add: Callable[[Iterable[np.ndarray]], np.ndarray] = sum,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``parts_of`` yields in each task, each with a part ID below ``n_parts``.

    Uses a tree aggregation in part ID order, so at most ``FAN_IN`` vectors are collected to the driver. ``add``
    can be any associative merge function. Returns all zeros if there are no vectors.
    """
    fan_in = max(min(FAN_IN, MAX_FAN_IN_ELEMENTS // max(size, 1)), 2)

    def serialize_partials(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for part_id, vector in parts_of(batches):
            yield pa.record_batch(
                {"part": [part_id], "vector": [vector.astype(float).tobytes()]}
            )

    def merge_group(key: tuple, partials: pa.Table) -> pa.Table:
        return pa.table(
            {
                "part": [key[0].as_py()],
                "vector": [add(_iter_sorted_vectors(partials)).tobytes()],
            }
        )

    partials_df = rows.mapInArrow(serialize_partials, "part bigint, vector binary")
    while n_parts > fan_in:
        grouped = partials_df.withColumn(
            "branch", F.expr(f"part div {fan_in}")
        ).groupBy("branch")
        partials_df = grouped.applyInArrow(merge_group, partials_df.schema)
        n_parts = -(-n_parts // fan_in)
    collected = partials_df.toArrow()
    return add(_iter_sorted_vectors(collected)) if len(collected) else np.zeros(size)


def _iter_sorted_vectors(partials: pa.Table) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(vector.as_buffer())
        for vector in partials.sort_by("part")["vector"]
    )

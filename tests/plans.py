"""Helpers for reading shuffle metrics from executed Spark plans."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the records written by shuffles whose schema includes ``column``."""
    df.collect()
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _walk_plan(df._jdf.queryExecution().executedPlan().executedPlan())
        if node.nodeName() == "Exchange" and column in list(node.schema().fieldNames())
    )


def _walk_plan(plan: object) -> Iterator:
    yield plan
    if plan.nodeName().endswith("QueryStage"):
        yield from _walk_plan(plan.plan())
    for index in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(index))

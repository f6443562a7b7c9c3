"""Window scans, joins, quantiles and samples stay exact when groups are split across partitions."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import quantiles, sampling
from riskloom.operators.ordered import (
    following,
    group_highest,
    group_total,
    highest,
    with_window_scans,
    total,
)
from riskloom.operators.skew import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    HotKeys,
    is_broadcastable,
    skew_join,
)
from riskloom.sources import files
from riskloom.sources.tables import create_small_df
from tests.compare import assert_rows_match, assert_tables_equal
from tests.rows import make_edge_case_history, make_df


@pytest.fixture
def entries():
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "z"]
    return [
        (rng.choice(keys), position, rng.choice([None, None, rng.randrange(-9, 9)]))
        for position in range(160)
    ]


def test_window_scans_match_brute_force(spark, entries, as_if_huge):
    scans = {
        "so_far": total,
        "whole": group_total,
        "high": highest,
        "top": group_highest,
        "next": following,
    }
    df = create_small_df(spark, entries, "key string, place int, value int")
    result_df = with_window_scans(
        df, ["key"], ["place"], **{name: scan("value") for name, scan in scans.items()}
    )

    expected = []
    for key, position, _ in entries:
        group = [
            (i, value)
            for row_key, i, value in entries
            if row_key == key and value is not None
        ]
        prefix = [v for i, v in group if i <= position]
        suffix = [v for i, v in group if i > position]
        expected.append(
            {
                "place": position,
                "so_far": sum(prefix) if prefix else None,
                "whole": sum(prefix + suffix),
                "high": max(prefix, default=None),
                "top": max(prefix + suffix),
                "next": suffix[0] if suffix else None,
            }
        )
    assert_rows_match(result_df, expected)


def test_hot_key_is_split_across_partitions_by_default(spark):
    df = spark.range(600_000).withColumn("key", F.expr("if(id % 10 < 9, -1, id)"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result_df = with_window_scans(df, ["key"], ["id"], position=total()).withColumn(
            "task", F.spark_partition_id()
        )
        n_partitions, max_position = (
            result_df.filter("key = -1")
            .agg(F.count_distinct("task"), F.max("position"))
            .first()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert n_partitions > 1 and max_position == 540_000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_regular_join(spark, entries, as_if_huge, how):
    df = create_small_df(spark, entries, "key string, place int, value int")
    lookup_df = create_small_df(
        spark, [("hot", 1), ("a", 2), ("unused", 3)], "key string, found int"
    )
    assert {"hot", None} <= {row[0] for row in HotKeys.of(df, "key").table.collect()}
    assert_tables_equal(
        skew_join(df, lookup_df, "key", spread_by="place", how=how),
        df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("share", [0.5, 0.987])
def test_exact_quantiles_match_numpy(spark, share):
    rng = np.random.default_rng(2)
    columns = {
        "smooth": rng.lognormal(size=30_000),
        "tied": rng.integers(0, 3, 30_000) * 1.0,
    }
    sparse_values = [4.0, 1.0, 3.0, 2.0]
    rows = zip(
        *columns.values(), sparse_values + [None] * 29_996, [None] * 30_000, strict=True
    )
    df = create_small_df(
        spark, rows, "smooth double, tied double, few double, none double"
    )
    results = quantiles.interpolated_quantiles(df, share)
    assert results.pop("none") == (0, None)
    for name, values in {**columns, "few": sparse_values}.items():
        assert results[name] == (
            len(values),
            pytest.approx(np.quantile(values, share), rel=1e-12),
        )


def test_sample_selects_rows_with_smallest_digests(spark, as_if_huge):
    history = make_edge_case_history(200, seed=3)
    expected = sorted(
        history,
        key=lambda row: hashlib.md5(f"7{row['transaction_id']}".encode()).digest(),
    )[:25]
    assert_rows_match(
        sampling.sample_rows(make_df(spark, history), "transaction_id", 25, seed=7),
        expected,
    )


@pytest.mark.parametrize("limit", [0, 33])
def test_take_earliest_breaks_ties_by_id(spark, as_if_huge, limit):
    history = make_edge_case_history(120, seed=4)
    sorted_rows = sorted(
        history, key=lambda row: (row["timestamp"], row["transaction_id"])
    )
    expected = [
        {**row, "position": position}
        for position, row in enumerate(sorted_rows, start=1)
    ]
    assert_rows_match(
        sampling.take_earliest(make_df(spark, history), limit),
        expected[: limit or None],
    )


@pytest.mark.parametrize(
    ("n_rows", "expected"),
    [(10, True), (MAX_BROADCAST_ROWS, True), (MAX_BROADCAST_ROWS + 1, False)],
)
def test_highly_compressed_table_is_broadcastable_only_within_row_limit(
    spark, out_dir, n_rows, expected
):
    spark.range(n_rows).write.parquet(out_dir, compression="zstd")
    assert files.get_size_bytes(spark, out_dir) < MAX_BROADCAST_BYTES
    assert is_broadcastable(spark.read.parquet(out_dir)) == expected

"""Tests for keyed, bucketed and append-only tables, and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.errors import MissingInputError
from riskloom.sources import buckets, keyed, scratch
from riskloom.sources.buckets import BucketedTable
from riskloom.sources.keyed import AppendOnlyTable, KeyedTable
from riskloom.sources.tables import create_small_df


def test_upserts_merge_by_precedence_and_survive_compaction(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(keyed, "UPSERTS_PER_REWRITE", 2)
    table = KeyedTable(spark, out_dir, ["key"], ["age"])
    batches = [
        [("a", 2, "first"), ("a", 1, "older"), ("b", 1, "first")],
        [("a", 1, "late"), ("c", 1, "first")],
        [("b", 1, "tie"), ("c", 2, "newer")],
        [("d", 1, "first")],
    ]
    for batch in batches:
        table.upsert(create_small_df(spark, batch, "key string, age int, note string"))

    def read_notes(version=None):
        return dict(table.read(version).select("key", "note").collect())

    assert read_notes(1) == {"a": "first", "b": "first", "c": "first"}
    assert read_notes(2) == {"a": "first", "b": "tie", "c": "newer"}
    assert read_notes() == {"a": "first", "b": "tie", "c": "newer", "d": "first"}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_small_upserts_do_not_rewrite_large_table(spark, out_dir, monkeypatch):
    monkeypatch.setattr(keyed, "UPSERTS_PER_REWRITE", 2)
    table = KeyedTable(spark, out_dir, ["id"])
    table.replace(spark.range(100_000))
    for _ in range(3):
        table.upsert(spark.range(1))
    assert len(list(Path(out_dir).glob("*whole"))) == 1


def test_writer_removes_only_its_own_superseded_versions(spark, out_dir):
    KeyedTable(spark, out_dir, ["id"]).replace(spark.range(1))
    table = KeyedTable(spark, out_dir, ["id"])
    for _ in range(4):
        table.replace(spark.range(1))
    assert table.versions() == [0, 3, 4]


def test_failed_write_is_not_visible_to_readers(spark, out_dir):
    table = KeyedTable(spark, out_dir, ["id"])
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(100).select(
                F.expr("if(id = 99, raise_error('stopped'), id) as id")
            )
        )
    assert table.read().count() == 3
    table.replace(spark.range(5))
    assert table.read().count() == 5


def make_keyed_df(spark, n_rows, age=0):
    return spark.range(n_rows).selectExpr(
        "id", f"{age} as age", "sha2(string(id), 256) as note"
    )


def input_size_bytes(df):
    return sum(Path(urlsplit(file).path).stat().st_size for file in df.inputFiles())


def test_bucketed_lookup_scan_size_does_not_scale_with_table_size(spark, tmp_path):
    keys, bytes_read = spark.range(4), []
    for n_rows in (4_000, 100_000):
        table = BucketedTable(spark, str(tmp_path / str(n_rows)), "id", ["age"])
        table.replace(make_keyed_df(spark, n_rows))
        assert table.read(keys).join(keys, "id").count() == 4
        bytes_read.append(input_size_bytes(table.read(keys)))
    assert (
        bytes_read[1] < 2 * bytes_read[0]
        and bytes_read[1] < input_size_bytes(table.read()) / 20
    )

    files_before = set(table.read().inputFiles())
    table.upsert(make_keyed_df(spark, 4, age=1))
    assert len(set(table.read().inputFiles()) - files_before) <= 4
    assert dict(table.read().groupBy("age").count().collect()) == {0: 99_996, 1: 4}


def test_bucketed_upsert_follows_precedence_and_is_atomic(spark, out_dir, monkeypatch):
    monkeypatch.setattr(buckets, "KEPT_VERSIONS", 2)
    BucketedTable(spark, out_dir, "id", ["age"]).upsert(make_keyed_df(spark, 2, age=5))
    table = BucketedTable(spark, out_dir, "id", ["age"])
    table.upsert(make_keyed_df(spark, 3, age=4))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            make_keyed_df(spark, 9, age="if(id = 8, raise_error('stopped'), 9)")
        )
    table.upsert(make_keyed_df(spark, 1, age=1), always=True)
    table.upsert(
        make_keyed_df(spark, 3, age=4).filter("id = 2").withColumn("note", F.lit("tie"))
    )
    assert [
        (age, note == "tie") for _, age, note in sorted(table.read().collect())
    ] == [(1, 0), (5, 0), (4, 1)]
    assert table.versions() == [0, 2, 3]


def test_bucket_assignment_is_independent_of_key_integer_type(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 2**14)
    table = BucketedTable(spark, out_dir, "id", ["age"])
    table.replace(make_keyed_df(spark, 4_000))
    int_key_df = make_keyed_df(spark, 3, age=1).withColumn(
        "id", F.col("id").cast("int")
    )
    assert table.read(int_key_df).filter("id < 3").count() == 3
    table.upsert(int_key_df)
    assert dict(table.read().groupBy("age").count().collect()) == {0: 3_997, 1: 3}


def test_upserting_wide_row_does_not_rewrite_other_buckets(spark, out_dir, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 2**14)
    table = BucketedTable(spark, out_dir, "id", ["age"])
    table.replace(make_keyed_df(spark, 4_000))
    files_before = set(table.read().inputFiles())
    long_note = F.expr(
        "array_join(transform(sequence(1, 1000), at -> sha2(string(at), 256)), '')"
    )
    table.upsert(make_keyed_df(spark, 1, age=1).withColumn("note", long_note))
    assert len(set(table.read().inputFiles()) - files_before) == 1
    assert dict(table.read().groupBy("age").count().collect()) == {0: 3_999, 1: 1}


def test_append_is_idempotent_per_entry(spark, out_dir):
    table = AppendOnlyTable(spark, out_dir)
    for entry_id, n_rows in ((0, 2), (0, 50), (1, 3)):
        table.append(entry_id, spark.range(n_rows))
    assert table.read().count() == 5


def test_scratch_scope_removes_only_its_own_staged_files(spark):
    def get_first_input_file(df):
        return Path(urlsplit(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(scratch.stage(spark.range(1)))
    with scratch.scope(spark):
        inner_file = get_first_input_file(scratch.stage(spark.range(1)))
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()
    assert outer_file.is_relative_to(urlsplit(scratch.get_scratch_root(spark)).path)


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert scratch.get_scratch_root(cluster_session) == "hdfs:///shared"

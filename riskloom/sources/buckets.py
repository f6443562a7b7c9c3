"""A Parquet table hash-partitioned by key, optimized for point lookups and small upserts.

The bucket count grows with the table, so the I/O per key read or upserted is bounded regardless of table size.
Upserts are copy-on-write: they rewrite the affected buckets, so no merge is needed on read. Each version is a small
manifest file that maps buckets to directories and is committed atomically, so readers never see a partial version.
Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import MissingInputError
from riskloom.operators.frames import deduplicate_keep_last
from riskloom.sources import files
from riskloom.sources.scratch import stage

# Target bucket size, the multiple of that size that triggers rebucketing, and the maximum bucket count.
BUCKET_BYTES = 2**16
MAX_GROWTH = 3
MAX_BUCKETS = 2**12
# Versions retained by a long-running writer. It deletes its own files once no retained version references them.
KEPT_VERSIONS = 8


class BucketedTable:
    """A table with one row per ``key``. The row with the highest ``precedence`` wins; ties go to the latest write."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, precedence: Sequence[str]
    ):
        self._spark = spark
        self._path = path
        self._key = key
        self._precedence = precedence
        self._own: set[str] = set()
        self._needed: deque[set[str]] = deque(maxlen=KEPT_VERSIONS)

    def versions(self) -> list[int]:
        """Return the available version numbers in ascending order."""
        manifest_paths = files.glob(
            self._spark, files.join(self._path, "version-*.json")
        )
        return [
            int(path.removesuffix(".json").rpartition("-")[2])
            for path in manifest_paths
        ]

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the latest version. If ``keys`` is given, prune the scan to the buckets those keys hash to."""
        layout = self._layout()
        return self._rows(
            layout,
            layout["folders"] if keys is None else self._buckets_of(keys, layout),
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must be unique by key."""
        self._commit(self._write(rows, {"n_buckets": 1, "folders": {}}))

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete the stored rows matching ``keys`` and insert ``rows``, which must not contain any other keys."""
        layout = self._layout()
        affected_buckets = set(self._buckets_of(keys, layout))
        retained_df = self._rows(layout, affected_buckets).join(
            keys.select(self._key).distinct(), self._key, "left_anti"
        )
        unchanged_dirs = {
            bucket: folder
            for bucket, folder in layout["folders"].items()
            if bucket not in affected_buckets
        }
        self._commit(
            self._write(
                rows.unionByName(retained_df), layout | {"folders": unchanged_dirs}
            )
        )

    def upsert(self, rows: DataFrame, always: bool = False) -> None:
        """Upsert ``rows``. If ``always`` is true, they overwrite existing rows regardless of precedence."""
        layout = {"n_buckets": 1, "folders": {}}
        rows = rows.withColumn("_is_new", F.lit(True))
        if self.versions():
            layout = self._layout()
            rows = stage(rows) if layout["n_buckets"] > 1 else rows
            existing_df = self._rows(layout, self._buckets_of(rows, layout))
            rows = existing_df.withColumn("_is_new", F.lit(False)).unionByName(rows)
        order_by = (
            ["_is_new", *self._precedence] if always else [*self._precedence, "_is_new"]
        )
        self._commit(
            self._write(
                deduplicate_keep_last(rows, [self._key], order_by).drop(
                    "_is_new", "n_copies"
                ),
                layout,
            )
        )

    def _bucket(self, layout: dict) -> Column:
        """Compute the bucket ID. Keys are cast to string since equal integers of different widths hash differently."""
        return F.pmod(
            F.xxhash64(F.col(self._key).cast("string")), F.lit(layout["n_buckets"])
        ).cast("string")

    def _buckets_of(self, rows: DataFrame, layout: dict) -> list[str]:
        if layout["n_buckets"] == 1:
            return ["0"]
        return [
            bucket
            for (bucket,) in rows.select(self._bucket(layout)).distinct().collect()
        ]

    def _layout(self) -> dict:
        if not (versions := self.versions()):
            raise MissingInputError(f"{self._path} holds no table")
        return files.read_json(
            self._spark, files.join(self._path, _version_filename(versions[-1]))
        )

    def _paths(self, layout: dict, buckets: Iterable[str]) -> list[str]:
        bucket_dirs = layout["folders"]
        return [
            files.join(self._path, bucket_dirs[bucket], f"_bucket={bucket}")
            for bucket in buckets
            if bucket in bucket_dirs
        ]

    def _rows(self, layout: dict, buckets: Iterable[str]) -> DataFrame:
        paths = self._paths(layout, buckets)
        return (
            self._spark.read.schema(layout["schema"])
            .option("recursiveFileLookup", "true")
            .parquet(*paths)
        )

    def _write(self, rows: DataFrame, layout: dict) -> dict:
        """Write complete buckets to a new directory and return the layout updated to reference them."""
        dir_name = f"rows-{uuid.uuid4().hex}"
        n_buckets = layout["n_buckets"]
        output_dir = files.join(self._path, dir_name)
        if n_buckets == 1:
            rows.write.parquet(files.join(output_dir, "_bucket=0"))
        else:
            bucketed_df = rows.withColumn("_bucket", self._bucket(layout))
            n_partitions = min(n_buckets, self._spark.sparkContext.defaultParallelism)
            bucketed_df.repartition(n_partitions, "_bucket").write.partitionBy(
                "_bucket"
            ).parquet(output_dir)
        self._own.add(dir_name)
        new_dirs = {
            path.rpartition("=")[2]: dir_name
            for path in files.glob(self._spark, files.join(output_dir, "_bucket=*"))
        }
        layout = layout | {
            "schema": rows.schema.toNullable().toDDL(),
            "folders": layout["folders"] | new_dirs,
        }

        mean_bucket_bytes = files.get_size_bytes(self._spark, output_dir) // max(
            len(new_dirs), 1
        )
        if mean_bucket_bytes < MAX_GROWTH * BUCKET_BYTES or n_buckets >= MAX_BUCKETS:
            return layout
        return self._cut_if_grown(layout)

    def _cut_if_grown(self, layout: dict) -> dict:
        """Increase the bucket count if the table has grown overall, rather than being skewed by a few wide rows."""
        files_df = files.list_data_files(
            self._spark, *self._paths(layout, layout["folders"])
        )
        n_buckets = layout["n_buckets"]
        growth_factor = files_df.agg(F.sum("length")).first()[0] // (
            n_buckets * BUCKET_BYTES
        )
        if growth_factor < MAX_GROWTH:
            return layout
        new_layout = {
            "n_buckets": min(n_buckets * growth_factor, MAX_BUCKETS),
            "folders": {},
        }
        return self._write(self._rows(layout, layout["folders"]), new_layout)

    def _commit(self, layout: dict) -> None:
        manifest_name = _version_filename(max(self.versions(), default=-1) + 1)
        staging_path = files.new_staging_path(self._path)
        files.write_json(self._spark, staging_path, layout)
        files.move(self._spark, staging_path, files.join(self._path, manifest_name))
        self._own.add(manifest_name)
        self._needed.append({manifest_name, *layout["folders"].values()})
        for expired_name in self._own.difference(*self._needed):
            fs, hadoop_path = files.resolve(
                self._spark, files.join(self._path, expired_name)
            )
            fs.delete(hadoop_path, True)
            self._own.remove(expired_name)


def _version_filename(number: int) -> str:
    return f"version-{number:012d}.json"

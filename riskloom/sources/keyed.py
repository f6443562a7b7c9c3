"""Append-only and versioned tables backed by plain Parquet directories.

Each write creates a new directory, which is invisible to readers until committed and immutable
afterwards. A write that reuses an existing entry name or version number is skipped, which makes reruns and
replayed micro-batches idempotent. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import MissingInputError
from riskloom.sources import files

# Every UPSERTS_PER_REWRITE upserts, a keyed table is compacted if its deltas total at least COMPACTION_RATIO of the
# base size. This keeps compaction cost proportional to the data upserted. MAX_UPSERTS forces compaction regardless
# of size, to limit the number of deltas that readers must merge.
UPSERTS_PER_REWRITE = 8
COMPACTION_RATIO = 0.25
MAX_UPSERTS = 256


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table made of named entries."""

    spark: SparkSession
    path: str

    def append(self, entry: str | int, rows: DataFrame) -> DataFrame:
        """Append ``rows`` unless ``entry`` already exists, and return the stored entry."""
        entry_dir = files.join(self.path, f"entry-{entry}")
        _commit_folder(rows, entry_dir)
        return self.spark.read.schema(rows.schema).parquet(entry_dir)

    def redo(self, entry: str | int, rows: DataFrame) -> None:
        """Write an entry, overwriting any output of an interrupted run. The entry must not be referenced yet."""
        _commit_folder(rows, files.join(self.path, f"entry-{entry}"), again=True)

    def has(self, entry: str | int) -> bool:
        """Return whether ``entry`` has been committed."""
        return files.exists(
            self.spark, files.join(self.path, f"entry-{entry}", "_SUCCESS")
        )

    def entries(self) -> list[str]:
        """Return the directories of all committed entries."""
        return files.list_committed_folders(
            self.spark, files.join(self.path, "entry-*")
        )

    def read(self, names: Iterable[str | int] | None = None) -> DataFrame:
        """Read the named entries, or all entries by default."""
        entry_dirs = (
            self.entries()
            if names is None
            else [files.join(self.path, f"entry-{name}") for name in names]
        )
        if not entry_dirs:
            raise MissingInputError(f"{self.path} holds no entries")
        return self.spark.read.parquet(*entry_dirs)


@dataclass(frozen=True)
class KeyedTable:
    """A versioned merge-on-read table with one row per key.

    For each key, the row with the highest ``precedence`` wins; ties go to the latest version. Upserts are
    written as deltas, which readers merge with the latest base (a full rewrite of the table).

    A long-running writer, such as a streaming query, deletes its own versions once two later full
    rewrites have superseded them. Versions written by other runs are never deleted.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    _own_folders: list[str] = field(default_factory=list, init=False, repr=False)

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return [_number(version_dir) for version_dir in self._folders()]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        version_dirs = self._since_rewrite(version)
        if not version_dirs:
            raise MissingInputError(f"{self.path} holds no table")
        df = self.spark.read.parquet(*version_dirs)
        return (self._latest(df) if len(version_dirs) > 1 else df).drop("_version")

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``, which must be unique by key."""
        version = self._next() if version is None else version
        if version not in self.versions():
            self._write(
                rows.withColumn("_version", F.lit(version).cast("bigint")),
                version,
                "whole",
            )

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert ``rows``. Duplicate keys in the input are allowed only if ``precedence`` is set."""
        version = self._next() if version is None else version
        if version in self.versions():
            return
        updates_df = rows.withColumn("_version", F.lit(version).cast("bigint"))
        version_dirs = self._since_rewrite(version)
        if version_dirs and not self._is_rewrite_due(*version_dirs):
            self._write(
                self._latest(updates_df) if self.precedence else updates_df,
                version,
                "changes",
            )
        else:
            combined_df = (
                updates_df.unionByName(self.spark.read.parquet(*version_dirs))
                if version_dirs
                else updates_df
            )
            self._write(
                (
                    self._latest(combined_df)
                    if version_dirs or self.precedence
                    else combined_df
                ),
                version,
                "whole",
            )

    def _is_rewrite_due(self, whole: str, *delta_dirs: str) -> bool:
        if not delta_dirs or len(delta_dirs) % UPSERTS_PER_REWRITE:
            return False
        delta_bytes = sum(
            files.get_size_bytes(self.spark, delta_dir) for delta_dir in delta_dirs
        )
        return len(
            delta_dirs
        ) >= MAX_UPSERTS or delta_bytes >= COMPACTION_RATIO * files.get_size_bytes(
            self.spark, whole
        )

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        version_dir = files.join(self.path, f"version-{version:012d}-{kind}")
        _commit_folder(rows, version_dir)
        self._own_folders.append(version_dir)
        base_indices = [
            index
            for index, path in enumerate(self._own_folders)
            if path.endswith("whole")
        ]
        for _ in range(base_indices[-2] if len(base_indices) > 1 else 0):
            fs, expired_path = files.resolve(self.spark, self._own_folders.pop(0))
            fs.delete(expired_path, True)

    def _folders(self) -> list[str]:
        return files.list_committed_folders(
            self.spark, files.join(self.path, "version-*")
        )

    def _next(self) -> int:
        return max(self.versions(), default=-1) + 1

    def _since_rewrite(self, version: int | None) -> list[str]:
        version_dirs = [
            path
            for path in self._folders()
            if version is None or _number(path) <= version
        ]
        base_indices = [
            index for index, path in enumerate(version_dirs) if path.endswith("whole")
        ]
        return version_dirs[max(base_indices, default=0) :]

    def _latest(self, rows: DataFrame) -> DataFrame:
        value_struct = F.struct(
            *(name for name in rows.columns if name not in self.keys)
        )
        latest_row = F.max_by(value_struct, F.struct(*self.precedence, "_version"))
        return (
            rows.groupBy(*self.keys)
            .agg(latest_row.alias("_row"))
            .select(*self.keys, "_row.*")
        )


def _number(version_dir: str) -> int:
    return int(version_dir.rsplit("-", 2)[1])


def _commit_folder(rows: DataFrame, output_dir: str, again: bool = False) -> None:
    """Write ``rows`` unless ``output_dir`` is already committed; ``again`` forces an overwrite.

    Spark writes the ``_SUCCESS`` marker last, and readers ignore directories without it.
    """
    if again or not files.exists(rows.sparkSession, files.join(output_dir, "_SUCCESS")):
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(output_dir)

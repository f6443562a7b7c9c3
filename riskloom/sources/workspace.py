"""Input and output locations for a job."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import run_concurrently
from riskloom.errors import StaleInputError
from riskloom.schemas import FEATURE_TABLE_SCHEMA, TABLE_SCHEMAS
from riskloom.sources import files
from riskloom.sources.keyed import AppendOnlyTable
from riskloom.sources.scratch import new_scratch_path
from riskloom.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

# Spark config key for the path of a precomputed feature table, which jobs read instead of recomputing features.
FEATURES_DIR_SETTING = "spark.riskloom.featuresDir"

_FEATURE_INPUTS = ("transactions", "accounts", "cities")
_FINGERPRINT_FILE = "_inputs.json"


class Workspace:
    """A directory of input tables (``<name>.parquet``) and an output directory that persists across runs.

    If ``out_dir`` is omitted, outputs go to a new directory under the cluster's shared scratch directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self._data_dir = data_dir
        self.out_dir = out_dir or new_scratch_path(spark, "output")
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        if name not in self._tables:
            self._tables[name] = read_table(
                self.spark, self._input_path(name), TABLE_SCHEMAS[name]
            )
        return self._tables[name]

    def store_features(
        self, build_features: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Build features from the three input tables and write them with a fingerprint of the inputs."""
        input_dfs = [self.table(name) for name in _FEATURE_INPUTS]
        fingerprint, features_df = run_concurrently(
            self.spark,
            self._fingerprint,
            lambda: self.write("features.parquet", build_features(*input_dfs)),
        )
        files.write_json(
            self.spark, self.path("features.parquet", _FINGERPRINT_FILE), fingerprint
        )
        return features_df

    def stored_features(self) -> DataFrame | None:
        """Read the precomputed feature table, if configured. Raise ``StaleInputError`` if its inputs have changed."""
        features_dir = self.spark.conf.get(FEATURES_DIR_SETTING, None)
        if not features_dir:
            return None
        if (
            files.read_json(self.spark, files.join(features_dir, _FINGERPRINT_FILE))
            != self._fingerprint()
        ):
            raise StaleInputError(
                f"the features in {features_dir} were built from other inputs: build them again"
            )
        return read_table(self.spark, features_dir, FEATURE_TABLE_SCHEMA)

    def path(self, *parts: str) -> str:
        """Return a path under the output directory."""
        return files.join(self.out_dir, *parts)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an output table and return the written data."""
        return write_table(df, self.path(name))

    def journal(self, name: str) -> AppendOnlyTable:
        """Return an append-only output table."""
        return AppendOnlyTable(self.spark, self.path(name))

    def report(self, job: str, **counts: float) -> None:
        """Log a job's counts and write them to ``reports/<job>.json``."""
        log.info("%s: %s", job, counts)
        files.write_json(self.spark, self.path("reports", f"{job}.json"), counts)

    def last_report(self, job: str) -> dict[str, float] | None:
        """Return a job's most recently reported counts, or None if it has no report."""
        path = self.path("reports", f"{job}.json")
        return (
            files.read_json(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )

    def _fingerprint(self) -> int | None:
        """Hash the names, sizes and modification times of the feature input files."""
        files_df = files.list_data_files(
            self.spark, *map(self._input_path, _FEATURE_INPUTS)
        )
        (fingerprint,) = files_df.selectExpr(
            "bit_xor(xxhash64(_metadata.file_name, length, modificationTime))"
        ).first()
        return fingerprint

    def _input_path(self, name: str) -> str:
        return files.join(self._data_dir, f"{name}.parquet")

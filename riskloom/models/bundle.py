"""A fitted model with all parameters needed for scoring, and its serialization."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import ModelError
from riskloom.operators.matrix import FillValues, Scaler
from riskloom.operators.sequences import SEQUENCE_LENGTH
from riskloom.schemas import MODEL_INPUTS, TABLE_SCHEMAS
from riskloom.sources import files
from riskloom.sources.tables import read_table, write_table

TREE_COLUMNS = {
    name: dtype
    for name, dtype in TABLE_SCHEMAS["model_trees"].items()
    if name != "model_version"
}
TREE_ALGORITHMS = ("random_forest", "isolation_forest")


@dataclass(frozen=True)
class Model:
    """Fitted parameters for any of the four algorithms. Fields that an algorithm does not use keep their defaults."""

    algorithm: str
    fills: FillValues
    intercept: float = 0.0
    scaler: Scaler | None = None
    coef: Sequence[float] = ()
    gate_weights: Sequence[Sequence[float]] = ()
    sequence_length: int = SEQUENCE_LENGTH
    trees: DataFrame | None = None
    threshold: float = math.inf
    run_id: str | None = None
    version: int | None = None

    @classmethod
    def from_record(cls, record: Mapping[str, Any], trees: DataFrame | None) -> Model:
        """Build a model from a version table row or from bundle metadata."""
        return cls(
            algorithm=record["algorithm"],
            fills=FillValues.from_record(record),
            intercept=record["intercept"],
            scaler=Scaler(record["means"], record["stds"]) if record["means"] else None,
            coef=record["coef"],
            gate_weights=record["gate_weights"],
            sequence_length=record.get("sequence_length", SEQUENCE_LENGTH),
            trees=trees,
            threshold=record["threshold"],
            run_id=record["run_id"],
            version=record["model_version"],
        )

    def to_record(self) -> dict[str, Any]:
        """Serialize all fields except the trees, keyed by the version table's column names."""
        return {
            "model_version": self.version,
            "algorithm": self.algorithm,
            "run_id": self.run_id,
            "threshold": self.threshold,
            **self.fills.to_record(),
            "sequence_length": self.sequence_length,
            "means": list(self.scaler.means) if self.scaler else [],
            "stds": list(self.scaler.divisors) if self.scaler else [],
            "coef": list(self.coef),
            "intercept": self.intercept,
            "gate_weights": list(self.gate_weights),
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model bundle. The metadata is written last, so a partially written bundle cannot be loaded."""
        if self.trees is not None:
            write_table(self.trees.select(*TREE_COLUMNS), files.join(path, "trees"))
        files.write_json(spark, files.join(path, "metadata.json"), self.to_record())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        """Load a model bundle. Raise ``ModelError`` if its feature columns differ from ``MODEL_INPUTS``."""
        record = files.read_json(spark, files.join(path, "metadata.json"))
        if tuple(record["feature_columns"]) != MODEL_INPUTS:
            raise ModelError(
                f"the model in {path} takes other inputs: {record['feature_columns']}"
            )
        if record["algorithm"] not in TREE_ALGORITHMS:
            return cls.from_record(record, None)
        return cls.from_record(
            record, read_table(spark, files.join(path, "trees"), TREE_COLUMNS)
        )

"""Read and write Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.errors import MissingInputError
from riskloom.schemas import to_ddl
from riskloom.sources import files


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise ``MissingInputError`` listing any required columns missing from ``source``."""
    present = set(actual_columns)
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise MissingInputError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def read_table(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read the declared columns of a table. Raise if any are missing, since Spark would fill them with nulls."""
    if not files.exists(spark, path):
        raise MissingInputError(f"{path} does not exist")
    require_columns(spark.read.parquet(path).columns, columns, path)
    return spark.read.schema(to_ddl(columns)).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame over the written data."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, converting via Arrow so Spark has size statistics for it."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

"""Read and write the data lake, which stores transactions as JSON Lines in ``dt=YYYY-MM-DD`` partitions.

The lake is append-only, so it may contain duplicate transactions. Other directories, such as the
dead-letter directory, are ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import MissingInputError
from riskloom.functions.times import ISO_JSON_OPTIONS, parse_iso
from riskloom.schemas import RAW_FIELDS, TRANSACTION_SCHEMA, to_ddl
from riskloom.sources import files
from riskloom.sources.tables import require_columns

DEAD_LETTER_FOLDER = "_dead_letter"

# Lineage fields that writers add to each record. All of them are optional.
LINEAGE_SCHEMA = {
    "line_id": "bigint",
    "msg_offset": "bigint",
    "msg_partition": "int",
    "is_out_of_order": "boolean",
}
_LINEAGE_KEY = "_origin"

# A time zone offset can shift a valid message's timestamp into year 0 or 10000.
_DATE_PATTERN = r"\+?\d{4,5}-\d\d-\d\d"
_OUT_OF_RANGE_TIME_PATTERN = r"\A(0000-12-31|\+10000-01-01)T"


def append_to_lake(records_df: DataFrame, root: str, batch: str | int) -> None:
    """Append records to the lake. They must have ``dt`` and ``extra_json`` (a JSON object of extra fields, or null).

    Each batch has its own subpartition within a date partition, so rewriting the same batch is idempotent.
    """
    lineage = F.struct(
        *(name for name in LINEAGE_SCHEMA if name in records_df.columns)
    ).alias(_LINEAGE_KEY)
    record_json = F.to_json(
        F.struct(*RAW_FIELDS, lineage),
        {**ISO_JSON_OPTIONS, "ignoreNullFields": "false"},
    )
    # Re-serialize the extra fields onto a single line. The standard fields come last, so they win on duplicate keys.
    extra_fields = F.regexp_extract(
        F.to_json(F.try_parse_json("extra_json")), r"(?s)\A\{(.+)\}\z", 1
    )
    json_line = F.concat(
        F.lit("{"),
        F.concat_ws(
            ",", F.nullif(extra_fields, F.lit("")), F.substr(record_json, F.lit(2))
        ),
    )
    (
        records_df.select(
            "dt", F.lit(str(batch)).alias("batch"), json_line.alias("value")
        )
        # Rebalance to avoid small files while still letting AQE split skewed date partitions.
        .hint("rebalance", "dt")
        .write.partitionBy("dt", "batch")
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .text(root)
    )


def list_date_partitions(spark: SparkSession, root: str) -> list[str]:
    """Return the lake's date partition directories, oldest first."""
    partition_dirs = [
        path
        for path in files.glob(spark, files.join(root, "dt=*"))
        if re.search(f"/dt={_DATE_PATTERN}$", path)
    ]
    return sorted(partition_dirs, key=len)


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """Read the lake like ``read_lake_unchecked``, but raise if it is empty or no record has a required field."""
    lines_df = _recursive_reader(spark).text(list_date_partitions(spark, root))
    first_row = lines_df.select(F.json_object_keys("value")).first()
    if first_row is None:
        raise MissingInputError(f"no lake records under {root}")
    if not set(first_row[0] or ()).issuperset(RAW_FIELDS):
        keys_df = lines_df.selectExpr("explode(json_object_keys(value)) as key").filter(
            F.col("key").isin(*RAW_FIELDS)
        )
        require_columns(
            (row.key for row in keys_df.distinct().collect()), RAW_FIELDS, root
        )
    return read_lake_unchecked(spark, root)


def read_lake_unchecked(spark: SparkSession, root: str) -> DataFrame:
    """Read all records as ``dt``, the ``LINEAGE_SCHEMA`` columns, the eight raw fields and ``line_order``.

    ``line_order`` is the sort key within a date partition: lineage fields first, then file path and position.
    """
    schema = to_ddl(
        {
            **TRANSACTION_SCHEMA,
            "timestamp": "string",
            _LINEAGE_KEY: f"struct<{to_ddl(LINEAGE_SCHEMA)}>",
        }
    )
    lineage_cols = [f"{_LINEAGE_KEY}.{name}" for name in LINEAGE_SCHEMA]
    # The generated ID increases monotonically within a file block, so ordering by it within a block is deterministic.
    position_cols = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("line"),
    ]
    return (
        _recursive_reader(spark)
        .schema(schema)
        .json(list_date_partitions(spark, root))
        .select(
            F.regexp_extract("_metadata.file_path", f".*/dt=({_DATE_PATTERN})/", 1)
            .cast("date")
            .alias("dt"),
            *lineage_cols,
            *(
                _parse_time(F.col(name)).alias(name) if name == "timestamp" else name
                for name in RAW_FIELDS
            ),
            F.struct(*lineage_cols[:3], *position_cols).alias("line_order"),
        )
    )


def _parse_time(text: Column) -> Column:
    return F.coalesce(
        parse_iso(text),
        F.when(text.rlike(_OUT_OF_RANGE_TIME_PATTERN), text.try_cast("timestamp_ntz")),
    )


def _recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", "true")

"""Data quality checks on raw transactions, and the quality gate that rejects a failing batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import QualityGateError
from riskloom.functions.numeric import sql_double
from riskloom.functions.text import concat_matching_names
from riskloom.schemas import RAW_FIELDS


@dataclass(frozen=True)
class RowCheck:
    """A row-level validation rule. ``violated`` is a SQL predicate; a null result is not a violation."""

    name: str
    column: str
    violated: str


def not_null(column: str) -> RowCheck:
    """Require a non-null value. All other checks ignore nulls."""
    return RowCheck("not_null", column, f"`{column}` is null")


def between(column: str, low: float, high: float) -> RowCheck:
    """Require a value between ``low`` and ``high``, inclusive."""
    return RowCheck(
        "between",
        column,
        f"`{column}` not between {sql_double(low)} and {sql_double(high)}",
    )


def in_set(column: str, *literals: str) -> RowCheck:
    """Require the value to be one of the given SQL literals."""
    return RowCheck("in_set", column, f"`{column}` not in ({', '.join(literals)})")


def pattern(column: str, regex: str) -> RowCheck:
    """Require a full match of ``regex``. Unlike anchoring with ``$``, this rejects a trailing newline."""
    return RowCheck("pattern", column, rf"`{column}` not rlike r'\A(?:{regex})\z'")


def not_blank(column: str) -> RowCheck:
    """Require at least one character that is not Unicode whitespace."""
    return RowCheck(
        "not_blank", column, rf"`{column}` not rlike r'\P{{IsWhite_Space}}'"
    )


# Checks that every transaction must pass. Reports also include a uniqueness check on UNIQUE_COLUMN.
ROW_CHECKS = (
    *(not_null(field) for field in RAW_FIELDS),
    between("amount", 0.01, 250_000),
    in_set("is_fraud", "true", "false"),
    pattern("account_id", r"acct_\d{6}"),
    not_blank("transaction_id"),
)
UNIQUE_COLUMN = "transaction_id"


def build_check_report(
    df: DataFrame, by: Sequence[str] = (), checks: Sequence[RowCheck] = ROW_CHECKS
) -> DataFrame:
    """Return one row per group and check, in a single scan. ``batch_passed`` also requires a non-empty group."""
    count_cols = [f"_violations_{index}" for index in range(len(checks))]
    key_counts = df.groupBy(*by, UNIQUE_COLUMN).agg(
        F.expr("count(*) as _copies"),
        *(
            F.expr(f"count_if({check.violated}) as {name}")
            for check, name in zip(checks, count_cols, strict=True)
        ),
    )
    group_counts = key_counts.groupBy(*by).agg(
        F.expr("coalesce(sum(_copies), 0) as element_count"),
        F.expr(
            f"coalesce(sum(_copies) filter (where _copies > 1 and {UNIQUE_COLUMN} is not null), 0) as _repeated"
        ),
        *(F.expr(f"coalesce(sum({name}), 0) as {name}") for name in count_cols),
    )
    stack_args = [
        f"'{check.name}', '{check.column}', {name}"
        for check, name in zip(checks, count_cols, strict=True)
    ]
    stack_args.append(f"'unique', '{UNIQUE_COLUMN}', _repeated")
    return group_counts.selectExpr(
        *by,
        f"stack({len(stack_args)}, {', '.join(stack_args)}) as (check_name, column_name, unexpected_count)",
        "element_count",
        f"element_count > 0 and {' + '.join(['_repeated', *count_cols])} = 0 as batch_passed",
    ).selectExpr(
        "* except (batch_passed)", "unexpected_count = 0 as passed", "batch_passed"
    )


def enforce_checks(report: DataFrame) -> None:
    """Raise ``QualityGateError`` if the batch is empty or fails any checks, listing each failure.

    ``report`` must be the ungrouped output of ``build_check_report``.
    """
    results = report.collect()
    if results[0].element_count == 0:
        raise QualityGateError("the batch is empty")
    failures = [
        f"{row.check_name}:{row.column_name} ({row.unexpected_count} of {row.element_count})"
        for row in results
        if not row.passed
    ]
    if failures:
        raise QualityGateError(f"the batch failed {', '.join(failures)}")


def with_failed_checks(
    df: DataFrame, checks: Sequence[RowCheck] = ROW_CHECKS
) -> DataFrame:
    """Add ``failed_checks``: the row's violations as sorted ``check:column`` names, empty if it has none."""
    conditions = {
        f"{check.name}:{check.column}": F.expr(check.violated) for check in checks
    }
    return df.withColumn(
        "failed_checks",
        concat_matching_names({name: conditions[name] for name in sorted(conditions)}),
    )


def filter_invalid(df: DataFrame, checks: Sequence[RowCheck] = ROW_CHECKS) -> DataFrame:
    """Return the rows that fail at least one check, with their ``failed_checks``."""
    return with_failed_checks(df, checks).filter("failed_checks != ''")


def filter_valid(df: DataFrame, checks: Sequence[RowCheck] = ROW_CHECKS) -> DataFrame:
    """Return the rows that pass all checks."""
    return df.filter(f"({' or '.join(check.violated for check in checks)}) is not true")

"""Profile labelled transactions: class balance and how fraudulent rows differ from legitimate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.ordered import with_window_scans, total
from riskloom.schemas import FEATURES
from riskloom.sources.scratch import stage

AMOUNT_CAP = 2_000
AMOUNT_BINS = 60
VELOCITY_BINS = 11


def summarize_transactions(transactions: DataFrame) -> DataFrame:
    """Return a single row with the row count, class balance, account count and time range."""
    return transactions.selectExpr(
        "count(*) as n_rows",
        "count_if(is_fraud) as n_fraud",
        "count_if(not is_fraud) as n_legitimate",
        "try_divide(count_if(is_fraud), count(*)) as fraud_rate",
        "count(distinct account_id) as n_accounts",
        "min(timestamp) as first_timestamp",
        "max(timestamp) as last_timestamp",
    )


def means_by_class(features: DataFrame) -> DataFrame:
    """Compute per-class means of the amount and each feature, including sentinel values and ignoring nulls."""
    mean_exprs = (
        f"struct('{name}' as feature, avg({name}) filter (where not is_fraud) as non_fraud_mean,"
        f" avg({name}) filter (where is_fraud) as fraud_mean)"
        for name in ("amount", *FEATURES)
    )
    return features.selectExpr(f"array({', '.join(mean_exprs)}) as means").selectExpr(
        "inline(means)"
    )


def fraud_rate_by(transactions: DataFrame, column: str) -> DataFrame:
    """Compute the fraud rate for each value of ``column``, ranked from highest to lowest."""
    rates = transactions.groupBy(column).agg(
        F.expr("count(*) as n_rows"),
        F.expr("count_if(is_fraud) as n_fraud"),
        F.expr("count_if(is_fraud) / count(*) as fraud_rate"),
    )
    ranked_df = with_window_scans(
        stage(rates).withColumn("_falling", -F.col("fraud_rate")),
        [],
        ["_falling", column],
        _rank=total(),
    )
    return ranked_df.selectExpr(*rates.columns, "int(_rank) as rate_rank")


def amount_histogram(
    transactions: DataFrame, cap: float = AMOUNT_CAP, bins: int = AMOUNT_BINS
) -> DataFrame:
    """Compute a density histogram of capped amounts per class, with equal-width bins over that class's range.

    Binning uses decimal arithmetic, so rounding never moves an amount on a bin edge into the wrong bin.
    """
    amount_counts = (
        transactions.groupBy(
            "is_fraud", F.least("amount", F.lit(float(cap))).alias("amount")
        )
        .agg(F.count("*").alias("n_rows"))
        .withColumn("amount", F.col("amount").cast("decimal(32, 17)"))
    )
    # One row per class, so it is safe to broadcast.
    class_ranges = amount_counts.groupBy("is_fraud").agg(
        F.expr("min(amount) - if(min(amount) = max(amount), 0.5, 0) as low"),
        F.expr("max(amount) + if(min(amount) = max(amount), 0.5, 0) as high"),
        F.expr("sum(n_rows) as class_rows"),
    )
    bin_counts = (
        amount_counts.join(F.broadcast(class_ranges), "is_fraud")
        .groupBy(
            "is_fraud",
            F.expr(
                f"int(least(((amount - low) * {bins}) div (high - low), {bins - 1})) as bin"
            ),
        )
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return (
        class_ranges.selectExpr(
            "*",
            f"double(high - low) / {bins} as width",
            f"explode(sequence(0, {bins - 1})) as bin",
        )
        .join(bin_counts, ["is_fraud", "bin"], "left")
        .selectExpr(
            "is_fraud",
            "bin",
            "double(low) + bin * width as bin_low",
            f"if(bin = {bins - 1}, double(high), double(low) + (bin + 1) * width) as bin_high",
            "coalesce(n_rows, 0) as n_rows",
            "coalesce(n_rows, 0) / (class_rows * width) as density",
        )
    )


def velocity_histogram(features: DataFrame, bins: int = VELOCITY_BINS) -> DataFrame:
    """Compute a density histogram of ``txn_count_last_1h`` per class. The last bin includes its upper edge."""
    # Out-of-range counts go to an overflow bin after the last one.
    bin_expr = f"int(if(txn_count_last_1h > {bins}, {bins}, least(txn_count_last_1h, {bins - 1})))"
    bin_counts = features.groupBy("is_fraud", F.expr(f"{bin_expr} as slot")).count()
    class_counts = bin_counts.groupBy("is_fraud").agg(
        F.expr("map_from_entries(collect_list(struct(slot, count))) as counts"),
        F.expr(f"sum(count) filter (where slot < {bins}) as n_binned"),
    )
    return class_counts.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) as bin"
    ).selectExpr(
        "is_fraud",
        "bin",
        "coalesce(counts[bin], 0) as n_rows",
        "coalesce(counts[bin], 0) / n_binned as density",
        f"coalesce(counts[{bins}], 0) as n_above",
    )

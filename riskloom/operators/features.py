"""The 15 behavioural features, which compare each transaction with its account's earlier ones.

No feature reads the label or a later row, so they can be computed for live traffic too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.geo import great_circle_km
from riskloom.functions.numeric import safe_divide
from riskloom.functions.times import (
    DAY_US,
    HOUR_US,
    SECOND_US,
    calendar_features,
    epoch_micros,
)
from riskloom.operators.account_walk import (
    compute_account_windows_chunked,
    compute_account_windows,
)
from riskloom.operators.skew import HotKeys, skew_join
from riskloom.schemas import FEATURES, SENTINEL

COUNT_WINDOWS_US = {"txn_count_last_1h": HOUR_US, "txn_count_last_24h": DAY_US}

_NULL_LOCATION = "cast(null as struct<lat: double, lon: double>)"


def behavioral_features(
    transactions: DataFrame,
    accounts: DataFrame | None = None,
    cities: DataFrame | None = None,
    heavy: HotKeys | None = None,
) -> DataFrame:
    """Add the features to every row. An account's history is ordered by timestamp, then id.

    Without ``accounts`` or ``cities``, home or transaction locations are treated as unknown. ``heavy`` holds
    the hot accounts to split across tasks; pass it when ``transactions`` is expensive to sample.
    """
    heavy = HotKeys.of(transactions, "account_id") if heavy is None else heavy
    order_by = ["_us", "transaction_id"]

    def with_window_inputs(df: DataFrame) -> DataFrame:
        return with_time_and_location(df, cities).withColumn(
            "_latest", F.expr("struct(_us as us, _place as place)")
        )

    non_hot_df = with_window_inputs(heavy.others_by_key(transactions))
    windowed_df = with_home_location(
        compute_account_windows(non_hot_df, order_by, {}, COUNT_WINDOWS_US), accounts
    )
    if heavy:
        hot_df = compute_account_windows_chunked(
            with_window_inputs(heavy.only(transactions)),
            order_by,
            {},
            COUNT_WINDOWS_US,
            heavy.piece_rows,
        )
        windowed_df = windowed_df.unionByName(
            with_home_location(hot_df, accounts, heavy)
        )

    distance_km = great_circle_km("_previous.place", "_place")
    features = {
        **common_features(),
        "geo_distance_from_last_txn_km": F.when(
            F.col("_previous.place").isNull(), SENTINEL
        ).otherwise(distance_km),
        "home_distance_km": great_circle_km("_home", "_place"),
        "account_txn_seq_num": F.col("_position"),
    }
    return windowed_df.withColumns(features).select(*transactions.columns, *FEATURES)


def with_time_and_location(
    transactions: DataFrame, cities: DataFrame | None
) -> DataFrame:
    """Add ``_us``, the time in epoch microseconds, and ``_place``, the city's coordinates or null."""
    with_epoch_df = transactions.withColumn("_us", epoch_micros("timestamp"))
    if cities is None:
        return with_epoch_df.withColumn("_place", F.expr(_NULL_LOCATION))
    return skew_join(
        with_epoch_df,
        cities.selectExpr("location", "struct(lat, lon) as _place"),
        "location",
        spread_by="_us",
    )


def with_home_location(
    windowed_df: DataFrame, accounts: DataFrame | None, heavy: HotKeys | None = None
) -> DataFrame:
    """Add ``_home``, the account's home coordinates, without an additional shuffle.

    Non-hot accounts are already partitioned by the join key, and the ``heavy`` ones are few enough to broadcast.
    """
    if accounts is None:
        return windowed_df.withColumn("_home", F.expr(_NULL_LOCATION))
    homes_df = accounts.selectExpr(
        "account_id", "struct(home_lat as lat, home_lon as lon) as _home"
    )
    return windowed_df.join(
        F.broadcast(heavy.only(homes_df)) if heavy else homes_df, "account_id", "left"
    )


def common_features() -> dict[str, Column]:
    """Return the feature expressions over account windows that stored and incoming transactions share."""
    avg_amount = F.coalesce("_mean_before", "amount")
    return {
        **calendar_features("timestamp"),
        "time_since_last_txn_sec": F.expr(
            f"coalesce((_us - _previous.us) / {SECOND_US}, {SENTINEL})"
        ),
        **{name: F.col(name).cast("double") for name in COUNT_WINDOWS_US},
        "avg_amount_last_5_txns": avg_amount,
        "amount_to_avg_ratio": safe_divide("amount", avg_amount, otherwise=1.0),
    }

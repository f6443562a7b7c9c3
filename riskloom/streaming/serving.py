"""Streaming queries that score requests and build the dashboard from the gateway log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import from_epoch_seconds
from riskloom.models.bundle import Model
from riskloom.models.scoring import predict
from riskloom.operators import requests, traffic
from riskloom.operators.traffic import FLAG_RATE_SECONDS, PANE_SECONDS
from riskloom.sources import files
from riskloom.sources.buckets import BucketedTable
from riskloom.sources.keyed import AppendOnlyTable, KeyedTable
from riskloom.sources.topics import Topic
from riskloom.streaming.runner import StreamRun

_HOUR_SECONDS = 3_600


def serve_predictions(
    request_topic: Topic,
    run: StreamRun,
    model: Model,
    snapshot: BucketedTable,
    predictions: AppendOnlyTable,
    rejects: AppendOnlyTable,
) -> None:
    """Score each micro-batch using its accounts' buckets in the current snapshot, without updating feature state."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejects.append(batch_id, requests.get_rejected_requests(batch_df))
        predictions.append(
            batch_id, predict(model, batch_df, snapshot.read(keys=batch_df))
        )

    run.follow(request_topic, process_batch)


def maintain_dashboard(log_topic: Topic, run: StreamRun, panels: KeyedTable) -> None:
    """Incrementally update the five dashboard panels, accepting arbitrarily late data.

    A windowed streaming aggregation must either drop late rows or keep unbounded state. Instead, each
    micro-batch writes its counts partitioned by hour, and only the affected windows are recomputed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = run.stage(
            traffic.merge_request_counts(traffic.to_request_counts(batch_df))
        )
        hour = F.floor(F.col("pane") / _HOUR_SECONDS)
        writer = batch_counts_df.withColumns(
            {"hour": hour, "batch": F.lit(batch_id)}
        ).write.partitionBy("hour", "batch")
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            run.path("tallies")
        )

        def expand_batch_panes(start_offset: int, end_offset: int) -> DataFrame:
            panes_df = batch_counts_df.select("pane").distinct()
            explode_expr = f"explode(sequence(pane + {start_offset}, pane + {end_offset}, {PANE_SECONDS})) as pane"
            return panes_df.selectExpr(explode_expr).distinct()

        required_panes_df = expand_batch_panes(-FLAG_RATE_SECONDS, FLAG_RATE_SECONDS)
        hourly_bounds = (
            required_panes_df.groupBy(hour).agg(F.min("pane"), F.max("pane")).collect()
        )
        partition_dirs = [
            run.path("tallies", f"hour={row[0]}") for row in hourly_bounds
        ]
        partition_dirs = [
            path for path in partition_dirs if files.exists(run.spark, path)
        ]
        stored_counts_df = (
            run.spark.read.schema(batch_counts_df.schema)
            .option("recursiveFileLookup", "true")
            .parquet(*partition_dirs)
        )
        if hourly_bounds:
            stored_counts_df = stored_counts_df.filter(
                F.col("pane").between(min(hourly_bounds)[1], max(hourly_bounds)[2])
            )
        affected_windows_df = expand_batch_panes(
            PANE_SECONDS, FLAG_RATE_SECONDS
        ).select(from_epoch_seconds(F.col("pane")).alias("window_end"))
        required_counts_df = run.stage(
            stored_counts_df.join(required_panes_df, "pane", "left_semi")
        )
        panels.upsert(
            traffic.build_dashboard_panels(required_counts_df).join(
                affected_windows_df, "window_end", "left_semi"
            ),
            batch_id,
        )

    run.follow(log_topic, process_batch)

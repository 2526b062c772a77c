"""Running totals and hourly drift metrics for the feedback log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from playloom.functions.times import utc_date, utc_hour
from playloom.operators.drift import (
    COUNTER_COLUMNS,
    Baseline,
    compute_production_metrics,
    score_drift,
    with_event_counters,
)
from playloom.operators.feedback import prefix_length
from playloom.operators.joins import lookup
from playloom.operators.staging import checkpoint
from playloom.sources.keyed_table import KeyedTable
from playloom.sources.location import Location
from playloom.sources.tables import read_folders
from playloom.streaming.runtime import start_batches

_FILE_SCHEMA = (
    "batch_file string, events bigint, tracks bigint, last_ingested_at timestamp"
)
_USER_HOUR_SCHEMA = "hour_start timestamp, user_id bigint, events bigint, tracks bigint, ratios bigint, ratio_sum double, skips bigint"
_HOUR_SCHEMA = (
    "hour_start timestamp, prod_total_sessions bigint, prod_unique_users bigint, prod_avg_session_length double, "
    "prod_avg_playratio double, prod_skip_rate double, "
    "session_length_drift double, new_user_rate double, drift_alert int"
)


class FeedbackStatsJob:
    """Maintains totals per log file, so a file that spans several micro-batches is counted only once."""

    def __init__(self, root: Location) -> None:
        self._folder = root / "monitoring/feedback_stats"
        self.files = KeyedTable(self._folder / "files", _FILE_SCHEMA, ["batch_file"])

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        totals = events.groupBy("batch_file").agg(
            count("*").alias("events"),
            F.sum(prefix_length()).alias("tracks"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        return start_batches(
            totals,
            lambda updates, _: self.files.upsert(updates),
            self._folder,
            every,
            "update",
        )

    def result(self) -> DataFrame:
        return self.files.read().agg(
            count("*").alias("flush_count"),
            coalesce(F.sum("events"), lit(0)).alias("total_sessions"),
            coalesce(F.sum("tracks"), lit(0)).alias("total_tracks"),
            F.max("last_ingested_at").alias("last_ingested_at"),
        )


class HourlyDriftJob:
    """Maintains one row of exact drift metrics per hour. Late events always count toward their original hour.

    The stream is stateless. Each micro-batch writes its aggregates per hour and user, partitioned by day. Metrics
    for the affected hours are then recomputed from only those day partitions.
    """

    def __init__(self, root: Location, baseline: Baseline) -> None:
        self._folder = root / "monitoring/hourly"
        self._baseline = baseline
        self.hours = KeyedTable(self._folder / "hours", _HOUR_SCHEMA, ["hour_start"])

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_batches(events, self._score, self._folder, every)

    def _score(self, events: DataFrame, batch_id: int) -> None:
        counts_dir = self._folder / "tallies"
        batch_counts = checkpoint(
            with_event_counters(events)
            .groupBy(utc_hour(col("ingested_at")).alias("hour_start"), "user_id")
            .agg(*(F.sum(name).alias(name) for name in COUNTER_COLUMNS))
            .withColumns(
                {
                    "day": utc_date(col("hour_start")).cast("string"),
                    "batch_id": lit(batch_id),
                }
            )
        )
        # With dynamic partition overwrite, a retried batch replaces only its own earlier output.
        writer = batch_counts.hint("rebalance", "day").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(counts_dir.path, "overwrite", ["day", "batch_id"])
        day_dirs = [
            counts_dir / f"day={row[0]}"
            for row in batch_counts.select("day").dropna().distinct().collect()
        ]
        stored_counts = read_folders(events.sparkSession, day_dirs, _USER_HOUR_SCHEMA)
        affected_counts = lookup(
            stored_counts,
            batch_counts.select("hour_start").distinct(),
            "hour_start",
            "left_semi",
        )
        self.hours.upsert(
            score_drift(
                compute_production_metrics(affected_counts, ["hour_start"]),
                self._baseline,
            )
        )

    def result(self) -> DataFrame:
        return self.hours.read()

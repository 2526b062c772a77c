"""Data drift metrics comparing live traffic with the model's training history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    size,
    try_divide,
)

from playloom.functions.numbers import nan_to_null
from playloom.functions.ratios import is_skip, drop_missing_ratios
from playloom.operators.feedback import get_latest_events, log_date, prefix_length
from playloom.operators.splits import training
from playloom.operators.staging import checkpoint
from playloom.sources.tables import create_small_table

# An alert is raised when a score exceeds its threshold.
MAX_SESSION_LENGTH_DRIFT = 0.3
MAX_NEW_USER_RATE = 0.5

# A value's bin index is the number of edges strictly below it.
BIN_EDGES = {
    "session_length": (2, 5, 10, 20, 50, 100),
    "playratio": (0.25, 0.5, 0.75, 1),
}

COUNTER_COLUMNS = ("events", "tracks", "ratios", "ratio_sum", "skips")


@dataclass(frozen=True)
class Baseline:
    """Mean session length (including skips, to match live sessions) and distinct user count of the training set."""

    length: float
    users: int


def compute_training_baseline(sessions: DataFrame) -> Baseline:
    avg_length, user_count = (
        training(sessions).agg(avg("num_tracks"), count_distinct("user_id")).first()
    )
    return Baseline(avg_length or 0.0, user_count)


def with_event_counters(log: DataFrame) -> DataFrame:
    """Add ``COUNTER_COLUMNS`` to each event. They are additive, so a stream can maintain them as running sums."""
    ratios = col("_ratios")
    counters = {
        "events": lit(1),
        "tracks": prefix_length(),
        "ratios": size(ratios),
        "ratio_sum": aggregate(ratios, lit(0.0), lambda acc, ratio: acc + ratio),
        "skips": size(F.filter(ratios, lambda ratio: is_skip(ratio))),
    }
    return (
        log.withColumn("_ratios", drop_missing_ratios(col("playratios")))
        .withColumns(counters)
        .drop("_ratios")
    )


def compute_production_metrics(
    counters: DataFrame, keys: Sequence[str | Column] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute volume and play-ratio metrics per non-empty group. Each event counts as a session, as in the monitor."""
    return (
        counters.groupBy(*keys)
        .agg(
            F.sum("events").alias("prod_total_sessions"),
            count_distinct("user_id").alias("prod_unique_users"),
            try_divide(F.sum("tracks"), F.sum("events")).alias(
                "prod_avg_session_length"
            ),
            try_divide(F.sum("ratio_sum"), F.sum("ratios")).alias("prod_avg_playratio"),
            try_divide(F.sum("skips"), F.sum("ratios")).alias("prod_skip_rate"),
            *extra_aggs,
        )
        .filter(col("prod_total_sessions") > 0)
    )


def score_drift(metrics: DataFrame, baseline: Baseline) -> DataFrame:
    """Add the two drift scores and the alert flag. ``new_user_rate`` compares user counts, not user IDs."""
    length_drift = F.abs(col("prod_avg_session_length") - baseline.length) / max(
        baseline.length, 1
    )
    new_user_rate = greatest(col("prod_unique_users") - baseline.users, lit(0)) / max(
        baseline.users, 1
    )
    alert = (length_drift > MAX_SESSION_LENGTH_DRIFT) | (
        new_user_rate > MAX_NEW_USER_RATE
    )
    return metrics.withColumns(
        {
            "session_length_drift": length_drift,
            "new_user_rate": new_user_rate,
            "drift_alert": alert.cast("int"),
        }
    )


def metrics_by_source(log: DataFrame) -> DataFrame:
    """Compute production metrics per traffic source, grouping events with no source under ``unknown``."""
    return compute_production_metrics(
        with_event_counters(log),
        [coalesce("source_tag", lit("unknown")).alias("source_tag")],
        count_distinct("session_id").alias("distinct_sessions"),
        F.sum("ratios").alias("ratio_count"),
    )


def count_unseen_users(
    log: DataFrame, plays: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Count daily active users by whether they are in the training set, only in the play history, or new."""
    in_training = col("trained")
    known_users = (
        plays.select("user_id", lit(False).alias("trained"))
        .unionByName(training(sessions).select("user_id", lit(True).alias("trained")))
        .groupBy("user_id")
        .agg(F.max(in_training).alias("trained"))
    )
    return (
        log.select(log_date(), "user_id")
        .distinct()
        .join(known_users, "user_id", "left")
        .groupBy("log_date")
        .agg(
            count("*").alias("active_users"),
            count_if(in_training).alias("trained_users"),
            count_if(~in_training).alias("untrained_users"),
            count_if(in_training.isNull()).alias("new_users"),
        )
        .withColumn(
            "unseen_rate",
            (col("untrained_users") + col("new_users")) / col("active_users"),
        )
    )


def _share(count_col: str, total: Column) -> Column:
    return coalesce(try_divide(count_col, total), lit(0.0))


def compute_distribution_drift(log: DataFrame, plays: DataFrame) -> DataFrame:
    """Compare historical and live histograms of session length and play ratio by total variation ``distance``."""
    live_df = get_latest_events(
        log.withColumn("length", prefix_length()), ["length", "playratios"]
    )

    def assign_bins(
        df: DataFrame, dataset: str, measure: str, value: Column
    ) -> DataFrame:
        bin_index = sum(
            (col("value") > edge).cast("int") for edge in BIN_EDGES[measure]
        )
        values = df.select(value.alias("value")).filter(
            nan_to_null(col("value")).isNotNull()
        )
        return values.select(
            lit(measure).alias("measure"),
            bin_index.alias("bin_no"),
            lit(dataset).alias("side"),
        )

    all_bins = [
        (measure, i, None)
        for measure, edges in BIN_EDGES.items()
        for i in range(len(edges) + 1)
    ]
    binned_dfs = [
        assign_bins(
            plays.groupBy("session_id").count(),
            "history",
            "session_length",
            col("count"),
        ),
        assign_bins(plays, "history", "playratio", col("playratio")),
        assign_bins(live_df, "live", "session_length", col("length")),
        assign_bins(live_df, "live", "playratio", explode("playratios")),
        create_small_table(
            log.sparkSession, all_bins, "measure string, bin_no int, side string"
        ),
    ]
    datasets = ("history", "live")
    window = Window.partitionBy("measure")
    return (
        reduce(lambda left, right: left.unionByName(right), binned_dfs)
        .groupBy("measure", "bin_no")
        .agg(
            *(count_if(col("side") == name).alias(f"{name}_count") for name in datasets)
        )
        .withColumns(
            {
                f"{name}_share": _share(
                    f"{name}_count", F.sum(f"{name}_count").over(window)
                )
                for name in datasets
            }
        )
        .withColumn(
            "distance",
            F.sum(F.abs(col("live_share") - col("history_share"))).over(window) / 2,
        )
    )


def compute_popularity_drift(log: DataFrame, plays: DataFrame) -> DataFrame:
    """Compute each track's share of historical and live plays, and its ``lift`` (live share / historical share)."""
    track_id = explode(array_compact("prefix_track_ids")).alias("track_id")
    live_df = get_latest_events(log, ["prefix_track_ids"]).select(track_id)
    counts = checkpoint(
        plays.select("track_id", lit(False).alias("live"))
        .unionByName(live_df.withColumn("live", lit(True)))
        .groupBy("track_id")
        .agg(
            count_if(~col("live")).alias("history_plays"),
            count_if("live").alias("live_plays"),
        )
    )
    history_total, live_total = counts.agg(
        F.sum("history_plays"), F.sum("live_plays")
    ).first()
    return counts.withColumns(
        {
            "history_share": _share("history_plays", lit(history_total or 0)),
            "live_share": _share("live_plays", lit(live_total or 0)),
        }
    ).withColumn("lift", try_divide("live_share", "history_share"))

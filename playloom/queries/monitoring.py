"""Drift detection and approximate statistics for live traffic and the training history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playloom.config import Run
from playloom.operators import drift, sketches
from playloom.operators.splits import split_sessions
from playloom.plans.monitoring import backfill_drift, check_drift, daily_history_table
from playloom.session import new_temp_location
from playloom.sources.tables import read_table


def compute_history_baseline(spark: SparkSession, data_dir: str) -> drift.Baseline:
    """Compute the baseline that a dataset version built from the listening history would record."""
    return drift.compute_training_baseline(
        split_sessions(read_table(spark, data_dir, "plays"))
    )


def monitor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly drift check on the ten latest log files against the training baseline and record the results."""
    log_df = read_table(spark, data_dir, "feedback_log")
    root = new_temp_location(spark, "monitoring")
    run = Run()
    return check_drift(
        log_df,
        root,
        run.dataset_version(),
        run,
        compute_history_baseline(spark, data_dir),
    ).metrics


def backfill_drift_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily drift metrics over the full log and return the history, to show when drift began."""
    log_df = read_table(spark, data_dir, "feedback_log")
    root = new_temp_location(spark, "monitoring")
    run = Run()
    backfill_drift(
        log_df,
        root,
        run.dataset_version(),
        run,
        compute_history_baseline(spark, data_dir),
    )
    return (
        daily_history_table(root)
        .read()
        .select("log_date", "metric", "metric_value", "drift_alert", "alert_tag")
    )


def production_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and play-ratio metrics per traffic source, so that test traffic is reported separately."""
    return drift.metrics_by_source(read_table(spark, data_dir, "feedback_log")).select(
        "source_tag",
        "prod_total_sessions",
        "distinct_sessions",
        "prod_unique_users",
        "prod_avg_session_length",
        "ratio_count",
        "prod_avg_playratio",
        "prod_skip_rate",
    )


def unseen_user_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of live users unseen in training, which the monitor's count-based rate can't measure."""
    plays = read_table(spark, data_dir, "plays")
    return drift.count_unseen_users(
        read_table(spark, data_dir, "feedback_log"), plays, split_sessions(plays)
    )


def listening_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare histograms of session length and play ratio between historical and live sessions."""
    return drift.compute_distribution_drift(
        read_table(spark, data_dir, "feedback_log"),
        read_table(spark, data_dir, "plays"),
    )


def track_popularity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each track's share of plays between historical and live sessions."""
    return drift.compute_popularity_drift(
        read_table(spark, data_dir, "feedback_log"),
        read_table(spark, data_dir, "plays"),
    )


def approx_production_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of users, sessions and tracks in live traffic."""
    return sketches.estimate_production_reach(
        read_table(spark, data_dir, "feedback_log")
    )


def approx_listening_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of session length, track plays, user sessions and play ratio, for choosing thresholds."""
    return sketches.estimate_listening_quantiles(read_table(spark, data_dir, "plays"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent tracks and accounts in the listening history, such as chart hits and shared accounts."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "plays"))

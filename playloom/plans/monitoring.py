"""Check for drift against a dataset version's training baseline and record the metric history."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from playloom.config import Run
from playloom.operators.drift import (
    Baseline,
    compute_production_metrics,
    score_drift,
    with_event_counters,
)
from playloom.operators.feedback import log_date
from playloom.plans.dataset import DatasetVersion
from playloom.sources.keyed_table import KeyedTable
from playloom.sources.location import Location
from playloom.sources.log_files import read_recent_batch_files, filter_recent_batches
from playloom.sources.tables import create_small_table

logger = logging.getLogger(__name__)

ALERT_TAG = "DRIFT_DETECTED"

_METRIC_SCHEMA = (
    "metric string, metric_value double, drift_alert int, alert_tag string, "
    "run_id string, measured_at timestamp, dataset_version string"
)


@dataclass(frozen=True)
class DriftCheck:
    """The result of a drift check. ``metrics`` has one row, or none if there was no production data."""

    metrics: DataFrame
    alert: bool


def check_history_table(root: Location) -> KeyedTable:
    return KeyedTable(
        root / "monitoring/checks", _METRIC_SCHEMA, ["dataset_version", "run_id"]
    )


def daily_history_table(root: Location) -> KeyedTable:
    return KeyedTable(
        root / "monitoring/daily",
        f"log_date date, {_METRIC_SCHEMA}",
        ["dataset_version", "log_date"],
    )


def _unpivot_metrics(
    metrics: DataFrame, keys: list[str], version: str, run: Run
) -> DataFrame:
    """Unpivot to one row per non-null metric, and add the alert tag and run metadata."""
    metric_columns = [
        col(name).cast("double")
        for name in metrics.columns
        if name not in (*keys, "drift_alert")
    ]
    return (
        metrics.unpivot(
            [*keys, "drift_alert"], metric_columns, "metric", "metric_value"
        )
        .filter(col("metric_value").isNotNull())
        .withColumns(
            {
                "alert_tag": when(col("drift_alert") == 1, ALERT_TAG),
                "run_id": lit(run.id),
                "measured_at": lit(run.clock),
                "dataset_version": lit(version),
            }
        )
    )


def check_drift(
    feedback_log: DataFrame | Location,
    root: Location,
    version: str,
    run: Run,
    baseline: Baseline | None = None,
) -> DriftCheck:
    """Score drift on the most recent batches of a log table or a folder of batch files, and record the metrics.

    ``baseline`` defaults to the one in the version's manifest.
    """
    baseline = baseline or DatasetVersion.open(root, version).baseline
    recent_events = (
        read_recent_batch_files(feedback_log)
        if isinstance(feedback_log, Location)
        else filter_recent_batches(feedback_log)
    )
    baseline_columns = {
        "baseline_length": lit(baseline.length).cast("double"),
        "baseline_users": lit(baseline.users).cast("bigint"),
    }
    scored = score_drift(
        compute_production_metrics(with_event_counters(recent_events)).withColumns(
            baseline_columns
        ),
        baseline,
    )
    rows = scored.take(1)
    check = DriftCheck(
        create_small_table(root.spark, rows, scored.schema),
        any(row["drift_alert"] for row in rows),
    )
    if rows:
        check_history_table(root).upsert(
            _unpivot_metrics(check.metrics, [], version, run)
        )
    if check.alert:
        logger.warning("%s against dataset %s in run %s", ALERT_TAG, version, run.id)
    return check


def backfill_drift(
    feedback_log: DataFrame,
    root: Location,
    version: str,
    run: Run,
    baseline: Baseline | None = None,
) -> None:
    """Score drift for every date in the log in one pass, overwriting those dates in the daily history."""
    baseline = baseline or DatasetVersion.open(root, version).baseline
    scored = score_drift(
        compute_production_metrics(with_event_counters(feedback_log), [log_date()]),
        baseline,
    )
    daily_history_table(root).upsert(
        _unpivot_metrics(scored, ["log_date"], version, run)
    )

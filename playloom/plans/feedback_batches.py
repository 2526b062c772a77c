"""Compact the feedback service's small batch files into one Parquet log partitioned by date."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playloom.config import Run
from playloom.operators.feedback import log_date
from playloom.operators.joins import lookup
from playloom.operators.ordering import stage_with_row_number
from playloom.operators.staging import Staged
from playloom.sources.deliveries import (
    LOADED_OBJECTS_TABLE,
    read_completed_loads,
    iter_pending_groups,
)
from playloom.sources.keyed_table import LoadLog
from playloom.sources.location import Location
from playloom.sources.log_files import EVENT_SCHEMA
from playloom.sources.parquet_files import read_parquet_files
from playloom.sources.tables import create_small_table

logger = logging.getLogger(__name__)

BATCH_PREFIX = "production/sessions/"


def _loads(root: Location) -> LoadLog:
    return LoadLog(root / "production/daily_log")


def compact_batches(objects: DataFrame, root: Location, run: Run) -> int:
    """Append new batch files to the log and return the number of events added. Report and skip unreadable files."""
    batches = objects.filter(col("object_key").startswith(BATCH_PREFIX))
    load_log = _loads(root)
    return sum(
        _load(files, object_keys, load_log, run)
        for files, object_keys in iter_pending_groups(batches, load_log)
    )


def _load(files: DataFrame, object_keys: Staged, load_log: LoadLog, run: Run) -> int:
    load_id = load_log.next_number()
    events, unreadable = read_parquet_files(files, EVENT_SCHEMA)
    if unreadable.rows:
        report_location = load_log.location(load_id) / "unreadable_files"
        logger.warning(
            "%d batch files are unreadable; see %s",
            report_location.write(unreadable.frame, "json"),
            report_location,
        )
    # Rebalance so that a small date partition gets one file and a skewed one is split across several.
    rebalanced = (
        events.withColumnRenamed("object_key", "batch_file")
        .select("*", log_date())
        .hint("rebalance", "log_date")
    )
    event_count = (load_log.folder / f"events/load={load_id}").write(
        rebalanced, partition_by=["log_date"]
    )
    (load_log.location(load_id) / LOADED_OBJECTS_TABLE).write(object_keys.frame)
    load_log.record(
        load_id,
        **run.stamp(),
        files=object_keys.rows,
        unreadable=unreadable.rows,
        events=event_count,
    )
    return event_count


def read_daily_log(root: Location) -> DataFrame:
    """Read all events with their file's ``recency`` rank (1 for the greatest key). Empty files are ranked too."""
    load_log = _loads(root)
    schema = f"batch_file string, {EVENT_SCHEMA}, load bigint, log_date date"
    load_count = load_log.next_number()
    events = (
        (load_log.folder / "events").read(schema)
        if load_count
        else create_small_table(root.spark, [], schema)
    )
    files = stage_with_row_number(
        read_completed_loads(load_log, LOADED_OBJECTS_TABLE, "object_key string").toDF(
            "batch_file"
        ),
        ["batch_file"],
        "number",
    )
    recency = (files.rows + 1 - col("number")).alias("recency")
    ranked = lookup(events.filter(col("load") < load_count), files, "batch_file")
    return ranked.select("batch_file", recency, "log_date", *events.columns[1:-2])

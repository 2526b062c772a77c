"""Merge live sessions into the stored listening history for retraining."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64

from playloom.config import DatasetParams, Run
from playloom.functions.numbers import nan_to_null
from playloom.operators.feedback import live_plays
from playloom.operators.joins import lookup
from playloom.operators.staging import Staged, stage
from playloom.plans.dataset import DatasetVersion, next_version, publish_dataset
from playloom.sources.keyed_table import KeyedTable
from playloom.sources.location import Location
from playloom.sources.tables import SCHEMAS

HISTORY_TAG = "history"


def history_table(root: Location) -> KeyedTable:
    """Return the table of plays, keyed by session.

    ``from_feedback`` identifies sessions merged from feedback, since a client may send any ``source_tag``. The table
    is only read with full scans, so it isn't bucketed.
    """
    schema = f"{SCHEMAS['plays']}, source_tag string, from_feedback boolean"
    return KeyedTable(
        root / "processed/history", schema, ["session_id"], bucket_rows=sys.maxsize
    )


def _find_changed_sessions(incoming: DataFrame, existing: DataFrame) -> Staged:
    """Return the ids of new or changed sessions, excluding those already stored from feedback.

    Sessions are compared by the sum of their row hashes, so only one row per session is shuffled.
    """

    def hash_sessions(plays: DataFrame, alias: str) -> DataFrame:
        row_hash = xxhash64(to_json(struct(existing.columns))).cast("decimal(20, 0)")
        return plays.groupBy("session_id").agg(
            F.sum(row_hash).alias(alias),
            F.max("from_feedback").alias(f"{alias}_is_live"),
        )

    joined = hash_sessions(incoming, "new").join(
        hash_sessions(existing, "old"), "session_id", "left"
    )
    return stage(
        joined.filter("old is null or (new != old and not old_is_live)").select(
            "session_id"
        )
    )


def merge_feedback(
    plays: DataFrame, feedback_log: DataFrame, root: Location
) -> DataFrame:
    """Upsert whole sessions from the feedback log and return the merged history.

    New or changed sessions in ``plays`` are upserted first, unless feedback has replaced them. The merge is
    incremental and idempotent, so it can be repeated or retried without losing or duplicating rows.
    """
    history = history_table(root)
    measures = {name: nan_to_null(col(name)) for name in ("playtime", "playratio")}
    incoming = plays.withColumns(
        {**measures, "source_tag": lit(HISTORY_TAG), "from_feedback": lit(False)}
    )
    if not history.live_loads():
        history.upsert(incoming)
    elif (changed := _find_changed_sessions(incoming, history.read())).rows:
        history.upsert(lookup(incoming, changed, "session_id", "left_semi"))
    history.upsert(live_plays(feedback_log).withColumn("from_feedback", lit(True)))
    return history.read()


def rebuild_with_feedback(
    plays: DataFrame,
    feedback_log: DataFrame,
    root: Location,
    run: Run,
    params: DatasetParams = DatasetParams(),
) -> DatasetVersion:
    """Merge the live sessions and publish the result as a new dataset version, leaving earlier versions unchanged."""
    return publish_dataset(
        merge_feedback(plays, feedback_log, root),
        root,
        run,
        params,
        next_version(root, run),
    )


def with_feedback_flag(sequences: DataFrame, root: Location) -> DataFrame:
    """Add a ``from_feedback`` column indicating whether the session's stored plays came from the feedback log."""
    feedback_sessions = (
        history_table(root)
        .read()
        .filter("from_feedback")
        .select("session_id", "from_feedback")
        .distinct()
    )
    return sequences.join(feedback_sessions, "session_id", "left").fillna(
        False, ["from_feedback"]
    )

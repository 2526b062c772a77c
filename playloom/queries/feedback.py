"""Live feedback in batch: posts, session state, the serving vocabulary and model inputs."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from playloom.config import Run
from playloom.functions.times import in_date_range
from playloom.operators import model_inputs
from playloom.operators.feedback import (
    compute_lateness,
    get_latest_events,
    log_date,
    normalize_posts,
    prefix_length,
)
from playloom.operators.model_inputs import EVENT_COLUMNS, ServingVocabulary
from playloom.operators.staging import ensure_parallelism
from playloom.plans.serving import (
    ArtifactNotFound,
    VocabularyStore,
    merge_events,
    session_table,
)
from playloom.session import new_temp_location
from playloom.sources.log_files import filter_recent_batches
from playloom.sources.tables import read_table

logger = logging.getLogger(__name__)

# The vocabulary artifact that ``reload_serving_vocab`` loads before switching to the latest one.
PINNED_ARTIFACT = {"training_run": "run-a41c", "date": "2026-01-12"}


def _load_vocabulary(spark: SparkSession, data_dir: str) -> ServingVocabulary:
    return model_inputs.load_latest_vocabulary(
        read_table(spark, data_dir, "model_vocabs")
    )


def reload_if_present(
    store: VocabularyStore, vocabs: DataFrame, **artifact_filters: str
) -> None:
    """Reload the serving vocabulary; if the artifact is missing, log an error and keep the current version."""
    try:
        store.reload(vocabs, Run(), **artifact_filters)
    except ArtifactNotFound as exc:
        logger.error("vocabulary not reloaded: %s", exc)


def reload_serving_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a pinned vocabulary, fully replace it with the latest version, and return the active vocabulary."""
    store = VocabularyStore(new_temp_location(spark, "serving"))
    vocabs = read_table(spark, data_dir, "model_vocabs")
    reload_if_present(store, vocabs, **PINNED_ARTIFACT)
    reload_if_present(store, vocabs)
    return store.read()


def vocab_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the two latest vocabularies to preview which tracks a reload would add, remove or reindex."""
    return model_inputs.diff_latest_vocabularies(
        read_table(spark, data_dir, "model_vocabs")
    )


def vocab_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the serving vocabulary's daily coverage of the tracks in live feedback."""
    return model_inputs.compute_vocabulary_coverage(
        read_table(spark, data_dir, "feedback_log"), _load_vocabulary(spark, data_dir)
    )


def normalize_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each post into an event, filling defaults and repairing play ratios, or give its rejection reason."""
    return normalize_posts(
        ensure_parallelism(read_table(spark, data_dir, "feedback_posts"))
    ).drop("ingested_at")


def recent_feedback_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events from the ten most recent log files, which the drift monitor uses as its production sample."""
    return filter_recent_batches(read_table(spark, data_dir, "feedback_log")).select(
        "batch_file",
        "recency",
        "arrival_seq",
        "session_id",
        "user_id",
        prefix_length().alias("session_len"),
    )


def latest_session_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event for each live session by arrival order, ignoring client timestamps."""
    latest = get_latest_events(
        read_table(spark, data_dir, "feedback_log"),
        [*EVENT_COLUMNS, "event_time", "source_tag"],
    )
    return latest.select(
        "session_id",
        "arrival_seq",
        *EVENT_COLUMNS,
        prefix_length().alias("session_len"),
        "event_time",
        "source_tag",
    )


def upsert_session_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feedback log in three batches to simulate a backfill, and return the stored session table.

    Date ranges load out of order: newest, oldest, then the middle range, which overlaps the first batch by one day.
    """
    log = read_table(spark, data_dir, "feedback_log")
    sessions = session_table(new_temp_location(spark, "sessions"))
    start, end = log.agg(F.min(log_date()), F.max(log_date())).first()
    if start is not None:
        span = timedelta(days=(end - start).days // 3)
        for date_range in (
            (end - span, end),
            (start, start + span),
            (start + span + timedelta(days=1), end - span),
        ):
            merge_events(
                log.filter(in_date_range(col("ingested_at"), *date_range)), sessions
            )
    return sessions.read()


def encode_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each logged event's track prefix as serving vocabulary indexes, with the matching play ratios."""
    log = read_table(spark, data_dir, "feedback_log")
    events = log.select(
        "arrival_seq", "session_id", "prefix_track_ids", "playratios"
    ).dropDuplicates(["arrival_seq"])
    return model_inputs.encode_prefixes(
        events, "arrival_seq", _load_vocabulary(spark, data_dir)
    ).select(
        "arrival_seq",
        "session_id",
        "prefix_item_idxs",
        "prefix_item_playratios",
        (prefix_length() - size("prefix_item_idxs")).alias("unknown_tracks"),
    )


def replay_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the point-in-time model input for each historical request, excluding later events."""
    requests, log = (
        read_table(spark, data_dir, name) for name in ("rec_requests", "feedback_log")
    )
    return model_inputs.replay_requests(
        requests, log, _load_vocabulary(spark, data_dir)
    )


def feedback_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unvalidated client timestamps per day that are unparseable, late, in the future or out of order."""
    return compute_lateness(read_table(spark, data_dir, "feedback_log"))

"""Queries that replay a full table through a streaming job, with restarts, and return the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playloom.plans.dataset import publish_dataset
from playloom.plans.serving import VocabularyStore, merge_events, session_table
from playloom.queries.dataset import PUBLICATION_RUN
from playloom.queries.feedback import reload_if_present
from playloom.queries.monitoring import compute_history_baseline
from playloom.session import new_temp_location
from playloom.sources.location import Location
from playloom.sources.tables import read_table
from playloom.streaming.feedback_log import FeedbackLogJob
from playloom.streaming.intake import SessionIntakeJob
from playloom.streaming.model_inputs import ModelInputsJob
from playloom.streaming.monitoring import FeedbackStatsJob, HourlyDriftJob
from playloom.streaming.replay import NUM_DELIVERIES, replay
from playloom.streaming.session_state import OnlineFeaturesJob, SessionStateJob
from playloom.streaming.visits import IdleSessionsJob


def _prepare_serving_root(spark: SparkSession, data_dir: str) -> Location:
    root = new_temp_location(spark, "serving")
    reload_if_present(
        VocabularyStore(root), read_table(spark, data_dir, "model_vocabs")
    )
    return root


def _run_model_inputs_job(
    root: Location, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    sessions = session_table(root)
    merge_events(read_table(root.spark, data_dir, "feedback_log"), sessions)
    job = ModelInputsJob(root, sessions)
    replay(read_table(root.spark, data_dir, "rec_requests"), job.start, deliveries)
    return job.result().drop("computed_at", "batch_id")


def stream_feedback_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all posts and return the Parquet log, with one enriched row per accepted post, including its batch."""
    job = FeedbackLogJob(new_temp_location(spark, "feedback-log"))
    replay(read_table(spark, data_dir, "feedback_posts"), job.start)
    return job.result()


def serve_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, return its session's latest event encoded with the serving vocabulary, or an error."""
    return _run_model_inputs_job(_prepare_serving_root(spark, data_dir), data_dir).drop(
        "vocab_version"
    )


def serve_dataset_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new dataset, switch serving to its vocabulary, and return one response per request."""
    root = _prepare_serving_root(spark, data_dir)
    dataset = publish_dataset(
        read_table(spark, data_dir, "plays"), root, PUBLICATION_RUN
    )
    VocabularyStore(root).serve_dataset(dataset.version, PUBLICATION_RUN)
    return _run_model_inputs_job(root, data_dir, deliveries=1)


def stream_session_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live session's latest event by arrival order and its event count, updated incrementally."""
    job = SessionStateJob(new_temp_location(spark, "session-state"))
    replay(read_table(spark, data_dir, "feedback_log"), job.start)
    return job.result()


def stream_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live session's model input, updated incrementally from the raw posts."""
    job = OnlineFeaturesJob(_prepare_serving_root(spark, data_dir))
    replay(read_table(spark, data_dir, "feedback_posts"), job.start)
    return job.result()


def stream_feedback_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the running totals of log files, events and tracks."""
    job = FeedbackStatsJob(new_temp_location(spark, "feedback-stats"))
    replay(read_table(spark, data_dir, "feedback_log"), job.start)
    return job.result()


def stream_hourly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly drift scores for live traffic against the training baseline."""
    job = HourlyDriftJob(
        new_temp_location(spark, "hourly-drift"),
        compute_history_baseline(spark, data_dir),
    )
    replay(read_table(spark, data_dir, "feedback_log"), job.start)
    return job.result()


def stream_idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sessions into visits at inactivity gaps of more than 30 minutes and return each visit's final state."""
    job = IdleSessionsJob(new_temp_location(spark, "visits"))
    replay(
        read_table(spark, data_dir, "feedback_log"),
        job.start,
        in_order_of="ingested_at",
    )
    return job.result()


def stream_session_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of accepted and rejected raw sessions and of stored plays."""
    job = SessionIntakeJob(new_temp_location(spark, "intake"))
    replay(read_table(spark, data_dir, "raw_sessions"), job.start)
    return job.result()

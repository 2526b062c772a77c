"""Training dataset queries for session parsing, filtering, indexing, splitting and publishing."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, size, when
from pyspark.sql.types import StructType

from playloom.config import DatasetParams, Run
from playloom.operators import relations, sequences, splits, support_reports
from playloom.operators.model_inputs import load_latest_vocabulary
from playloom.operators.staging import ensure_parallelism
from playloom.operators.support import flatten, is_engaged, build_filtered_sessions
from playloom.plans.dataset import TABLE_COUNT_KEYS, build_dataset, publish_dataset
from playloom.plans.exports import describe_export, export_vocabularies
from playloom.plans.history import (
    merge_feedback,
    rebuild_with_feedback,
    with_feedback_flag,
)
from playloom.plans.raw_files import CHUNK_PREFIX, load_session_chunks
from playloom.session import new_temp_location
from playloom.sources.objects import read_objects
from playloom.sources.tables import read_table, create_small_table

SWEPT_SUPPORTS = (2, 5, 10, 20)

# A fixed timestamp keeps the version name and run ID of ``publish_dataset_version`` deterministic.
PUBLICATION_RUN = Run(datetime(2026, 3, 15, 6, 30, tzinfo=timezone.utc))

_ORDER_AND_RATIO = ("pos", "playratio")
_MANIFEST_SCHEMA = (
    "version_id string, run_id string, min_session_length int, max_session_length int, min_item_support int, "
    "min_user_sessions int, skip_ratio_threshold double, test_fraction double, holdout_fraction double, "
) + ", ".join(f"{name} bigint" for name in TABLE_COUNT_KEYS.values())


def _load_filtered_session_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return splits.stage_session_keys(
        build_filtered_sessions(read_table(spark, data_dir, "plays"))
    )


def build_session_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: publish a dataset version from raw sessions and return its encoded train/test sequences."""
    return build_dataset(
        read_table(spark, data_dir, "raw_sessions"),
        new_temp_location(spark, "dataset"),
        Run(),
    ).sequences()


def build_dataset_from_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job directly on ingested session chunks, tolerating corrupt chunks and schema differences."""
    root = new_temp_location(spark, "dataset")
    run = Run()
    raw_sessions = load_session_chunks(
        read_objects(spark, data_dir, "session_chunks", CHUNK_PREFIX), root, run
    )
    return build_dataset(raw_sessions, root, run).sequences()


def parse_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw session into its user, timestamp and track count, or a rejection reason if it is invalid."""
    accepted = col("reject_reason").isNull()
    parsed_columns = {
        "user_id": col("user_id"),
        "ts": col("ts"),
        "num_tracks": size("tracks").cast("bigint"),
    }
    return relations.parse_sessions(
        ensure_parallelism(read_table(spark, data_dir, "raw_sessions"))
    ).select(
        "session_id",
        accepted.alias("accepted"),
        *(
            when(accepted, column).alias(name)
            for name, column in parsed_columns.items()
        ),
        "reject_reason",
    )


def explode_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid raw sessions into one row per play, with its position, play ratio and skip flag."""
    return relations.explode_session_plays(
        relations.parse_sessions(
            ensure_parallelism(read_table(spark, data_dir, "raw_sessions"))
        )
    )


def engaged_session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count engaged plays per session and flag sessions that are too short or too long for training."""
    return support_reports.compute_session_lengths(read_table(spark, data_dir, "plays"))


def track_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, skips and users per track and flag tracks that meet the minimum support for training."""
    return support_reports.track_support(read_table(spark, data_dir, "plays"))


def user_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per user and flag users with enough usable sessions; the rest remain cold-start users."""
    return support_reports.compute_user_support(read_table(spark, data_dir, "plays"))


def support_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter plays for training, dropping rare tracks, short sessions and low-activity users in up to five passes."""
    return flatten(
        build_filtered_sessions(
            read_table(spark, data_dir, "plays"), details=_ORDER_AND_RATIO
        )
    )


def support_filter_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the support filter to convergence and return the largest set of plays that meets every threshold."""
    convergence_params = DatasetParams(max_passes=None)
    return flatten(
        build_filtered_sessions(
            read_table(spark, data_dir, "plays"), convergence_params, _ORDER_AND_RATIO
        )
    )


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays, sessions, tracks and users remaining after each stage of the support filter."""
    return support_reports.compute_filter_funnel(read_table(spark, data_dir, "plays"))


def pruned_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained sessions with their lengths before and after filtering."""
    return build_filtered_sessions(read_table(spark, data_dir, "plays")).select(
        *splits.SESSION_KEYS,
        "num_tracks",
        "engaged_length",
        size("plays").cast("bigint").alias("kept_length"),
    )


def support_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training set and vocabulary sizes across minimum track support thresholds."""
    return support_reports.sweep_support_thresholds(
        read_table(spark, data_dir, "plays"), SWEPT_SUPPORTS
    )


def build_vocabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense, 1-based index to each track (``item``) and ``user`` retained after filtering."""
    vocabularies = sequences.build_vocabularies(
        build_filtered_sessions(read_table(spark, data_dir, "plays"))
    )
    items, users = (
        vocabulary.frame.select(lit(kind), "*").toDF("kind", "raw_id", "idx")
        for kind, vocabulary in (
            ("item", vocabularies.items),
            ("user", vocabularies.users),
        )
    )
    return items.unionByName(users)


def encode_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode engaged plays for serving, dropping out-of-vocabulary tracks and mapping unknown users to index 0."""
    plays = read_table(spark, data_dir, "plays")
    vocabularies = sequences.Vocabularies(
        items=load_latest_vocabulary(
            read_table(spark, data_dir, "model_vocabs")
        ).entries,
        users=sequences.build_vocabulary(
            build_filtered_sessions(plays), "user_id", "user_idx"
        ),
    )
    return sequences.encode_plays(
        plays.filter(is_engaged(DatasetParams())), vocabularies
    )


def build_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ordered arrays of item indexes and cleaned play ratios for each retained session."""
    sessions = build_filtered_sessions(
        read_table(spark, data_dir, "plays"), details=_ORDER_AND_RATIO
    )
    return sequences.build_sequences(sessions, sequences.build_vocabularies(sessions))


def holdout_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with retained sessions, flagging the exact 15% held out from training."""
    keys = _load_filtered_session_keys(spark, data_dir)
    users = keys.groupBy("user_id").agg(count("*").alias("session_count"))
    return users.withColumn("held_out", splits.is_held_out(keys))


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign held-out users' sessions to test and split the other retained sessions 80/20 by time."""
    keys = _load_filtered_session_keys(spark, data_dir)
    return keys.withColumn("split", splits.build_split_column(keys))


def split_with_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split chronologically with a one-day gap, so no recent test session starts right after the training period."""
    return splits.with_gap(chronological_split(spark, data_dir))


def approx_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split at a cutoff time near the 80th percentile, avoiding a global sort when exact sizes are not needed."""
    return splits.split_at_cut_time(_load_filtered_session_keys(spark, data_dir))


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's time range, user overlap with the training set, and tracks unseen in training."""
    return splits.audit_leakage(
        splits.split_sessions(read_table(spark, data_dir, "plays"))
    )


def publish_dataset_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the flat listening history as a dataset version and return its manifest as one row."""
    plays = read_table(spark, data_dir, "plays")
    manifest = publish_dataset(
        plays, new_temp_location(spark, "dataset"), PUBLICATION_RUN
    ).manifest
    fields = {**manifest, **manifest["params"], **manifest["stats"]}
    schema = StructType.fromDDL(_MANIFEST_SCHEMA)
    return create_small_table(spark, [[fields[name] for name in schema.names]], schema)


def export_dataset_vocabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a dataset version, export each vocabulary as a JSON object, then read back and summarize each file."""
    root = new_temp_location(spark, "dataset")
    version = publish_dataset(
        read_table(spark, data_dir, "plays"), root, PUBLICATION_RUN
    ).version
    export_vocabularies(root, version, root / "export")
    return describe_export(root / "export", version)


def merge_feedback_into_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert live sessions into the stored listening history and return all plays, tagged by source."""
    plays, log = (
        read_table(spark, data_dir, name) for name in ("plays", "feedback_log")
    )
    return merge_feedback(plays, log, new_temp_location(spark, "history")).drop(
        "from_feedback"
    )


def rebuild_dataset_with_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new dataset version from history and live sessions after a drift alert, and return its sequences."""
    plays, log = (
        read_table(spark, data_dir, name) for name in ("plays", "feedback_log")
    )
    root = new_temp_location(spark, "rebuild")
    return with_feedback_flag(
        rebuild_with_feedback(plays, log, root, Run()).sequences(), root
    )

"""Train/test splitting of sessions without leaking future data or holdout users into training.

The user and time cutoffs are computed from the session keys alone and then applied as predicates, so assigning a
split never shuffles or joins the sessions and their plays.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    md5,
    percentile_approx,
    try_subtract,
    when,
)

from playloom.config import DatasetParams
from playloom.functions.times import DAY_SECONDS
from playloom.operators.ordering import top_n_predicate
from playloom.operators.staging import checkpoint, stage
from playloom.operators.support import build_filtered_sessions

TRAIN = "train"
TEST_RECENT = "test_recent"
TEST_HOLDOUT = "test_holdout"
GAP = "gap"

SESSION_KEYS = ("session_id", "user_id", "ts")


def _to_exact_fraction(fraction: float) -> Fraction:
    """Convert to an exact decimal fraction. As a float, 0.15 times a count can fall just short of an integer."""
    return Fraction(str(fraction))


def is_held_out(sessions: DataFrame, params: DatasetParams = DatasetParams()) -> Column:
    """Return a ``user_id`` predicate that selects exactly the holdout fraction of users, sampled by a seeded hash."""
    users = stage(sessions.select("user_id").distinct())
    user_hash = md5(concat(lit(f"{params.seed}:"), col("user_id").cast("string")))
    return top_n_predicate(
        users.frame,
        [user_hash, col("user_id")],
        math.floor(_to_exact_fraction(params.holdout_fraction) * users.rows),
    )


def _split_label(held_out: Column, before_cutoff: Column) -> Column:
    return (
        when(held_out, TEST_HOLDOUT).when(before_cutoff, TRAIN).otherwise(TEST_RECENT)
    )


def build_split_column(
    keys: DataFrame, params: DatasetParams = DatasetParams()
) -> Column:
    """Build the split label: holdout users go to test, and the remaining sessions get an exact chronological split."""
    held_out = is_held_out(keys, params)
    candidates = keys.filter(~held_out)
    train_size = math.floor(
        (1 - _to_exact_fraction(params.test_fraction)) * candidates.count()
    )
    return _split_label(
        held_out,
        top_n_predicate(candidates, [col("ts"), col("session_id")], train_size),
    )


def stage_session_keys(sessions: DataFrame) -> DataFrame:
    """Checkpoint only the columns that determine the split, since they are scanned several times."""
    return checkpoint(sessions.select(*SESSION_KEYS))


def split_sessions(
    plays: DataFrame,
    params: DatasetParams = DatasetParams(),
    details: Sequence[str] = (),
) -> DataFrame:
    """Return the sessions from ``build_filtered_sessions`` with a ``split`` column."""
    sessions = build_filtered_sessions(plays, params, details)
    return sessions.withColumn(
        "split", build_split_column(stage_session_keys(sessions), params)
    )


def training(sessions: DataFrame) -> DataFrame:
    return sessions.filter(col("split") == TRAIN)


def _get_training_end_ts(sessions: DataFrame) -> Column:
    return lit(training(sessions).agg(F.max("ts")).first()[0]).cast("bigint")


def with_gap(sessions: DataFrame, gap_seconds: int = DAY_SECONDS) -> DataFrame:
    """Relabel recent test sessions starting within the gap after training as ``gap`` (neither train nor test)."""
    since_training = try_subtract(col("ts"), _get_training_end_ts(sessions))
    in_gap = (col("split") == TEST_RECENT) & (since_training < gap_seconds)
    return sessions.withColumn("split", when(in_gap, GAP).otherwise(col("split")))


def split_at_cut_time(
    keys: DataFrame, params: DatasetParams = DatasetParams(), accuracy: int = 10_000
) -> DataFrame:
    """Split at an approximate time quantile, ``cut_ts`` (rank error at most ``1 / accuracy``). Ties share a split."""
    held_out = is_held_out(keys, params)
    cutoff = (
        keys.filter(~held_out)
        .agg(percentile_approx("ts", 1.0 - params.test_fraction, accuracy))
        .first()[0]
    )
    cut_ts = lit(cutoff).cast("bigint")
    return keys.withColumns(
        {"split": _split_label(held_out, col("ts") < cut_ts), "cut_ts": cut_ts}
    )


def _count_training_overlap(
    sessions: DataFrame, ids: Column, total_col: str, overlap_col: str
) -> DataFrame:
    occurrences = sessions.select("split", ids.alias("id")).distinct()
    splits = occurrences.groupBy("id").agg(collect_list("split").alias("splits"))
    return (
        splits.select(
            array_contains("splits", TRAIN).alias("trained"),
            explode("splits").alias("split"),
        )
        .groupBy("split")
        .agg(count("*").alias(total_col), count_if("trained").alias(overlap_col))
    )


def audit_leakage(sessions: DataFrame) -> DataFrame:
    """Report each split's size, time range, user overlap with training, and number of tracks unseen in training."""
    sessions = checkpoint(
        sessions.select("split", "user_id", "ts", col("plays.track_id").alias("tracks"))
    )
    session_stats = sessions.groupBy("split").agg(
        count("*").alias("session_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count_if(col("ts") < _get_training_end_ts(sessions)).alias("early_sessions"),
    )
    user_overlap = _count_training_overlap(
        sessions, col("user_id"), "user_count", "users_in_train"
    )
    track_overlap = _count_training_overlap(
        sessions, explode("tracks"), "track_count", "tracks_in_train"
    )
    return (
        session_stats.join(user_overlap, "split")
        .join(track_overlap, "split")
        .select(
            "split",
            "session_count",
            "user_count",
            "track_count",
            "first_ts",
            "last_ts",
            "users_in_train",
            (col("track_count") - col("tracks_in_train")).alias("cold_tracks"),
            "early_sessions",
        )
    )

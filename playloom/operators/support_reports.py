"""Reports that explain what the support filter keeps and why."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    when,
)

from playloom.config import DatasetParams
from playloom.operators.joins import lookup
from playloom.operators.staging import deal_out
from playloom.operators.support import (
    apply_support_filter,
    is_engaged,
    iter_support_passes,
    usable_sessions,
)
from playloom.session import run_in_parallel
from playloom.sources.tables import create_small_table

_COUNTS_SCHEMA = (
    "play_count bigint, session_count bigint, track_count bigint, user_count bigint"
)


def compute_session_lengths(
    plays: DataFrame, params: DatasetParams = DatasetParams()
) -> DataFrame:
    """Count each session's total and engaged plays, and classify it as ``short``, ``long`` or ``kept``."""
    length = col("engaged_length")
    status = when(length < params.min_session_length, "short").when(
        length > params.max_session_length, "long"
    )
    return (
        plays.groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min("ts").alias("ts"),
            count("*").alias("num_tracks"),
            count_if(is_engaged(params)).alias("engaged_length"),
        )
        .withColumn("verdict", status.otherwise("kept"))
    )


def _mark_usable(plays: DataFrame, params: DatasetParams) -> DataFrame:
    """Flag engaged plays in sessions of valid length. Joins against the unusable sessions, as there are fewer."""
    unusable = (
        compute_session_lengths(plays, params)
        .filter(col("verdict") != "kept")
        .select("session_id", "verdict")
    )
    is_usable = is_engaged(params) & col("verdict").isNull()
    return lookup(plays, unusable, "session_id", "left").withColumn("usable", is_usable)


def track_support(
    plays: DataFrame, params: DatasetParams = DatasetParams()
) -> DataFrame:
    """Count each track's plays, skips, and supporting sessions and users before support filtering.

    Every play is grouped by track and user, and usable plays are also grouped by track and session. These composite
    keys spread popular tracks across tasks to avoid skew, and the partition count bounds the keys per task.
    """
    by_user = col("by_user")
    keys = ("track_id", "by_user", "user_id", "session_id")
    occurrences = (
        _mark_usable(plays, params)
        .withColumn(
            "by_user",
            explode(when(col("usable"), lit([True, False])).otherwise(lit([True]))),
        )
        .withColumn("user_id", when(by_user, col("user_id")))
        .withColumn("session_id", when(~by_user, col("session_id")))
        .select(*keys, "usable", (~is_engaged(params)).alias("skipped"))
    )
    count_conditions = {
        "play_count": by_user,
        "skip_count": col("skipped"),
        "support": by_user & col("usable"),
    }
    return (
        deal_out(occurrences, *keys, work_rows=2 * plays.count())
        .groupBy(*keys)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .groupBy("track_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            count("session_id").alias("support_sessions"),
            count(when(col("support") > 0, col("user_id"))).alias("support_users"),
        )
        .withColumn("supported", col("support") >= params.min_item_support)
    )


def compute_user_support(
    plays: DataFrame, params: DatasetParams = DatasetParams()
) -> DataFrame:
    """Count each user's total and usable sessions before support filtering."""
    return (
        _mark_usable(plays, params)
        .groupBy("user_id", "session_id")
        .agg(count_if("usable").alias("usable_plays"))
        .groupBy("user_id")
        .agg(
            count("*").alias("session_count"),
            count_if(col("usable_plays") > 0).alias("usable_sessions"),
            F.sum("usable_plays").alias("usable_plays"),
        )
        .withColumn("supported", col("usable_sessions") >= params.min_user_sessions)
    )


def _count(plays: DataFrame) -> tuple[int, int, int, int]:
    distinct_counts = (
        count_distinct(name) for name in ("session_id", "track_id", "user_id")
    )
    return tuple(plays.agg(count("*"), *distinct_counts).first())


def _count_nested(sessions: DataFrame) -> tuple[int, int, int, int]:
    """Like ``_count``, for sessions with nested plays. Counts first plays to avoid a distinct count of sessions."""
    plays = sessions.select(posexplode("plays").alias("place", "play"))
    distinct_counts = (
        count_distinct(f"play.{name}") for name in ("track_id", "user_id")
    )
    return tuple(
        plays.agg(count("*"), count_if(col("place") == 0), *distinct_counts).first()
    )


def compute_filter_funnel(
    plays: DataFrame, params: DatasetParams = DatasetParams()
) -> DataFrame:
    """Count the plays, sessions, tracks and users after each stage. Passes after convergence repeat the last counts."""
    passes = iter_support_passes(usable_sessions(plays, params), params)
    flat_jobs = [
        partial(_count, df) for df in (plays, plays.filter(is_engaged(params)))
    ]
    counts = run_in_parallel(
        plays.sparkSession,
        chain(flat_jobs, (partial(_count_nested, df) for df in passes)),
    )

    stages = ["input", "engaged", "length"]
    pass_count = (
        len(counts) - len(stages) if params.max_passes is None else params.max_passes
    )
    stages += [f"round_{n + 1}" for n in range(pass_count)]
    counts += counts[-1:] * (len(stages) - len(counts))
    rows = [
        (n, stages[n], *remaining, counts[max(n - 1, 0)][0] - remaining[0])
        for n, remaining in enumerate(counts)
    ]
    return create_small_table(
        plays.sparkSession,
        rows,
        f"stage_no int, stage string, {_COUNTS_SCHEMA}, removed_plays bigint",
    )


def sweep_support_thresholds(
    plays: DataFrame, thresholds: Sequence[int], params: DatasetParams = DatasetParams()
) -> DataFrame:
    """Compute the training set size for each track support threshold, reusing the initial shuffle and play counts."""
    usable = usable_sessions(plays, params)

    def compute_counts(threshold: int) -> tuple[int, ...]:
        return threshold, *_count_nested(
            apply_support_filter(usable, replace(params, min_item_support=threshold))
        )

    rows = run_in_parallel(
        plays.sparkSession,
        (partial(compute_counts, threshold) for threshold in thresholds),
    )
    return create_small_table(
        plays.sparkSession, rows, f"min_item_support int, {_COUNTS_SCHEMA}"
    )

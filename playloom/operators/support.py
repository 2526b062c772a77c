"""Iterative minimum-support filter that selects the plays suitable for training.

Plays are shuffled once, into one row per session. Overlong sessions are dropped first, so each row holds at most
``max_session_length`` plays. After that, a session's length is the size of its array and its partitioning is preserved:
a pass shuffles only a bounded number of occurrences per id, even for hot keys, plus each session's removals.
Each full pass is one job. Large histories are filtered incrementally using running counts: they are rewritten once to
drop rare tracks. Later steps change few sessions, so they read an id-only copy and store only those sessions as deltas.
"""

from __future__ import annotations

import itertools
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_min,
    array_repeat,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    inline,
    lit,
    min_by,
    size,
    struct,
    when,
)

from playloom.config import DatasetParams
from playloom.functions.numbers import nan_to_null
from playloom.functions.ratios import is_skip
from playloom.operators.joins import fits_broadcast, lookup
from playloom.operators.ordering import top_per_group
from playloom.operators.staging import (
    Staged,
    bounded_tasks,
    checkpoint,
    checkpoint_partitioned,
    stage,
)
from playloom.session import run_in_parallel

PLAY_DETAILS = ("pos", "playtime", "playratio")

# Play count at which incremental updates become faster than rewriting all sessions. Affects performance only.
AMEND_FROM_PLAYS = 2_000_000

# Number of deltas to union on read before compacting them into one. Affects performance only.
_MAX_AMENDMENTS = 12

# Returns the sessions after a pass. Lazy because it may trigger a job, and usually only the last pass is needed.
_LazyResult = Callable[[], DataFrame]

_PLAY_FIELDS = ("user_id", "ts", "pos", "track_id", "playtime", "playratio")
_MEASURES = ("playtime", "playratio")


@dataclass(frozen=True)
class UsableSessions:
    """Input to the filter passes, reusable across support thresholds: the sessions and their total play count."""

    frame: DataFrame
    plays: int
    track_counts: Staged | None
    """Play count per track, if the history is large enough for incremental filtering."""


def is_engaged(params: DatasetParams) -> Column:
    return ~is_skip(col("playratio"), params.skip_ratio_threshold)


def usable_sessions(
    plays: DataFrame, params: DatasetParams, details: Sequence[str] = ()
) -> UsableSessions:
    """Checkpoint one row per session of valid length, with ``num_tracks``, ``engaged_length`` and engaged ``plays``."""
    engaged = is_engaged(params)
    input_stats = Observation()
    output_stats = Observation()
    lengths = (
        plays.filter(engaged)
        .groupBy("session_id")
        .count()
        .observe(input_stats, F.sum("count").alias("plays"))
    )
    overlong = stage(
        lengths.filter(col("count") > params.max_session_length).select("session_id")
    )
    fields = [
        name for name in _PLAY_FIELDS if name in details or name not in PLAY_DETAILS
    ]
    play = struct(
        *(
            nan_to_null(col(name)).alias(name) if name in _MEASURES else name
            for name in fields
        )
    )
    # Build the struct before aggregating: inside ``collect_list`` it would bypass codegen and box every field.
    usable = (
        lookup(plays, overlong, "session_id", "left_anti", wide=True)
        .select("session_id", when(engaged, play).alias("play"))
        .groupBy("session_id")
        .agg(count("*").alias("num_tracks"), collect_list("play").alias("plays"))
        .withColumn("engaged_length", size("plays").cast("bigint"))
        .filter(col("engaged_length") >= params.min_session_length)
        .sortWithinPartitions("session_id")
        .observe(output_stats, F.sum("engaged_length").alias("plays"))
    )
    with bounded_tasks(plays.sparkSession, input_stats.get["plays"] or 0):
        return _build_usable_sessions(
            checkpoint_partitioned(usable), output_stats.get["plays"] or 0
        )


def _build_usable_sessions(sessions: DataFrame, plays: int) -> UsableSessions:
    counts = (
        sessions.select(_id_occurrences("plays", "track_id"))
        .groupBy("track_id")
        .count()
    )
    return UsableSessions(
        sessions, plays, stage(counts) if plays >= AMEND_FROM_PLAYS else None
    )


def _id_occurrences(plays: str, key: str) -> Column:
    """Explode a session's ids into one row per play for tracks, or one row per distinct user."""
    ids = col(f"{plays}.{key}")
    return explode(array_distinct(ids) if key == "user_id" else ids).alias(key)


def _remaining_plays(plays: Column, key: str) -> Column:
    return F.filter(plays, lambda play: ~array_contains("lost", play[key]))


def _remove_occurrences(
    sessions: DataFrame, occurrences: DataFrame, key: str
) -> DataFrame:
    """Remove plays matching ``occurrences``. Sessions are already partitioned by id, so only removals are shuffled."""
    removals = occurrences.groupBy("session_id").agg(collect_list(key).alias("lost"))
    plays = when(col("lost").isNull(), col("plays")).otherwise(
        _remaining_plays(col("plays"), key)
    )
    return (
        sessions.join(removals.hint("merge"), "session_id", "left")
        .withColumn("plays", plays)
        .drop("lost")
    )


def _remove_rare_ids(sessions: DataFrame, key: str, min_support: int) -> DataFrame:
    """Remove the plays of ids that occur fewer than ``min_support`` times.

    Each task shuffles at most ``min_support`` occurrences per id, which is enough to show that it is frequent. All
    occurrences of a rare id are retained, and they identify the sessions to update.
    """
    occurrences = sessions.select("session_id", _id_occurrences("plays", key))
    rare_occurrences = (
        top_per_group(occurrences, [key], [col(key)], min_support, "place")
        .withColumn("mentions", count("*").over(Window.partitionBy(key)))
        .filter(col("mentions") < min_support)
    )
    return _remove_occurrences(sessions, rare_occurrences, key)


def _run_full_pass(sessions: DataFrame, params: DatasetParams) -> tuple[DataFrame, int]:
    """Run one filter pass that rewrites all sessions. Return the remaining sessions and their play count."""
    length, stats = size("plays"), Observation()
    supported = _remove_rare_ids(sessions, "track_id", params.min_item_support)
    filtered = _remove_rare_ids(
        supported.filter(length >= params.min_session_length),
        "user_id",
        params.min_user_sessions,
    )
    sessions = checkpoint_partitioned(
        filtered.filter(length > 0).observe(stats, F.sum(length).alias("plays"))
    )
    return sessions, stats.get["plays"] or 0


def _remove_rare_tracks(
    usable: UsableSessions, params: DatasetParams
) -> tuple[DataFrame, int]:
    """Return all sessions with rare tracks removed, and the play count of those that still meet the minimum length."""
    rare_tracks = usable.track_counts.frame.filter(
        col("count") < params.min_item_support
    ).select("track_id")
    occurrences = usable.frame.select(
        "session_id", _id_occurrences("plays", "track_id")
    )
    sessions = _remove_occurrences(
        usable.frame,
        lookup(occurrences, rare_tracks, "track_id", "left_semi", wide=True),
        "track_id",
    )
    length, stats = size("plays"), Observation()
    play_count = F.sum(when(length >= params.min_session_length, length)).alias("plays")
    return (
        checkpoint_partitioned(sessions.observe(stats, play_count)),
        stats.get["plays"] or 0,
    )


def _ids(sessions: DataFrame) -> DataFrame:
    """Select each session's ``track_id`` array and distinct ``users``, plus per-play ``user_id`` if multi-user."""
    ids = sessions.select("session_id", "plays.track_id", "plays.user_id")
    ids = ids.withColumn("users", array_distinct("user_id"))
    return ids.withColumn("user_id", when(size("users") > 1, col("user_id")))


def _find_rare_ids(
    counts: Staged, amendments: list[DataFrame], key: str, min_support: int
) -> Staged:
    """Find ids whose count is positive but below ``min_support`` after subtracting the deltas in ``amendments``."""
    current_counts = counts.frame
    if amendments:
        removed_ids = reduce(
            DataFrame.union,
            (delta.select(explode(f"gone_{key}").alias(key)) for delta in amendments),
        )
        removed_counts = removed_ids.groupBy(key).agg(count("*").alias("gone"))
        current_counts = lookup(
            counts, removed_counts, key, "left", skewed=False, wide=True
        )
        current_counts = current_counts.withColumn(
            "count", col("count") - coalesce("gone", lit(0))
        )
    return stage(
        current_counts.filter(col("count").between(1, min_support - 1)).select(
            col(key).alias("id")
        )
    )


def _compute_delta(
    ids: DataFrame,
    prior_deltas: list[DataFrame],
    rare_ids: Staged,
    key: str,
    min_length: int,
) -> DataFrame:
    """Compute the next step's delta for sessions that contain one of ``rare_ids`` or have become too short.

    Each row has the stored ``plays``, the remaining plays (``left``) and the ids removed in this step (``gone_*``).
    """
    before = col("before")
    remaining = col("left")
    join_args = (broadcast(rare_ids.frame), "id", "left_semi")
    affected = ids.select(
        "*", explode("users" if key == "user_id" else key).alias("id")
    ).join(*join_args)
    users = coalesce("user_id", array_repeat(get("users", 0), size("track_id")))
    plays = arrays_zip("track_id", users.alias("user_id"))
    versions = [
        affected.select("session_id", plays.alias("plays"), plays.alias("left"), "id")
    ]
    if prior_deltas:
        updated = reduce(DataFrame.union, prior_deltas).select(
            "session_id", "plays", remaining
        )
        versions.append(
            updated.withColumn("id", _id_occurrences("plays", key))
            .join(*join_args)
            .select(versions[0].columns)
        )
    if key == "track_id":
        short_sessions = prior_deltas[-1].filter(
            size(remaining).between(1, min_length - 1)
        )
        versions.append(
            short_sessions.select("session_id", "plays", remaining, lit(None))
        )
    latest = min_by(remaining, size(remaining)).alias("before")
    is_long_enough = size(_remaining_plays(before, key)) >= (
        min_length if key == "track_id" else 0
    )
    removed_plays = F.filter(
        before, lambda play: (size(remaining) == 0) | array_contains("lost", play[key])
    )
    return (
        reduce(DataFrame.union, versions)
        .groupBy("session_id")
        .agg(first("plays").alias("plays"), latest, collect_list("id").alias("lost"))
        .withColumn(
            "left",
            when(is_long_enough, _remaining_plays(before, key)).otherwise(
                F.slice(before, 1, 0)
            ),
        )
        .withColumn("gone_track_id", removed_plays["track_id"])
        .withColumn("gone_user_id", array_except("before.user_id", "left.user_id"))
        .drop("before", "lost")
    )


def _apply_deltas(stored: DataFrame, amendments: list[DataFrame]) -> DataFrame:
    """Apply each stored session's latest delta, removing the tracks and users that have no remaining plays in it."""
    removed_ids = struct(
        *(
            array_except(f"plays.{key}", f"left.{key}").alias(key)
            for key in ("track_id", "user_id")
        )
    )
    removals = (
        reduce(DataFrame.union, amendments)
        .groupBy("session_id")
        .agg(min_by(removed_ids, size("left")).alias("lost"))
    )

    def is_retained(play: Column) -> Column:
        return ~array_contains("lost.track_id", play.track_id) & ~array_contains(
            "lost.user_id", play.user_id
        )

    plays = when(col("lost").isNull(), col("plays")).otherwise(
        F.filter("plays", is_retained)
    )
    sessions = lookup(stored, removals, "session_id", "left", skewed=False, wide=True)
    return sessions.withColumn("plays", plays).drop("lost").filter(size("plays") > 0)


def _iter_incremental_passes(
    usable: UsableSessions, params: DatasetParams
) -> Iterator[tuple[_LazyResult, int]]:
    """Yield the same results as repeated ``_run_full_pass`` calls, as long as the newly rare ids can be broadcast.

    Occurrences are counted once. Each step shuffles only the removed occurrences and the sessions that it changes.
    Sessions in earlier deltas are not reshuffled, nor are the counts as long as the removals can be broadcast.
    """
    thresholds = {
        "user_id": params.min_user_sessions,
        "track_id": params.min_item_support,
    }
    (stored, play_count), min_length = (
        _remove_rare_tracks(usable, params),
        params.min_session_length,
    )
    ids = checkpoint(_ids(stored))
    stored = stored.filter(size("plays") >= min_length)
    is_short = size("track_id") < min_length
    supported = usable.track_counts.frame.filter(
        col("count") >= params.min_item_support
    )
    decrements = ids.filter(is_short).select(explode("track_id"), lit(-1))
    count_dfs = (
        ids.filter(~is_short)
        .select(explode("users").alias("user_id"))
        .groupBy("user_id")
        .count(),
        supported.union(decrements)
        .groupBy("track_id")
        .agg(F.sum("count").alias("count")),
    )
    counts = run_in_parallel(
        stored.sparkSession, (partial(stage, df) for df in count_dfs)
    )
    deltas = []
    for (key, min_support), id_counts in itertools.cycle(
        zip(thresholds.items(), counts)
    ):
        rare_ids = _find_rare_ids(id_counts, deltas, key, min_support)
        if not fits_broadcast(rare_ids, wide=True):
            return
        delta = _compute_delta(ids.filter(~is_short), deltas, rare_ids, key, min_length)
        removal_stats = Observation()
        delta = stage(
            delta.observe(removal_stats, F.sum(size("gone_track_id")).alias("plays"))
        )
        if len(deltas) == _MAX_AMENDMENTS:
            deltas = [stage(reduce(DataFrame.union, deltas)).frame]
        deltas = [*deltas, delta.frame]
        play_count = play_count - (removal_stats.get["plays"] or 0)
        if key == "user_id":
            yield partial(_apply_deltas, stored, deltas), play_count


def _iter_passes(
    usable: UsableSessions, params: DatasetParams
) -> Iterator[tuple[_LazyResult, int]]:
    while True:
        lazy_result = _known(usable.frame)
        for lazy_result, play_count in (
            _iter_incremental_passes(usable, params) if usable.track_counts else ()
        ):
            yield lazy_result, play_count
        sessions, play_count = _run_full_pass(lazy_result(), params)
        yield _known(sessions), play_count
        usable = _build_usable_sessions(sessions, play_count)


def _known(sessions: DataFrame) -> _LazyResult:
    return lambda: sessions


def _iter_until_converged(
    usable: UsableSessions, params: DatasetParams
) -> Iterator[_LazyResult]:
    previous_count = None
    yield _known(usable.frame)
    for lazy_result, play_count in itertools.islice(
        _iter_passes(usable, params), params.max_passes
    ):
        if play_count == previous_count:
            return
        previous_count = play_count
        yield lazy_result


def iter_support_passes(
    usable: UsableSessions, params: DatasetParams
) -> Iterator[DataFrame]:
    """Yield the ``usable`` sessions, followed by the sessions remaining after each pass.

    A pass removes rare tracks, then short sessions, then users with too few sessions. Iteration stops after
    ``params.max_passes``, or as soon as a pass changes nothing.
    """
    return (lazy_result() for lazy_result in _iter_until_converged(usable, params))


def apply_support_filter(usable: UsableSessions, params: DatasetParams) -> DataFrame:
    """Return the sessions after the final pass, each with the minimum ``user_id`` and ``ts`` of its plays."""
    sessions = deque(_iter_until_converged(usable, params), maxlen=1).pop()()
    return sessions.withColumns(
        {"user_id": array_min("plays.user_id"), "ts": array_min("plays.ts")}
    )


def build_filtered_sessions(
    plays: DataFrame,
    params: DatasetParams = DatasetParams(),
    details: Sequence[str] = (),
) -> DataFrame:
    """Build support-filtered sessions: ``session_id, user_id, ts, num_tracks, engaged_length`` and retained ``plays``.

    ``num_tracks`` and ``engaged_length`` describe the session before filtering. Each play has its user, timestamp and
    track, plus only the requested ``PLAY_DETAILS``, because Spark can't prune unused fields through a checkpoint.
    """
    return apply_support_filter(usable_sessions(plays, params, details), params)


def flatten(sessions: DataFrame) -> DataFrame:
    """Explode sessions into one row per play, with the play's own user and timestamp."""
    return sessions.select("session_id", inline("plays"))

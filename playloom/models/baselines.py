"""Popularity and track-neighbor baselines for next-track prediction, used to benchmark trained models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
)

from playloom.models.neighbors import track_neighbors
from playloom.models.next_track import LIST_LENGTH, ordered_tracks
from playloom.operators.feedback import get_latest_events
from playloom.operators.joins import lookup, split_hot_keys
from playloom.operators.splits import TEST_HOLDOUT, TEST_RECENT, training
from playloom.operators.staging import bounded_tasks, checkpoint, checkpoint_partitioned
from playloom.session import run_in_parallel
from playloom.sources.tables import create_small_table

LIVE = "live"
COHORTS = (TEST_RECENT, TEST_HOLDOUT, LIVE)

_SCORE_SCHEMA = (
    "recommender string, cohort string, target_count bigint, hit_count bigint, listed_tracks bigint, "
    "hit_rate double, mrr double"
)


def build_track_transitions(sessions: DataFrame, log: DataFrame) -> DataFrame:
    """Return one row per transition from ``track_id`` to ``next_id`` for each ``cohort`` of test and live sessions."""
    test_df = sessions.filter(col("split").isin(TEST_RECENT, TEST_HOLDOUT)).select(
        "split", ordered_tracks()
    )
    live_df = get_latest_events(log, ["prefix_track_ids"]).select(
        lit(LIVE), array_compact("prefix_track_ids")
    )
    plays = (
        test_df.union(live_df)
        .toDF("cohort", "tracks")
        .select("*", posexplode("tracks").alias("place", "track_id"))
    )
    return plays.select(
        "cohort", "track_id", get("tracks", col("place") + 1).alias("next_id")
    ).dropna()


def score_baselines(
    sessions: DataFrame, log: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Compute the hit rate, mean reciprocal rank and distinct recommended track count per recommender and cohort.

    Both baselines are fit on training sessions only: ``popular`` always recommends the most played tracks, and
    ``neighbors`` those nearest to the previous track. Each track's neighbors are stored as one array, which is searched
    for the transition's next track. Hot keys are spread across tasks, and the task count scales with the number of
    plays to keep task size bounded.
    """
    session_lengths = (
        sessions.select(size("plays"))
        .union(log.select(size("prefix_track_ids")))
        .toDF("length")
    )
    with bounded_tasks(
        sessions.sparkSession, session_lengths.agg(F.sum("length")).first()[0] or 0
    ):
        return _compute_scores(sessions, log, length)


def _join_neighbors(transitions: DataFrame, neighbor_lists: DataFrame) -> DataFrame:
    """Left-join ``neighbors`` onto transitions. The lists stay partitioned by track, except those of hot keys."""
    (regular_transitions, regular_lists), hot = split_hot_keys(
        [transitions, neighbor_lists], "track_id", keys_from=transitions
    )
    joined = regular_transitions.join(regular_lists, "track_id", "left")
    return joined.unionByName(lookup(*hot, "track_id", "left")) if hot else joined


def _compute_scores(sessions: DataFrame, log: DataFrame, length: int) -> DataFrame:
    play_counts = (
        training(sessions)
        .select(explode("plays.track_id").alias("track_id"))
        .groupBy("track_id")
        .count()
    )
    ranked = sort_array(collect_list(struct("neighbor_rank", "neighbor_id")))[
        "neighbor_id"
    ].alias("neighbors")
    transitions, neighbors, popular_ids = run_in_parallel(
        sessions.sparkSession,
        [
            lambda: checkpoint(build_track_transitions(sessions, log)),
            lambda: track_neighbors(sessions, length),
            lambda: [
                row["track_id"]
                for row in play_counts.orderBy(desc("count"), "track_id").take(length)
            ],
        ],
    )
    neighbor_lists = checkpoint_partitioned(neighbors.groupBy("track_id").agg(ranked))

    def aggregate_hits(df: DataFrame, rank: Column) -> DataFrame:
        return df.groupBy("cohort").agg(
            count("*"), count_if(rank > 0), F.sum(try_divide(lit(1), rank))
        )

    # Encode cohorts as boolean columns so each neighbor list is joined once rather than once per cohort.
    cohort_flags = transitions.groupBy("track_id").agg(
        *(bool_or(col("cohort") == name).alias(name) for name in COHORTS)
    )
    recommendations = cohort_flags.join(neighbor_lists, "track_id").select(
        *COHORTS, explode("neighbors").alias("next_id")
    )
    distinct_tracks = recommendations.groupBy("next_id").agg(
        *(bool_or(name).alias(name) for name in COHORTS)
    )
    coverage = distinct_tracks.agg(
        *(count_if(name).alias(name) for name in COHORTS)
    ).unpivot([], COHORTS, "cohort", "listed")
    popularity_rank = array_position(
        lit(popular_ids).cast("array<bigint>"), col("next_id")
    )
    neighbor_hits = aggregate_hits(
        _join_neighbors(transitions, neighbor_lists),
        array_position("neighbors", col("next_id")),
    )
    totals = {
        "popular": aggregate_hits(transitions, popularity_rank).withColumn(
            "listed", lit(len(popular_ids))
        ),
        "neighbors": neighbor_hits.join(coverage, "cohort", "left"),
    }
    rows = []
    for recommender, totals_df in totals.items():
        by_cohort = {
            cohort: [value or 0 for value in values]
            for cohort, *values in totals_df.collect()
        }
        for cohort in COHORTS:
            target_count, hit_count, reciprocal_rank_sum, track_count = by_cohort.get(
                cohort, (0, 0, 0, 0)
            )
            rates = (
                (hit_count / target_count, reciprocal_rank_sum / target_count)
                if target_count
                else (None, None)
            )
            rows.append(
                (recommender, cohort, target_count, hit_count, track_count, *rates)
            )
    return create_small_table(sessions.sparkSession, rows, _SCORE_SCHEMA)

"""Content-based recommendations from audio features, which require no listening history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    sqrt,
)

from playloom.functions.vectors import aggregate_elementwise
from playloom.models.search import find_nearest_neighbors
from playloom.operators.feedback import get_latest_events
from playloom.operators.joins import lookup
from playloom.operators.ordering import running_count, top_per_group
from playloom.operators.rules import CATALOG_RULES
from playloom.operators.staging import checkpoint, stage
from playloom.sources.tables import AUDIO_FEATURES

NUM_NEIGHBORS = 20


def build_track_vectors(audio_features: DataFrame) -> DataFrame:
    """Average each track's valid, complete feature rows and return ``track_id, vector``."""
    valid_df = (
        CATALOG_RULES["audio_features"]
        .clean(audio_features)
        .dropna(subset=["track_id", *AUDIO_FEATURES])
    )
    return valid_df.groupBy("track_id").agg(
        array(*map(avg, AUDIO_FEATURES)).alias("vector")
    )


def prune_duplicate_vectors(
    tracks: DataFrame, k: int, exclusions: DataFrame | None
) -> DataFrame:
    """Cap the tracks sharing a vector at ``k`` plus the largest number of them that any one query excludes.

    Duplicates are equidistant from every query, so the cap keeps search cost independent of the group's size.
    """
    if exclusions is None:
        return top_per_group(tracks, ["vector"], [col("track_id")], k, "copy").drop(
            "copy"
        )
    excluded = (
        lookup(exclusions.toDF("query_id", "track_id"), tracks, "track_id")
        .groupBy("vector", "query_id")
        .count()
    )
    margins = excluded.groupBy("vector").agg(F.max("count").alias("spare"))
    ranked = lookup(
        running_count(tracks, "vector", ["track_id"], "copy"),
        margins,
        "vector",
        "left",
        keys_from=tracks,
    )
    return ranked.filter(col("copy") <= k + coalesce("spare", lit(0))).select(
        tracks.columns
    )


def find_nearest_tracks(
    queries: DataFrame, tracks: DataFrame, k: int, exclusions: DataFrame | None = None
) -> DataFrame:
    """Return the ``k`` nearest tracks for each query vector as ``query_id, track_id, distance, rank``."""
    matches = find_nearest_neighbors(
        queries, prune_duplicate_vectors(tracks, k, exclusions), k, exclusions
    )
    return matches.select(
        "query_id",
        col("point_id").alias("track_id"),
        sqrt("cost").alias("distance"),
        "rank",
    )


def find_audio_neighbors(
    audio_features: DataFrame, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Return each track's ``k`` nearest neighbors by audio features, excluding the track itself."""
    vectors = checkpoint(build_track_vectors(audio_features))
    neighbors = find_nearest_tracks(vectors, vectors, k + 1).filter(
        col("query_id") != col("track_id")
    )
    return neighbors.select(
        col("query_id").alias("track_id"),
        row_number()
        .over(Window.partitionBy("query_id").orderBy("rank"))
        .alias("neighbor_rank"),
        col("track_id").alias("neighbor_id"),
        "distance",
    ).filter(col("neighbor_rank") <= k)


def recommend_cold_start_tracks(
    log: DataFrame, plays: DataFrame, audio_features: DataFrame, k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Recommend the unplayed tracks nearest to each live session's mean vector, for users with no play history."""
    vectors = stage(build_track_vectors(audio_features))
    latest_events = get_latest_events(log, ["user_id", "prefix_track_ids"])
    sessions = checkpoint(
        lookup(
            latest_events, plays.select("user_id").distinct(), "user_id", "left_anti"
        )
    )
    played = sessions.select(
        "session_id", explode(array_distinct("prefix_track_ids")).alias("track_id")
    )
    mean_vector = aggregate_elementwise("avg", "vector", len(AUDIO_FEATURES))
    centroids = (
        lookup(played, vectors, "track_id").groupBy("session_id").agg(mean_vector)
    )
    nearest = find_nearest_tracks(centroids, vectors.frame, k, played).toDF(
        "session_id", "track_id", "distance", "rec_rank"
    )
    return nearest.join(sessions, "session_id").select(
        "session_id", "rec_rank", "user_id", "track_id", "distance"
    )

"""Next-track prediction using sequential rules (Ludewig and Jannach, 2018), with earlier-play and popularity fallbacks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    explode,
    flatten,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from playloom.operators.joins import lookup
from playloom.operators.ordering import top_per_group
from playloom.operators.splits import TRAIN, training
from playloom.operators.staging import checkpoint

LIST_LENGTH = 20
LOOK_AHEAD = 3


@dataclass(frozen=True)
class NextTrackModel:
    successors: DataFrame
    """Each ``track_id`` with its top ``successors``, in descending order of rule weight."""
    hits: list[int]
    """IDs of the most played tracks, up to the recommendation list length."""


def ordered_tracks() -> Column:
    """Return a session's track IDs in play order. Each play must have a ``pos`` field."""
    return sort_array(
        transform(
            "plays", lambda play: struct(play["pos"], play["track_id"].alias("id"))
        )
    )["id"]


def with_ordered_tracks(sessions: DataFrame) -> DataFrame:
    """Replace ``plays``, if present, with ordered track IDs in ``tracks``, the only play data the model needs."""
    return (
        sessions.withColumn("tracks", ordered_tracks()).drop("plays")
        if "plays" in sessions.columns
        else sessions
    )


def fit(
    sessions: DataFrame, length: int = LIST_LENGTH, look_ahead: int = LOOK_AHEAD
) -> NextTrackModel:
    """Fit the model on the training sessions, weighting a successor ``n`` plays later by ``1 / n``."""
    sequences = with_ordered_tracks(training(sessions)).select("tracks")
    rules = (
        sequences.select("tracks", posexplode("tracks").alias("place", "track_id"))
        .select(
            "track_id",
            posexplode(F.slice("tracks", col("place") + 2, look_ahead)).alias(
                "gap", "next_id"
            ),
        )
        .groupBy("track_id", "next_id")
        .agg(F.round(F.sum(1 / (col("gap") + 1)), 6).alias("weight"))
    )
    successors = checkpoint(
        top_per_group(
            rules, ["track_id"], [desc("weight"), col("next_id")], length, "rank"
        )
        .groupBy("track_id")
        .agg(
            sort_array(collect_list(struct("rank", "next_id")))["next_id"].alias(
                "successors"
            )
        )
    )
    popularity = (
        sequences.select(explode("tracks").alias("track_id"))
        .groupBy("track_id")
        .count()
    )
    return NextTrackModel(
        successors,
        [row[0] for row in popularity.orderBy(desc("count"), "track_id").take(length)],
    )


def predict_last_track(model: NextTrackModel, sessions: DataFrame) -> DataFrame:
    """Hold out and predict each test session's last track, returning ``target_id, predicted_ids, hit_rank``.

    Successors of the latest play rank first, followed by successors of earlier plays and then the most popular tracks.
    """
    tracks = col("tracks")
    prefix_plays = (
        with_ordered_tracks(sessions)
        .filter((col("split") != TRAIN) & (size(tracks) >= 2))
        .select(
            "session_id",
            "split",
            element_at(tracks, -1).alias("target_id"),
            posexplode(F.slice(reverse(tracks), 2, size(tracks))).alias(
                "age", "track_id"
            ),
        )
    )
    successors_with_age = when(
        col("successors").isNotNull(), struct("age", "successors")
    )
    candidate_ids = flatten(sort_array(collect_list(successors_with_age))["successors"])
    popular_ids = lit(model.hits).cast("array<bigint>")
    predicted_ids = F.slice(
        array_distinct(concat(candidate_ids, popular_ids)), 1, len(model.hits)
    )
    target_rank = array_position("predicted_ids", col("target_id"))
    return (
        lookup(prefix_plays, model.successors, "track_id", "left")
        .groupBy("session_id", "split", "target_id")
        .agg(predicted_ids.alias("predicted_ids"))
        .withColumn("hit_rank", when(target_rank > 0, target_rank.cast("int")))
    )


def accuracy_by_split(predictions: DataFrame) -> dict[str, dict[str, float]]:
    """Return the session count, hit rate and mean reciprocal rank for each test split."""
    reciprocal_rank = coalesce(1 / col("hit_rank"), lit(0.0))
    metrics = struct(
        count("*").alias("sessions"),
        avg((reciprocal_rank > 0).cast("int")).alias("hit_rate"),
        avg(reciprocal_rank).alias("mean_reciprocal_rank"),
    )
    return {
        split: values.asDict()
        for split, values in predictions.groupBy("split").agg(metrics).collect()
    }

"""Inputs for ranking models: implicit feedback scores and (user, positive track, negative track) triplets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from playloom.functions.ratios import is_skip
from playloom.operators.joins import lookup, split_hot_keys
from playloom.operators.ordering import as_of_join, running_count
from playloom.operators.sequences import build_vocabulary
from playloom.operators.splits import training
from playloom.operators.staging import (
    Staged,
    bounded_tasks,
    checkpoint,
    checkpoint_partitioned,
    deal_out,
    stage,
)

# Score contribution of a single interaction, by type.
SCORE_WEIGHTS = {
    "play_count": 1.0,
    "repeat_count": 2.0,
    "skip_count": -1.0,
    "playlist_adds": 1.5,
}
MIN_USER_INTERACTIONS = 5


def score_interactions(
    plays: DataFrame,
    playlist_tracks: DataFrame,
    min_interactions: int = MIN_USER_INTERACTIONS,
) -> DataFrame:
    """Compute counts by type and a weighted ``score`` per user and track, for users with at least ``min_interactions``.

    A track's first non-skipped play in a session counts as a play, and later ones count as repeats. Interactions are
    shuffled once, by user and track, into enough partitions to bound the rows per task.
    """
    skipped = col("skipped")
    engaged = col("heard")
    keys = ("user_id", "track_id")
    play_events = plays.select(
        *keys, "session_id", is_skip(col("playratio")).alias("skipped")
    )
    playlist_adds = stage(
        playlist_tracks.dropna(subset="user_id").select(*keys, lit(True).alias("added"))
    )
    interactions = play_events.unionByName(
        playlist_adds.frame, allowMissingColumns=True
    )
    conditions = {
        "heard": ~skipped,
        "skip_count": skipped,
        "playlist_adds": col("added"),
    }
    counts = checkpoint(
        deal_out(interactions, *keys, work_rows=plays.count() + playlist_adds.rows)
        .groupBy(*keys, "session_id")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .withColumns(
            {
                "play_count": least(engaged, lit(1)),
                "repeat_count": greatest(engaged - 1, lit(0)),
            }
        )
        .groupBy(*keys)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in SCORE_WEIGHTS))
    )
    totals = counts.groupBy("user_id").agg(
        F.sum(sum(map(col, SCORE_WEIGHTS))).alias("total")
    )
    low_activity_users = totals.filter(col("total") < min_interactions).select(
        "user_id"
    )
    score = sum(col(name) * weight for name, weight in SCORE_WEIGHTS.items())
    return lookup(counts, low_activity_users, "user_id", "left_anti").withColumn(
        "score", score
    )


def build_ranking_triplets(
    sessions: DataFrame, plays: DataFrame, seed: int = 42
) -> DataFrame:
    """Sample a ``negative_id`` per split, user and played track, uniformly from the user's unplayed training tracks.

    Sampling is exact and rejection-free, even for a user who has played nearly every track. Training tracks are
    indexed 1..M. A hash selects the user's r-th unplayed index, which equals r plus the number of played indexes below
    it. The j-th played index t is below it if and only if fewer than r unplayed indexes precede t, that is,
    t - j + 1 <= r. An as-of join finds the largest such j.

    These steps run within each user's partition. Only users with too many plays for one task are split across tasks.
    """
    sessions = checkpoint(
        sessions.select("split", "user_id", arrays_zip("plays.track_id").alias("plays"))
    )
    vocab = build_vocabulary(training(sessions), "track_id", "number")
    track_lists = sessions.select(
        "split", "user_id", array_distinct("plays.track_id").alias("tracks")
    )
    plays = plays.select("user_id", "track_id")
    interactions = plays.union(track_lists.select("user_id", explode("tracks")))
    with bounded_tasks(plays.sparkSession, interactions.count()):
        regular, hot = split_hot_keys(
            [track_lists, plays], "user_id", keys_from=interactions
        )
        samples = _sample_negative_indexes(*regular, vocab, seed, skewed=False)
        if hot:
            samples = samples.unionByName(
                _sample_negative_indexes(*hot, vocab, seed, skewed=True)
            )
        triplets = lookup(stage(samples), vocab, "number", "left")
    return triplets.select(
        "split", "user_id", "positive_id", col("track_id").alias("negative_id")
    )


def _sample_negative_indexes(
    track_lists: DataFrame, plays: DataFrame, vocab: Staged, seed: int, skewed: bool
) -> DataFrame:
    """Sample the vocabulary index (``number``) of a negative track per split, user and ``positive_id``.

    Unless ``skewed`` is set, rows are partitioned by user and only reshuffled for the vocabulary lookup.
    """

    def partition_by_user(df: DataFrame) -> DataFrame:
        return df if skewed else deal_out(df, "user_id")

    materialize = checkpoint if skewed else checkpoint_partitioned
    positives = materialize(
        partition_by_user(track_lists)
        .select("split", "user_id", explode("tracks").alias("track_id"))
        .distinct()
    )
    played = stage(
        partition_by_user(plays).unionByName(positives.drop("split")).distinct()
    )
    played_indexes = materialize(
        partition_by_user(lookup(played, vocab, "track_id").select("user_id", "number"))
    )

    unplayed_counts = played_indexes.groupBy("user_id").agg(
        (vocab.rows - count("*")).alias("free")
    )
    pool_size = coalesce("free", lit(vocab.rows))
    sampled_rank = when(
        pool_size > 0,
        pmod(xxhash64(lit(seed), "split", "user_id", "track_id"), pool_size) + 1,
    )
    positive_id = col("track_id").alias("positive_id")
    samples = lookup(positives, unplayed_counts, "user_id", "left", skewed).select(
        "split", "user_id", positive_id, sampled_rank.alias("r")
    )
    offsets = running_count(
        played_indexes, "user_id", ["number"], "j", skewed
    ).withColumn("r", col("number") - col("j") + 1)
    joined = as_of_join(
        materialize(samples),
        offsets,
        "user_id",
        "r",
        "j",
        ["split", "positive_id"],
        skewed,
    )
    return joined.select(
        "split",
        "user_id",
        "positive_id",
        (col("r") + coalesce("j", lit(0))).alias("number"),
    )

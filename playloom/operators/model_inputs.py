"""Load the serving vocabulary and use it to encode live sessions as model inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    first,
    get,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from playloom.operators.feedback import log_date
from playloom.operators.joins import fits_broadcast, lookup
from playloom.operators.ordering import as_of_join
from playloom.operators.staging import Staged, checkpoint, stage

ARTIFACT_PREFIX = "pretrain/"
ARTIFACT_SUFFIX = "vocab.pkl"
DEFAULT_TOP_N = 20

# Clients of the recommendation service expect these values in a response's mode and error fields.
READY_MODE = "gru4rec_input_ready"
UNKNOWN_SESSION = "session not found in buffer"

EVENT_COLUMNS = ("user_id", "prefix_track_ids", "playratios")


@dataclass(frozen=True)
class ServingVocabulary:
    """The ``(track_id, item_idx)`` entries of one artifact. Empty, with no version, if no artifact exists."""

    version: str | None
    entries: Staged


def artifact_key(date: str, run_id: str) -> str:
    return f"{ARTIFACT_PREFIX}{date}/{run_id}/{ARTIFACT_SUFFIX}"


def get_latest_artifact_keys(vocabs: DataFrame, count: int) -> list[str | None]:
    """Return the keys of the ``count`` latest vocabularies, newest first and padded with ``None``.

    Artifacts are ordered by modification time, not by the date in the key.
    """
    key = col("artifact_key")
    latest_rows = (
        vocabs.filter(key.startswith(ARTIFACT_PREFIX) & key.endswith(ARTIFACT_SUFFIX))
        .groupBy(key)
        .agg(F.max("modified_at").alias("modified_at"))
        .orderBy(desc("modified_at"), key)
        .select(key)
        .take(count)
    )
    return [row[0] for row in latest_rows] + [None] * (count - len(latest_rows))


def get_artifact_entries(vocabs: DataFrame, key: str | None) -> DataFrame:
    return vocabs.filter(col("artifact_key") == lit(key)).select("track_id", "item_idx")


def load_latest_vocabulary(vocabs: DataFrame) -> ServingVocabulary:
    (key,) = get_latest_artifact_keys(vocabs, 1)
    return ServingVocabulary(key, stage(get_artifact_entries(vocabs, key)))


def diff_latest_vocabularies(vocabs: DataFrame) -> DataFrame:
    """Compare the two latest vocabularies, labeling each track ``added``, ``removed``, ``moved`` or ``same``."""
    new_vocab, old_vocab = (
        get_artifact_entries(vocabs, key) for key in get_latest_artifact_keys(vocabs, 2)
    )
    old_idx = col("old_idx")
    new_idx = col("new_idx")
    change_kind = (
        when(old_idx.isNull(), "added")
        .when(new_idx.isNull(), "removed")
        .when(old_idx != new_idx, "moved")
    )
    joined = old_vocab.toDF("track_id", "old_idx").join(
        new_vocab.toDF("track_id", "new_idx"), "track_id", "full"
    )
    return joined.withColumn("change_kind", change_kind.otherwise("same"))


def encode_prefixes(
    events: DataFrame, key: str, vocabulary: ServingVocabulary
) -> DataFrame:
    """Encode each event's tracks as ``prefix_item_idxs``, preserving order and duplicates and dropping unknown tracks.

    Events with ``playratios`` also get ``prefix_item_playratios``, the ratios of the retained tracks. ``key`` must
    uniquely identify an event, so each group is bounded by one row's array. The event struct is attached only to its
    first track and recovered with ``collect_list``, because ``first`` would copy it again for every subsequent track.
    """
    event_struct = when(coalesce("_pos", lit(0)) == 0, struct(*events.columns))
    exploded = events.select(
        "*", posexplode_outer("prefix_track_ids").alias("_pos", "track_id")
    )
    known_item = when(col("item_idx").isNotNull(), struct("_pos", "item_idx"))
    encoded_columns = {"prefix_item_idxs": col("_known.item_idx")}
    if "playratios" in events.columns:
        encoded_columns["prefix_item_playratios"] = transform(
            "_known._pos", lambda pos: get("playratios", pos)
        )
    return (
        lookup(
            exploded.select(key, "_pos", "track_id", event_struct.alias("_event")),
            vocabulary.entries,
            "track_id",
            "left",
        )
        .groupBy(key)
        .agg(
            collect_list("_event")[0].alias("_event"),
            sort_array(collect_list(known_item)).alias("_known"),
        )
        .select("_event.*", "_known")
        .withColumns(encoded_columns)
        .drop("_known")
    )


def top_n() -> Column:
    return coalesce("top_n", lit(DEFAULT_TOP_N)).alias("top_n")


def build_model_inputs(
    requests: DataFrame, sessions: DataFrame, vocabulary: ServingVocabulary
) -> DataFrame:
    """Build each request's model input from its session's latest event, or set ``error`` if the session is unknown.

    ``sessions`` holds the requested sessions. Each is encoded once, however many requests refer to it. A large
    vocabulary is first filtered to their tracks, so it is scanned but not shuffled for a small batch.
    """
    if not fits_broadcast(vocabulary.entries):
        sessions = checkpoint(sessions)
        tracks = sessions.select(
            explode("prefix_track_ids").alias("track_id")
        ).distinct()
        pruned_entries = lookup(
            vocabulary.entries, tracks, "track_id", "left_semi", skewed=False
        )
        vocabulary = ServingVocabulary(vocabulary.version, stage(pruned_entries))
    inputs = encode_prefixes(
        sessions.select("session_id", *EVENT_COLUMNS), "session_id", vocabulary
    )
    session_found = col("prefix_item_idxs").isNotNull()
    return lookup(requests, inputs, "session_id", "left").select(
        "request_id",
        "session_id",
        top_n(),
        *EVENT_COLUMNS,
        "prefix_item_idxs",
        "prefix_item_playratios",
        col("prefix_item_idxs").alias("exclude_item_idxs"),
        when(session_found, READY_MODE).alias("mode"),
        when(~session_found, UNKNOWN_SESSION).alias("error"),
    )


def replay_requests(
    requests: DataFrame, event_log: DataFrame, vocabulary: ServingVocabulary
) -> DataFrame:
    """Rebuild point-in-time model inputs for past requests, using only events ingested by each request's time."""
    arrivals = event_log.select(
        "session_id", col("ingested_at").alias("requested_at"), "arrival_seq"
    )
    matched = checkpoint(
        as_of_join(
            requests,
            arrivals,
            "session_id",
            "requested_at",
            "arrival_seq",
            ["request_id"],
        )
    )
    events = event_log.select("arrival_seq", "user_id", "prefix_track_ids")
    referenced_events = lookup(
        events, matched.select("arrival_seq").distinct(), "arrival_seq", "left_semi"
    ).distinct()
    inputs = encode_prefixes(referenced_events, "arrival_seq", vocabulary).drop(
        "prefix_track_ids"
    )
    return lookup(matched, inputs, "arrival_seq", "left").select(
        "request_id",
        "session_id",
        top_n(),
        col("arrival_seq").isNotNull().alias("found"),
        "arrival_seq",
        "user_id",
        "prefix_item_idxs",
    )


def compute_vocabulary_coverage(
    event_log: DataFrame, vocabulary: ServingVocabulary
) -> DataFrame:
    """Compute daily vocabulary coverage of track mentions, and count cold events (those with no known tracks)."""
    is_known = col("item_idx").isNotNull()
    copy_count = col("copies")
    events = event_log.groupBy(log_date(), "arrival_seq").agg(
        first("prefix_track_ids").alias("prefix_track_ids"),
        F.count("*").alias("copies"),
    )
    mentions = events.select(
        "log_date",
        "arrival_seq",
        copy_count,
        explode_outer("prefix_track_ids").alias("track_id"),
    )
    mentions = lookup(mentions, vocabulary.entries, "track_id", "left")
    daily_totals = (
        mentions.groupBy("log_date", "arrival_seq", "copies")
        .agg(F.count("track_id").alias("mentions"), count_if(is_known).alias("known"))
        .groupBy("log_date")
        .agg(
            F.sum(copy_count).alias("event_count"),
            F.sum(copy_count * col("mentions")).alias("track_mentions"),
            F.sum(copy_count * col("known")).alias("known_mentions"),
            F.sum(when(col("known") == 0, copy_count).otherwise(0)).alias(
                "cold_events"
            ),
        )
    )
    unknown_count = count_distinct(when(~is_known, col("track_id")))
    daily_unknown_counts = mentions.groupBy("log_date").agg(
        unknown_count.alias("unknown_tracks")
    )
    return daily_totals.join(daily_unknown_counts, "log_date").select(
        "log_date",
        "event_count",
        "track_mentions",
        "known_mentions",
        try_divide("known_mentions", "track_mentions").alias("coverage"),
        "unknown_tracks",
        "cold_events",
    )

"""Build dense track and user vocabularies and use them to encode sessions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_list,
    count_if,
    explode,
    get,
    isnull,
    size,
    sort_array,
    struct,
)

from playloom.functions.ratios import clean_ratio
from playloom.operators.joins import fits_broadcast, lookup
from playloom.operators.ordering import stage_with_row_number
from playloom.operators.staging import Staged, checkpoint, copartition_with
from playloom.session import run_in_parallel

UNKNOWN_INDEX = 0
MIN_SEQUENCE_LENGTH = 2


@dataclass(frozen=True)
class Vocabularies:
    """Distributed lookup tables: ``items`` is ``(track_id, item_idx)`` and ``users`` is ``(user_id, user_idx)``."""

    items: Staged
    users: Staged


def build_vocabulary(sessions: DataFrame, field: str, index: str) -> Staged:
    """Assign indexes 1..N to the distinct ids in the sessions' plays in ascending order. 0 is reserved for unknowns."""
    ids = sessions.select(explode(f"plays.{field}").alias(field)).distinct()
    # Checkpoint because sorting reads its input twice, and the distinct ids are far smaller than the upstream shuffle.
    return stage_with_row_number(checkpoint(ids), [field], index)


def build_vocabularies(sessions: DataFrame) -> Vocabularies:
    columns = [("track_id", "item_idx"), ("user_id", "user_idx")]
    return Vocabularies(
        *run_in_parallel(
            sessions.sparkSession,
            (partial(build_vocabulary, sessions, *c) for c in columns),
        )
    )


def _with_user_index(df: DataFrame, users: Staged, keys_from: DataFrame) -> DataFrame:
    return lookup(df, users, "user_id", "left", keys_from=keys_from, wide=True).fillna(
        UNKNOWN_INDEX, ["user_idx"]
    )


def encode_plays(plays: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Encode plays as model inputs. Plays of unknown tracks are dropped, and unknown users get index 0."""
    encoded = _with_user_index(
        lookup(plays, vocabularies.items, "track_id"), vocabularies.users, plays
    )
    ratio = clean_ratio(col("playratio")).alias("playratio")
    return encoded.select("session_id", "pos", "user_idx", "item_idx", ratio)


def _with_session_vocabulary(sessions: DataFrame, items: Staged) -> DataFrame:
    """Add each session's known tracks (``own_tracks``) and their indexes (``own_idxs``), dropping sessions with none.

    Only session ids and their distinct tracks are joined to the vocabulary. Filtered sessions are already partitioned
    by id, so their plays are not shuffled.
    """
    play_count, null_id_count = sessions.agg(
        F.sum(size("plays")), count_if(isnull("session_id"))
    ).first()
    left_key = col("session_id")
    right_key = col("asker")
    tracks = sessions.select(
        left_key.alias("asker"),
        explode(array_distinct("plays.track_id")).alias("track_id"),
    )
    session_vocabs = (
        copartition_with(
            lookup(tracks, items, "track_id", wide=True),
            sessions,
            "asker",
            play_count or 0,
        )
        .select(right_key, struct("track_id", "item_idx").alias("entry"))
        .groupBy(right_key)
        .agg(collect_list("entry").alias("entries"))
        .select(
            right_key,
            col("entries.track_id").alias("own_tracks"),
            col("entries.item_idx").alias("own_idxs"),
        )
    )
    # A null-safe join shuffles both sides, so use it only when a session has a null id.
    return sessions.join(
        session_vocabs.hint("merge"),
        left_key.eqNullSafe(right_key) if null_id_count else left_key == right_key,
    )


def build_sequences(sessions: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Encode each filtered session as parallel arrays of item indexes and cleaned ratios, in play order.

    The ``split`` column is preserved if present. Each group is one filtered session, so it holds at most
    ``max_session_length`` plays. To avoid shuffling plays, the item vocabulary is broadcast if it is small enough;
    otherwise each session is joined to only the entries it needs.
    """
    passthrough_cols = ["split"] if "split" in sessions.columns else []

    def explode_plays(df: DataFrame, *extra_cols: str) -> DataFrame:
        columns = ["session_id", "user_id", *passthrough_cols, *extra_cols]
        plays = df.select(*columns, explode("plays").alias("play"))
        return plays.select(*columns, "play.pos", "play.track_id", "play.playratio")

    if fits_broadcast(vocabularies.items, wide=True):
        indexed = lookup(
            explode_plays(sessions), vocabularies.items, "track_id", wide=True
        )
    else:
        plays = explode_plays(
            _with_session_vocabulary(sessions, vocabularies.items),
            "own_tracks",
            "own_idxs",
        )
        vocab_position = array_position("own_tracks", col("track_id")).cast("int")
        indexed = plays.filter(vocab_position > 0).withColumn(
            "item_idx", get("own_idxs", vocab_position - 1)
        )
    play_struct = struct(
        "pos", "track_id", clean_ratio(col("playratio")).alias("playratio"), "item_idx"
    )
    sequences = (
        indexed.groupBy("session_id", "user_id", *passthrough_cols)
        .agg(sort_array(collect_list(play_struct)).alias("steps"))
        .filter(size("steps") >= MIN_SEQUENCE_LENGTH)
        .withColumns(
            {"item_idxs": col("steps.item_idx"), "playratios": col("steps.playratio")}
        )
    )
    return _with_user_index(sequences, vocabularies.users, sessions).select(
        "session_id", "user_idx", "item_idxs", "playratios", *passthrough_cols
    )

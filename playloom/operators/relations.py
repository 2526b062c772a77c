"""Parse sessions and playlists from their raw ``relations`` text. Parsing requires no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    exists,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)

from playloom.config import SKIP_RATIO
from playloom.functions.columns import first_failure_reason, record
from playloom.functions.json_text import decode_relations, parse_json_object
from playloom.functions.numbers import to_integer, to_number
from playloom.functions.ratios import is_skip
from playloom.operators.staging import with_pushdown_barrier

MIN_TRACKS = 2

# Listed in validation order.
REJECT_REASONS = (
    "unreadable relations",
    "no user",
    "unreadable track id",
    "unreadable playtime",
    "too few tracks",
    "no timestamp",
    "no id",
)

# Values are read as strings because any of them may be quoted or malformed.
_LINK_SCHEMA = "struct<type:string,id:string>"
_PLAY_SCHEMA = "struct<type:string,id:string,playtime:string,playratio:string>"


def _filter_by_type(entries: Column, entry_type: str) -> Column:
    return F.filter(entries, lambda entry: entry["type"] == entry_type)


def _extract_owner_id(subjects: Column) -> Column:
    """Return the id of the first ``user`` subject, or null if there is none or its id is not an integer."""
    return to_integer(get(_filter_by_type(subjects, "user"), 0)["id"])


def _parse_plays(objects: Column, raw_relations: Column) -> Column:
    """Parse tracks that have an id into numeric play structs. A null ``track_id`` or ``playtime`` failed to parse.

    A missing ratio means a full play and an explicit null means unknown, but both parse as null strings. The few
    sessions with either are parsed again with the slower variant schema to distinguish the two.
    """

    def parse_play(entry: Column, variant_ratio: Column) -> Column:
        ratio_is_absent = entry["playratio"].isNull() & variant_ratio.isNull()
        play = record(
            track_id=to_integer(entry["id"]),
            playtime=when(
                entry["playtime"] != "", to_number(entry["playtime"])
            ).otherwise(0.0),
            playratio=when(ratio_is_absent, 1.0).otherwise(
                to_number(entry["playratio"])
            ),
        )
        return when((entry["type"] == "track") & ~entry["id"].isin("", "0"), play)

    has_null_ratio = exists(objects, lambda entry: entry["playratio"].isNull())
    variant_ratios = decode_relations(raw_relations, "struct<playratio:variant>")[
        "objects"
    ]["playratio"]
    return array_compact(
        zip_with(
            objects, coalesce(when(has_null_ratio, variant_ratios), array()), parse_play
        )
    )


def _is_not_record_list(entries: Column) -> Column:
    return entries.isNull() | exists(entries, lambda entry: entry.isNull())


def parse_sessions(raw_df: DataFrame, *carried: str) -> DataFrame:
    """Parse each raw session ``(id, ts, relations)`` into ``user_id``, ``tracks`` and, if invalid, a ``reject_reason``.

    Track records without an id are skipped. A single unparseable id or playtime rejects the whole session.
    The ``carried`` columns are passed through unchanged.
    """
    subjects = col("lists.subjects")
    objects = col("lists.objects")
    tracks = col("tracks")
    decoded = raw_df.withColumn(
        "lists", decode_relations(col("relations"), _PLAY_SCHEMA)
    ).select(
        *carried,
        col("id").cast("string").alias("session_id"),
        "ts",
        with_pushdown_barrier(
            unreadable=_is_not_record_list(subjects) | _is_not_record_list(objects),
            user_id=_extract_owner_id(subjects),
            tracks=_parse_plays(objects, col("relations")),
        ),
    )
    reject_conditions = [
        col("unreadable"),
        col("user_id").isNull(),
        exists(tracks, lambda play: play["track_id"].isNull()),
        exists(tracks, lambda play: play["playtime"].isNull()),
        size(tracks) < MIN_TRACKS,
        col("ts").isNull(),
        col("session_id").isNull(),
    ]
    reason = first_failure_reason(zip(REJECT_REASONS, reject_conditions, strict=True))
    return decoded.select(
        *carried, "session_id", "user_id", "ts", "tracks", reason.alias("reject_reason")
    )


def explode_session_plays(
    parsed_df: DataFrame, skip_ratio: float = SKIP_RATIO
) -> DataFrame:
    """Explode accepted sessions into one row per play, with its position and a ``skipped`` flag."""
    return (
        parsed_df.filter(col("reject_reason").isNull())
        .select(
            "session_id", "user_id", "ts", posexplode("tracks").alias("pos", "play")
        )
        .select("session_id", "user_id", "ts", col("pos").cast("bigint"), "play.*")
        .withColumn("skipped", is_skip(col("playratio"), skip_ratio))
    )


def count_session_outcomes(raw_df: DataFrame, source_col: str) -> DataFrame:
    """Count sessions and valid plays by ``source_col`` and ``outcome`` (``accepted`` or a reject reason)."""
    valid_play_count = when(col("reject_reason").isNull(), size("tracks")).otherwise(0)
    return (
        parse_sessions(raw_df, source_col)
        .groupBy(
            source_col, coalesce("reject_reason", lit("accepted")).alias("outcome")
        )
        .agg(
            count("*").alias("session_count"),
            F.sum(valid_play_count).alias("play_count"),
        )
    )


def _parse_links(field: str) -> Column:
    """Return one of a playlist's decoded ``lists``, falling back to per-entry parsing if any entry is not an object."""
    entries = decode_relations(col("relations"), "string")[field]
    return coalesce(
        col("lists")[field],
        transform(entries, lambda entry: parse_json_object(entry, _LINK_SCHEMA)),
    )


def explode_playlist_tracks(playlists: DataFrame) -> DataFrame:
    """Explode playlists into one row per track with a valid id, with its position and the playlist's owner."""
    track_ids = transform(
        _filter_by_type(_parse_links("objects"), "track"),
        lambda entry: to_integer(entry["id"]),
    )
    valid_ids = F.filter(track_ids, lambda track_id: track_id != 0)
    return (
        playlists.withColumn("lists", decode_relations(col("relations"), _LINK_SCHEMA))
        .select(
            "id",
            with_pushdown_barrier(
                user_id=_extract_owner_id(_parse_links("subjects")), tracks=valid_ids
            ),
        )
        .select("id", "user_id", posexplode("tracks").alias("pos", "track_id"))
        .select(
            col("id").alias("playlist_id"),
            "user_id",
            col("pos").cast("bigint"),
            "track_id",
        )
    )

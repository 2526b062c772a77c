"""Live feedback: validate posts, select the latest event per session, and convert sessions to plays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    exists,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    try_variant_get,
    unix_micros,
    unix_seconds,
    when,
)

from playloom.functions.columns import first_failure_reason
from playloom.functions.json_text import (
    is_json_missing,
    is_json_string,
    parse_json_object,
)
from playloom.functions.numbers import nan_to_null, to_integer, to_number
from playloom.functions.ratios import repair_ratios
from playloom.functions.times import (
    HOUR_SECONDS,
    MICROS_PER_SECOND,
    client_time_micros,
    utc_date,
    utc_text,
)
from playloom.operators.ordering import running_max
from playloom.operators.staging import with_pushdown_barrier

DEFAULT_SOURCE = "live"

# Fields are parsed as variants when their JSON type or presence must be checked.
_PAYLOAD_SCHEMA = (
    "struct<session_id:variant,user_id:string,prefix_track_ids:array<string>,"
    "playratios:variant,timestamp:variant,source:variant>"
)


def _has_nulls(values: Column) -> Column:
    return values.isNull() | exists(values, lambda value: value.isNull())


def normalize_posts(posts: DataFrame) -> DataFrame:
    """Return one row per post: the normalized event if ``accepted``, otherwise a ``reject_reason``.

    Supports both batch and streaming DataFrames.
    """
    payload = col("sent")

    def get_string(field: str) -> Column:
        return payload[field].try_cast("string")

    def is_invalid_optional_string(field: str) -> Column:
        return ~is_json_missing(payload[field]) & ~is_json_string(payload[field])

    tracks, ratios = col("tracks"), col("ratios")
    reason = first_failure_reason(
        [
            ("payload is not one JSON object", payload.isNull()),
            (
                "session_id must be text",
                is_json_missing(payload["session_id"])
                | is_invalid_optional_string("session_id"),
            ),
            ("user_id must be an integer", col("user_id").isNull()),
            ("prefix_track_ids must be a list of integers", _has_nulls(tracks)),
            (
                "playratios must be a list of numbers",
                ~is_json_missing(payload["playratios"]) & _has_nulls(ratios),
            ),
            ("timestamp must be text", is_invalid_optional_string("timestamp")),
            ("source must be text", is_invalid_optional_string("source")),
        ]
    )
    event_columns = {
        "session_id": get_string("session_id"),
        "user_id": col("user_id"),
        "prefix_track_ids": tracks,
        "playratios": repair_ratios(tracks, ratios),
        "session_len": size(tracks).cast("bigint"),
        "event_time": when(
            get_string("timestamp") != "", get_string("timestamp")
        ).otherwise(utc_text(col("received_at"))),
        "source_tag": when(payload["source"].isNull(), DEFAULT_SOURCE).otherwise(
            get_string("source")
        ),
        "ingested_at": col("received_at"),
    }
    is_accepted = col("reject_reason").isNull()
    return (
        posts.select(
            "arrival_seq",
            "received_at",
            with_pushdown_barrier(
                sent=parse_json_object(col("payload"), _PAYLOAD_SCHEMA)
            ),
        )
        .withColumns(
            {
                "user_id": to_integer(payload["user_id"]),
                "tracks": transform(payload["prefix_track_ids"], to_integer),
                "ratios": transform(
                    try_variant_get(payload["playratios"], "$", "array<string>"),
                    to_number,
                ),
            }
        )
        .select("*", with_pushdown_barrier(reject_reason=reason))
        .select(
            "arrival_seq",
            is_accepted.alias("accepted"),
            *(
                when(is_accepted, value).alias(name)
                for name, value in event_columns.items()
            ),
            "reject_reason",
        )
    )


def accepted_events(posts: DataFrame) -> DataFrame:
    return normalize_posts(posts).filter("accepted").drop("accepted", "reject_reason")


def prefix_length() -> Column:
    return size("prefix_track_ids").cast("bigint")


def log_date() -> Column:
    return utc_date(col("ingested_at")).alias("log_date")


def get_latest_events(
    event_log: DataFrame, columns: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the ``arrival_seq`` and ``columns`` of each session's latest event by arrival, plus ``extra_aggs``.

    Uses an aggregation instead of a window, so each task shuffles one row per session regardless of skew. In a
    streaming query, it keeps one state row per session.
    """
    latest_event = max_by(struct("arrival_seq", *columns), "arrival_seq").alias("last")
    agg_exprs = (expr.alias(name) for name, expr in extra_aggs.items())
    return (
        event_log.groupBy("session_id")
        .agg(latest_event, *agg_exprs)
        .select("session_id", "last.*", *extra_aggs)
    )


def live_plays(event_log: DataFrame) -> DataFrame:
    """Explode each session's latest event into plays, timestamped with the session's earliest ingestion time."""
    sessions = get_latest_events(
        event_log,
        ["user_id", "prefix_track_ids", "playratios", "source_tag"],
        ts=unix_seconds(F.min("ingested_at")),
    )
    exploded_plays = posexplode(arrays_zip("prefix_track_ids", "playratios")).alias(
        "pos", "step"
    )
    return (
        sessions.select("session_id", "user_id", "ts", "source_tag", exploded_plays)
        .select(
            "session_id",
            "user_id",
            "ts",
            col("pos").cast("bigint"),
            col("step.prefix_track_ids").alias("track_id"),
            lit(None).cast("double").alias("playtime"),
            nan_to_null(col("step.playratios")).alias("playratio"),
            "source_tag",
        )
        .filter(col("track_id").isNotNull())
    )


def compute_lateness(
    event_log: DataFrame, late_after_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Count events per day whose client timestamp is unparseable, late, in the future, or out of order in a session."""
    client_time, delay = col("sent"), col("delay")
    events = (
        event_log.select(
            "arrival_seq",
            "session_id",
            "ingested_at",
            client_time_micros(col("event_time")).alias("sent"),
        )
        .distinct()
        .withColumn("delay", unix_micros("ingested_at") - client_time)
    )
    return (
        running_max(events, "session_id", ["arrival_seq"], "sent", "latest_sent")
        .groupBy(log_date())
        .agg(
            count("*").alias("event_count"),
            count_if(client_time.isNull()).alias("unreadable"),
            count_if(delay > late_after_seconds * MICROS_PER_SECOND).alias("late"),
            count_if(delay < 0).alias("ahead"),
            count_if(col("latest_sent") > client_time).alias("out_of_order"),
            (F.max(delay) / MICROS_PER_SECOND).alias("max_delay_seconds"),
        )
    )

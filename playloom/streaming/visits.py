"""Close live sessions after an inactivity timeout, so a long-running job keeps state only for active sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, pmod, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from playloom.operators.staging import checkpoint
from playloom.session import run_in_parallel
from playloom.sources.location import Location
from playloom.sources.tables import create_small_table
from playloom.streaming.runtime import BatchTable, start_batches

_VISIT_SCHEMA = (
    "session_id string, visit_start timestamp, visit_end timestamp, event_count bigint, "
    "arrival_seq bigint, user_id bigint, prefix_track_ids array<bigint>"
)
_LAST_EVENT_COLUMNS = ("arrival_seq", "user_id", "prefix_track_ids")
_MICROSECOND = timedelta(microseconds=1)


def _merge_visits(partial_visits: DataFrame, group_key: Column) -> DataFrame:
    return (
        partial_visits.withColumn("group", group_key)
        .groupBy("session_id", "group")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("event_count").alias("event_count"),
            max_by(struct(*_LAST_EVENT_COLUMNS), "arrival_seq").alias("last"),
        )
        .select("session_id", "visit_start", "visit_end", "event_count", "last.*")
    )


def extend_visits(
    visits: DataFrame, events: DataFrame, idle_timeout: timedelta
) -> DataFrame:
    """Merge events into visits. A gap longer than ``idle_timeout`` within a session starts a new visit.

    Rows that start in the same time bucket of width ``idle_timeout`` belong to one visit and are pre-aggregated
    before the shuffle. The window therefore processes one row per session and bucket, regardless of the event count.
    """
    max_gap = idle_timeout // _MICROSECOND
    start = unix_micros("visit_start")
    ingested_at = col("ingested_at")
    partials = events.withColumns(
        {"visit_start": ingested_at, "visit_end": ingested_at, "event_count": lit(1)}
    )
    buckets = _merge_visits(
        visits.unionByName(partials.select(visits.columns)),
        start - pmod(start, lit(max_gap)),
    )
    window = Window.partitionBy("session_id").orderBy("visit_start")
    gap = start - unix_micros(
        F.max("visit_end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return _merge_visits(
        buckets.withColumn("starts_visit", gap > max_gap),
        count_if("starts_visit").over(window),
    )


class IdleSessionsJob:
    """Appends each visit exactly once when it times out, and carries only open visits over to the next micro-batch.

    Events should arrive in ``ingested_at`` order, to within ``max_lateness``. An event that arrives after its visit
    has closed starts a separate visit instead of being dropped, as it would be with a watermark. Open visits are
    stored in a regular table, so they can be queried like closed ones.
    """

    def __init__(
        self,
        root: Location,
        idle_timeout: timedelta = timedelta(minutes=30),
        max_lateness: timedelta = timedelta(0),
    ) -> None:
        self._folder = root / "production/visits"
        self._idle = idle_timeout
        self._disorder = max_lateness
        self.closed = BatchTable(self._folder / "closed", _VISIT_SCHEMA)

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_batches(events, self._advance, self._folder, every)

    def _open_folder(self, batch_id: int) -> Location:
        """Return one of two alternating state directories, so a retried batch can still read its input state."""
        return self._folder / f"open_{batch_id % 2}"

    def _open_after(self, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return create_small_table(self._folder.spark, [], _VISIT_SCHEMA)
        return self._open_folder(batch_id).read(_VISIT_SCHEMA)

    def _advance(self, events: DataFrame, batch_id: int) -> None:
        visits = checkpoint(
            extend_visits(self._open_after(batch_id - 1), events, self._idle)
        )
        end_micros = unix_micros("visit_end")
        max_end_micros = visits.agg(F.max(end_micros)).first()[0] or 0
        is_expired = (
            end_micros < max_end_micros - (self._idle + self._disorder) // _MICROSECOND
        )
        writes = [
            lambda: self.closed.write(visits.filter(is_expired), batch_id),
            lambda: self._open_folder(batch_id).write(visits.filter(~is_expired)),
        ]
        run_in_parallel(self._folder.spark, writes)

    def open_visits(self) -> DataFrame:
        return self._open_after(max(self.closed.batch_ids(), default=-1))

    def result(self) -> DataFrame:
        """Return the union of closed and open visits. Call this once the job has caught up."""
        return self.closed.read().drop("batch_id").unionByName(self.open_visits())

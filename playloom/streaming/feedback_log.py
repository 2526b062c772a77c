"""Validate and enrich live feedback posts, and append each accepted event to the Parquet log exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playloom.operators.feedback import accepted_events
from playloom.sources.location import Location
from playloom.streaming.runtime import BatchTable, start_batches

EVENTS_PER_FILE = 100

_EVENT_SCHEMA = (
    "arrival_seq bigint, session_id string, user_id bigint, prefix_track_ids array<bigint>, playratios array<double>, "
    "session_len bigint, event_time string, source_tag string, ingested_at timestamp"
)


class FeedbackLogJob:
    """A stateless job that never drops late events. Scale ``events_per_file`` with traffic to avoid small files."""

    def __init__(self, root: Location, events_per_file: int = EVENTS_PER_FILE) -> None:
        self._folder = root / "production/feedback_log"
        self._events_per_file = events_per_file
        self.log = BatchTable(self._folder / "events", _EVENT_SCHEMA)

    def start(self, posts: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_batches(posts, self._append, self._folder, every)

    def _append(self, posts: DataFrame, batch_id: int) -> None:
        """Write accepted events in arrival order, so the batch's last files contain its latest events."""
        partitioned = posts.repartitionByRange(
            posts.sparkSession.sparkContext.defaultParallelism, "arrival_seq"
        )
        events = accepted_events(partitioned).sortWithinPartitions("arrival_seq")
        self.log.write(events, batch_id, maxRecordsPerFile=self._events_per_file)

    def result(self) -> DataFrame:
        return self.log.read()

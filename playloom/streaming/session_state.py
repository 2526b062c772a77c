"""Maintain the latest event for each live session, from the feedback log or directly from raw posts.

Both jobs are streaming aggregations, so partial aggregation reduces a hot session to one row per task before the
shuffle. They deliberately have no watermark: sessions never expire and late events are never dropped. Only updated
sessions are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from playloom.operators.feedback import accepted_events, get_latest_events
from playloom.operators.model_inputs import EVENT_COLUMNS, encode_prefixes
from playloom.operators.staging import checkpoint
from playloom.plans.serving import EVENT_SCHEMA, VocabularyStore
from playloom.sources.keyed_table import KeyedTable
from playloom.sources.location import Location
from playloom.streaming.runtime import start_batches


class SessionStateJob:
    """Upserts each session's latest event and event count from the feedback log."""

    def __init__(self, root: Location) -> None:
        self._folder = root / "serving/session_state"
        schema = f"{EVENT_SCHEMA}, event_time string, event_count bigint"
        self.sessions = KeyedTable(self._folder / "sessions", schema, ["session_id"])

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        latest = get_latest_events(
            events, [*EVENT_COLUMNS, "event_time"], event_count=count("*")
        )
        return start_batches(
            latest,
            lambda updates, _: self.sessions.upsert(updates),
            self._folder,
            every,
            "update",
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


class OnlineFeaturesJob:
    """Builds and upserts one model input row per session from raw posts.

    A session is encoded with the vocabulary being served when it is updated, which is recorded in ``vocab_version``.
    """

    def __init__(self, root: Location) -> None:
        self._folder = root / "serving/online_features"
        self._vocabularies = VocabularyStore(root)
        schema = f"{EVENT_SCHEMA}, prefix_item_idxs array<bigint>, vocab_version string"
        self.sessions = KeyedTable(self._folder / "sessions", schema, ["session_id"])

    def start(self, posts: DataFrame, every: str | None = None) -> StreamingQuery:
        latest = get_latest_events(accepted_events(posts), EVENT_COLUMNS)
        return start_batches(latest, self._encode, self._folder, every, "update")

    def _encode(self, updates: DataFrame, batch_id: int) -> None:
        vocabulary = self._vocabularies.current()
        encoded = encode_prefixes(checkpoint(updates), "session_id", vocabulary)
        self.sessions.upsert(
            encoded.withColumn("vocab_version", lit(vocabulary.version).cast("string"))
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

"""Maintain the serving tables: the published vocabulary and the latest event for each live session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playloom.config import Run
from playloom.operators.feedback import get_latest_events
from playloom.operators.model_inputs import (
    EVENT_COLUMNS,
    ServingVocabulary,
    get_artifact_entries,
    artifact_key,
    get_latest_artifact_keys,
)
from playloom.operators.staging import checkpoint, stage
from playloom.plans.dataset import DatasetVersion
from playloom.sources.keyed_table import KeyedTable, LoadLog
from playloom.sources.location import Location
from playloom.sources.tables import create_small_table

EVENT_SCHEMA = "session_id string, arrival_seq bigint, user_id bigint, prefix_track_ids array<bigint>, playratios array<double>"

_VOCABULARY_SCHEMA = "vocab_key string, vocab_value string, version string"


class ArtifactNotFound(FileNotFoundError):
    """Raised when the requested vocabulary is not in the model store. The served vocabulary is unchanged."""


class VocabularyStore:
    """Stores the served vocabulary. A new version is swapped in atomically once all its entries are written."""

    def __init__(self, root: Location) -> None:
        self._root = root
        self._loads = LoadLog(root / "serving/vocabulary")
        self._staged: tuple[dict | None, ServingVocabulary] | None = None

    def publish(self, entries: DataFrame, version: str, run: Run) -> None:
        load_id = self._loads.next_number()
        string_entries = entries.select(
            col("track_id").cast("string").alias("vocab_key"),
            col("item_idx").cast("string").alias("vocab_value"),
            lit(version).alias("version"),
        )
        entry_count = self._loads.location(load_id).write(string_entries)
        self._loads.record(
            load_id, **run.stamp(), version=version, entries=entry_count, loaded=True
        )

    def reload(
        self,
        vocabs: DataFrame,
        run: Run,
        training_run: str | None = None,
        date: str | None = None,
    ) -> str:
        """Serve the latest artifact, or the one for ``training_run`` and ``date`` (default today). Return its key."""
        if date and not training_run:
            raise ValueError(
                "a date pins an artifact only together with a training run"
            )
        key = (
            artifact_key(date or run.iso_date, training_run)
            if training_run
            else get_latest_artifact_keys(vocabs, 1)[0]
        )
        entries = get_artifact_entries(vocabs, key)
        if entries.isEmpty():
            raise ArtifactNotFound(
                f"the model store has no vocabulary {key or 'at all'}"
            )
        self.publish(entries, key, run)
        return key

    def serve_dataset(self, version: str, run: Run) -> str:
        """Serve a dataset version's item vocabulary, even if empty. An incomplete version is not published."""
        entries = DatasetVersion.open(self._root, version).table("item2idx")
        self.publish(entries.toDF("track_id", "item_idx"), version, run)
        return version

    def read(self) -> DataFrame:
        """Read the served entries as strings, with their version. Empty until a vocabulary is published."""
        return self._read(self._loads.latest())

    def _read(self, load: dict | None) -> DataFrame:
        if load is None:
            return create_small_table(self._loads.folder.spark, [], _VOCABULARY_SCHEMA)
        return self._loads.location(load["load"]).read(_VOCABULARY_SCHEMA)

    def current(self) -> ServingVocabulary:
        """Return the current vocabulary, staged for lookups. It is cached until a new one is published."""
        load = self._loads.latest()
        if self._staged is None or self._staged[0] != load:
            entries = self._read(load).select(
                col("vocab_key").cast("bigint").alias("track_id"),
                col("vocab_value").cast("bigint").alias("item_idx"),
            )
            self._staged = load, ServingVocabulary(
                load["version"] if load else None, stage(entries)
            )
        return self._staged[1]


def session_table(root: Location) -> KeyedTable:
    schema = f"{EVENT_SCHEMA}, first_seen timestamp, last_seen timestamp"
    return KeyedTable(root / "serving/sessions", schema, ["session_id"])


def merge_events(events: DataFrame, sessions: KeyedTable) -> None:
    """Upsert events into the session table, reading and writing only the affected sessions.

    Each session keeps the event with the highest ``arrival_seq``, the earliest ``first_seen`` and the latest
    ``last_seen``, so the merge is idempotent and order-independent.
    """

    def aggregate_sessions(
        df: DataFrame, first_seen_column: str, last_seen_column: str
    ) -> DataFrame:
        return get_latest_events(
            df,
            EVENT_COLUMNS,
            first_seen=F.min(first_seen_column),
            last_seen=F.max(last_seen_column),
        )

    incoming = aggregate_sessions(events, "ingested_at", "ingested_at")
    if sessions.live_loads():
        incoming = checkpoint(incoming)
        existing = sessions.rows_of(stage(incoming.select("session_id")))
        incoming = aggregate_sessions(
            incoming.unionByName(existing), "first_seen", "last_seen"
        )
    sessions.upsert(incoming)

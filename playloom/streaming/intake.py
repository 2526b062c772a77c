"""Flatten raw sessions into the plays table as session chunks arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from playloom.functions.times import utc_month
from playloom.operators.relations import parse_sessions, explode_session_plays
from playloom.operators.staging import ensure_parallelism
from playloom.sources.location import Location
from playloom.sources.tables import SCHEMAS
from playloom.streaming.runtime import BatchTable, start_batches

_COUNT_COLUMNS = ("accepted", "rejected", "play_count", "skip_count")


def _session_month() -> Column:
    return coalesce(utc_month(col("ts")), lit("unknown")).alias("session_month")


class SessionIntakeJob:
    """Appends the plays of accepted sessions, and counts accepted and rejected sessions by month."""

    def __init__(self, root: Location) -> None:
        self._folder = root / "processed/session_intake"
        self.plays = BatchTable(
            self._folder / "plays", f"{SCHEMAS['plays']}, skipped boolean"
        )
        self._months = BatchTable(
            self._folder / "months",
            "session_month string, accepted bigint, rejected bigint",
        )

    def start(
        self, raw_sessions: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        return start_batches(raw_sessions, self._append, self._folder, every)

    def _append(self, raw_sessions: DataFrame, batch_id: int) -> None:
        parsed = parse_sessions(ensure_parallelism(raw_sessions)).persist()
        monthly_counts = parsed.groupBy(_session_month()).agg(
            count_if(col("reject_reason").isNull()).alias("accepted"),
            count("reject_reason").alias("rejected"),
        )
        try:
            self.plays.write(explode_session_plays(parsed), batch_id)
            self._months.write(monthly_counts, batch_id)
        finally:
            parsed.unpersist()

    def result(self) -> DataFrame:
        """Return monthly counts of accepted sessions, rejected sessions, stored plays and skips."""
        play_counts = self.plays.read().select(
            _session_month(),
            lit(1).alias("play_count"),
            col("skipped").cast("int").alias("skip_count"),
        )
        counts = self._months.read().unionByName(play_counts, allowMissingColumns=True)
        return counts.groupBy("session_month").agg(
            *(coalesce(F.sum(c), lit(0)).alias(c) for c in _COUNT_COLUMNS)
        )

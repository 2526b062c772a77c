"""Build model inputs for a stream of recommendation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from playloom.operators.model_inputs import build_model_inputs
from playloom.operators.staging import stage
from playloom.plans.serving import VocabularyStore
from playloom.sources.keyed_table import KeyedTable
from playloom.sources.location import Location
from playloom.streaming.runtime import BatchTable, start_batches

_RESPONSE_SCHEMA = (
    "request_id bigint, session_id string, vocab_version string, top_n int, user_id bigint, "
    "prefix_track_ids array<bigint>, playratios array<double>, "
    "prefix_item_idxs array<bigint>, prefix_item_playratios array<double>, "
    "exclude_item_idxs array<bigint>, mode string, error string, computed_at timestamp"
)


class ModelInputsJob:
    """Reads the current session state and vocabulary in each micro-batch, so a reload doesn't require a restart."""

    def __init__(self, root: Location, sessions: KeyedTable) -> None:
        self._folder = root / "serving/model_inputs"
        self._sessions = sessions
        self._vocabularies = VocabularyStore(root)
        self.answers = BatchTable(self._folder / "answers", _RESPONSE_SCHEMA)

    def start(self, requests: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_batches(requests, self._answer, self._folder, every)

    def _answer(self, requests: DataFrame, batch_id: int) -> None:
        requested_sessions = self._sessions.rows_of(
            stage(requests.select("session_id").distinct())
        )
        vocabulary = self._vocabularies.current()
        metadata = {
            "vocab_version": lit(vocabulary.version).cast("string"),
            "computed_at": current_timestamp(),
        }
        self.answers.write(
            build_model_inputs(requests, requested_sessions, vocabulary).withColumns(
                metadata
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.answers.read()

"""Checkpoint pipeline stage results so that an interrupted run can resume."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from playloom.sources.location import Location


@dataclass(frozen=True)
class StageLog:
    """Commit log for the stages of a pipeline run over a single ``source``.

    Each stage attempt writes to a unique folder, and ``<stage>.json`` then records the attempt that succeeded.
    Nothing is overwritten, and partial output from an interrupted attempt is never read.
    """

    folder: Location
    source: str

    def record(self, stage: str) -> dict[str, Any] | None:
        """Return the stage's commit record, or ``None`` if it has not completed."""
        record = (self.folder / f"{stage}.json").read_json()
        if record and record["source"] != self.source:
            raise FileExistsError(
                f"{self.folder} holds a run over {record['source']}, not over {self.source}"
            )
        return record

    def new_attempt(self, stage: str) -> Location:
        return self.folder / f"{stage}-{uuid.uuid4().hex[:12]}"

    def finish(self, stage: str, attempt: Location, result: DataFrame) -> None:
        row_count = (attempt / "rows").write(result)
        attempt_name = attempt.path.rpartition("/")[2]
        record = {
            "source": self.source,
            "attempt": attempt_name,
            "rows": row_count,
            "schema": result.schema.jsonValue(),
        }
        (self.folder / f"{stage}.json").write_json(record)

    def result(self, stage: str) -> DataFrame:
        record = self.record(stage)
        return (self.folder / record["attempt"] / "rows").read(
            StructType.fromJson(record["schema"])
        )

    def summary(self, stage: str) -> dict[str, Any]:
        record = self.record(stage)
        return {
            "folder": (self.folder / record["attempt"]).path,
            "rows": record["rows"],
        }

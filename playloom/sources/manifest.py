"""Manifest that marks a directory of tables as complete."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from playloom.sources.location import Location

_COMPLETE_MARKER = "complete"


@dataclass(frozen=True)
class Manifest:
    """Completion marker that a writer invalidates before overwriting any table and rewrites as its final step.

    An interrupted run therefore leaves either a complete directory or one that readers reject.
    """

    folder: Location

    @property
    def _file(self) -> Location:
        return self.folder / "manifest.json"

    def withdraw(self) -> None:
        if self._file.exists():
            self._file.write_json({"status": "being replaced"})

    def write(self, metadata: Mapping[str, Any]) -> None:
        self._file.write_json({**metadata, "status": _COMPLETE_MARKER})

    def read(self) -> dict[str, Any]:
        metadata = self._file.read_json()
        if metadata is None or metadata.get("status") != _COMPLETE_MARKER:
            raise FileNotFoundError(f"{self.folder} has no manifest of a finished run")
        return metadata

"""Dataset parameters and job run metadata."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

SKIP_RATIO = 0.25


@dataclass(frozen=True)
class DatasetParams:
    """Parameters for filtering plays and splitting their sessions into train and test sets."""

    min_session_length: int = 3
    max_session_length: int = 100
    min_item_support: int = 5
    min_user_sessions: int = 3
    skip_ratio_threshold: float = SKIP_RATIO
    test_fraction: float = 0.2
    holdout_fraction: float = 0.15
    max_passes: int | None = 5
    """Maximum number of support filter passes; ``None`` iterates until convergence."""
    seed: int = 42

    def __post_init__(self) -> None:
        if not 1 <= self.min_session_length <= self.max_session_length:
            raise ValueError(
                "session lengths must satisfy 1 <= min_session_length <= max_session_length"
            )
        if not (0 <= self.test_fraction <= 1 and 0 <= self.holdout_fraction <= 1):
            raise ValueError("test_fraction and holdout_fraction must lie in 0..1")
        if self.max_passes is not None and self.max_passes < 0:
            raise ValueError("max_passes must not be negative")


@dataclass(frozen=True)
class Run:
    """One execution of a job. Run ids and version names are all derived from a single timestamp, captured once."""

    clock: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def __post_init__(self) -> None:
        if self.clock.tzinfo is None:
            raise ValueError("the clock of a run needs a time zone")

    def _format(self, pattern: str) -> str:
        return self.clock.astimezone(timezone.utc).strftime(pattern)

    @property
    def id(self) -> str:
        return self._format("%Y%m%d-%H%M%S")

    @property
    def day(self) -> str:
        return self._format("%Y%m%d")

    @property
    def iso_date(self) -> str:
        return self._format("%Y-%m-%d")

    @property
    def iso_time(self) -> str:
        return self.clock.astimezone(timezone.utc).isoformat()

    def dataset_version(self, sequence_number: int = 1) -> str:
        return f"v{self.day}-{sequence_number:03d}"

    def stamp(self) -> dict[str, str]:
        """Return the run metadata fields that every manifest starts with."""
        return {"run_id": self.id, "created_at": self.iso_time}

"""Build and publish a versioned dataset of train and test sequences."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_list, count_if, struct

from playloom.config import DatasetParams, Run
from playloom.operators.drift import Baseline, compute_training_baseline
from playloom.operators.relations import (
    REJECT_REASONS,
    parse_sessions,
    explode_session_plays,
)
from playloom.operators.sequences import build_sequences, build_vocabularies
from playloom.operators.splits import TRAIN, stage_session_keys, build_split_column
from playloom.operators.staging import checkpoint, ensure_parallelism
from playloom.operators.support import PLAY_DETAILS, flatten, build_filtered_sessions
from playloom.session import run_in_parallel
from playloom.sources.location import Location, validate_folder_name
from playloom.sources.manifest import Manifest
from playloom.sources.vocab_json import read_vocabulary, write_vocabulary

logger = logging.getLogger(__name__)

_SEQUENCE_SCHEMA = "session_id string, user_idx bigint, item_idxs array<bigint>, playratios array<double>, split string"
_PARQUET_TABLES = {
    "train": _SEQUENCE_SCHEMA,
    "test": _SEQUENCE_SCHEMA,
    "interactions": (
        "session_id string, user_id bigint, ts bigint, pos bigint, track_id bigint, playtime double, playratio double"
    ),
    "sessions": "session_id string, user_id bigint, ts bigint, num_tracks bigint, engaged_length bigint, split string",
}

# Maps each table to its row count key in the manifest. The "raw" counts are taken after filtering.
TABLE_COUNT_KEYS = {
    "train": "train_sequences",
    "test": "test_sequences",
    "item2idx": "num_items",
    "user2idx": "num_users",
    "interactions": "raw_interactions",
    "sessions": "raw_sessions",
}


@dataclass(frozen=True)
class DatasetVersion:
    """A published version of the dataset."""

    folder: Location
    manifest: Mapping[str, Any]

    @classmethod
    def open(cls, root: Location, version: str) -> DatasetVersion:
        """Open a version. Raises if the manifest is missing, as the tables may be partial or from different runs."""
        folder = _version_folder(root, version)
        return cls(folder, Manifest(folder).read())

    @classmethod
    def newest(cls, root: Location) -> DatasetVersion:
        """Return the published version with the latest creation time."""
        published = []
        for version in (root / "datasets").names():
            with suppress(FileNotFoundError):
                published.append(cls.open(root, version))
        if not published:
            raise FileNotFoundError(f"{root} has no finished dataset version")
        return max(
            published,
            key=lambda dataset: (dataset.manifest["created_at"], dataset.version),
        )

    @property
    def version(self) -> str:
        return self.manifest["version_id"]

    @property
    def baseline(self) -> Baseline:
        return Baseline(**self.manifest["baseline"])

    def table(self, name: str) -> DataFrame:
        """Read one of the tables listed in ``TABLE_COUNT_KEYS``."""
        if name in _PARQUET_TABLES:
            return (self.folder / name).read(_PARQUET_TABLES[name])
        return read_vocabulary(self.folder / name)

    def sequences(self) -> DataFrame:
        return self.table("train").unionByName(self.table("test"))

    def split_sessions(self) -> DataFrame:
        """Return the sessions with their retained plays as a nested array, the format the models expect."""
        plays = self.table("interactions")
        nested = plays.groupBy("session_id").agg(
            collect_list(struct(plays.columns[1:])).alias("plays")
        )
        return self.table("sessions").join(nested, "session_id")


def _version_folder(root: Location, version: str) -> Location:
    return root / "datasets" / validate_folder_name(version)


def next_version(root: Location, run: Run) -> str:
    """Return the first unused version name for the run date."""
    names = map(run.dataset_version, itertools.count(1))
    return next(name for name in names if not _version_folder(root, name).exists())


def publish_dataset(
    plays: DataFrame,
    root: Location,
    run: Run,
    params: DatasetParams = DatasetParams(),
    version: str | None = None,
    metadata: Mapping[str, Any] | None = None,
) -> DatasetVersion:
    """Filter, encode and split a listening history, and write it as one version, overwriting any earlier attempt.

    The manifest is written last and marks the version as complete. It includes any extra ``metadata``.
    """
    spark = root.spark
    version = version or run.dataset_version()
    folder = _version_folder(root, version)
    sessions = build_filtered_sessions(plays, params, PLAY_DETAILS)
    vocabularies, split = run_in_parallel(
        spark,
        [
            lambda: build_vocabularies(sessions),
            lambda: build_split_column(stage_session_keys(sessions), params),
        ],
    )
    sessions = sessions.withColumn("split", split)
    sequences = checkpoint(build_sequences(sessions, vocabularies))
    is_train = col("split") == TRAIN

    manifest = Manifest(folder)
    manifest.withdraw()
    writers = {
        "train": lambda: (folder / "train").write(sequences.filter(is_train)),
        "test": lambda: (folder / "test").write(sequences.filter(~is_train)),
        "item2idx": lambda: write_vocabulary(
            vocabularies.items.frame.toDF("raw_id", "idx"), folder / "item2idx"
        ),
        "user2idx": lambda: write_vocabulary(
            vocabularies.users.frame.toDF("raw_id", "idx"), folder / "user2idx"
        ),
        "interactions": lambda: (folder / "interactions").write(flatten(sessions)),
        "sessions": lambda: (folder / "sessions").write(sessions.drop("plays")),
    }
    *counts, baseline = run_in_parallel(
        spark, [*writers.values(), lambda: compute_training_baseline(sessions)]
    )
    stats = {TABLE_COUNT_KEYS[name]: count for name, count in zip(writers, counts)}
    if not stats["train_sequences"]:
        logger.warning("dataset %s has no training sequences", version)
    manifest.write(
        {
            "version_id": version,
            **run.stamp(),
            "params": asdict(params),
            "stats": stats,
            "baseline": asdict(baseline),
            "files": {name: (folder / name).path for name in writers},
            **(metadata or {}),
        }
    )
    return DatasetVersion.open(root, version)


def build_dataset(
    raw_sessions: DataFrame,
    root: Location,
    run: Run,
    params: DatasetParams = DatasetParams(),
    version: str | None = None,
) -> DatasetVersion:
    """Run the main job: parse raw sessions and publish a version. The manifest counts rejected sessions by reason."""
    reject_stats = Observation()
    counts = (
        count_if(col("reject_reason") == reason).alias(reason)
        for reason in REJECT_REASONS
    )
    parsed = checkpoint(
        parse_sessions(ensure_parallelism(raw_sessions)).observe(reject_stats, *counts)
    )
    metadata = {
        "rejected_sessions": {
            reason: count for reason, count in sorted(reject_stats.get.items()) if count
        }
    }
    return publish_dataset(
        explode_session_plays(parsed, params.skip_ratio_threshold),
        root,
        run,
        params,
        version,
        metadata,
    )

"""Export a published dataset's vocabularies for training code outside Spark."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from playloom.plans.dataset import DatasetVersion
from playloom.session import run_in_parallel
from playloom.sources.location import Location
from playloom.sources.objects import compute_checksums, list_files
from playloom.sources.vocab_json import (
    VOCABULARY_PREFIX,
    read_vocabulary_objects,
    filter_vocabulary_files,
    vocabulary_key,
    write_vocabulary_object,
)

KINDS = ("item", "user")


def export_vocabularies(
    root: Location, version: str, target: Location
) -> dict[str, int]:
    """Write ``item2idx.json`` and ``user2idx.json`` for a completed version under ``target``, which may be ``root``.

    Each file holds one JSON object, is written atomically, and is byte-identical across exports. Returns the entry
    count of each file, keyed by its path relative to ``target``.
    """
    dataset = DatasetVersion.open(root, version)
    vocabularies = {
        vocabulary_key(version, kind): dataset.table(f"{kind}2idx") for kind in KINDS
    }
    writers = (
        partial(write_vocabulary_object, entries, target / key)
        for key, entries in vocabularies.items()
    )
    return dict(zip(vocabularies, run_in_parallel(root.spark, writers)))


def describe_export(target: Location, version: str) -> DataFrame:
    """Read back a version's exported files and return the entry count, size and checksum of each."""
    files = filter_vocabulary_files(list_files(target, VOCABULARY_PREFIX + version))
    counts = (
        read_vocabulary_objects(files)
        .groupBy("kind")
        .agg(count("*").alias("entry_count"))
    )
    file_stats = (
        filter_vocabulary_files(compute_checksums(files))
        .join(counts, "kind", "left")
        .fillna(0, ["entry_count"])
    )
    return file_stats.select(
        "version", "kind", "object_key", "entry_count", "size_bytes", "sha256"
    )

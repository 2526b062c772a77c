"""Read and write string-keyed vocabularies: JSON Lines for Spark, single JSON objects for external consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, max_by, regexp_extract

from playloom.functions.numbers import to_integer
from playloom.sources.json_objects import read_entries, write_object
from playloom.sources.location import Location

VOCABULARY_PREFIX = "datasets/"

_VOCABULARY_KEY_PATTERN = rf"\A{VOCABULARY_PREFIX}([^/]+)/(item|user)2idx\.json\z"


def vocabulary_key(version: str, kind: str) -> str:
    return f"{VOCABULARY_PREFIX}{version}/{kind}2idx.json"


def filter_vocabulary_files(objects: DataFrame) -> DataFrame:
    """Filter to single-object vocabulary files and extract ``version`` and ``kind`` from their object keys."""
    key = col("object_key")
    labels = {
        "version": regexp_extract(key, _VOCABULARY_KEY_PATTERN, 1),
        "kind": regexp_extract(key, _VOCABULARY_KEY_PATTERN, 2),
    }
    return objects.filter(
        key.startswith(VOCABULARY_PREFIX) & key.rlike(_VOCABULARY_KEY_PATTERN)
    ).withColumns(labels)


def read_vocabulary_objects(objects: DataFrame) -> DataFrame:
    """Parse single-object JSON vocabularies into ``version, kind, raw_id, idx`` rows.

    A file that isn't one complete JSON object yields no rows. Duplicate IDs keep their last entry, regardless of its
    value. Non-integer values are dropped after deduplication, so an ID never falls back to an earlier entry.
    """
    entries = read_entries(filter_vocabulary_files(objects)).withColumn(
        "raw_id", to_integer(col("key"))
    )
    last_idx = max_by(to_integer(col("value")), "place").alias("idx")
    deduplicated = (
        entries.dropna(subset="raw_id")
        .groupBy("object_key", "raw_id")
        .agg(last_idx)
        .dropna(subset="idx")
    )
    return filter_vocabulary_files(deduplicated).select(
        "version", "kind", "raw_id", "idx"
    )


def write_vocabulary_object(entries: DataFrame, target: Location) -> int:
    """Write ``raw_id, idx`` as one file like ``{"7": 1, "19": 2}``, by ascending index. Returns their number."""
    entry = concat(
        lit('"'), col("raw_id").cast("string"), lit('": '), col("idx").cast("string")
    )
    return write_object(entries.orderBy("idx", "raw_id").select(entry), target)


def write_vocabulary(entries: DataFrame, target: Location) -> int:
    """Write ``raw_id, idx`` as JSON Lines like ``{"key": "42", "idx": 1}``, which allows parallel reads and writes.

    Any additional string columns are kept as labels. Return the entry count.
    """
    labels = [name for name in entries.columns if name not in ("raw_id", "idx")]
    return target.write(
        entries.select(*labels, col("raw_id").cast("string").alias("key"), "idx"),
        "json",
    )


def read_vocabulary(source: Location, *labels: str) -> DataFrame:
    """Read a vocabulary written by ``write_vocabulary``."""
    entries = source.read(
        ", ".join(
            [*(f"{label} string" for label in labels), "key string", "idx bigint"]
        ),
        "json",
    )
    return entries.select(*labels, col("key").cast("bigint").alias("raw_id"), "idx")

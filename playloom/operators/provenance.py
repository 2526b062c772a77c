"""Provenance and download completeness for raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    regexp_extract,
    size,
    sort_array,
    split,
)

from playloom.operators.joins import lookup
from playloom.operators.staging import checkpoint
from playloom.sources.objects import compute_checksums

RAW_PREFIX, AUDIO_PREFIX = "raw/", "raw/audio/"

_AUDIO_CHUNK = r"\Araw/audio/([^/]+)/chunk_([0-9]{5})\.bin\z"


def compute_file_provenance(objects: DataFrame) -> DataFrame:
    """Return the size and SHA-256 of each file under ``raw/``, with per-source totals. Each file is read once."""
    checksums = compute_checksums(
        objects.filter(col("object_key").startswith(RAW_PREFIX))
    )
    source = split("object_key", "/")[1].alias("source_name")
    files = checkpoint(checksums.select("object_key", source, "size_bytes", "sha256"))
    source_totals = files.groupBy("source_name").agg(
        count("*").alias("source_files"), F.sum("size_bytes").alias("source_bytes")
    )
    return lookup(files, source_totals, "source_name").select(
        *files.columns, "source_files", "source_bytes"
    )


def summarize_audio_downloads(objects: DataFrame) -> DataFrame:
    """Return the stored totals, missing chunk count and resume position of each chunked download.

    Chunk numbers have five digits, so the collected set holds at most 100,000 values per download.
    """
    key = col("object_key")
    chunk_numbers = col("numbers")
    return (
        objects.filter(key.startswith(AUDIO_PREFIX) & key.rlike(_AUDIO_CHUNK))
        .groupBy(regexp_extract(key, _AUDIO_CHUNK, 1).alias("download"))
        .agg(
            count("*").alias("total_chunks"),
            F.sum("size_bytes").alias("total_bytes"),
            sort_array(
                collect_set(regexp_extract(key, _AUDIO_CHUNK, 2).cast("int"))
            ).alias("numbers"),
        )
        .withColumns(
            {
                "resume_chunk": size(
                    F.filter(chunk_numbers, lambda number, index: number == index)
                ).cast("bigint"),
                "missing_chunks": array_max(chunk_numbers) + 1 - col("total_chunks"),
            }
        )
        .drop("numbers")
    )

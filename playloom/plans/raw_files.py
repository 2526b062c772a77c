"""Jobs that record raw file provenance and download manifests, or load raw files as is."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playloom.config import Run
from playloom.operators.provenance import (
    summarize_audio_downloads,
    compute_file_provenance,
)
from playloom.sources.location import Location
from playloom.sources.parquet_files import read_parquet_files

logger = logging.getLogger(__name__)

CHUNK_PREFIX = "processed/chunks/sessions/"

_CHUNK_SCHEMA = "id bigint, timestamp bigint, numtracks bigint, playtime bigint, relations string, device string"
_PROVENANCE_SCHEMA = "object_key string, source_name string, size_bytes bigint, sha256 string, source_files bigint, source_bytes bigint"
_DOWNLOAD_SCHEMA = "download string, total_chunks bigint, total_bytes bigint, resume_chunk bigint, missing_chunks bigint"


def record_provenance(objects: DataFrame, root: Location, run: Run) -> DataFrame:
    """Write and return a snapshot of every raw file's checksum and size for this run."""
    target = root / "raw/provenance" / run.id
    target.write(
        compute_file_provenance(objects).withColumn("run_id", lit(run.id)), "json"
    )
    return target.read(_PROVENANCE_SCHEMA, "json")


def record_downloads(objects: DataFrame, root: Location, run: Run) -> None:
    """Write the manifest of the chunked audio downloads."""
    (root / "raw/audio_manifest").write(
        summarize_audio_downloads(objects).withColumn("run_id", lit(run.id)), "json"
    )


def read_downloads(root: Location) -> DataFrame:
    return (root / "raw/audio_manifest").read(_DOWNLOAD_SCHEMA, "json")


def load_session_chunks(objects: DataFrame, root: Location, run: Run) -> DataFrame:
    """Load all readable session chunks. Unreadable chunks are listed in a report and their count is logged."""
    chunks = objects.filter(col("object_key").startswith(CHUNK_PREFIX))
    sessions, unreadable = read_parquet_files(chunks, _CHUNK_SCHEMA)
    if unreadable.rows:
        report_location = root / "processed/unreadable_chunks" / run.id
        logger.warning(
            "%d session chunks are unreadable; see %s",
            report_location.write(unreadable.frame, "json"),
            report_location,
        )
    return sessions.withColumnRenamed("timestamp", "ts")

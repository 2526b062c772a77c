"""Ingestion queries for archives, sheets, entity files, session chunks and legacy vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, unix_micros

from playloom.config import Run
from playloom.operators.entities import discover_columns, parse_lines, with_fields
from playloom.operators.provenance import AUDIO_PREFIX, RAW_PREFIX
from playloom.operators.relations import count_session_outcomes
from playloom.operators.staging import checkpoint
from playloom.plans import (
    entities,
    features,
    feedback_batches,
    metadata,
    raw_files,
    validation,
)
from playloom.plans.ingest import run_ingest
from playloom.plans.stages import run_stages
from playloom.session import new_temp_location
from playloom.sources.archives import SHEET_SUFFIX, TAR_SUFFIX, extract_members
from playloom.sources.entity_files import read_entity_lines
from playloom.sources.location import Location
from playloom.sources.objects import read_objects, filter_by_suffix
from playloom.sources.sheets import sheet_cells
from playloom.sources.tables import create_small_table
from playloom.sources.vocab_json import (
    VOCABULARY_PREFIX,
    read_vocabulary,
    read_vocabulary_objects,
    write_vocabulary,
)

# Header row counts for sheets in the ``sheet_archives`` store. Unlisted sheets have two header rows.
EXPORT_HEADER_ROWS = {"raw_tracks.csv": 1, "genres.csv": 1}


def _prepare_ingested_sheets(
    spark: SparkSession, data_dir: str
) -> tuple[Location, Run]:
    root = new_temp_location(spark, "sheets")
    run = Run()
    metadata.ingest_metadata(
        read_objects(spark, data_dir, "sheet_archives"), root, run, EXPORT_HEADER_ROWS
    )
    return root, run


def ingest_sheet_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries of each song sheet into one table and return a profile of each stored column."""
    return metadata.profile_sheets(_prepare_ingested_sheets(spark, data_dir)[0])


def sheet_keyword_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish scaled keyword features from all measurement sheet deliveries; return one row per record and feature."""
    (root, run), table = (
        _prepare_ingested_sheets(spark, data_dir),
        features.SHEET_KEYWORD_FEATURES,
    )
    return table.read_values(
        root, table.publish(features.read_songs_from_sheet(root), root, run)
    )


def validate_sheet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and validate the measurement sheet's eight named features; return one row per published record."""
    (root, run), table = (
        _prepare_ingested_sheets(spark, data_dir),
        features.SHEET_NAMED_FEATURES,
    )
    version = table.publish(features.read_audio_from_sheet(root), root, run)
    return validation.validate_published_features(table, version, root, run)


def validate_sheet_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the track sheet, publish records that pass the song rules, and return each record's validation result."""
    validated_df = validation.validate_track_sheet(
        *_prepare_ingested_sheets(spark, data_dir)
    )
    value_columns = "track_id", "artist_name", "track_title", "track_listens"
    return validated_df.select("object_key", *value_columns, "failed_rules", "accepted")


def typed_sheet_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingested sheet cells as integers, decimals or strings, based on the column's type in each delivery."""
    return metadata.read_typed_cells(_prepare_ingested_sheets(spark, data_dir)[0])


def ingest_metadata_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load zipped song sheets into cleaned Parquet tables and return the status and row counts of each sheet."""
    root = new_temp_location(spark, "metadata")
    metadata.ingest_metadata(read_objects(spark, data_dir), root, Run())
    return metadata.read_manifest(root).select(
        "object_key", "member", "status", "rows_raw", "rows_clean"
    )


def ingest_entity_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tar archives of entity files into one table per entity and return the line counts of each file."""
    root = new_temp_location(spark, "entities")
    entities.ingest_entities(read_objects(spark, data_dir), root, Run())
    return entities.read_sources(root)


def refresh_entity_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives in three batches and return the latest record for each track, user, playlist and session.

    The batches are loaded newest first, and then the second batch is replayed.
    """
    root = new_temp_location(spark, "catalog")
    archives = filter_by_suffix(read_objects(spark, data_dir), TAR_SUFFIX)
    mtime = unix_micros("modified_at")
    lower_bound, upper_bound = archives.agg(
        percentile_approx(mtime, [1 / 3, 2 / 3])
    ).first()[0] or (0, 0)
    in_middle_third = (mtime > lower_bound) & (mtime <= upper_bound)
    for batch_filter in (
        mtime > upper_bound,
        in_middle_third,
        mtime <= lower_bound,
        in_middle_third,
    ):
        entities.refresh_catalog(archives.filter(batch_filter), root)
    return entities.entity_catalog(root).read().drop("modified_at")


def compact_feedback_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feedback service's batch files into a daily log and return each event with its file's recency."""
    root = new_temp_location(spark, "daily-log")
    batches = read_objects(
        spark, data_dir, "feedback_batches", feedback_batches.BATCH_PREFIX
    )
    feedback_batches.compact_batches(batches, root, Run())
    return feedback_batches.read_daily_log(root)


def resume_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an ingest run after its first step, resume it, then rerun it; return one row per run and step reached."""
    root = new_temp_location(spark, "ingest")
    rows = [
        (run_no, outcome.step, outcome.action, outcome.output_rows)
        for run_no, stop_after in enumerate(["metadata", None, None], start=1)
        for outcome in run_ingest(data_dir, root, Run(), stop_after)
    ]
    return create_small_table(
        spark, rows, "run_no int, step string, action string, output_rows bigint"
    )


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, validation and the dataset build, and return the row count of each output table."""
    counts = run_stages(data_dir, new_temp_location(spark, "stages"), Run())
    rows = [
        (stage, name, count)
        for stage, outputs in counts.items()
        for name, count in outputs.items()
    ]
    return create_small_table(
        spark, rows, "stage string, output_name string, row_count bigint"
    )


def extract_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sheets and entity files from all readable archives and return each file's checksum and stored path."""
    members = extract_members(
        read_objects(spark, data_dir), new_temp_location(spark, "members")
    )
    return members.filter(col("error").isNull()).select(
        "object_key", "member", "size_bytes", "sha256", "stored_path"
    )


def read_two_header_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all sheets with two header rows and return one row per non-key column of each non-empty record."""
    return sheet_cells(filter_by_suffix(read_objects(spark, data_dir), SHEET_SUFFIX))


def parse_entity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the track, user, playlist and session files into a typed record or a rejected row."""
    return parse_lines(read_entity_lines(spark, data_dir))


def discover_entity_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer columns from each entity's free-form properties; report how often each is populated and if it is nested."""
    records = checkpoint(
        with_fields(parse_entity_lines(spark, data_dir)).select(
            "entity", "accepted", "cells"
        )
    )
    return discover_columns(records).drop("data_type")


def load_session_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all session chunks into a common schema, regardless of each file's columns and types."""
    chunks = read_objects(spark, data_dir, below=raw_files.CHUNK_PREFIX)
    return raw_files.load_session_chunks(
        chunks, new_temp_location(spark, "chunks"), Run()
    )


def session_chunk_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions and plays available to a dataset build by chunk and outcome, to help identify bad chunks."""
    return count_session_outcomes(load_session_chunks(spark, data_dir), "object_key")


def validate_ingested_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entity archives and validate tracks, users and playlists; return one row per table and rule."""
    root = new_temp_location(spark, "entities")
    run = Run()
    entities.ingest_entities(read_objects(spark, data_dir), root, run)
    return validation.report_to_dataframe(
        spark, validation.validate_entities(root, run)
    )


def file_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's checksum and size, with per-source totals, for tracking dataset lineage."""
    files = read_objects(spark, data_dir, below=RAW_PREFIX)
    return raw_files.record_provenance(
        files, new_temp_location(spark, "provenance"), Run()
    )


def audio_download_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored and missing chunk counts and the resume position of each audio download."""
    root = new_temp_location(spark, "downloads")
    raw_files.record_downloads(
        read_objects(spark, data_dir, below=AUDIO_PREFIX), root, Run()
    )
    return raw_files.read_downloads(root)


def read_vocab_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert legacy single-object JSON vocabularies to JSON Lines and read the entries back."""
    target = new_temp_location(spark, "vocabularies")
    write_vocabulary(
        read_vocabulary_objects(read_objects(spark, data_dir, below=VOCABULARY_PREFIX)),
        target,
    )
    return read_vocabulary(target, "version", "kind")

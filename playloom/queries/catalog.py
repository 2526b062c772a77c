"""Catalog queries for song features, table validation and playlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playloom.config import Run
from playloom.operators import rules
from playloom.operators.features import profile_measurements
from playloom.operators.relations import explode_playlist_tracks
from playloom.operators.rules import CATALOG_RULES, COVERAGE_JOIN_KEYS
from playloom.operators.staging import ensure_parallelism
from playloom.plans.features import KEYWORD_FEATURES, NAMED_FEATURES, FeatureTable
from playloom.plans.validation import (
    publish_cold_start_catalog,
    report_to_dataframe,
    validate_catalog,
    validate_table,
)
from playloom.session import new_temp_location
from playloom.sources.catalog_tables import read_catalog_table
from playloom.sources.tables import AUDIO_FEATURES, SONG_DESCRIPTORS, read_table


def _publish_and_read(
    features: FeatureTable, spark: SparkSession, data_dir: str
) -> DataFrame:
    root = new_temp_location(spark, "features")
    return features.read(
        root,
        features.publish(read_catalog_table(spark, data_dir, "songs"), root, Run()),
    )


def build_keyword_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily table of up to 20 keyword-matched song features, scaled to [0, 1], dropping sparse rows."""
    return _publish_and_read(KEYWORD_FEATURES, spark, data_dir)


def build_named_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily table of the eight cold-start audio features, with tempo scaled to [0, 1]."""
    return _publish_and_read(NAMED_FEATURES, spark, data_dir)


def profile_song_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw measurement column: null and unparseable counts, min/max, and whether it can be scaled."""
    songs = read_catalog_table(spark, data_dir, "songs")
    return profile_measurements(
        songs,
        [name for name in songs.columns if name not in ("track_id", *SONG_DESCRIPTORS)],
    )


def validated_song_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cold-start catalog of songs with valid metadata and a valid, rescaled feature vector."""
    return publish_cold_start_catalog(
        read_table(spark, data_dir, "songs"), new_temp_location(spark, "cold-start")
    )


def validate_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned copies of the five catalog tables and return rejected row counts per table and rule."""
    return report_to_dataframe(
        spark, validate_catalog(data_dir, new_temp_location(spark, "validation"), Run())
    )


def _check_table(
    spark: SparkSession, data_dir: str, name: str, *shown: str
) -> DataFrame:
    table = read_catalog_table(spark, data_dir, name)
    validate_table(
        table, name, CATALOG_RULES[name], new_temp_location(spark, "validation")
    )
    output_columns = (column for column in shown if column in table.columns)
    return (
        CATALOG_RULES[name]
        .check(table)
        .select(*output_columns, "failed_rules", "accepted")
    )


def validate_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each song, flagging a null ID, artist or title, or a negative listen count."""
    return _check_table(
        spark,
        data_dir,
        "songs",
        "track_id",
        "artist_name",
        "track_title",
        "track_listens",
    )


def validate_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feature vector, flagging all-null vectors, all-zero vectors and values outside [0, 1]."""
    return _check_table(spark, data_dir, "audio_features", "track_id", *AUDIO_FEATURES)


def validate_catalog_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each catalog track, flagging a null ID or name, or a negative play count."""
    return _check_table(
        spark, data_dir, "catalog_tracks", "id", "track_name", "playcount"
    )


def validate_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each user, flagging a null ID or a non-positive play count."""
    return _check_table(spark, data_dir, "listeners", "id", "nickname", "playcount")


def validate_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each playlist, flagging a null ID, a non-positive track count or null relations."""
    return _check_table(spark, data_dir, "playlists", "id", "title", "numtracks")


def decode_playlist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid playlists into one row per track, with its position and the playlist owner."""
    return explode_playlist_tracks(
        ensure_parallelism(
            CATALOG_RULES["playlists"].clean(read_table(spark, data_dir, "playlists"))
        )
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays that reference valid, rejected or missing tracks, users and audio features."""
    tables = {name: read_table(spark, data_dir, name) for name in COVERAGE_JOIN_KEYS}
    return rules.compute_catalog_coverage(read_table(spark, data_dir, "plays"), tables)

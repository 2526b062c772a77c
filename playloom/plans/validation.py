"""Validate the catalog tables, write their accepted rows and publish a combined report."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from fractions import Fraction
from functools import partial
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from playloom.config import Run
from playloom.functions.numbers import to_integer
from playloom.operators.features import named_features
from playloom.operators.rules import CATALOG_RULES, RuleSet, accepted_rows
from playloom.plans.entities import read_entity
from playloom.plans.features import FeatureTable
from playloom.plans.metadata import read_sheet
from playloom.session import run_in_parallel
from playloom.sources.catalog_tables import read_catalog_table
from playloom.sources.deliveries import resolve_column_names
from playloom.sources.location import Location, validate_folder_name
from playloom.sources.tables import create_small_table, table_location

logger = logging.getLogger(__name__)

TRACK_SHEET = "raw_tracks.csv"
SHEET_RULES = {"sheet_tracks": CATALOG_RULES["songs"]}


def _validated_location(root: Location, name: str) -> Location:
    return root / "validated" / validate_folder_name(name)


def _percent(count: int, total: int) -> float:
    """Return the percentage, rounding the exact fraction half-to-even to two decimals."""
    return float(round(Fraction(100 * count, total), 2)) if total else 0.0


def validate_table(
    df: DataFrame, name: str, rule_set: RuleSet, root: Location
) -> dict[str, Any]:
    """Write the table's accepted rows and return its report entry. The counts are collected in the same scan."""
    observation = Observation()
    failure_metrics = (
        count_if(rule.condition(df.columns)).alias(f"rule_{i}")
        for i, rule in enumerate(rule_set.rules)
    )
    checked = rule_set.check(df).observe(
        observation, F.count("*").alias("rows"), *failure_metrics
    )
    accepted = _validated_location(root, name).write(
        accepted_rows(checked), rule_set.file_format
    )
    (_validated_location(root, name) / "_schema.json").write_json(
        accepted_rows(checked).schema.jsonValue()
    )
    total, *failure_counts = observation.get.values()
    return {
        "total_rows": total,
        "accepted": accepted,
        "rejected": total - accepted,
        "checks": [
            {
                "rule": rule.name,
                "description": rule.description,
                "rejected": count,
                "pct": _percent(count, total),
            }
            for rule, count in zip(rule_set.rules, failure_counts)
        ],
    }


def validate_tables(
    readers: Mapping[str, Callable[[], DataFrame]],
    root: Location,
    run: Run,
    rule_sets: Mapping[str, RuleSet],
) -> dict[str, Any]:
    """Read and validate the tables in parallel, then write and return the run's report."""

    def validate(name: str) -> dict[str, Any]:
        return validate_table(readers[name](), name, rule_sets[name], root)

    results = run_in_parallel(root.spark, (partial(validate, name) for name in readers))
    report = {
        "run_id": run.id,
        "started_at": run.iso_time,
        "completed_at": Run().iso_time,
        "status": "success",
        "datasets": dict(zip(readers, results)),
    }
    (root / "validated" / f"validation_report_{run.id}.json").write_json(report)
    return report


def validate_catalog(
    data_dir: str,
    root: Location,
    run: Run,
    rule_sets: Mapping[str, RuleSet] = CATALOG_RULES,
) -> dict[str, Any]:
    """Validate the catalog tables in ``data_dir``. Missing tables are omitted from the report."""
    existing_tables = [
        name
        for name in rule_sets
        if table_location(root.spark, data_dir, name).exists()
    ]
    for name in rule_sets.keys() - existing_tables:
        logger.warning("table %s is missing and was not validated", name)
    readers = {
        name: partial(read_catalog_table, root.spark, data_dir, name)
        for name in existing_tables
    }
    return validate_tables(readers, root, run, rule_sets)


def validate_entities(root: Location, run: Run) -> dict[str, Any]:
    """Validate the tracks, users and playlists ingested into ``root`` against the catalog rules.

    Ingest drops all-null columns, so any missing column that a rule requires is added back as null.
    """

    def read_with_required_columns(name: str, entity: str) -> DataFrame:
        df = read_entity(root, entity)
        if entity == "tracks" and "track_name" not in df.columns:
            df = df.withColumnRenamed("name", "track_name")
        required_columns = {
            column for rule in CATALOG_RULES[name].rules for column in rule.columns
        }
        missing_columns = sorted(
            required_columns - {column.lower() for column in df.columns}
        )
        return df.withColumns(dict.fromkeys(missing_columns, lit(None).cast("string")))

    entity_by_table = {
        "catalog_tracks": "tracks",
        "listeners": "users",
        "playlists": "playlist",
    }
    readers = {
        name: partial(read_with_required_columns, name, entity)
        for name, entity in entity_by_table.items()
    }
    return validate_tables(readers, root, run, CATALOG_RULES)


def validate_track_sheet(
    root: Location, run: Run, sheet: str = TRACK_SHEET
) -> DataFrame:
    """Validate all deliveries of a track sheet against the song rules, and return its rows with validation results.

    The validated table, ``sheet_tracks``, keeps all columns. Required columns missing from every delivery are filled
    with nulls. A sheet that was never ingested is omitted from the report.
    """
    ingested, ((name, rule_set),) = read_sheet(root, sheet), SHEET_RULES.items()
    required_columns = ["artist_name", "track_title", "track_listens"]
    reserved_names = [
        "object_key",
        "track_id",
        *required_columns,
        "failed_rules",
        "accepted",
    ]
    extra_columns = resolve_column_names(
        (column for column in ingested.columns if column not in required_columns),
        {},
        reserved_names,
    )
    tracks = ingested.records.select(
        "object_key",
        to_integer(col("row_key")).alias("track_id"),
        *(
            ingested.cells(column).alias(extra_columns.get(column, column))
            for column in (*required_columns, *extra_columns)
        ),
    )
    if not ingested.columns:
        logger.warning("sheet %s is missing and was not validated", sheet)
    validate_tables(
        {name: lambda: tracks} if ingested.columns else {}, root, run, SHEET_RULES
    )
    return rule_set.check(tracks)


def report_to_dataframe(spark: SparkSession, report: Mapping[str, Any]) -> DataFrame:
    """Flatten a validation report to one row per table and rule."""
    rows = [
        (
            name,
            check["rule"],
            check["rejected"],
            check["pct"],
            *itemgetter("total_rows", "accepted", "rejected")(stats),
        )
        for name, stats in report["datasets"].items()
        for check in stats["checks"]
    ]
    rule_schema = "dataset string, rule_name string, rule_rejected bigint, pct double"
    return create_small_table(
        spark,
        rows,
        f"{rule_schema}, total_rows bigint, accepted bigint, rejected bigint",
    )


def read_validated(
    root: Location, name: str, rule_sets: Mapping[str, RuleSet] = CATALOG_RULES
) -> DataFrame:
    """Read a validated table using the schema it was written with."""
    folder = _validated_location(root, name)
    if (schema := (folder / "_schema.json").read_json()) is None:
        raise FileNotFoundError(f"{name!r} has not been validated into {root}")
    return folder.read(StructType.fromJson(schema), rule_sets[name].file_format)


def validate_published_features(
    table: FeatureTable, version: str, root: Location, run: Run
) -> DataFrame:
    """Read back and validate a published table of named features, and return its rows with validation results."""
    features = table.read(root, version)
    rule_set = CATALOG_RULES["audio_features"]
    validate_tables({table.name: lambda: features}, root, run, {table.name: rule_set})
    return rule_set.check(features)


def publish_cold_start_catalog(songs: DataFrame, root: Location) -> DataFrame:
    """Scale the audio features, then write and return the songs whose metadata and features both pass validation."""
    features = named_features(
        songs, ["track_id", "artist_name", "track_title", "track_listens"]
    )
    catalog = (
        CATALOG_RULES["audio_features"]
        .clean(CATALOG_RULES["songs"].clean(features))
        .drop("track_listens")
    )
    _validated_location(root, "song_features").write(catalog)
    return _validated_location(root, "song_features").read(catalog.schema)

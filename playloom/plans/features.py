"""Publish song feature tables as CSV in a folder named by the UTC date."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from playloom.config import Run
from playloom.functions.columns import named, record
from playloom.functions.numbers import to_integer
from playloom.operators.features import (
    find_keyword_columns,
    keyword_features,
    named_features,
)
from playloom.plans.metadata import read_sheet
from playloom.sources.location import Location, validate_folder_name
from playloom.sources.tables import AUDIO_FEATURES

MEASUREMENT_SHEET = "measurements.csv"

_DELIVERED_NAME = "delivered_name"
_SHEET_KEYS = ("object_key", "row_key")
_AUDIO_COLUMNS = [
    "analysis_audio_features" + (f".{n}" if n else "")
    for n in range(len(AUDIO_FEATURES))
]


def read_songs_from_sheet(root: Location, sheet: str = MEASUREMENT_SHEET) -> DataFrame:
    """Read all deliveries of a sheet for ``SHEET_KEYWORD_FEATURES``, keeping source names in the column metadata."""
    ingested = read_sheet(root, sheet)
    columns = (
        named(stored_name).alias(stored_name, metadata={_DELIVERED_NAME: source_name})
        for source_name, stored_name in ingested.columns.items()
    )
    return ingested.records.select(*_SHEET_KEYS, *columns)


def read_audio_from_sheet(root: Location, sheet: str = MEASUREMENT_SHEET) -> DataFrame:
    """Read the eight audio features for ``SHEET_NAMED_FEATURES``. Features missing from every delivery are null."""
    ingested = read_sheet(root, sheet)
    features = (ingested.cells(name).alias(name) for name in _AUDIO_COLUMNS)
    return ingested.records.select(
        "object_key", to_integer(col("row_key")).alias("track_id"), *features
    )


def fingerprint(df: DataFrame) -> str:
    """Return a checksum of the column names and rows, independent of row order and storage layout."""
    hash_inputs = (
        expr for name in df.columns for expr in (named(name).isNull(), named(name))
    )
    row_count, hash_sum = df.agg(
        count("*"), F.sum(xxhash64(*hash_inputs).cast("decimal(38, 0)"))
    ).first()
    return hashlib.sha256(
        json.dumps([df.columns, row_count, str(hash_sum)]).encode()
    ).hexdigest()


def _sheet_keyword_features(songs: DataFrame) -> DataFrame:
    """Compute keyword features, or return an empty DataFrame if the sheet has no feature columns.

    A sheet's schema depends on its deliveries, so having no feature columns is not an error.
    """
    if not find_keyword_columns(
        [name for name in songs.columns if name not in _SHEET_KEYS]
    ):
        return songs.select(*_SHEET_KEYS).limit(0)
    return keyword_features(songs, _SHEET_KEYS)


@dataclass(frozen=True)
class FeatureTable:
    """A feature table definition: the transformation applied to the songs and the metadata for its manifest.

    A completed daily version is immutable unless ``follows_input`` is set, as it is for sheet-based tables.
    """

    name: str
    compute: Callable[[DataFrame], DataFrame]
    normalization: str
    keys: str = "track_id bigint"
    follows_input: bool = False

    def _table(self, root: Location, version: str) -> Location:
        return root / "features" / f"v{validate_folder_name(version)}" / self.name

    def _manifest(self, root: Location, version: str) -> Location:
        return (
            root
            / "features"
            / f"v{validate_folder_name(version)}"
            / f"{self.name}_manifest.json"
        )

    def publish(self, songs: DataFrame, root: Location, run: Run) -> str:
        """Write the version for the run date and return its name.

        A completed version is overwritten only if ``follows_input`` is set and the fingerprint of ``songs`` differs
        from the manifest's. A rerun is therefore a no-op, while a new delivery on the same day is picked up.
        """
        version = run.day
        input_fingerprint = fingerprint(songs) if self.follows_input else None
        manifest_location = self._manifest(root, version)
        if existing_manifest := manifest_location.read_json():
            if existing_manifest.get("input_fingerprint") == input_fingerprint:
                return version
            manifest_location.write_json({})
        features = self.compute(songs)
        columns = features.columns[len(StructType.fromDDL(self.keys)) :]
        source_names = {
            field.name: field.metadata[_DELIVERED_NAME]
            for field in songs.schema
            if _DELIVERED_NAME in field.metadata
        }
        song_count = self._table(root, version).write(features, "csv")
        manifest_location.write_json(
            {
                "version": version,
                **run.stamp(),
                "input_fingerprint": input_fingerprint,
                "n_songs": song_count,
                "n_features": len(columns),
                "features": [source_names.get(column, column) for column in columns],
                "columns": columns,
                "normalization": self.normalization,
            }
        )
        return version

    def manifest(self, root: Location, version: str) -> dict[str, Any]:
        """Read the manifest. Raises ``FileNotFoundError`` if the version is incomplete or being overwritten."""
        if not (manifest := self._manifest(root, version).read_json()):
            raise FileNotFoundError(f"{self._table(root, version)} has no manifest")
        return manifest

    def read(self, root: Location, version: str) -> DataFrame:
        feature_fields = (
            StructField(name, DoubleType())
            for name in self.manifest(root, version)["columns"]
        )
        return self._table(root, version).read(
            StructType([*StructType.fromDDL(self.keys), *feature_fields]), "csv"
        )

    def read_values(self, root: Location, version: str) -> DataFrame:
        """Unpivot a version to one row per song and feature, with the source ``feature_name`` and ``scaled_value``."""
        manifest = self.manifest(root, version)
        pairs = zip(manifest["features"], manifest["columns"])
        values = array(
            *(
                record(feature_name=lit(name), scaled_value=named(column))
                for name, column in pairs
            )
        )
        values = values.cast(
            "array<struct<feature_name: string, scaled_value: double>>"
        )
        return self.read(root, version).select(
            *StructType.fromDDL(self.keys).names, inline(values)
        )


KEYWORD_FEATURES = FeatureTable(
    "keyword_features", keyword_features, "every feature min-max scaled to 0..1"
)
NAMED_FEATURES = FeatureTable(
    "named_features",
    named_features,
    "tempo min-max scaled to 0..1, the others as measured",
)
SHEET_KEYWORD_FEATURES = FeatureTable(
    "sheet_keyword_features",
    _sheet_keyword_features,
    KEYWORD_FEATURES.normalization,
    "object_key string, row_key string",
    follows_input=True,
)
SHEET_NAMED_FEATURES = FeatureTable(
    "sheet_named_features",
    partial(named_features, carried=("object_key", "track_id")),
    NAMED_FEATURES.normalization,
    "object_key string, track_id bigint",
    follows_input=True,
)

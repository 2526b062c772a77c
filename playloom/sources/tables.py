"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from playloom.sources.location import Location

# The eight audio features, ordered by their index in the song sheet.
AUDIO_FEATURES = (
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "liveness",
    "speechiness",
    "tempo",
    "valence",
)

SONG_DESCRIPTORS = ("artist_name", "track_title", "track_listens", "track_genre")
SONG_MEASUREMENTS = (
    *(f"audio_features_{n}" for n in range(len(AUDIO_FEATURES))),
    *(
        f"analysis_{name}"
        for name in ("tempo", "loudness", "key", "key_remark", "mode", "model_version")
    ),
    "rmse_mean",
    *(f"chroma_mean_{n}" for n in range(1, 7)),
    *(f"mfcc_mean_{n}" for n in range(1, 7)),
    "zcr_mean",
    *(
        f"spectral_{name}_mean"
        for name in ("centroid", "rolloff", "bandwidth", "contrast")
    ),
)

# Tables that store raw files, one per row.
OBJECT_STORES = (
    "bucket_objects",
    "sheet_archives",
    "session_chunks",
    "feedback_batches",
)

SCHEMAS = {
    "plays": (
        "session_id string, user_id bigint, ts bigint, pos bigint, track_id bigint, playtime double, playratio double"
    ),
    "raw_sessions": "id bigint, ts bigint, relations string",
    "songs": "track_id bigint, "
    + ", ".join(f"{name} string" for name in SONG_DESCRIPTORS + SONG_MEASUREMENTS),
    "audio_features": "track_id bigint, "
    + ", ".join(f"{name} double" for name in AUDIO_FEATURES),
    "catalog_tracks": "id bigint, ts bigint, track_name string, playcount string, duration bigint",
    "listeners": "id bigint, ts bigint, nickname string, country string, age bigint, playcount string",
    "playlists": "id bigint, ts bigint, title string, numtracks string, relations string",
    "feedback_posts": "arrival_seq bigint, received_at timestamp, payload string",
    "feedback_log": (
        "arrival_seq bigint, batch_file string, session_id string, user_id bigint, prefix_track_ids array<bigint>, "
        "playratios array<double>, event_time string, source_tag string, ingested_at timestamp"
    ),
    "rec_requests": "request_id bigint, session_id string, top_n int, requested_at timestamp",
    "model_vocabs": "artifact_key string, modified_at timestamp, track_id bigint, item_idx bigint",
    **dict.fromkeys(
        OBJECT_STORES, "object_key string, modified_at timestamp, file_bytes binary"
    ),
}


def table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    return Location(spark, str(data_dir)) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return table_location(spark, data_dir, name).read(SCHEMAS[name])


def read_folders(
    spark: SparkSession,
    folders: Sequence[Location],
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Recursively read the files under ``folders`` into one DataFrame, which is empty if no folders are given."""
    if not folders:
        return create_small_table(spark, [], schema)
    reader = (
        spark.read.schema(schema)
        .format(file_format)
        .option("recursiveFileLookup", True)
    )
    return reader.load([folder.path for folder in folders])


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as report counts, that can be read without running tasks."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nullable_schema = StructType(
        [StructField(field.name, field.dataType) for field in fields]
    )
    records = [dict(zip(nullable_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(nullable_schema)), nullable_schema
    )

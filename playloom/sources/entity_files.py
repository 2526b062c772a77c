"""Read lines from uncompressed entity files in the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode

from playloom.operators.entities import entity_from_filename, split_lines, strip_lines
from playloom.operators.staging import deal_out
from playloom.sources.archives import ENTITY_SUFFIX
from playloom.sources.location import Location
from playloom.sources.objects import (
    content_column,
    has_object_table,
    relative_object_key,
    read_objects,
    filter_by_suffix,
)


def _route_to_entities(df: DataFrame, content_col: str) -> DataFrame:
    routed_df = df.select(
        "object_key",
        entity_from_filename(col("object_key")).alias("entity"),
        content_col,
    )
    return routed_df.filter(col("entity").isNotNull())


def read_entity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``object_key, entity, line`` for files of known entities, distributing large files across tasks.

    Spark splits files in a directory natively. A file stored in a table is a single value, so its lines are
    repartitioned, which is much cheaper than parsing them. The same applies to files Spark's reader treats as hidden.
    """
    objects_df = filter_by_suffix(read_objects(spark, data_dir), ENTITY_SUFFIX)

    def split_and_repartition(files_df: DataFrame) -> DataFrame:
        return deal_out(
            split_lines(
                _route_to_entities(
                    files_df.select("object_key", content_column(files_df)),
                    "file_bytes",
                )
            )
        )

    if has_object_table(spark, data_dir):
        return split_and_repartition(objects_df)
    folder = Location(spark, str(data_dir))
    text_df = spark.read.text(
        folder.path,
        lineSep="\n",
        recursiveFileLookup=True,
        pathGlobFilter=f"*{ENTITY_SUFFIX}",
    )
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    lines_df = text_df.select(
        relative_object_key(folder.uri, path), col("value").alias("line")
    )
    hidden_pattern = "(^|/)[_.]|_COPYING_/"
    visible_df = strip_lines(
        _route_to_entities(
            lines_df.filter(~col("object_key").rlike(hidden_pattern)), "line"
        )
    )
    return visible_df.unionByName(
        split_and_repartition(
            objects_df.filter(col("object_key").rlike(hidden_pattern))
        )
    )

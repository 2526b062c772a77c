"""Read the most recent feedback log files. File names sort chronologically, so they alone determine recency."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, col, desc, lit
from pyspark.sql.types import StructType

from playloom.sources.location import Location
from playloom.sources.objects import map_rows
from playloom.sources.parquet_files import read_parquet_files
from playloom.sources.storage import exists, folder_entries, written_order
from playloom.sources.tables import SCHEMAS, create_small_table

logger = logging.getLogger(__name__)

# Schema of a batch file, which doesn't include the file name column.
EVENT_SCHEMA = SCHEMAS["feedback_log"].replace("batch_file string, ", "")
# Marker file that records the latest batch ID in a directory of numbered batches.
NEWEST_BATCH = "_newest_batch.json"
RECENT_FILES = 10


def _recency_rank(file_names_desc: list[str]) -> Column:
    names = array(*map(lit, file_names_desc)).cast("array<string>")
    return array_position(names, col("batch_file")).cast("int")


def filter_recent_batches(log_df: DataFrame, count: int = RECENT_FILES) -> DataFrame:
    """Return rows from the latest ``count`` batches by ``batch_file`` name, with a ``recency`` rank (1 is the latest).

    The file name filter is pushed down to the scan, so column statistics can skip the rest of the log.
    """
    recent_files = [
        row[0]
        for row in log_df.select("batch_file")
        .distinct()
        .orderBy(desc("batch_file"))
        .take(count)
    ]
    return log_df.filter(col("batch_file").isin(recent_files)).withColumn(
        "recency", _recency_rank(recent_files)
    )


def read_recent_batch_files(folder: Location, count: int = RECENT_FILES) -> DataFrame:
    """Read the latest batches from a directory like ``filter_recent_batches``, opening only the selected files.

    A file with any corruption is logged and skipped entirely, but still counts toward ``count``.
    """
    schema, recent_files = "object_key string, size_bytes bigint, uri string", []
    if folder.exists():
        root_df = create_small_table(folder.spark, [(folder.real_uri,)], "uri string")
        recorded_batch_id = ((folder / NEWEST_BATCH).read_json() or {}).get("batch_id")
        recent_files = map_rows(
            root_df, [], partial(_select_recent_files, count, recorded_batch_id), schema
        ).collect()
    events_df, unreadable_files = read_parquet_files(
        create_small_table(folder.spark, recent_files, schema), EVENT_SCHEMA
    )
    for name, error in (
        unreadable_files.frame.collect() if unreadable_files.rows else ()
    ):
        logger.warning("%s is left out: %s", folder / name, error)
    log_df = events_df.withColumnRenamed("object_key", "batch_file")
    recency = _recency_rank([file.object_key for file in recent_files]).alias("recency")
    return log_df.select(*StructType.fromDDL(SCHEMAS["feedback_log"]).names, recency)


def _select_recent_files(count: int, recorded: int | None, uri: str) -> Iterator[dict]:
    for name, size in islice(
        (
            _iter_files_desc(uri)
            if recorded is None
            else _iter_numbered_batches_desc(uri, recorded)
        ),
        count,
    ):
        yield {"object_key": [name], "size_bytes": [size], "uri": [f"{uri}/{name}"]}


def _iter_numbered_batches_desc(uri: str, number: int) -> Iterator[tuple[str, int]]:
    """Yield files from numbered batches, latest first, listing the log root only if a batch ID is missing.

    The recorded batch ID may be stale if the writer was interrupted.
    """
    while exists(f"{uri}/batch_id={number + 1}"):
        number += 1
    while exists(f"{uri}/batch_id={number}"):
        yield from _iter_files_desc(uri, f"batch_id={number}/")
        number -= 1
    if number >= 0:
        yield from _iter_files_desc(uri, before=f"batch_id={number}")


def _iter_files_desc(
    uri: str, subfolder: str = "", before: str | None = None
) -> Iterator[tuple[str, int]]:
    """Yield file names and sizes in reverse write order, listing subdirectories lazily."""
    entries = folder_entries(f"{uri}/{subfolder}")
    for name in sorted(
        (name for name in entries if not name.startswith(("_", "."))),
        key=written_order,
        reverse=True,
    ):
        if before is None or written_order(name) < written_order(before):
            entry = entries[name]
            yield from (
                [(subfolder + name, entry.size)]
                if entry.is_file
                else _iter_files_desc(uri, f"{subfolder}{name}/")
            )

"""Represent raw files as a DataFrame of objects and read them in parallel.

Each object has an ``object_key``, ``modified_at`` and ``size_bytes``, plus either inline ``file_bytes`` or, for files
in a directory, a ``uri``. Tasks stream the latter from storage, so an archive can be much larger than task memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, length, lit, sha2, substr, udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playloom.operators.packing import repartition_by_size
from playloom.operators.staging import checkpoint, ensure_parallelism
from playloom.sources.location import Location
from playloom.sources.storage import folder_entries, source_bytes, source_sha256
from playloom.sources.tables import read_table, create_small_table, table_location

Reader = Callable[..., Iterable[dict]]

# Session config: the size threshold for splitting a file across tasks, if its format is splittable.
SPLIT_BYTES_CONF = ("spark.playloom.splitBytes", str(16 << 20))

# A file split that a reader defers to other tasks: the bytes, archive members or row groups in ``start:stop``.
PART_FIELD = (
    "_part struct<uri: string, start: bigint, stop: bigint, size_bytes: bigint>"
)

_BATCH_BYTES = 16 << 20
_FOLDERS_PER_TASK = 500
_LISTING_BATCH_SIZE = 10_000
_LISTING_SCHEMA = (
    "uri string, modified_at timestamp, size_bytes bigint, subfolder string"
)


def has_object_table(
    spark: SparkSession, data_dir: str, table_name: str = "bucket_objects"
) -> bool:
    return table_location(spark, data_dir, table_name).exists()


def relative_object_key(folder_uri: str, uri: Column) -> Column:
    """Return a file's path relative to ``folder_uri`` as its ``object_key``."""
    return substr(uri, lit(len(folder_uri.rstrip("/")) + 2)).alias("object_key")


def read_objects(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "bucket_objects",
    below: str = "",
) -> DataFrame:
    """Read objects from ``table_name`` if it exists in ``data_dir``, otherwise list the directory's files.

    ``below`` restricts keys to a subdirectory prefix such as ``"raw/"``, which avoids listing the other subdirectories.
    """
    if not has_object_table(spark, data_dir, table_name):
        return list_files(Location(spark, str(data_dir)), below)
    objects_df = read_table(spark, data_dir, table_name).where(
        col("object_key").startswith(below)
    )
    return objects_df.withColumn("size_bytes", length("file_bytes").cast("bigint"))


def list_files(folder: Location, below: str = "") -> DataFrame:
    """Recursively list a directory's files as a DataFrame of objects.

    Spark's file sources list on the driver and skip empty files and names starting with ``_`` or ``.``. This runs a
    distributed breadth-first listing instead, repartitioning the subdirectories at each level.
    """
    spark = folder.spark
    root_uri = folder.real_uri.rstrip("/")
    level_dfs = []
    folders_df = create_small_table(
        spark,
        [(f"{root_uri}/{below}".rstrip("/"),)] * (folder / below).exists(),
        "uri string",
    )
    while True:
        listing_df = map_rows(folders_df, [], _list_folder, _LISTING_SCHEMA)
        observation = Observation()
        level_dfs.append(
            checkpoint(
                listing_df.observe(observation, count("subfolder").alias("subfolders"))
            )
        )
        if not (num_subfolders := observation.get["subfolders"]):
            files_df = reduce(DataFrame.union, level_dfs).dropna(subset="uri")
            return files_df.select(
                relative_object_key(root_uri, col("uri")),
                "modified_at",
                "size_bytes",
                "uri",
            )
        num_partitions = max(
            min(num_subfolders, spark.sparkContext.defaultParallelism),
            num_subfolders // _FOLDERS_PER_TASK,
        )
        folders_df = (
            level_dfs[-1].select("subfolder").dropna().repartition(num_partitions)
        )


def _list_folder(folder: str) -> Iterator[dict]:
    """List files and subdirectories. A single subdirectory offers no parallelism, so the same task descends into it."""
    subfolders = [folder]
    while len(subfolders) == 1:
        entries = [
            (f"{subfolders[0]}/{name}", entry)
            for name, entry in folder_entries(subfolders[0]).items()
        ]
        subfolders = [
            uri for uri, entry in entries if entry.type == fs.FileType.Directory
        ]
        files = [
            (uri, entry.mtime, entry.size) for uri, entry in entries if entry.is_file
        ]
        for start in range(0, len(files), _LISTING_BATCH_SIZE):
            yield dict(
                zip(
                    ("uri", "modified_at", "size_bytes"),
                    zip(*files[start : start + _LISTING_BATCH_SIZE]),
                )
            )
    yield {"subfolder": subfolders}


def filter_by_suffix(objects_df: DataFrame, suffix: str) -> DataFrame:
    return objects_df.where(col("object_key").endswith(suffix))


def content_column(objects_df: DataFrame) -> Column:
    """Return each object's content as ``file_bytes``. Files must be small enough to fit in a single binary value."""
    if "uri" in objects_df.columns:
        return udf(source_bytes, "binary", useArrow=True)("uri").alias("file_bytes")
    return col("file_bytes")


def compute_checksums(objects_df: DataFrame) -> DataFrame:
    """Return ``object_key, size_bytes, sha256``. Files with a URI are streamed, as binary values are capped at 2 GB."""
    keys = ["object_key", "size_bytes"]
    if "uri" in objects_df.columns:
        return map_objects(
            objects_df,
            keys,
            lambda uri, *_: [{"sha256": [source_sha256(uri)]}],
            "sha256 string",
        )
    return objects_df.select(*keys, sha2("file_bytes", 256).alias("sha256"))


def map_objects(
    objects_df: DataFrame,
    keys: Sequence[str],
    reader: Reader,
    schema: str,
    arg_cols: Sequence[str] = (),
) -> DataFrame:
    """Run ``reader(source, *keys, *arg_cols)`` on every object, for formats that Spark can't read or can't split.

    Files in a directory are first repartitioned by ``size_bytes``. See ``map_rows`` for the reader contract and output.
    """
    columns = [*keys, *arg_cols]
    if "uri" in objects_df.columns:
        files_df = objects_df.select(
            list(dict.fromkeys(["uri", "size_bytes", *columns]))
        )
        return map_rows(
            repartition_by_size(files_df).select(col("uri").alias("source"), *columns),
            keys,
            reader,
            schema,
        )
    return map_rows(
        ensure_parallelism(objects_df.select("file_bytes", *columns)),
        keys,
        reader,
        schema,
    )


def map_rows(
    df: DataFrame, keys: Sequence[str], reader: Reader, schema: str
) -> DataFrame:
    """Call ``reader`` with the values of each row, without repartitioning.

    The reader yields chunks of bounded size, each a dictionary of equal-length columns. Omitted columns are filled
    with nulls. The output contains the input row's ``keys`` followed by the columns of ``schema``.
    """
    output_schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, values in enumerate(
                zip(*(column.to_pylist() for column in batch.columns))
            ):
                for chunk in reader(*values):
                    num_rows = len(next(iter(chunk.values())))
                    columns = {
                        key: pa.repeat(batch[key][row_index], num_rows) for key in keys
                    } | chunk
                    columns |= {
                        f.name: pa.nulls(num_rows, f.type)
                        for f in arrow_schema
                        if f.name not in columns
                    }
                    yield pa.record_batch(columns, arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for chunk in read_chunks(batches):
            buffer.append(chunk)
            buffered_bytes += max(chunk.nbytes, 4096)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return df.mapInArrow(process_partition, output_schema)


def get_split_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(*SPLIT_BYTES_CONF))


def split_byte_range(uri: str, start: int, stop: int, split_bytes: int) -> dict:
    """Return a reader chunk that defers a byte range to other tasks, in parts of at most ``split_bytes``."""
    ranges = (
        (offset, min(offset + split_bytes, stop))
        for offset in range(start, stop, split_bytes)
    )
    return {
        "_part": [
            (uri, part_start, part_stop, part_stop - part_start)
            for part_start, part_stop in ranges
        ]
    }


def split_items_by_size(uri: str, item_sizes: Sequence[int], split_bytes: int) -> dict:
    """Like ``split_byte_range``, but group items such as archive members until each part reaches ``split_bytes``."""
    parts, start, part_size = [], 0, 0
    for stop, item_size in enumerate(item_sizes, start=1):
        if (part_size := part_size + item_size) >= split_bytes or stop == len(
            item_sizes
        ):
            parts.append((uri, start, stop, part_size))
            start, part_size = stop, 0
    return {"_part": parts}


def stage_and_extract_parts(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Checkpoint reader output and return the data rows and the deferred parts with their ``keys``, if any."""
    observation = Observation()
    is_part = col("_part").isNotNull()
    staged_df = checkpoint(df.observe(observation, count_if(is_part).alias("parts")))
    parts_df = (
        staged_df.where(is_part).select(*keys, "_part.*")
        if observation.get["parts"]
        else None
    )
    return staged_df.where(~is_part).drop("_part"), parts_df

"""Utilities for controlling DataFrame materialization and partitioning."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from playloom.functions.columns import record
from playloom.session import get_checkpoint_folder, overriding, temporary_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLED_ROW_BYTES = 8
_MIN_TASK_BYTES = 1 << 20
_MAX_TASKS = 100_000

# Number of narrow rows that one task can comfortably group or sort. Affects performance only.
TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class Staged:
    """A DataFrame materialized in the shared checkpoint folder, with its row count and estimated in-memory size."""

    frame: DataFrame
    rows: int
    size_bytes: int


StageFn = Callable[[DataFrame], Staged]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared folder, so they survive executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_partitioned(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows and preserve their partitioning, so later aggregations or joins on the same key avoid a
    shuffle. AQE is disabled because an adaptive plan would lose the partitioning information.
    """
    with overriding(rows.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return checkpoint(rows)


def stage(rows: DataFrame) -> Staged:
    """Checkpoint the rows and collect size statistics in the same pass, coalescing small partitions for later reads."""
    staged = _materialize_with_stats(rows, checkpoint)
    tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        staged.size_bytes // _MIN_TASK_BYTES,
    )
    return (
        replace(staged, frame=staged.frame.coalesce(tasks))
        if tasks < get_shuffle_partitions(rows)
        else staged
    )


def stage_by(rows: DataFrame, key: str) -> Staged:
    """Like ``stage``, but partition and sort by ``key`` so that repeated joins on it shuffle only the other side."""
    with overriding(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return _materialize_with_stats(
            deal_out(rows, key).sortWithinPartitions(key), checkpoint_partitioned
        )


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[StageFn]:
    """Yield a function like ``stage`` for large intermediate results, which are deleted when the block exits.

    Results are stored as Parquet for compression and column pruning. Each result's shuffle files are cleaned up as
    soon as it is written, which limits a long job's disk usage to that of its largest step.
    """
    step_counter = itertools.count()
    with temporary_folder(spark, label) as folder:

        def write(rows: DataFrame) -> DataFrame:
            table = folder / f"step-{next(step_counter)}"
            with overriding(spark, _SHUFFLE_CLEANUP_CONF, "true"):
                rows.write.parquet(table.path)
            return table.read(rows.schema)

        yield lambda rows: _materialize_with_stats(rows, write)


def _materialize_with_stats(
    rows: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> Staged:
    stats = Observation()
    df = materialize(
        rows.observe(
            stats,
            count("*").alias("rows"),
            F.sum(estimate_row_bytes(rows)).alias("size_bytes"),
        )
    )
    return Staged(df, stats.get["rows"], stats.get["size_bytes"] or 0)


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of each row, in bytes."""
    return F.expr(_size_sql("", rows.schema))


def _size_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL that estimates a value's in-memory size: 8 bytes per field or element, plus string or binary data."""
    if isinstance(data_type, StructType):
        prefix = f"{expr}." if expr else ""
        field_sizes = (
            _size_sql(f"{prefix}`{f.name.replace('`', '``')}`", f.dataType, depth)
            for f in data_type
        )
        return " + ".join(("8L", *field_sizes))
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _size_sql(f"map_entries({expr})", ArrayType(entry_type), depth)
    if isinstance(data_type, ArrayType):
        element_size = _size_sql(f"e{depth}", data_type.elementType, depth + 1)
        if element_size == "8L":
            return f"24L + 8L * greatest(size({expr}), 0)"
        return f"24L + coalesce(aggregate({expr}, 0L, (s{depth}, e{depth}) -> s{depth} + {element_size}), 0)"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({expr}), 0)"
    return "8L"


def ensure_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan with few splits so expensive per-row work uses every core. Large scans are not shuffled."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.isStreaming or scan.rdd.getNumPartitions() >= cores:
        return scan
    return scan.repartition(cores)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(_SHUFFLE_PARTITIONS_CONF))


def deal_out(rows: DataFrame, *keys: str, work_rows: int = 0) -> DataFrame:
    """Repartition before work that is expensive for its input size, using a fixed count that AQE won't coalesce.

    The partition count scales with ``work_rows``, the number of rows to group or sort, to keep partition size bounded.
    """
    return rows.repartition(
        _estimate_num_partitions(rows.sparkSession, work_rows), *keys
    )


def copartition_with(
    rows: DataFrame, other: DataFrame, key: str, work_rows: int
) -> DataFrame:
    """Repartition by ``key`` into at least as many partitions as ``other``, so a co-partitioned join won't shuffle."""
    return deal_out(
        rows, key, work_rows=max(work_rows, other.rdd.getNumPartitions() * TASK_ROWS)
    )


def _estimate_num_partitions(spark: SparkSession, work_rows: int) -> int:
    return max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)),
        min(work_rows // TASK_ROWS, _MAX_TASKS),
    )


@contextmanager
def bounded_tasks(spark: SparkSession, work_rows: int) -> Iterator[None]:
    """Temporarily size shuffles for ``work_rows`` and cap AQE coalescing at about ``TASK_ROWS`` rows per partition.

    Narrow rows take a few bytes each in a shuffle but ten times that in a sort or hash table, so a partition of
    Spark's default advisory size would need most of a gigabyte of memory.
    """
    with (
        overriding(
            spark,
            _SHUFFLE_PARTITIONS_CONF,
            str(_estimate_num_partitions(spark, work_rows)),
        ),
        overriding(
            spark, _ADVISORY_PARTITION_SIZE_CONF, str(TASK_ROWS * _SHUFFLED_ROW_BYTES)
        ),
    ):
        yield


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive ``select`` columns in a single-row generator to block predicate pushdown.

    Catalyst pushes a later filter below a plain projection by inlining the projected expressions, which would
    parse every row several times. It can't push a filter below a generator whose output the filter references.
    """
    return inline(array(record(**columns)))

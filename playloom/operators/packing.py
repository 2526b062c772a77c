"""Pack rows representing files or file splits into groups of roughly equal byte size."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, floor, lit, pmod, xxhash64

from playloom.operators.staging import get_shuffle_partitions

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
FILE_OPEN_COST_BYTES = 64 << 10
MAX_GROUPS = 100_000

_TASK_BYTES = 128 << 20


def estimate_file_cost() -> Column:
    return coalesce("size_bytes", lit(0)) + FILE_OPEN_COST_BYTES


def pack(
    files: DataFrame, target_bytes: int, min_groups: int = 1
) -> tuple[DataFrame, int]:
    """Assign each file a ``group`` balanced by ``size_bytes``, and return the result with the number of groups.

    The cumulative file cost is split into equal ranges, so no group exceeds its share by more than one file. A file's
    position is its running sum within a hash bucket plus the totals of preceding buckets, so no single task or row
    holds the full file list.
    """
    num_buckets = get_shuffle_partitions(files)
    bucketed = files.withColumn("_draw", xxhash64(*files.columns)).withColumn(
        "_lot", pmod("_draw", lit(num_buckets))
    )
    bucket_stats = (
        bucketed.groupBy("_lot").agg(F.sum(estimate_file_cost()), count("*")).collect()
    )
    bucket_costs = {bucket: cost for bucket, cost, _ in bucket_stats}
    num_files = sum(row[2] for row in bucket_stats)
    *offsets, total_cost = accumulate(
        (bucket_costs.get(bucket, 0) for bucket in range(num_buckets)), initial=0
    )
    num_groups = max(
        min(
            max(math.ceil(total_cost / target_bytes), min_groups), num_files, MAX_GROUPS
        ),
        1,
    )

    running_window = (
        Window.partitionBy("_lot")
        .orderBy("_draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[int(_lot)]")
    midpoint = (
        offset
        + F.sum(estimate_file_cost()).over(running_window)
        - estimate_file_cost() / 2
    )
    return (
        bucketed.select(
            *files.columns,
            floor(midpoint * (num_groups / max(total_cost, 1)))
            .cast("int")
            .alias("group"),
        ),
        num_groups,
    )


def repartition_by_size(files: DataFrame) -> DataFrame:
    """Repartition files evenly by byte size, with at least one partition per core if there are enough files."""
    packed, num_partitions = pack(
        files, _TASK_BYTES, files.sparkSession.sparkContext.defaultParallelism
    )
    return packed.repartitionById(num_partitions, "group").drop("group")

"""Ranking, top-N filters and running aggregates that avoid sorting a whole table or hot key in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from playloom.operators.staging import Staged, checkpoint, get_shuffle_partitions, stage

# Up to this rank, the cutoff is found by merging per-partition top-K results instead of running a global sort.
TOP_K_LIMIT = 50_000


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global row number from 1 to N. The ``order_by`` columns must uniquely identify a row."""
    return stage_with_row_number(df, order_by, output_col).frame


def stage_with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> Staged:
    """Like ``with_row_number``, but return a staged table with size statistics for use in lookups.

    Rows are numbered within each range partition, then offset by the row counts of the preceding partitions.
    """
    staged = stage(
        df.orderBy(*order_by).withColumns(
            {"_slice": spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        staged.frame.groupBy("_slice").agg(F.min("_slot"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    preceding_rows = 0
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = preceding_rows + 1 - first_row_id
        preceding_rows += row_count
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_slice]")
    return replace(
        staged,
        frame=staged.frame.withColumn(output_col, col("_slot") + offset).drop(
            "_slice", "_slot"
        ),
    )


def top_n_predicate(df: DataFrame, order_by: Sequence[Column], limit: int) -> Column:
    """Return a predicate matching exactly the first ``limit`` rows. The ordering must have no ties.

    The predicate compares against the last included sort key, so applying it needs no join or shuffle.
    """
    if limit <= 0:
        return lit(False)
    sort_exprs = [expr.alias(f"_key{i}") for i, expr in enumerate(order_by)]
    keys = df.select(sort_exprs)
    if limit <= TOP_K_LIMIT:
        top_keys = keys.orderBy(keys.columns).limit(limit)
    else:
        top_keys = with_row_number(keys, keys.columns, "_rank").filter(
            col("_rank") <= limit
        )
    cutoff = top_keys.agg(F.max(struct(keys.columns))).first()[0]
    if cutoff is None:
        return lit(False)
    return struct(sort_exprs) <= struct(
        *(lit(cutoff[f.name]).cast(f.dataType).alias(f.name) for f in keys.schema)
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their 1-based rank. Input rows must be distinct.

    Spark applies the limit before and after the shuffle, so each input task sends at most ``limit`` rows of a hot
    group. This optimization only covers moderate limits; larger ones are first applied to salted subgroups.
    """

    def rank_and_limit(input_df: DataFrame, *partition_by: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return input_df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df, *keys, pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(df)))
        )
    return rank_and_limit(df, *keys)


def running_max(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    skewed: bool = True,
) -> DataFrame:
    """Add the running maximum of ``value_col`` per key, including the current row."""
    return _running_aggregate(
        df, key, order_by, col(value_col), output_col, F.max, greatest, skewed
    )


def running_count(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_col: str,
    skewed: bool = True,
) -> DataFrame:
    """Add a 1-based row number within each key."""
    return _running_aggregate(
        df,
        key,
        order_by,
        lit(1),
        output_col,
        F.sum,
        lambda count, offset: count + coalesce(offset, lit(0)),
        skewed,
    )


def _running_aggregate(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    skewed: bool,
) -> DataFrame:
    """Add a skew-tolerant running aggregate. ``key`` and ``order_by`` together must uniquely identify a row.

    Range partitioning splits a hot key across partitions. Each is aggregated independently, then combined with the
    key's total from preceding partitions. Only a partition's first key can appear in earlier ones, so at most one row
    per partition is broadcast. When no key can be hot, ``skewed=False`` skips range partitioning, and input already
    partitioned by the key is not shuffled at all.
    """
    if not skewed:
        running_window = (
            Window.partitionBy(key)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumn(output_col, aggregate(value).over(running_window))
    partitioned = checkpoint(
        df.repartitionByRange(key, *order_by).withColumn("_slice", spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = (
        partitioned.groupBy(key, "_slice")
        .agg(aggregate(value).alias("_total"))
        .select(
            key,
            "_slice",
            aggregate(col("_total")).over(preceding_window).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    local_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(broadcast(preceding_totals), [key, "_slice"], "left")
        .withColumn(
            output_col, combine(aggregate(value).over(local_window), col("_carried"))
        )
        .select(*df.columns, output_col)
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    id_cols: Sequence[str],
    skewed: bool = True,
) -> DataFrame:
    """Add to each probe row the maximum ``value_col`` of its key's events at or before its time, or null if none exist.

    Both sides are unioned into one running maximum, which avoids a many-to-many join on hot keys.
    ``id_cols`` must uniquely identify probe rows that share a key and time.
    """
    event_maxima = (
        events.groupBy(key, time_col)
        .agg(F.max(value_col).alias("_value"))
        .withColumn("_probe", lit(False))
    )
    timeline = probes.withColumn("_probe", lit(True)).unionByName(
        event_maxima, allowMissingColumns=True
    )
    with_max = running_max(
        timeline, key, [time_col, "_probe", *id_cols], "_value", value_col, skewed
    )
    return with_max.filter("_probe").select(*probes.columns, value_col)

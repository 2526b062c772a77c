"""Skew-aware joins between a large fact table and a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from playloom.operators.staging import Staged, get_shuffle_partitions, stage

# Session config. If BROADCAST_BYTES is unset, Spark's broadcast threshold applies, raised for wide fact tables.
BROADCAST_BYTES = "spark.playloom.broadcastBytes"
HOT_KEY_ROWS = ("spark.playloom.hotKeyRows", "200000")

_WIDE_BROADCAST_BYTES = 32 << 20
_MAX_HOT_KEYS = 10_000
_HOT_KEY_SAMPLE = 0.02


def _get_auto_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(table: Staged, wide: bool = False) -> bool:
    """Return whether the table's measured in-memory size is within the session's broadcast threshold."""
    threshold = _get_auto_broadcast_threshold(table.frame)
    default = (
        max(threshold, _WIDE_BROADCAST_BYTES) if wide and threshold > 0 else threshold
    )
    return table.size_bytes <= int(
        table.frame.sparkSession.conf.get(BROADCAST_BYTES, None) or default
    )


def _prevent_oversized_broadcast(df: DataFrame, staged: Staged) -> DataFrame:
    """Hint a sort-merge join if Spark underestimates an oversized table and would otherwise broadcast it."""
    if fits_broadcast(staged, wide=True):
        return df
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        df.hint("merge") if estimated_bytes <= _get_auto_broadcast_threshold(df) else df
    )


def lookup(
    facts: Staged | DataFrame,
    table: Staged | DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    skewed: bool = True,
    keys_from: Staged | DataFrame | None = None,
    wide: bool = False,
) -> DataFrame:
    """Join ``facts`` to a lookup ``table`` with one row per key, spreading hot keys across tasks.

    The table is measured first and broadcast if it is small. Otherwise a single salted shuffle join is used: fact
    rows with a hot key (including null) are spread over salt buckets, and the lookup row is replicated to each.

    Hot keys are detected by sampling, which affects partitioning but never the result. Pass ``keys_from`` to sample
    a cheaper source of the same keys, or ``skewed=False`` to skip sampling when no key can be hot. ``wide`` raises
    the broadcast threshold for fact rows that are expensive to shuffle, such as those with large text columns.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup keeps or drops facts; it can't be a {how!r} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    table = table if isinstance(table, Staged) else stage(table)
    if fits_broadcast(table, wide):
        return _as_dataframe(facts).join(broadcast(table.frame), join_keys, how)

    hot_keys = (
        _find_hot_keys(facts if keys_from is None else keys_from, join_keys)
        if skewed
        else None
    )
    if not hot_keys or not hot_keys.rows:
        return _as_dataframe(facts).join(
            _prevent_oversized_broadcast(table.frame, table), join_keys, how
        )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(
            broadcast(hot_keys.frame), xxhash64(*join_keys) == col("_hot"), "left"
        ).drop("_hot")

    # Salt by input partition id, which spreads even identical rows and is stable across task retries.
    salt_count = coalesce("_lanes", lit(1))
    salted = with_salt_count(_as_dataframe(facts)).withColumn(
        "_lane", pmod(F.hash(spark_partition_id()), salt_count)
    )
    replicated = with_salt_count(table.frame).withColumn(
        "_lane", explode(sequence(lit(0), salt_count - 1))
    )
    replicated = _prevent_oversized_broadcast(replicated.drop("_lanes"), table)
    return (
        salted.drop("_lanes").join(replicated, [*join_keys, "_lane"], how).drop("_lane")
    )


def split_hot_keys(
    tables: Sequence[DataFrame], key: str, keys_from: DataFrame
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split each table by the hot keys in ``keys_from``, returning lists of non-hot and hot DataFrames.

    The second list is empty if there are no hot keys. Rows with the same key, including null, stay together.
    """
    hot_keys = _find_hot_keys(keys_from, [key])
    if not hot_keys.rows:
        return list(tables), []
    join_args = broadcast(hot_keys.frame), xxhash64(key) == col("_hot")
    return [df.join(*join_args, "left_anti") for df in tables], [
        df.join(*join_args, "left_semi") for df in tables
    ]


def _as_dataframe(table: Staged | DataFrame) -> DataFrame:
    return table.frame if isinstance(table, Staged) else table


def _find_hot_keys(facts: Staged | DataFrame, keys: list[str]) -> Staged | None:
    """Return hashes and salt counts for up to ``_MAX_HOT_KEYS`` hot keys; any other key's row share is negligible."""
    df = _as_dataframe(facts)
    row_threshold = int(df.sparkSession.conf.get(*HOT_KEY_ROWS))
    if isinstance(facts, Staged) and facts.rows <= row_threshold:
        return None
    sample_counts = (
        df.sample(_HOT_KEY_SAMPLE, seed=0)
        .groupBy(xxhash64(*keys).alias("_hot"))
        .count()
    )
    salt_count = ceil(col("count") / (row_threshold * _HOT_KEY_SAMPLE))
    hot_keys = (
        sample_counts.filter(salt_count > 1).orderBy(desc("count")).limit(_MAX_HOT_KEYS)
    )
    return stage(
        hot_keys.select(
            "_hot",
            least(salt_count, lit(4 * get_shuffle_partitions(df)))
            .cast("int")
            .alias("_lanes"),
        )
    )

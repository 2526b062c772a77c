"""Statistics based on mergeable sketches and counts, partially aggregated in each task before any shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    transform,
    when,
    xxhash64,
)

from playloom.functions.columns import record
from playloom.functions.numbers import nan_to_null
from playloom.operators.feedback import log_date

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

_REACH_KINDS = ("users", "sessions", "tracks")


def estimate_production_reach(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate daily and cumulative distinct counts of users, sessions and tracks.

    Uses HyperLogLog sketches with ``2 ** lg_config_k`` buckets; the default has a standard error of 0.8%. Cumulative
    counts merge the daily sketches without rescanning the events.
    """

    def hash_id(kind: str, value: Column) -> Column:
        return record(kind=lit(kind), id=when(value.isNotNull(), xxhash64(value)))

    def pivot_metric(kind: str, metric: str) -> Column:
        return F.max(when(col("kind") == kind, col(metric)))

    # The null track gives days with only empty prefixes an empty sketch, so the cumulative count carries forward.
    base_ids = array(
        hash_id("users", col("user_id")),
        hash_id("sessions", col("session_id")),
        hash_id("tracks", lit(None)),
    )
    all_ids = concat(
        base_ids, transform("prefix_track_ids", lambda track: hash_id("tracks", track))
    )
    cumulative_window = (
        Window.partitionBy("kind")
        .orderBy("log_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    estimates = {
        "day": hll_sketch_estimate("sketch"),
        "total": hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)),
    }
    return (
        log.select(log_date(), inline(all_ids))
        .groupBy("log_date", "kind")
        .agg(
            count("*").alias("mentions"),
            hll_sketch_agg("id", lg_config_k).alias("sketch"),
        )
        .withColumns(estimates)
        .groupBy("log_date")
        .agg(
            pivot_metric("users", "mentions").alias("event_count"),
            *(
                pivot_metric(kind, period).alias(f"{period}_{kind}")
                for period in estimates
                for kind in _REACH_KINDS
            ),
        )
    )


def estimate_listening_quantiles(
    plays: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2_000
) -> DataFrame:
    """Estimate percentiles of the support filter's metrics, with a relative rank error of at most ``1 / accuracy``."""
    measures = {
        "session_length": plays.groupBy("session_id").agg(count("*").alias("value")),
        "track_plays": plays.groupBy("track_id").agg(count("*").alias("value")),
        "user_sessions": plays.groupBy("user_id").agg(
            count_distinct("session_id").alias("value")
        ),
        "playratio": plays.select(nan_to_null(col("playratio")).alias("value")),
    }
    values = reduce(
        lambda left, right: left.unionByName(right),
        (
            df.select(lit(name).alias("measure"), col("value").cast("double"))
            for name, df in measures.items()
        ),
    )
    estimates = percentile_approx("value", [pct / 100 for pct in percentiles], accuracy)
    return (
        values.filter(col("value").isNotNull())
        .groupBy("measure")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .select(
            "measure", "value_count", posexplode("estimates").alias("place", "estimate")
        )
        .select(
            "measure",
            lit(list(percentiles))[col("place")].alias("pct"),
            "value_count",
            "estimate",
        )
    )


def find_heavy_hitters(plays: DataFrame, per_mille: int = 2) -> DataFrame:
    """Return the tracks and users that account for at least ``per_mille`` thousandths of all plays.

    Ids are counted in one pass, and partial aggregation reduces a hot key to one row per task. The counts are exact.
    """
    ids = array(
        *(
            record(kind=lit(kind), raw_id=col(f"{kind}_id"))
            for kind in ("track", "user")
        )
    )
    counts = (
        plays.select(inline(ids))
        .groupBy("kind", "raw_id")
        .agg(count("*").alias("estimated_plays"))
    )
    counts_with_total = counts.withColumn(
        "total_plays", lit(plays.count()).cast("bigint")
    )
    return counts_with_total.filter(
        1000 * col("estimated_plays") >= per_mille * col("total_plays")
    )

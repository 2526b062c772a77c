"""Replay a stored table through a streaming job to backfill its output or test restart recovery.

The rows are split, unchanged, into several sets of files (deliveries). The job starts once per delivery and stops
when it has caught up, so every delivery after the first is processed by a restarted job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    format_string,
    lit,
    percentile_approx,
    pmod,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from playloom.session import new_temp_location
from playloom.streaming.runtime import read_parquet_stream

NUM_DELIVERIES = 3


def _assign_delivery_by_time(
    df: DataFrame, timestamp_col: str, deliveries: int
) -> Column:
    micros = unix_micros(timestamp_col)
    quantiles = df.agg(
        percentile_approx(
            micros, [(n + 1) / deliveries for n in range(deliveries)], 100
        )
    ).first()[0]
    return sum(
        ((micros > boundary).cast("int") for boundary in (quantiles or [])[:-1]), lit(0)
    )


def replay(
    df: DataFrame,
    start_job: Callable[[DataFrame], StreamingQuery],
    deliveries: int = NUM_DELIVERIES,
    in_order_of: str | None = None,
) -> None:
    """Replay all rows in order of the ``in_order_of`` timestamp if given, else hash-partitioned by the first column."""
    temp_dir = new_temp_location(df.sparkSession, "replay")
    staging_dir = temp_dir / "waiting"
    input_dir = temp_dir / "inbox"
    if in_order_of:
        delivery_id = _assign_delivery_by_time(df, in_order_of, deliveries)
    else:
        delivery_id = pmod(xxhash64(df.columns[0]), lit(deliveries))
    staging_dir.write(
        df.withColumn("delivery", format_string("%06d", delivery_id)),
        partition_by=["delivery"],
    )
    input_dir.make_folder()
    for index, partition_name in enumerate(staging_dir.names()):
        (staging_dir / partition_name).move_to(input_dir / str(index))
        start_job(read_parquet_stream(input_dir, df.schema)).awaitTermination()

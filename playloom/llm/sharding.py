"""Shuffle a corpus into shards of equal row counts using a two-pass external shuffle."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod
from pyspark.sql.types import StructType

from playloom.llm.batches import Batches, groups
from playloom.llm.corpus import MAX_TASKS, with_random_draws
from playloom.operators.staging import estimate_row_bytes
from playloom.sources.location import Location


def write_shards(
    docs: DataFrame,
    target: Location,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Write the documents in uniformly random order to ``target/shard=<n>``, and return the written table.

    The first pass partitions rows by a seeded hash into enough buckets to keep their average size within
    ``bucket_bytes``. The second loads one bucket at a time, applies a Fisher-Yates shuffle and writes it.
    The concatenated buckets form one permutation, which is split into shards whose row counts differ by at most one.
    ``slot`` is the zero-based row index within a shard; reading its files in name order gives rows in ``slot`` order.

    The result depends only on the rows and arguments, not on partitioning or retries. Rows with nulls and duplicate
    rows are retained, and identical texts are distributed like any others. Hash ties within a bucket are broken by
    ``doc_id``, and long texts are not truncated. Existing ``shard`` and ``slot`` columns are replaced; all others are
    preserved. Empty input produces no shards. ``target`` must not already exist.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    docs = docs.drop("shard", "slot")
    total_bytes = docs.agg(F.sum(estimate_row_bytes(docs))).first()[0] or 0
    num_buckets = max(num_shards, math.ceil(total_bytes / bucket_bytes))
    num_tasks = min(num_buckets, MAX_TASKS)
    task_id = expr(f"cast(bucket * {num_tasks} div {num_buckets} as int)")
    bucketed = (
        with_random_draws(docs, seed)
        .withColumn("bucket", pmod("draw", lit(num_buckets)))
        .withColumn("task", task_id)
    )

    task_row_counts = dict(bucketed.groupBy("task").count().collect())
    task_offsets = np.cumsum(
        [0, *(task_row_counts.get(i, 0) for i in range(num_tasks))]
    )
    total_rows = task_offsets[-1]

    def shuffle_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows_emitted = 0
        for bucket in groups(batches, "bucket"):
            order = fisher_yates(
                len(bucket),
                np.random.default_rng([seed % 2**64, bucket["bucket"][0].as_py()]),
            )
            global_idx = (
                task_offsets[bucket["task"][0].as_py()]
                + rows_emitted
                + np.arange(len(bucket))
            )
            shard = global_idx * num_shards // total_rows
            slot = global_idx - (shard * total_rows + num_shards - 1) // num_shards
            yield pa.record_batch(
                {
                    "row": bucket["row"].take(order),
                    "slot": slot,
                    "shard": shard.astype(np.int32),
                }
            )
            rows_emitted += len(bucket)

    schema = (
        StructType([bucketed.schema["row"]]).add("slot", "long").add("shard", "integer")
    )
    # Row order is nondeterministic after repartitioning, so sort each bucket to make its permutation reproducible.
    sorted_buckets = bucketed.repartitionById(num_tasks, "task").sortWithinPartitions(
        "bucket", "draw", "row.doc_id"
    )
    sharded = (
        sorted_buckets.mapInArrow(shuffle_buckets, schema)
        .sortWithinPartitions("shard", "slot")
        .select("row.*", "slot", "shard")
    )
    sharded.write.partitionBy("shard").parquet(target.path)
    return target.read(sharded.schema)


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    order = list(range(count))
    for i, j in enumerate(rng.integers(np.arange(count), count).tolist()):
        order[i], order[j] = order[j], order[i]
    return order

"""Block joins between an in-memory build side and a streamed side of any size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from playloom.functions.columns import record
from playloom.llm.batches import Batches, map_columns
from playloom.llm.corpus import MAX_TASKS
from playloom.operators.staging import Staged

BlockJoinFunc = Callable[[pa.RecordBatch, Batches], Iterable[Sequence]]

_PROBE_BYTES = 16 << 20
_PAIRS_PER_TASK = 4_000_000_000


def meet(
    held: DataFrame, streamed: DataFrame, blocks: int, work: BlockJoinFunc, schema: str
) -> DataFrame:
    """Cogroup by ``block`` and call ``work(held rows, streamed batches)`` for each block present in ``held``.

    Only the ``held`` side of a block must fit in memory. Block ``n`` goes to partition ``n`` modulo ``blocks`` (capped
    at ``MAX_TASKS``), and ``work`` must yield equal-length columns in ``schema`` order.
    """

    def to_struct(rows: DataFrame) -> Column:
        return struct(*rows.drop("block").columns)

    def build_placeholder(rows: DataFrame) -> Column:
        """Build a struct of nulls, but with empty arrays: Spark takes quadratic time to batch a run of null arrays."""
        types = {
            field.name: field.dataType
            for field in rows.drop("block").schema.toNullable()
        }
        values = {
            name: array() if isinstance(dtype, ArrayType) else lit(None)
            for name, dtype in types.items()
        }
        return record(
            **{name: value.cast(types[name]) for name, value in values.items()}
        )

    def split_by_block_and_side(
        batches: Batches,
    ) -> Iterator[tuple[int, int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            part_ids = batch["part"].to_numpy()
            for start, stop in pairwise(
                [0, *(np.flatnonzero(np.diff(part_ids)) + 1).tolist(), len(batch)]
            ):
                block_id, is_streamed = divmod(int(part_ids[start]), 2)
                rows = batch["streamed" if is_streamed else "held"][start:stop]
                yield block_id, is_streamed, pa.RecordBatch.from_struct_array(rows)

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        for _, block_parts in groupby(split_by_block_and_side(batches), itemgetter(0)):
            sides = groupby(block_parts, itemgetter(1))
            is_streamed, first_side = next(sides)
            if not is_streamed:
                build_batch = pa.concat_batches([rows for *_, rows in first_side])
                yield from work(
                    build_batch,
                    (rows for _, streamed_side in sides for *_, rows in streamed_side),
                )

    num_partitions = min(blocks, MAX_TASKS)
    part_id = 2 * col("block").cast("bigint")
    combined = held.select(part_id, to_struct(held), build_placeholder(streamed))
    combined = combined.union(
        streamed.select(part_id + 1, build_placeholder(held), to_struct(streamed))
    ).toDF("part", "held", "streamed")
    partitioned = combined.repartitionById(
        num_partitions, (shiftright("part", 1) % num_partitions).cast("int")
    )
    return map_columns(
        partitioned.sortWithinPartitions("part"), process_partition, schema
    )


def block_nested_loop_join(
    probes: Staged, rows: DataFrame, row_count: int, work: BlockJoinFunc, schema: str
) -> DataFrame:
    """Pair every row with every probe exactly once. The first column of each table must be its row id.

    Probes are hashed into buckets that fit in task memory, and rows into buckets that bound task runtime. Each pair of
    buckets is joined in its own task, so nothing is broadcast and duplicate values don't cause skew.
    """
    num_probe_buckets = probes.size_bytes // _PROBE_BYTES + 1
    target_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        probes.rows * row_count / _PAIRS_PER_TASK,
    )
    num_row_buckets = math.ceil(target_tasks / num_probe_buckets)
    num_blocks = num_probe_buckets * num_row_buckets
    first_probe_block = (
        pmod(xxhash64(probes.frame.columns[0]), lit(num_probe_buckets))
        * num_row_buckets
    )
    first_row_block = pmod(xxhash64(rows.columns[0]), lit(num_row_buckets))
    build_side = probes.frame.withColumn(
        "block",
        explode(sequence(first_probe_block, first_probe_block + num_row_buckets - 1)),
    )
    streamed_side = rows.withColumn(
        "block",
        explode(sequence(first_row_block, lit(num_blocks - 1), lit(num_row_buckets))),
    )
    return meet(build_side, streamed_side, num_blocks, work, schema)


def slice_batches(batches: Batches, rows: int) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, len(batch), rows)
    )

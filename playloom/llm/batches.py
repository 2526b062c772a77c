"""Utilities for processing a task's Arrow batches in size-bounded chunks."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playloom.session import overriding

Batches = Iterable[pa.RecordBatch]

MAX_CHUNK_BYTES = 1 << 20


def limit_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap Arrow batches at ``MAX_CHUNK_BYTES``, since each is buffered several times during transfer."""
    return overriding(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(MAX_CHUNK_BYTES)
    )


def release_memory() -> None:
    """Release unused Arrow memory. Workers outlive their tasks, and their allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_columns(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield equal-length columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(
                [
                    pa.array(values, field.type)
                    for values, field in zip(columns, arrow_schema)
                ],
                arrow_schema,
            )
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_records(
    df: DataFrame, func: Callable[[Batches], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like ``map_columns``, but ``func`` yields one row at a time."""

    def rows_to_columns(batches: Batches) -> Iterator[list]:
        buffer, buffer_bytes = [], 0
        for row in func(batches):
            buffer.append(row)
            if (
                buffer_bytes := buffer_bytes + sum(map(sys.getsizeof, row))
            ) >= MAX_CHUNK_BYTES:
                yield list(zip(*buffer))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield list(zip(*buffer))

    return map_columns(df, rows_to_columns, schema)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield contiguous slices of at most ``MAX_CHUNK_BYTES``, not counting the last text in each slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // MAX_CHUNK_BYTES
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(*bounds) for bounds in pairwise(boundaries))


def iter_chunks(batches: Batches, column: str = "text") -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in iter_chunk_slices(batch[column])
    )


def to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def groups(batches: Batches, *keys: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with equal integer keys. The caller must ensure each run fits in memory."""

    def iter_runs() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch[start:stop]

    for _, parts in groupby(iter_runs(), key=lambda run: run[0]):
        yield pa.concat_batches([part for _, part in parts])

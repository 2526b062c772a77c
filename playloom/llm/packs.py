"""Pack many small records into a few binary values, for steps that produce one record per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playloom.llm.batches import Batches, groups, map_columns
from playloom.llm.corpus import MAX_TASKS

PACK_SCHEMA = "block int, size int, pack binary"

_MIN_ROWS_TO_COMPRESS = 32


def to_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each slice ``values[bounds[n]:bounds[n + 1]]`` as one binary value."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_blobs(
    blobs: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``to_blobs`` into values and bounds, without copying the values."""
    blobs = blobs.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = blobs.buffers()
    offsets = (
        np.frombuffer(offsets, np.int64)[blobs.offset :][: len(blobs) + 1]
        if len(blobs)
        else np.zeros(1, int)
    )
    values = np.frombuffer(
        memoryview(data or b"").toreadonly()[offsets[0] : offsets[-1]], dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    key_changed = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(np.r_[len(keys[0]) > 0, key_changed])


def pack_records(
    dtype: np.dtype, hashes: np.ndarray, num_blocks: int, *columns: np.ndarray
) -> tuple:
    """Hash-partition records into blocks, encode each as byte planes, and return the ``PACK_SCHEMA`` columns."""
    block_ids = (hashes.astype(np.uint32) % num_blocks).astype(
        np.min_scalar_type(num_blocks)
    )
    order = np.argsort(block_ids, kind="stable")
    records = np.empty(len(block_ids), dtype)
    for name, values in zip(dtype.names, columns, strict=True):
        records[name] = values[order]
    starts = group_starts(block_ids := block_ids[order])
    tables = np.split(records.view(np.uint8).reshape(-1, dtype.itemsize), starts)[1:]
    return (
        block_ids[starts],
        list(map(len, tables)),
        list(map(_encode_byte_planes, tables)),
    )


def _encode_byte_planes(table: np.ndarray) -> bytes:
    planes = np.ascontiguousarray(table.T).tobytes()
    return (
        pa.compress(planes, "zstd", True)
        if len(table) >= _MIN_ROWS_TO_COMPRESS
        else planes
    )


def unpack_records(packs: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    sizes = packs["size"].to_pylist()
    table = np.empty((sum(sizes), dtype.itemsize), np.uint8)
    start = 0
    for pack, size in zip(packs["pack"].to_pylist(), sizes):
        planes = (
            pa.decompress(pack, size * dtype.itemsize, "zstd")
            if size >= _MIN_ROWS_TO_COMPRESS
            else pack
        )
        table[start : start + size] = (
            np.frombuffer(planes, np.uint8).reshape(-1, size).T
        )
        start += size
    return table.view(dtype).ravel()


def map_blocks(
    packs: DataFrame,
    num_blocks: int,
    dtype: np.dtype,
    func: Callable[[np.ndarray], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Shuffle the packs and apply ``func`` to each block's records. ``func`` must yield columns in ``schema`` order."""

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        for block in groups(batches, "block"):
            yield from func(unpack_records(block, dtype))

    partitioned = packs.repartitionById(min(num_blocks, MAX_TASKS), "block")
    return map_columns(
        partitioned.sortWithinPartitions("block"), process_partition, schema
    )

"""Read Parquet files that may be corrupt or have schema drift (reordered, missing or differently typed columns).

Each file is read in full or skipped. Spark's reader can't guarantee this: it keeps rows preceding a corrupt page, and
its lazy dictionary decoding lets an invalid index fail the job. Tasks therefore decode the listed files directly.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from decimal import Decimal
from functools import partial
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playloom.operators.joins import lookup
from playloom.operators.staging import Staged, stage
from playloom.sources.objects import (
    PART_FIELD,
    split_items_by_size,
    map_objects,
    stage_and_extract_parts,
    get_split_bytes,
)
from playloom.sources.storage import BLOCK_BYTES, Source, open_source, stream_size

_DECODE_ERRORS = (pa.ArrowException, OSError, ValueError)
_ROWS_AT_ONCE = 10_000


def read_parquet_files(objects_df: DataFrame, schema: str) -> tuple[DataFrame, Staged]:
    """Return all rows from readable files with their ``object_key``, and ``object_key, error`` for unreadable files.

    Columns are matched by name. Missing columns and values that can't be cast to the target type become null.

    Every page is validated by decoding it before its file emits any rows. A small file is validated and read in one
    task. For large files, row groups are validated in parallel, and those of valid files are then read lazily.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    keys = ["object_key"]
    reader = partial(_read_file, arrow_schema, get_split_bytes(objects_df.sparkSession))
    staged_df, parts_df = stage_and_extract_parts(
        map_objects(objects_df, keys, reader, f"{schema}, _error string, {PART_FIELD}"),
        keys,
    )
    valid_df = staged_df.where("_error is null").drop("_error")
    errors_df = staged_df.select(*keys, "_error").dropna()
    if parts_df is None:
        return valid_df, stage(errors_df.toDF(*keys, "error"))
    part_errors_df = map_objects(
        parts_df,
        keys,
        partial(_validate_part, arrow_schema),
        "_error string",
        ["start", "stop"],
    )
    unreadable_files = stage(
        errors_df.union(part_errors_df)
        .groupBy(keys)
        .agg(F.min("_error").alias("error"))
    )
    valid_parts_df = lookup(parts_df, unreadable_files, keys, "left_anti", skewed=False)
    return (
        valid_df.union(
            map_objects(
                valid_parts_df,
                keys,
                partial(_read_part, arrow_schema),
                schema,
                ["start", "stop"],
            )
        ),
        unreadable_files,
    )


def _read_file(
    layout: pa.Schema, limit: int, source: Source, object_key: str
) -> Iterator[dict]:
    """Yield a file's rows or error. For a URI source over ``limit`` bytes, yield its row groups as deferred parts."""
    with open_source(source) as stream:
        if isinstance(source, str) and (size := stream_size(stream)) > limit:
            try:
                num_row_groups = _open_parquet(stream).num_row_groups
                yield split_items_by_size(
                    source,
                    [size // num_row_groups for _ in range(num_row_groups)],
                    limit,
                )
            except _DECODE_ERRORS as exc:
                yield _error(exc)
            return
        content = stream.read()
    yield from list(_validate_part(layout, content, object_key)) or _read_part(
        layout, content, object_key
    )


def _validate_part(
    layout: pa.Schema, source: Source, key: str, start: int = 0, stop: int | None = None
) -> Iterator[dict]:
    try:
        deque(_iter_batches(layout, source, slice(start, stop)), maxlen=0)
    except _DECODE_ERRORS as exc:
        yield _error(exc)


def _read_part(
    layout: pa.Schema, source: Source, key: str, start: int = 0, stop: int | None = None
) -> Iterator[dict]:
    for batch in _iter_batches(layout, source, slice(start, stop)):
        columns = dict(zip(batch.schema.names, batch.columns))
        yield {
            f.name: _cast_or_null(columns.get(f.name, pa.nulls(len(batch))), f.type)
            for f in layout
        }


def _error(exc: Exception) -> dict:
    return {"_error": [f"unreadable Parquet: {exc}"]}


def _open_parquet(stream: BinaryIO) -> pq.ParquetFile:
    """Open a Parquet file with buffered page reads, verifying page checksums when present."""
    options = {
        "page_checksum_verification": True,
        "coerce_int96_timestamp_unit": "us",
        "pre_buffer": False,
    }
    return pq.ParquetFile(stream, buffer_size=BLOCK_BYTES, **options)


def _iter_batches(
    layout: pa.Schema, source: Source, row_groups: slice
) -> Iterator[pa.RecordBatch]:
    """Yield the requested columns of ``row_groups``, checking row counts since the decoder may truncate corrupt groups.

    Row groups are read one at a time because the decoder validates a single group more strictly than several at once.
    """
    with open_source(source) as stream:
        file = _open_parquet(stream)
        columns = [
            name for name in layout.names if name in file.schema_arrow.names
        ] or file.schema_arrow.names[:1]
        for row_group in range(file.num_row_groups)[row_groups]:
            remaining_rows = file.metadata.row_group(row_group).num_rows
            for batch in file.iter_batches(
                _ROWS_AT_ONCE, [row_group], columns, use_threads=False
            ):
                remaining_rows -= len(batch)
                yield batch
            if remaining_rows:
                raise ValueError("the pages don't hold the rows that the footer counts")


def _cast_or_null(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast to ``target_type``, bisecting the array on failure so that only the values that raise become null."""
    try:
        return _cast_array(values, target_type)
    except (*_DECODE_ERRORS, OverflowError):
        if len(values) <= 1:
            return pa.nulls(len(values), target_type)
        mid = len(values) // 2
        return pa.concat_arrays(
            [
                _cast_or_null(values[:mid], target_type),
                _cast_or_null(values[mid:], target_type),
            ]
        )


def _cast_array(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    if pa.types.is_null(values.type):
        return pa.nulls(len(values), target_type)
    if target_type == pa.int64() and pa.types.is_floating(values.type):
        values = values.cast(pa.float64())
        fits_int64 = pc.and_(
            pc.equal(values, pc.floor(values)), pc.less(pc.abs(values), 2.0**63)
        )
        return pc.if_else(fits_int64, values, None).cast(target_type, safe=False)
    if target_type == pa.int64() and values.type != target_type:
        return pa.array(map(_to_int64_or_none, values.to_pylist()), target_type)
    return pc.cast(
        values, options=pc.CastOptions(target_type, allow_time_truncate=True)
    )


def _to_int64_or_none(value: object) -> int | None:
    if isinstance(value, str) and re.fullmatch("[+-]?[0-9]+", value):
        value = Decimal(value)
    return (
        int(value)
        if type(value) in (int, Decimal)
        and -(2**63) <= value < 2**63
        and value % 1 == 0
        else None
    )

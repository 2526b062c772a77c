"""Read and write single-object JSON files of any size without loading a large file into one task or column value."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, posexplode, try_validate_utf8, when

from playloom.functions.json_text import parse_json_object
from playloom.operators.joins import lookup
from playloom.operators.staging import checkpoint
from playloom.session import temporary_folder
from playloom.sources import storage
from playloom.sources.location import Location
from playloom.sources.objects import (
    PART_FIELD,
    split_byte_range,
    map_rows,
    map_objects,
    stage_and_extract_parts,
    get_split_bytes,
)
from playloom.sources.quoting import QUOTE_EFFECT, in_file_order, with_quote_state
from playloom.sources.tables import create_small_table

_SEPARATOR = ", "
_CHUNK_SCHEMA = "offset bigint, is_last boolean, text binary"
_SEARCH_BYTES = 4096

# Each chunk keeps its boundary commas and is padded with a placeholder entry outside each one. This makes it a
# standalone JSON object, and a file is well-formed if and only if all of its chunks are.
_OPENING, _CLOSING = b'{"":0', b'"":0}'


def read_entries(files_df: DataFrame) -> DataFrame:
    """Return ``object_key``, ``key``, ``value`` (as text) and an ascending ``place`` for each top-level entry.

    A file that isn't exactly one complete JSON object produces no rows. Large files are split at a top-level comma in
    each byte range, and Spark parses the chunks in parallel.
    """
    with temporary_folder(files_df.sparkSession, "json") as temp_dir:
        reader = partial(
            _read_file, get_split_bytes(files_df.sparkSession), temp_dir.real_uri
        )
        parsed_df = _parse_chunks(
            map_objects(
                files_df, ["object_key"], reader, f"{_CHUNK_SCHEMA}, {PART_FIELD}"
            )
        )
        chunks_df, ranges_df = stage_and_extract_parts(parsed_df, ["object_key"])
        if ranges_df is not None:
            split_df = checkpoint(_parse_chunks(_split_into_chunks(ranges_df)))
            malformed_df = (
                split_df.filter("entries is null").select("object_key").distinct()
            )
            chunks_df = chunks_df.unionByName(
                lookup(split_df, malformed_df, "object_key", "left_anti", wide=True)
            )
    position = col("pos")
    end = F.size("entries") - (~col("is_last")).cast("int")
    exploded_df = chunks_df.withColumn("end", end).select(
        "object_key", "offset", "end", posexplode("entries")
    )
    entries_df = exploded_df.filter(
        ((position > 0) | (col("offset") == 0)) & (position < col("end"))
    )
    return entries_df.select(
        "object_key", (col("offset") + position).alias("place"), "key", "value"
    )


def write_object(entries_df: DataFrame, target: Location) -> int:
    """Overwrite ``target`` with a JSON object built from sorted ``"key": value`` strings and return the entry count.

    Entries are written in parallel as ordered part files. A single task then concatenates them block by block, because
    file systems allow only one writer per file.
    """
    parent, name = target.path.rsplit("/", 1)
    uri = f"{Location(target.spark, parent).make_folder()}/{name}"
    with temporary_folder(target.spark, "json") as temp_dir:
        entry_count = (temp_dir / "parts").write(
            entries_df, "text", lineSep=_SEPARATOR, compression="none"
        )
        paths_df = create_small_table(
            target.spark,
            [((temp_dir / "parts").real_uri, uri)],
            "parts string, target string",
        )
        map_rows(paths_df, [], _concatenate_parts, "size_bytes bigint").collect()
    return entry_count


def _parse_chunks(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.withColumn(
        "entries", parse_json_object(try_validate_utf8(col("text").cast("string")))
    ).drop("text")


def _split_into_chunks(ranges_df: DataFrame) -> DataFrame:
    """Split large files into chunks, using prefix scans for the quote state and nesting depth at each range boundary.

    Files with an unterminated string or bracket are skipped, because the last chunk could span most of the file.
    """
    probe_schema = f"{QUOTE_EFFECT}, rise_outside bigint, rise_inside bigint"
    probed_df = with_quote_state(
        map_objects(
            ranges_df, ["object_key", "uri", "start", "stop"], _probe, probe_schema
        )
    )
    depth_delta = when(col("starts_quoted"), col("rise_inside")).otherwise(
        col("rise_outside")
    )
    file_window = in_file_order().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    states_df = (
        probed_df.withColumn("depth_after", F.sum(depth_delta).over(in_file_order()))
        .withColumns(
            {
                "depth": col("depth_after") - depth_delta,
                "size_bytes": col("stop") - col("start"),
            }
        )
        .withColumn(
            "closed",
            last(~col("ends_quoted") & (col("depth_after") == 0)).over(file_window),
        )
    )
    state_cols = [
        "start",
        "starts_quoted",
        "depth",
        "stop",
        "ends_quoted",
        "depth_after",
    ]
    return map_objects(
        checkpoint(states_df.filter("closed")),
        ["object_key"],
        _read_chunk,
        _CHUNK_SCHEMA,
        state_cols,
    )


def _read_file(
    limit: int, spare: str, source: storage.Source, object_key: str
) -> Iterator[dict]:
    with storage.open_source(source) as stream:
        if (size := storage.stream_size(stream)) <= limit:
            yield {"offset": [0], "is_last": [True], "text": [stream.read()]}
        else:
            yield split_byte_range(
                storage.ensure_shared_file(source, spare), 0, size, limit
            )


def _read_with_masked_escapes(stream: BinaryIO, start: int, stop: int) -> np.ndarray:
    """Read bytes ``start:stop``, replacing escape sequences with spaces, including one that begins before ``start``."""
    read_start = start
    while read_start:
        stream.seek(read_start - 1)
        if stream.read(1) != b"\\":
            break
        read_start -= 1
    stream.seek(read_start)
    return np.frombuffer(
        re.sub(rb"(?s)\\.", b"  ", stream.read(stop - read_start)), np.uint8
    )[start - read_start :]


def _scan_quotes_and_depth(
    text: np.ndarray, quoted: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quote state and nesting depth after each byte, with depth relative to the start of ``text``."""
    in_string = np.logical_xor.accumulate(text == ord('"')) ^ quoted
    delta_by_byte = np.array(
        [(byte in b"{[") - (byte in b"}]") for byte in range(256)], np.int8
    )
    return in_string, np.cumsum(delta_by_byte[text] * ~in_string, dtype=np.int32)


def _probe(
    source: str, object_key: str, uri: str, start: int, stop: int
) -> Iterator[dict]:
    with storage.open_source(source) as stream:
        text, transitions = _read_with_masked_escapes(stream, start, stop), {}
    for state, quoted in (("outside", False), ("inside", True)):
        in_string, depth_delta = _scan_quotes_and_depth(text, quoted)
        transitions |= {
            f"if_{state}": [bool(in_string[-1])],
            f"rise_{state}": [int(depth_delta[-1])],
        }
    yield transitions


def _find_top_level_comma(
    stream: BinaryIO, start: int, quoted: bool, depth: int, stop: int
) -> int | None:
    """Return the offset of the first top-level comma in ``start:stop``, or ``None`` if there is none."""
    for offset in range(start, stop, _SEARCH_BYTES):
        text = _read_with_masked_escapes(
            stream, offset, min(offset + _SEARCH_BYTES, stop)
        )
        in_string, depth_delta = _scan_quotes_and_depth(text, quoted)
        if len(
            commas := np.flatnonzero(
                (text == ord(",")) & ~in_string & (depth_delta == 1 - depth)
            )
        ):
            return offset + int(commas[0])
        quoted = in_string[-1]
        depth = depth + int(depth_delta[-1])
    return None


def _read_chunk(
    source: str,
    object_key: str,
    start: int,
    quoted: bool,
    depth: int,
    stop: int,
    quoted_after: bool,
    depth_after: int,
) -> Iterator[dict]:
    """Read the chunk from the range's first top-level comma, if any, to the first one after the range."""
    with storage.open_source(source) as stream:
        if (
            chunk_start := (
                _find_top_level_comma(stream, start, quoted, depth, stop)
                if start
                else 0
            )
        ) is None:
            return
        chunk_end = _find_top_level_comma(
            stream, stop, quoted_after, depth_after, storage.stream_size(stream)
        )
        stream.seek(chunk_start)
        text = (
            stream.read()
            if chunk_end is None
            else stream.read(chunk_end + 1 - chunk_start) + _CLOSING
        )
    yield {
        "offset": [chunk_start],
        "is_last": [chunk_end is None],
        "text": [_OPENING + text if start else text],
    }


def _concatenate_parts(parts_uri: str, uri: str) -> Iterator[dict]:
    """Concatenate part files into one JSON object, buffering the last bytes to drop the trailing separator."""
    names = sorted(
        (name for name in storage.folder_entries(parts_uri) if name[0] != "_"),
        key=storage.written_order,
    )
    with storage.writing(uri) as target:
        size, tail = target.write(b"{"), b""
        for name in names:
            with storage.open_source(f"{parts_uri}/{name}") as part:
                for block in storage.blocks(part):
                    text = tail + block
                    size, tail = (
                        size + target.write(text[: -len(_SEPARATOR)]),
                        text[-len(_SEPARATOR) :],
                    )
        size += target.write(b"}")
    yield {"size_bytes": [size]}

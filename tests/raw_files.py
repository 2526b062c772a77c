"""Helpers for building raw test files and parsing them in plain Python."""

import csv
import io
import json
import re
import tarfile
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import read_stored_rows


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def make_tar(members):
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        for name, data in members:
            entry = tarfile.TarInfo(name)
            entry.size = len(data)
            archive.addfile(entry, io.BytesIO(data))
    return buffer.getvalue()


def parquet(**columns):
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def make_corrupt_parquet(**columns):
    """Build a Parquet file with two row groups and corrupt the first data page of the second."""
    buffer, table = io.BytesIO(), pa.table(columns)
    pq.write_table(table, buffer, row_group_size=len(table) // 2, use_dictionary=False)
    buffer.seek(pq.read_metadata(buffer).row_group(1).column(0).data_page_offset)
    buffer.write(b"\xff" * 64)
    return buffer.getvalue()


def make_parquet_with_bad_index(column_name):
    """Build a single-value Parquet file with an out-of-range dictionary index."""
    buffer = io.BytesIO()
    pq.write_table(pa.table({column_name: [1]}), buffer, compression="none")
    chunk = pq.read_metadata(buffer).row_group(0).column(0)
    buffer.seek(chunk.dictionary_page_offset + chunk.total_compressed_size - 1)
    buffer.write(b"\xff")
    return buffer.getvalue()


def read_stored_files(folder, store):
    return {
        row["object_key"]: row["file_bytes"] for row in read_stored_rows(folder, store)
    }


def parquet_rows(data):
    try:
        return pq.read_table(io.BytesIO(data)).to_pylist()
    except pa.ArrowInvalid:
        return []


def sheet_columns(headers):
    names = ["_".join(cells).strip() for cells in zip(*headers)]
    return [
        f"{name}.{names[:n].count(name)}" if name in names[:n] else name
        for n, name in enumerate(names)
    ]


def unpack_archives(files):
    for key, data in files.items():
        try:
            if key.endswith(".zip"):
                archive = zipfile.ZipFile(io.BytesIO(data))
                yield from [
                    (key, name, archive.read(name))
                    for name in archive.namelist()
                    if name.endswith(".csv")
                ]
            elif key.endswith(".tar.gz"):
                archive = tarfile.open(fileobj=io.BytesIO(data))
                members = [
                    entry
                    for entry in archive.getmembers()
                    if entry.size and entry.name.endswith(".idomaar")
                ]
                yield from [
                    (key, entry.name, archive.extractfile(entry).read())
                    for entry in members
                ]
        except (zipfile.BadZipFile, EOFError):
            continue


def sheet_rows(data, header_rows=2):
    try:
        rows = [
            row
            for row in csv.reader(io.StringIO(data.decode(), newline=""), strict=True)
            if row
        ]
    except (csv.Error, UnicodeDecodeError):
        return None
    return (
        rows
        if len(rows) >= header_rows and max(map(len, rows)) == len(rows[0])
        else None
    )


def parse_json_or_default(text, default):
    try:
        return json.loads(text)
    except ValueError:
        return default


def entity_lines(name, data):
    entity = next(
        (
            entity
            for entity in ("tracks", "users", "playlist", "sessions")
            if entity in name.lower()
        ),
        None,
    )
    for line in filter(
        None,
        map(str.strip, data.decode(errors="replace").split("\n") if entity else []),
    ):
        _, raw_id, raw_ts, properties, relations = (line.split("\t") + [""] * 4)[:5]
        if re.fullmatch(r"[+-]?\d+ [+-]?\d+", f"{raw_id} {raw_ts}") and isinstance(
            parse_json_or_default(properties, None), dict
        ):
            has_valid_relations = parse_json_or_default(relations, ...) is not ...
            ts = None if raw_ts == "-1" else int(raw_ts)
            yield entity, True, int(raw_id), ts, properties, (
                relations if has_valid_relations else None
            )
        else:
            yield entity, False, None, None, None, None

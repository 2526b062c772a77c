"""Utilities for reading, listing and writing files from Spark tasks."""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

Source = bytes | str
"""An object's raw bytes, or the URI of the file that contains them."""

BLOCK_BYTES = 1 << 20

_BUFFER_BYTES = 256 << 10
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class StorageAccessError(Exception):
    """Raised when a file can't be accessed. Unlike corrupt content, this must fail the task so that Spark retries it.

    Decoders also raise ``OSError`` for corrupt data, so this is a separate type that none of them handles.
    """


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


@contextmanager
def _wrap_storage_errors(uri: str) -> Iterator[None]:
    try:
        yield
    except (OSError, ValueError) as exc:
        raise StorageAccessError(f"{uri}: {exc}") from exc


class _StorageReader(io.RawIOBase):
    """A file reader that seeks like ``io.BytesIO``, even when a corrupt offset sends a decoder out of bounds."""

    def __init__(self, uri: str) -> None:
        self._uri = uri
        self._position = 0
        self._file = None
        with _wrap_storage_errors(uri):
            file_system, path = resolve_file_system(uri)
            self._file = file_system.open_input_file(path)
            self._size = self._file.size()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_SET and offset < 0:
            raise ValueError(f"negative seek value {offset}")
        self._position = max((0, self._position, self._size)[whence] + offset, 0)
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = self._fetch(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def readall(self) -> bytes:
        return self._fetch(self._size)

    def close(self) -> None:
        super().close()
        if self._file is not None:
            self._file.close()

    def _fetch(self, num_bytes: int) -> bytes:
        if (num_bytes := min(num_bytes, self._size - self._position)) <= 0:
            return b""
        with _wrap_storage_errors(self._uri):
            data = self._file.read_at(num_bytes, self._position)
        self._position += len(data)
        return data


class _StorageWriter(io.RawIOBase):
    def __init__(self, uri: str) -> None:
        self._uri, self._file = uri, None
        with _wrap_storage_errors(uri):
            file_system, path = resolve_file_system(uri)
            self._file = file_system.open_output_stream(path, compression=None)

    def writable(self) -> bool:
        return True

    def write(self, data: bytes) -> int:
        with _wrap_storage_errors(self._uri):
            return self._file.write(data)

    def close(self) -> None:
        super().close()
        if self._file is not None:
            with _wrap_storage_errors(self._uri):
                self._file.close()


def open_source(source: Source) -> BinaryIO:
    return (
        io.BytesIO(source)
        if isinstance(source, bytes)
        else io.BufferedReader(_StorageReader(source), _BUFFER_BYTES)
    )


def source_bytes(source: Source) -> bytes:
    with open_source(source) as stream:
        return stream.read()


def stream_size(stream: BinaryIO) -> int:
    position = stream.tell()
    size = stream.seek(0, io.SEEK_END)
    stream.seek(position)
    return size


def blocks(stream: BinaryIO) -> Iterator[bytes]:
    return iter(lambda: stream.read(BLOCK_BYTES), b"")


def source_sha256(source: Source) -> str:
    digest = hashlib.sha256()
    with open_source(source) as stream:
        for block in blocks(stream):
            digest.update(block)
    return digest.hexdigest()


def exists(uri: str) -> bool:
    file_system, path = resolve_file_system(uri)
    return file_system.get_file_info(path).type != fs.FileType.NotFound


def folder_entries(uri: str) -> dict[str, fs.FileInfo]:
    """Return a directory's entries keyed by name, excluding the checksums Hadoop writes next to local files."""
    file_system, path = resolve_file_system(uri)
    entries = {
        entry.base_name: entry
        for entry in file_system.get_file_info(fs.FileSelector(path))
    }
    checksum_names = {f".{name}.crc" for name in entries}
    return {
        name: entry for name, entry in entries.items() if name not in checksum_names
    }


def written_order(name: str) -> tuple[list[int], str]:
    """Return a numeric sort key for Spark's batch, task and file counters, which can exceed their zero padding."""
    match = re.fullmatch(r"batch_id=([0-9]+)|part-([0-9]+)-.*[.-]c([0-9]+)\..*", name)
    return (
        [int(counter) for counter in match.groups() if counter] if match else []
    ), name


def create_temp_file(dir_uri: str) -> tuple[str, BinaryIO]:
    """Create a uniquely named temporary file that readers ignore, and return its URI and output stream.

    The directory is deliberately not created, so a task on a node without access to the shared storage fails instead
    of writing to its local disk.
    """
    uri = f"{dir_uri}/_attempt-{uuid.uuid4().hex}"
    return uri, _StorageWriter(uri)


def commit_file(temp_uri: str, uri: str) -> None:
    """Move a completed temporary file to its final URI, unless an earlier task attempt already moved it."""
    file_system, path = resolve_file_system(temp_uri)
    if exists(temp_uri) or not exists(uri):
        file_system.move(path, resolve_file_system(uri)[1])


@contextmanager
def writing(uri: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and commit on success, so a failed or duplicate task never leaves a partial target."""
    temp_uri, stream = create_temp_file(uri.rsplit("/", 1)[0])
    with stream:
        yield stream
    commit_file(temp_uri, uri)


def ensure_shared_file(source: Source, dir_uri: str) -> str:
    """Return a URI that other tasks can use for range reads. In-memory content is first written under ``dir_uri``."""
    if isinstance(source, str):
        return source
    uri, stream = create_temp_file(dir_uri)
    with stream:
        stream.write(source)
    return uri

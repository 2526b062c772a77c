"""A file format that stores token ids as independently compressed byte or bit planes.

Ids are split into fixed-size blocks. Plane ``n`` of a block holds byte ``n``, or bit ``n``, of each of its ids.
High-order planes have much lower entropy than low-order ones, so planes compress better separately than interleaved.
All integers are little-endian::

    frames       one checksummed zstandard frame per plane of each block
    chunk index  int64 start offset of each frame, followed by the end offset of the last frame
    documents    per document: int64 id, int64 token count and a validity byte (0 if the id is null, otherwise 1)
    footer       see ``_FOOTER_FORMAT``
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import zstandard

# Ids per block, bits per id, bits per plane, token count, document count, chunk index offset, magic bytes.
_FOOTER_FORMAT = "<IBBQQQ8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MAGIC = b"PLANES01"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_id", "?")])


@dataclass(frozen=True)
class PlaneLayout:
    block_ids: int = 65_536
    id_bits: int = 16
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if (
            self.block_ids < 1
            or not 1 <= self.id_bits <= 32
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(
                "a block needs at least one id, of 1 to 32 bits, in planes of 1 or 8 bits"
            )

    @property
    def shifts(self) -> range:
        return range(0, self.id_bits, self.plane_bits)

    def to_planes(self, token_ids: np.ndarray) -> list[np.ndarray]:
        planes = [(token_ids >> shift).astype(np.uint8) for shift in self.shifts]
        return (
            planes
            if self.plane_bits == 8
            else [np.packbits(plane & 1) for plane in planes]
        )

    def from_planes(self, planes: Sequence[np.ndarray], count: int) -> np.ndarray:
        token_ids = np.zeros(count, "<u4")
        for shift, plane in zip(self.shifts, planes, strict=True):
            token_ids |= (
                plane if self.plane_bits == 8 else np.unpackbits(plane, count=count)
            ).astype("<u4") << shift
        return token_ids


class PlaneWriter:
    """Appends documents to a stream, buffering less than one block of token ids between calls."""

    def __init__(self, stream: BinaryIO, layout: PlaneLayout, level: int = 3):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._waiting = np.empty(0, np.uint32)
        self._offsets = [0]
        self._documents = bytearray()
        self.n_tokens = 0

    def add(
        self,
        doc_ids: Sequence[int | None],
        lengths: Sequence[int],
        token_ids: np.ndarray,
    ) -> None:
        """Append documents whose tokens are concatenated in ``token_ids``."""
        if len(token_ids) and int(token_ids.max()) >> self._layout.id_bits:
            raise ValueError(
                f"id {token_ids.max()} doesn't fit into {self._layout.id_bits} bits"
            )
        entries = [
            (doc_id or 0, length, doc_id is not None)
            for doc_id, length in zip(doc_ids, lengths, strict=True)
        ]
        self._documents += np.array(entries, _DOCUMENT_DTYPE).tobytes()
        self.n_tokens += len(token_ids)
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        counts = self.n_tokens, len(self._documents) // _DOCUMENT_DTYPE.itemsize
        footer = struct.pack(
            _FOOTER_FORMAT, *astuple(self._layout), *counts, self._offsets[-1], _MAGIC
        )
        self._stream.write(
            np.array(self._offsets, "<i8").tobytes() + self._documents + footer
        )

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._layout.block_ids])
        for plane in self._layout.to_planes(block):
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._offsets.append(self._offsets[-1] + len(frame))


class PlaneReader:
    """Reads any range of token ids from a file, decompressing only the blocks that overlap the range."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        stream.seek(0, 2)
        footer_offset = stream.tell() - _FOOTER_BYTES
        if footer_offset < 0 or not (
            footer := self._bytes(footer_offset, footer_offset + _FOOTER_BYTES)
        ).endswith(_MAGIC):
            raise ValueError("not a complete token file")
        *layout_fields, self.n_tokens, n_documents, index_offset, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        self.layout = PlaneLayout(*layout_fields)
        documents_offset = footer_offset - n_documents * _DOCUMENT_DTYPE.itemsize
        self._offsets = np.frombuffer(
            self._bytes(index_offset, documents_offset), "<i8"
        ).tolist()
        self._documents = np.frombuffer(
            self._bytes(documents_offset, footer_offset), _DOCUMENT_DTYPE
        )
        self._latest: tuple[int, np.ndarray | None] = (-1, None)

    def read(self, start: int, stop: int) -> np.ndarray:
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"the file has no ids {start}:{stop}")
        block_size = self.layout.block_ids
        block_indices = range(start // block_size, -(-stop // block_size))
        slices = [
            self._block(i)[max(start - i * block_size, 0) : stop - i * block_size]
            for i in block_indices
        ]
        return np.concatenate([np.empty(0, "<u4"), *slices])

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield each document's id, the offset of its first token in this file, and its token ids."""
        start = 0
        for doc_id, length, has_id in self._documents.tolist():
            yield doc_id if has_id else None, start, self.read(start, start + length)
            start += length

    def _block(self, index: int) -> np.ndarray:
        if self._latest[0] != index:
            n_planes = len(self.layout.shifts)
            block_size = self.layout.block_ids
            frame_bounds = pairwise(
                self._offsets[index * n_planes : (index + 1) * n_planes + 1]
            )
            planes = [
                np.frombuffer(
                    self._decompressor.decompress(self._bytes(*bounds)), np.uint8
                )
                for bounds in frame_bounds
            ]
            self._latest = index, self.layout.from_planes(
                planes, min(block_size, self.n_tokens - index * block_size)
            )
        return self._latest[1]

    def _bytes(self, start: int, stop: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(stop - start)

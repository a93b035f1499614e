"""Token id file format that transposes each chunk into bit or byte planes before compression.

The high bits of token ids vary much less than the low bits, so they compress better separately.
A plane holds the same byte or bit position of every id in a chunk. High-order planes not needed
for the chunk's largest id are omitted. All integers are little-endian.

    magic
    chunks           per plane: compressed size (4 bytes) and a checksummed zstandard frame
    chunk index      start offset of each chunk, and end offset of the last (8 bytes each)
    document index   per document: id (8 bytes), non-null flag (1), token count (8)
    trailer          bits per plane, ids per chunk, chunk count, document count (8 bytes each),
                     magic
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import BinaryIO

import numpy as np
from zstandard import ZstdCompressor, ZstdDecompressor

from tabletrace.llm.batches import sizes_to_offsets
from tabletrace.llm.token_ids import ID_BYTES, ID_TYPE

BIT_PLANES, BYTE_PLANES = 1, 8

_MAGIC = b"TTPLANE1"
_TRAILER = struct.Struct("<4Q8s")
_PLANE_SIZE = struct.Struct("<I")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_ids", "<i8")])


def to_planes(ids: np.ndarray, plane_bits: int) -> Iterator[bytes]:
    """Split token ids into planes, least significant first."""
    for shift in range(0, int(ids.max()).bit_length() or 1, plane_bits):
        plane = (ids >> shift).astype(np.uint8)
        yield (np.packbits(plane & 1) if plane_bits == BIT_PLANES else plane).tobytes()


def from_planes(planes: Iterator[bytes], plane_bits: int, n_ids: int) -> np.ndarray:
    """Reconstruct token ids from the output of `to_planes`."""
    ids = np.zeros(n_ids, ID_TYPE)
    for index, buffer in enumerate(planes):
        plane = np.frombuffer(buffer, np.uint8)
        plane = np.unpackbits(plane, count=n_ids) if plane_bits == BIT_PLANES else plane
        ids |= plane.astype(ID_TYPE) << (index * plane_bits)
    return ids


class PlaneWriter:
    """Writes documents to a stream, buffering at most one chunk of token ids between calls."""

    def __init__(self, stream: BinaryIO, plane_bits: int, chunk_ids: int) -> None:
        self._stream = stream
        self._plane_bits = plane_bits
        self._chunk_ids = chunk_ids
        self._compress = ZstdCompressor(level=3, write_checksum=True).compress
        self._waiting = bytearray()
        self._documents: list[tuple[int, bool, int]] = []
        self._chunk_starts = [stream.write(_MAGIC)]
        self.n_ids = 0

    @property
    def n_documents(self) -> int:
        """The number of documents added so far."""
        return len(self._documents)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append the packed token ids of one document."""
        self._documents.append((doc_id or 0, doc_id is not None, len(ids) // ID_BYTES))
        self.n_ids += len(ids) // ID_BYTES
        self._waiting += ids
        while len(self._waiting) >= self._chunk_ids * ID_BYTES:
            self._write_chunk()

    def finish(self) -> None:
        """Flush the last chunk, then write the indexes and trailer."""
        if self._waiting:
            self._write_chunk()
        counts = len(self._chunk_starts) - 1, self.n_documents
        self._stream.write(np.array(self._chunk_starts, "<i8").tobytes())
        self._stream.write(np.array(self._documents, _DOCUMENT_DTYPE).tobytes())
        self._stream.write(
            _TRAILER.pack(self._plane_bits, self._chunk_ids, *counts, _MAGIC)
        )

    def _write_chunk(self) -> None:
        ids = np.frombuffer(self._waiting[: self._chunk_ids * ID_BYTES], ID_TYPE)
        del self._waiting[: ids.nbytes]
        frames = map(self._compress, to_planes(ids, self._plane_bits))
        chunk = b"".join(_PLANE_SIZE.pack(len(frame)) + frame for frame in frames)
        self._chunk_starts.append(self._chunk_starts[-1] + self._stream.write(chunk))


class PlaneReader:
    """Reads any range of token ids from a seekable stream, loading only the required chunks."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompress = ZstdDecompressor().decompress
        index_end = stream.seek(0, os.SEEK_END) - _TRAILER.size
        trailer = self._bytes(max(index_end, 0), _TRAILER.size)
        if index_end < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete file of token planes.")
        self._plane_bits, self._chunk_ids, n_chunks, n_documents, _ = _TRAILER.unpack(
            trailer
        )
        index_size = 8 * (n_chunks + 1) + _DOCUMENT_DTYPE.itemsize * n_documents
        index = self._bytes(index_end - index_size, index_size)
        self._chunk_starts = np.frombuffer(index, "<i8", n_chunks + 1).tolist()
        self._documents = np.frombuffer(
            index, _DOCUMENT_DTYPE, n_documents, 8 * (n_chunks + 1)
        )
        self._chunk = lru_cache(maxsize=1)(self._read_chunk)
        self.n_ids = int(self._documents["n_ids"].sum())

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions `[start, stop)` in the file."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(
                f"The file has ids 0 to {self.n_ids}, not {start} to {stop}."
            )
        slices = [
            self._chunk(offset // self._chunk_ids)[
                max(start - offset, 0) : stop - offset
            ]
            for offset in range(start - start % self._chunk_ids, stop, self._chunk_ids)
        ]
        return np.concatenate(slices) if slices else np.empty(0, ID_TYPE)

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield each document's id, starting token offset in the file, and token ids."""
        bounds = pairwise(sizes_to_offsets(self._documents["n_ids"]).tolist())
        for (doc_id, has_id, _), (start, stop) in zip(
            self._documents.tolist(), bounds, strict=True
        ):
            yield doc_id if has_id else None, start, self.read(start, stop)

    def _read_chunk(self, chunk_index: int) -> np.ndarray:
        n_ids = min(self._chunk_ids, self.n_ids - chunk_index * self._chunk_ids)
        start, stop = self._chunk_starts[chunk_index : chunk_index + 2]
        return from_planes(
            self._planes(self._bytes(start, stop - start)), self._plane_bits, n_ids
        )

    def _planes(self, chunk: bytes) -> Iterator[bytes]:
        end = 0
        while end < len(chunk):
            start = end + _PLANE_SIZE.size
            end = start + _PLANE_SIZE.unpack_from(chunk, end)[0]
            yield self._decompress(chunk[start:end])

    def _bytes(self, start: int, size: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(size)

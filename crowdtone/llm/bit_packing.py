"""A bit-packed file format that stores token ids at the minimum bit width for their vocabulary.

All numbers are little-endian. A file contains the following sections, in order:

=============  ==============================================================================
blocks         ``block_ids`` ids each (the last may have fewer), ``bits`` bits per id, LSB first
block table    per block: file offset (8 bytes), size (4) and CRC-32 (4)
documents      per document: document id (8), id validity flag (1) and token count (8)
trailer        ``TOKBITS1``, ``bits`` (4), ``block_ids`` (4), token count (8) and document count (8)
=============  ==============================================================================
"""

from __future__ import annotations

import io
import struct
import zlib
from typing import BinaryIO

import numpy as np
import pyarrow as pa

DEFAULT_BLOCK_IDS = 32_768

_MAGIC = b"TOKBITS1"
_TRAILER = struct.Struct("<8sIIQQ")
_BLOCK_DTYPE = np.dtype([("offset", "<i8"), ("size", "<u4"), ("crc32", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_ids", "<i8")])


def min_bit_width(n_ids: int) -> int:
    """Return the minimum number of bits needed to represent ``n_ids`` distinct ids."""
    return max(1, (n_ids - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ``ids`` using ``bits`` bits per id.

    A group of eight ids fills exactly ``bits`` bytes, so each of the eight lanes has the same shift in every group.
    """
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << bits:
        raise ValueError(f"An id doesn't fit in {bits} bits.")
    lanes = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8).astype("<u8")
    packed = np.zeros((len(lanes), bits), np.uint8)
    for lane in range(8):
        first_byte, shift = divmod(lane * bits, 8)
        n_bytes = (shift + bits + 7) // 8
        shifted = (lanes[:, lane] << shift).view(np.uint8).reshape(-1, 8)
        packed[:, first_byte : first_byte + n_bytes] |= shifted[:, :n_bytes]
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_bits(packed: bytes, bits: int, n_ids: int) -> np.ndarray:
    n_groups = (n_ids + 7) // 8
    padded = packed.ljust((n_groups + 1) * bits + 8, b"\0")
    lanes = np.empty((n_groups, 8), np.int32)
    for lane in range(8):
        first_byte, shift = divmod(lane * bits, 8)
        words = np.ndarray(n_groups, "<u8", padded, first_byte, strides=bits)
        lanes[:, lane] = (words >> shift) & ((1 << bits) - 1)
    return lanes.ravel()[:n_ids]


class PackedWriter:
    """Streaming writer for bit-packed token files. Buffers less than one block of ids between calls."""

    def __init__(self, stream: BinaryIO, bits: int, block_ids: int = DEFAULT_BLOCK_IDS):
        self.n_ids = self.n_docs = 0
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._pending = np.empty(0, np.int32)
        self._blocks: list[tuple[int, int, int]] = []
        self._documents: list[bytes] = []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0)
        documents["has_id"] = doc_ids.is_valid()
        documents["n_ids"] = np.diff(offsets)
        self._documents.append(documents.tobytes())
        self.n_ids += len(token_ids)
        self.n_docs += len(doc_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._pending):
            self._write_block()
        self._stream.write(np.array(self._blocks, _BLOCK_DTYPE).tobytes())
        self._stream.write(b"".join(self._documents))
        self._stream.write(
            _TRAILER.pack(_MAGIC, self._bits, self._block_ids, self.n_ids, self.n_docs)
        )

    def _write_block(self) -> None:
        packed = pack_bits(self._pending[: self._block_ids], self._bits)
        self._pending = self._pending[self._block_ids :]
        self._blocks.append((self._stream.tell(), len(packed), zlib.crc32(packed)))
        self._stream.write(packed)


class PackedReader:
    """Random-access reader for bit-packed token files. Raises ValueError on a truncated file or corrupt block."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        trailer_offset = max(0, stream.seek(0, io.SEEK_END) - _TRAILER.size)
        trailer = self._bytes(trailer_offset, _TRAILER.size)
        if len(trailer) != _TRAILER.size or not trailer.startswith(_MAGIC):
            raise ValueError("This is not a whole file of packed token ids.")
        _, self.bits, self._block_ids, self.n_ids, self.n_docs = _TRAILER.unpack(
            trailer
        )
        self._documents_at = trailer_offset - self.n_docs * _DOCUMENT_DTYPE.itemsize
        table_size = -(-self.n_ids // self._block_ids) * _BLOCK_DTYPE.itemsize
        self._blocks = np.frombuffer(
            self._bytes(self._documents_at - table_size, table_size), _BLOCK_DTYPE
        )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and the token count of each document."""
        documents = np.frombuffer(
            self._bytes(self._documents_at, self.n_docs * _DOCUMENT_DTYPE.itemsize),
            _DOCUMENT_DTYPE,
        )
        return (
            pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            documents["n_ids"].copy(),
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start < stop <= self.n_ids:
            raise IndexError(
                f"Ids {start} to {stop} don't lie within a file of {self.n_ids}."
            )
        first_block, offset_in_block = divmod(start, self._block_ids)
        blocks = [
            self._block(index)
            for index in range(first_block, (stop - 1) // self._block_ids + 1)
        ]
        return np.concatenate(blocks)[offset_in_block : offset_in_block + stop - start]

    def _block(self, index: int) -> np.ndarray:
        offset, size, crc32 = self._blocks[index].tolist()
        packed = self._bytes(offset, size)
        if zlib.crc32(packed) != crc32:
            raise ValueError(f"The block of token ids at byte {offset} is damaged.")
        return unpack_bits(
            packed,
            self.bits,
            min(self._block_ids, self.n_ids - index * self._block_ids),
        )

    def _bytes(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)

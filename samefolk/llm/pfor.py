"""Token file format using patched frame-of-reference (PFOR) compression (Zukowski, Héman, Nes and Boncz 2006).

Each block stores 256 ids as deltas from the block minimum. Deltas are bit-packed at the width needed for a chosen
percentile, and the high bits of larger deltas go into an exception list. An index of block offsets gives readers
random access to any range of ids.

The file consists of these consecutive sections, with all integers little-endian:

    header              "PFORTOK1", then as uint64 the document count, block count and bytes per entry in highs
    doc_ids             int64 per document
    offsets             int64 per document, plus one: the number of preceding ids
    bases               uint32 per block: its minimum id
    plane_starts        uint32 per block, plus one: the number of preceding bit planes
    exception_starts    uint32 per block, plus one: the number of preceding exceptions
    planes              32 bytes per bit plane: one bit of every delta in a block, from the lowest bit up to its width
    positions           uint8 per exception: its index within its block
    highs               one integer per exception: the bits above the block's bit width
"""

import struct
from itertools import pairwise, starmap
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from samefolk.llm.workers import sizes_to_offsets

BLOCK_IDS = 256
PERCENTILE = 90

_MAGIC = b"PFORTOK1"
_HEADER = struct.Struct("<8s3Q")
_PLANE_BYTES = BLOCK_IDS // 8
_BLOCKS_PER_CHUNK = 256
_IDS_PER_CHUNK = _BLOCKS_PER_CHUNK * BLOCK_IDS


class PackedBlocks(NamedTuple):
    """PFOR-encoded blocks: three metadata values per block, then all bit planes and exceptions in block order."""

    bases: np.ndarray
    widths: np.ndarray
    exception_counts: np.ndarray
    planes: np.ndarray
    positions: np.ndarray
    highs: np.ndarray


def pack_blocks(ids: np.ndarray, percentile: float = PERCENTILE) -> PackedBlocks:
    """Encode 32-bit ids as PFOR blocks, padding the final block with the last id."""
    blocks = np.append(ids, np.repeat(ids[-1:], -len(ids) % BLOCK_IDS)).reshape(
        -1, BLOCK_IDS
    )
    bases = blocks.min(axis=1)
    deltas = blocks - bases[:, None]
    rank = round(percentile / 100 * (BLOCK_IDS - 1))
    widths = np.frexp(np.partition(deltas, rank, axis=1)[:, rank])[1].astype(np.uint32)
    planes = np.empty((len(blocks), widths.max(initial=0), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            delta_bytes = (deltas >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(delta_bytes & (1 << bit % 8)).reshape(
            -1, _PLANE_BYTES
        )
    highs = (deltas >> widths[:, None]).ravel()
    exceptions = np.flatnonzero(highs != 0)
    counts = np.bincount(exceptions // BLOCK_IDS, minlength=len(blocks))
    return PackedBlocks(
        bases,
        widths,
        counts,
        planes[_bit_plane_mask(widths)],
        exceptions.astype(np.uint8),
        highs[exceptions],
    )


def unpack_blocks(blocks: PackedBlocks) -> np.ndarray:
    """Decode PFOR blocks into ids, including any padding."""
    plane_mask = _bit_plane_mask(blocks.widths)
    planes = np.zeros((*plane_mask.shape, _PLANE_BYTES), np.uint8)
    planes[plane_mask] = blocks.planes
    ids = np.repeat(blocks.bases, BLOCK_IDS)
    for shift in range(0, planes.shape[1], 8):
        delta_bytes = np.zeros(len(ids), np.uint8)
        for bit in range(shift, min(shift + 8, planes.shape[1])):
            delta_bytes |= np.unpackbits(planes[:, bit]) * np.uint8(1 << bit % 8)
        ids += delta_bytes.astype(np.uint32) << shift
    block_indices = np.repeat(np.arange(len(planes)), blocks.exception_counts)
    ids[block_indices * BLOCK_IDS + blocks.positions] += (
        blocks.highs.astype(np.uint32) << blocks.widths[block_indices]
    )
    return ids


class TokenFileBuilder:
    """Buffers documents for one token file, compressing their ids incrementally."""

    def __init__(self, percentile: float = PERCENTILE) -> None:
        self.percentile = percentile
        self.doc_ids: list[int] = []
        self.tokens = 0
        self._sizes: list[int] = []
        self._packed: list[PackedBlocks] = []
        self._unpacked = np.empty(0, np.uint32)

    def add(self, doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Append documents, given their token counts in ``sizes`` and their concatenated token ``ids``."""
        self.doc_ids += doc_ids.tolist()
        self._sizes += sizes.tolist()
        self.tokens += len(ids)
        ids = np.concatenate([self._unpacked, ids])
        *chunks, self._unpacked = np.split(
            ids, range(_IDS_PER_CHUNK, len(ids), _IDS_PER_CHUNK)
        )
        self._packed += [pack_blocks(chunk, self.percentile) for chunk in chunks]

    def write(self, sink: pa.NativeFile) -> None:
        """Write the complete file to ``sink``."""
        blocks = PackedBlocks(
            *map(
                np.concatenate,
                zip(*self._packed, pack_blocks(self._unpacked, self.percentile)),
            )
        )
        high_bytes = np.min_scalar_type(blocks.highs.max(initial=0)).itemsize
        sink.write(
            _HEADER.pack(_MAGIC, len(self.doc_ids), len(blocks.bases), high_bytes)
        )
        for section, dtype in (
            (self.doc_ids, "<i8"),
            (sizes_to_offsets(self._sizes), "<i8"),
            (blocks.bases, "<u4"),
            (sizes_to_offsets(blocks.widths), "<u4"),
            (sizes_to_offsets(blocks.exception_counts), "<u4"),
            (blocks.planes.ravel(), "u1"),
            (blocks.positions, "u1"),
            (blocks.highs, f"<u{high_bytes}"),
        ):
            sink.write(np.asarray(section, dtype))


class TokenFile:
    """A token file reader. Only ``doc_ids``, their ``offsets`` and the block index are held in memory."""

    def __init__(self, source: pa.NativeFile) -> None:
        magic, num_documents, num_blocks, self._high_bytes = _HEADER.unpack(
            source.read(_HEADER.size).ljust(_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError("This is not a token file.")
        self._source = source
        self.doc_ids = np.frombuffer(source.read(8 * num_documents), "<i8")
        self.offsets = np.frombuffer(source.read(8 * (num_documents + 1)), "<i8")
        self._bases, self._plane_starts, self._exception_starts = (
            np.frombuffer(source.read(4 * count), "<u4", count)
            for count in (num_blocks, num_blocks + 1, num_blocks + 1)
        )
        num_exceptions = int(self._exception_starts[-1])
        self._planes_at = source.tell()
        self._positions_at = (
            self._planes_at + int(self._plane_starts[-1]) * _PLANE_BYTES
        )
        self._highs_at = self._positions_at + num_exceptions
        if source.size() != self._highs_at + num_exceptions * self._high_bytes:
            raise ValueError("The token file's size does not match its index.")

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        chunk_bounds = [
            *range(start // BLOCK_IDS, ceil(stop / BLOCK_IDS), _BLOCKS_PER_CHUNK),
            ceil(stop / BLOCK_IDS),
        ]
        chunks = starmap(self._blocks, pairwise(chunk_bounds))
        ids = np.concatenate([np.empty(0, np.uint32), *map(unpack_blocks, chunks)])
        return ids[start % BLOCK_IDS :][: stop - start]

    def _blocks(self, start: int, stop: int) -> PackedBlocks:
        plane_starts = self._plane_starts[start : stop + 1]
        exception_starts = self._exception_starts[start : stop + 1]
        return PackedBlocks(
            self._bases[start:stop],
            np.diff(plane_starts),
            np.diff(exception_starts),
            np.frombuffer(
                self._entries(self._planes_at, plane_starts, _PLANE_BYTES), "u1"
            ).reshape(-1, _PLANE_BYTES),
            np.frombuffer(self._entries(self._positions_at, exception_starts, 1), "u1"),
            np.frombuffer(
                self._entries(self._highs_at, exception_starts, self._high_bytes),
                f"<u{self._high_bytes}",
            ),
        )

    def _entries(
        self, section_offset: int, starts: np.ndarray, entry_bytes: int
    ) -> bytes:
        return self._source.read_at(
            int(starts[-1] - starts[0]) * entry_bytes,
            section_offset + int(starts[0]) * entry_bytes,
        )


def _bit_plane_mask(widths: np.ndarray) -> np.ndarray:
    return np.arange(widths.max(initial=0)) < widths[:, None]

"""A file format for token ids, transposed into bit or byte planes and compressed block by block.

The ids of all documents are concatenated and split into fixed-size blocks. Plane ``k`` of a
block holds bit or byte ``k`` of each of its ids. Frequent tokens have low ids, so the high-order planes
compress far better than the raw ids. A file has four sections, all little-endian:

1. The chunks: one per block, with one checksummed zstandard frame per plane.
2. The chunk index: the start offset of every frame and the end offset of the last, as int64.
3. The document index: every ``doc_id``, then each document's start offset and the final end offset, as int64.
4. The footer: :data:`MAGIC`, the :class:`Layout` as three uint32, and the frame and document counts as uint64.
"""

from __future__ import annotations

import struct
from dataclasses import astuple, dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import zstandard

from tallystar.llm.batches import lengths_to_offsets

MAGIC = b"PLANES01"
_FOOTER = struct.Struct("<8s3I2Q")


@dataclass(frozen=True)
class Layout:
    """Ids per block, bytes per id (1, 2 or 4) and bits per plane (1 or 8)."""

    block_size: int = 1 << 17
    id_bytes: int = 2
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if (
            self.block_size < 1
            or self.id_bytes not in (1, 2, 4)
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(f"no such layout: {self}")

    @property
    def planes(self) -> int:
        """The number of planes per block."""
        return 8 * self.id_bytes // self.plane_bits

    def transpose(self, ids: np.ndarray) -> list[np.ndarray]:
        """Split one block of ids into planes, least significant first."""
        if int(ids.max()) >> 8 * self.id_bytes:
            raise ValueError(f"id {ids.max()} does not fit {self.id_bytes} bytes")
        byte_planes = [
            (ids >> 8 * byte).astype(np.uint8) for byte in range(self.id_bytes)
        ]
        if self.plane_bits == 8:
            return byte_planes
        return [
            np.packbits(plane & (1 << bit)) for plane in byte_planes for bit in range(8)
        ]

    def restore(self, planes: list[np.ndarray], count: int) -> np.ndarray:
        """Reconstruct the ``count`` ids of one block from its planes."""
        ids = np.zeros(count, "<u4")
        for plane_index, plane in enumerate(planes):
            values = (
                plane if self.plane_bits == 8 else np.unpackbits(plane, count=count)
            )
            ids |= values.astype("<u4") << plane_index * self.plane_bits
        return ids


class PlaneWriter:
    """Appends documents to a file, buffering at most one block of ids."""

    def __init__(self, file: BinaryIO, layout: Layout, level: int = 3) -> None:
        self._file = file
        self._layout = layout
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._held = np.empty(0, "<u4")
        self._frame_sizes: list[int] = []
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []

    def append(
        self, doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and concatenated token ids."""
        self._doc_ids.append(np.array(doc_ids, "<i8"))
        self._lengths.append(lengths)
        self._held = np.concatenate((self._held, token_ids))
        while len(self._held) >= self._layout.block_size:
            self._write_block()

    def finish(self) -> tuple[int, int]:
        """Write the last block, the indexes and the footer. Return the document and token counts."""
        if len(self._held):
            self._write_block()
        doc_ids = np.concatenate(self._doc_ids)
        doc_offsets = lengths_to_offsets(np.concatenate(self._lengths))
        self._file.write(
            np.concatenate(
                (lengths_to_offsets(self._frame_sizes), doc_ids, doc_offsets),
                dtype="<i8",
            ).tobytes()
        )
        self._file.write(
            _FOOTER.pack(
                MAGIC, *astuple(self._layout), len(self._frame_sizes), len(doc_ids)
            )
        )
        return len(doc_ids), int(doc_offsets[-1])

    def _write_block(self) -> None:
        block, self._held = np.split(self._held, [self._layout.block_size])
        for plane in self._layout.transpose(block):
            self._frame_sizes.append(self._file.write(self._compressor.compress(plane)))


class PlaneReader:
    """Provides random access to a file's token ids, reading only the chunks in the requested range."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.seek(-_FOOTER.size, 2)
        magic, *layout, num_frames, num_docs = _FOOTER.unpack(file.read(_FOOTER.size))
        if magic != MAGIC:
            raise ValueError("not a file of token planes, or one that is cut short")
        self.layout = Layout(*layout)
        index_offset = file.seek(footer_offset - 8 * (num_frames + 2 * num_docs + 2))
        indexes = np.frombuffer(file.read(footer_offset - index_offset), "<i8")
        self._frames, self.doc_ids, self.starts = np.split(
            indexes, [num_frames + 1, num_frames + 1 + num_docs]
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids from position ``start`` (inclusive) to ``end`` (exclusive)."""
        block_size = self.layout.block_size
        blocks = [
            self._block(block_index)
            for block_index in range(start // block_size, -(-end // block_size))
        ]
        return np.concatenate([np.empty(0, "<u4"), *blocks])[start % block_size :][
            : end - start
        ]

    def _block(self, block_index: int) -> np.ndarray:
        offsets = self._frames[block_index * self.layout.planes :][
            : self.layout.planes + 1
        ].tolist()
        self._file.seek(offsets[0])
        chunk = self._file.read(offsets[-1] - offsets[0])
        frames = (
            chunk[start - offsets[0] : end - offsets[0]]
            for start, end in pairwise(offsets)
        )
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
        ]
        remaining = self.starts[-1] - block_index * self.layout.block_size
        return self.layout.restore(planes, min(self.layout.block_size, remaining))

"""Compress token ids as byte planes or bit planes.

The high bytes of token ids vary less than the low bytes. Each block is transposed so that the same
byte or bit of every id is contiguous, and each plane is compressed as a separate zstandard frame
with its own entropy statistics.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard


@dataclass(frozen=True)
class PlaneLayout:
    """A layout with ``block_ids`` ids per block, split into 8-bit or 1-bit planes."""

    block_ids: int = 1 << 17
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if self.block_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError("block_ids must be positive and plane_bits 1 or 8")

    def compress(self, ids: np.ndarray) -> list[list[bytes]]:
        """Return one frame per plane for each block, lowest first, omitting all-zero high planes."""
        compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        blocks = (
            ids[start : start + self.block_ids]
            for start in self._block_starts(len(ids))
        )
        return [
            [compressor.compress(plane) for plane in self._planes(block)]
            for block in blocks
        ]

    def decompress(self, blocks: Sequence[Sequence[bytes]], n_ids: int) -> np.ndarray:
        """Decode the output of :meth:`compress` into little-endian unsigned 32-bit integers."""
        decompressor = zstandard.ZstdDecompressor()
        ids = np.zeros(n_ids, "<u4")
        for start, frames in zip(self._block_starts(n_ids), blocks, strict=True):
            block = ids[start : start + self.block_ids]
            for plane_index, frame in enumerate(frames):
                plane = np.frombuffer(decompressor.decompress(frame), np.uint8)
                if self.plane_bits == 1:
                    plane = np.unpackbits(plane, count=len(block))
                block |= plane.astype("<u4") << (plane_index * self.plane_bits)
        return ids

    def _block_starts(self, n_ids: int) -> range:
        return range(0, n_ids, self.block_ids)

    def _planes(self, block: np.ndarray) -> Iterator[bytes]:
        for shift in range(0, int(block.max()).bit_length(), self.plane_bits):
            plane = (block >> shift).astype(np.uint8)
            yield (plane if self.plane_bits == 8 else np.packbits(plane & 1)).tobytes()

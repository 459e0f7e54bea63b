"""Vectorized operations on compressed bitmaps over one block of documents.

Each bitmap stores only its nonzero bytes and their positions. A sparse entry therefore costs two bytes, and Spark
can compute the population count directly from the stored bytes without decompressing.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metrogauge.session import register_module_by_value

register_module_by_value(__name__)

# Limit each bitmap to 256 bytes so that a byte position fits in a uint8.
BLOCK_SLOTS = 8 * 256


class Bitmaps(NamedTuple):
    # The key of each stored byte: bitmap ID * 256 + byte position.
    cells: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, bitmap_ids: np.ndarray, slots: np.ndarray) -> "Bitmaps":
        """Build bitmaps with a bit set for each (bitmap ID, slot) pair."""
        return union_bitmaps(
            [cls(bitmap_ids << 8 | slots >> 3, (1 << (slots & 7)).astype(np.uint8))]
        )

    def numbers(self) -> np.ndarray:
        return self.cells >> 8

    def renumbered(self, bitmap_ids: np.ndarray) -> "Bitmaps":
        """Assign each byte a new bitmap ID. The result must be merged with ``union_bitmaps``."""
        return Bitmaps(bitmap_ids << 8 | self.cells & 255, self.bits)

    def serialized(self) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return the ID, byte positions and byte values of each bitmap."""
        starts = _run_starts(self.numbers())
        offsets = pa.py_buffer(np.append(starts, len(self.cells)).astype(np.int32))
        buffers = (self.cells & 255).astype(np.uint8), self.bits
        arrays = [
            pa.Array.from_buffers(
                pa.binary(), len(starts), [None, offsets, pa.py_buffer(x)]
            )
            for x in buffers
        ]
        return self.numbers()[starts], *arrays


def union_bitmaps(bitmaps: Iterable[Bitmaps]) -> Bitmaps:
    """Merge bitmaps that have the same ID using bitwise OR."""
    cells, bits = map(np.concatenate, zip(*bitmaps))
    order = np.argsort(cells, kind="stable")
    starts = _run_starts(cells[order])
    return Bitmaps(cells[order[starts]], np.bitwise_or.reduceat(bits[order], starts))


def sum_weights_by_slot(
    positions: pa.ChunkedArray, bits: pa.ChunkedArray, weights: np.ndarray
) -> np.ndarray:
    """For each slot, sum the ``weights`` of the serialized bitmaps that have that slot's bit set."""
    byte_weights = np.repeat(weights, pc.binary_length(bits))
    positions, bits = (
        np.frombuffer(b"".join(column.to_pylist()), np.uint8)
        for column in (positions, bits)
    )
    totals = np.zeros((8, BLOCK_SLOTS // 8), weights.dtype)
    for bit, sums in enumerate(totals):
        is_set = bits & 1 << bit > 0
        np.add.at(sums, positions[is_set], byte_weights[is_set])
    return totals.T.ravel()


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))

"""A Bloom filter for prefiltering rows before a shuffle join, using native Spark expressions.

A key set that is too large to broadcast often still fits as a Bloom filter, at a few bits per key. The filter has no
false negatives, so rows that do not match can skip the shuffle. It is stored as a table of bitmaps, with all bits
for a key in the same bitmap (a blocked Bloom filter), so a membership test needs only one broadcast join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.session import broadcast_bytes, materialize

# Spark bitmaps hold 2^15 bits. A key's bit positions are consecutive 15-bit fields of its hash.
_FIELD_BITS = 15
_BITMAP_BITS = 1 << _FIELD_BITS
_BIT_POSITION_EXPRS = [
    f"(shiftright(xxhash64(key), {probe * _FIELD_BITS}) & {_BITMAP_BITS - 1})"
    for probe in range(3)
]

# These sizes give false positive rates of about 1 in 200 and 1 in 4, respectively.
_TARGET_BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 3


@dataclass(frozen=True)
class KeyScreen:
    # One ``bitmap`` per non-empty ``block``.
    bitmaps: DataFrame
    blocks: int

    @classmethod
    def of(cls, keys_df: DataFrame) -> "KeyScreen | None":
        """Build a Bloom filter on the ``key`` column that fits within ``broadcast_bytes``.

        Return None if the filter would be too saturated to be useful. ``keys_df`` is read twice.
        """
        num_keys = keys_df.count()
        max_blocks = 8 * broadcast_bytes(keys_df.sparkSession) // _BITMAP_BITS
        num_blocks = min(
            math.ceil(max(num_keys, 1) * _TARGET_BITS_PER_KEY / _BITMAP_BITS),
            max_blocks,
        )
        if num_blocks * _BITMAP_BITS <= num_keys * _MIN_BITS_PER_KEY:
            return None
        # Repartition the bit positions before aggregating; otherwise every task would shuffle a full-size filter.
        hashed_df = keys_df.selectExpr(
            f"{_block_index_expr(num_blocks)} AS block",
            f"array({', '.join(_BIT_POSITION_EXPRS)}) AS positions",
        )
        bits_df = hashed_df.repartition("block").selectExpr(
            "block", "explode(positions) AS position"
        )
        return cls(
            materialize(
                bits_df.groupBy("block").agg(
                    F.expr("bitmap_construct_agg(position) AS bitmap")
                )
            ),
            num_blocks,
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` by ``key`` into possible matches and definite non-matches. Each output reads ``df`` once."""
        with_block = df.withColumn("block", F.expr(_block_index_expr(self.blocks)))
        joined_df = with_block.join(F.broadcast(self.bitmaps), "block", "left")
        might_contain = F.expr(
            f"coalesce({' AND '.join(map(_is_bit_set_expr, _BIT_POSITION_EXPRS))}, false)"
        )
        return joined_df.filter(might_contain).select(df.columns), joined_df.filter(
            ~might_contain
        ).select(df.columns)


def _block_index_expr(num_blocks: int) -> str:
    return f"pmod(xxhash64('block', key), {num_blocks:d})"


def _is_bit_set_expr(position: str) -> str:
    byte_expr = f"CAST(conv(hex(substring(bitmap, CAST({position} DIV 8 + 1 AS INT), 1)), 16, 10) AS INT)"
    return f"getbit({byte_expr}, CAST({position} % 8 AS INT)) = 1"

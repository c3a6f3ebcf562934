"""A bit table of fixed size that tells tasks which codes another table may hold.

The table never grows with the data, so it can go to every task. A set bit means "maybe": callers
join exactly afterwards. A crowded table only lets more rows through.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 24


class BitTable:
    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, codes: DataFrame, column: str) -> BitTable:
        """Mark the codes in a long column; Spark builds the parts, of 4 KB each and 512 at most."""
        at = F.col(column).bitwiseAND(F.lit((1 << TABLE_BITS) - 1)) + 1
        parts = codes.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(at).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
        table = np.zeros((1 << TABLE_BITS) // 8, np.uint8)
        for part, bits in parts.collect():
            table[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
        return cls(table)

    def may_hold(self, codes: np.ndarray) -> np.ndarray:
        """A boolean for each 64-bit code."""
        at = codes.astype(np.int64, copy=False) & ((1 << TABLE_BITS) - 1)
        return (self.table[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1

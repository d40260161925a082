"""A compact filter of 64-bit hashes, made by Spark and read by every task.

A hash that was put in always passes; one that wasn't may pass as well, more
often the fuller the filter is, so what passes must still be compared. The size
is bounded, whatever the number of hashes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits for each hash, and the bounds of the whole filter as powers of two.
BITS_EACH = 64
LEAST_BITS, MOST_BITS = 16, 27


class HashFilter:
    """One bit for each value of the upper bits of a hash."""

    def __init__(self, hashes: DataFrame, column: str):
        """``hashes`` is read twice."""
        count = hashes.agg(F.approx_count_distinct(column)).first()[0]
        self.bits = min(max(LEAST_BITS, (BITS_EACH * count).bit_length()), MOST_BITS)
        slot = F.shiftrightunsigned(column, 64 - self.bits)
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), slot.bitwiseAND(F.lit(31)).cast("int"))
        words = hashes.groupBy(F.shiftright(slot, 5).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.table = np.zeros(1 << (self.bits - 5), np.uint32)
        self.table[words.column("word").to_numpy()] = words.column("bits").to_numpy().astype(np.uint32)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> np.uint64(64 - self.bits)
        return (self.table[slots >> np.uint64(5)] >> (slots & np.uint64(31)).astype(np.uint32) & np.uint32(1)).astype(bool)

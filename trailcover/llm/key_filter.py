"""A filter of fixed size for the keys of a DataFrame, to drop rows before they are shuffled.

It never drops a row whose key is there.  The more keys there are, the more
other rows pass; an exact join must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 27


class KeyFilter:
    """Bits of the keys' remainders; keys are well-mixed hashes."""

    def __init__(self, words: np.ndarray):
        self.words = words

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        slot = keys.astype(np.uint64) & np.uint64(64 * len(self.words) - 1)
        return (self.words[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def broadcast_filter(keys: DataFrame, column: str, bits: int = FILTER_BITS):
    """Broadcast a filter of ``column``; at most ``bits`` / 64 numbers pass through the driver."""
    slot = F.col(column).bitwiseAND(F.lit(bits - 1))
    found = (keys.select(F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, cast(%s & 63 as int))" % column).alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    words = np.zeros(bits // 64, np.uint64)
    words[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(KeyFilter(words))

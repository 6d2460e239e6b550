"""Approximate membership of 64-bit keys in a table of fixed size.

A bitmap of ``BITS`` bits marks the low bits of every key. It takes 8 MB
however many keys there are, so it may be sent to every executor to drop rows
that can't join before they are shuffled. A key that is in the set always
passes; the join that follows removes the others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def marked_bits(keys: DataFrame, column: str) -> np.ndarray:
    """The bitmap of an integer column, combined on executors into at most ``BITS / 64`` words."""
    low = F.col(column).bitwiseAND(F.lit(BITS - 1))
    words = (
        keys.select(low.alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS INT))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(BITS // 64, np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be among those that ``bitmap`` marks."""
    low = keys.view(np.uint64) & np.uint64(BITS - 1)
    return (bitmap[(low >> np.uint64(6)).view(np.int64)] >> (low & np.uint64(63))) & np.uint64(1) == 1

"""A membership bitmap of fixed size.

The bitmap answers "may this hash be in the set?": never a false no, and a
false yes more often the fuller it is.  Its size is a parameter and does not
depend on the data, so it can be sent to every executor; callers use it only
to skip work, and check what passes exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 17  # 64-bit words: 8.4 million bits, 1 MB


def _bit(hashed: Column, slots: int) -> Column:
    return F.pmod(hashed, F.lit(slots * 64))


def bitmap(hashes: DataFrame, column: str, slots: int = SLOTS) -> DataFrame:
    """At most ``slots`` rows (slot, bits) for the 64-bit hashes in ``column``."""
    bit = _bit(F.col(column), slots)
    return (hashes.where(F.col(column).isNotNull())
            .select(F.shiftrightunsigned(bit, 6).alias("slot"),
                    F.call_function("shiftleft", F.lit(1).cast("long"),
                                    (bit % 64).cast("int")).alias("one"))
            .groupBy("slot").agg(F.bit_or("one").alias("bits")))


def mark_members(df: DataFrame, hashed: Column, bits: DataFrame, flag: str,
                 slots: int = SLOTS) -> DataFrame:
    """``df`` with a boolean ``flag``: whether ``hashed`` may be in the set."""
    known = bits.select(F.col("slot").alias("_slot"), F.col("bits").alias("_bits"))
    bit = _bit(hashed, slots)
    hit = F.call_function("shiftrightunsigned", F.col("_bits"), (bit % 64).cast("int")) % 2 != 0
    return (df.join(F.broadcast(known), F.shiftrightunsigned(bit, 6) == F.col("_slot"), "left")
            .withColumn(flag, F.coalesce(hit, F.lit(False))).drop("_slot", "_bits"))


def to_array(bits: DataFrame, slots: int = SLOTS) -> np.ndarray:
    """The bitmap as one numpy array of ``slots`` words, for use in tasks."""
    table = bits.toArrow()
    out = np.zeros(slots, np.uint64)
    out[table["slot"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return out


def may_hold(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Boolean per hash (uint64), by the same rule as ``mark_members``."""
    # Spark takes the remainder of a signed value; for a power of two that is
    # the low bits of the same 64-bit pattern.
    bit = hashes & np.uint64(len(words) * 64 - 1)
    return (words[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) != 0

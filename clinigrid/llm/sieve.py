"""A sieve of fixed size for hashes: it leaves most rows out before a join that decides exactly.

One bit stands for all hashes with the same low bits (a Bloom filter with one hash function). A hash that
was put in always passes. Others pass by chance, the more of them the fuller the sieve, so whatever
passes must still be joined. Results never depend on the sieve; only the amount of data that moves does.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.llm.words import ship_by_value

BITS = 1 << 26  # 8 MB, however many hashes there are


def sieve_of(hashes: DataFrame, hash_col: str, bits: int = BITS) -> Broadcast:
    """A sieve that the hashes in a column pass; ``bits`` is a power of two, 64 at least."""
    slot = F.col(hash_col).bitwiseAND(F.lit(bits - 1))
    words = hashes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("set")).toArrow()
    sieve = np.zeros(bits // 64, np.uint64)
    sieve[words["word"].to_numpy()] = words["set"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(sieve)


def passing(sieve: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Which of these hashes (unsigned) pass."""
    slot = hashes & np.uint64(64 * len(sieve.value) - 1)
    return (sieve.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def passes(sieve: Broadcast, hashes: Column) -> Column:
    """Whether a hash, which is never null, passes."""
    @F.arrow_udf("boolean")
    def of(values: pa.Array) -> pa.Array:
        return pa.array(passing(sieve, values.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)))

    return of(hashes)


ship_by_value(__name__)

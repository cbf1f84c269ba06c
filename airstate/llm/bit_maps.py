"""Maps of fixed size that mark hashed ids a later pass over a table needs.

Passes over texts use them to hand on only what can matter.  Unmarked ids are
never needed; a few others share the bits of marked ones, which costs some
traffic and is sorted out by the join that follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A map takes an eighth of this in bytes, whatever the number of ids.
MAP_BITS = 1 << 26


def bit_map(ids: DataFrame, column: str) -> np.ndarray:
    """A map of fixed size in which the bit of each id is set."""
    place = F.pmod(F.col(column), F.lit(MAP_BITS)) + 1
    found = ids.groupBy(F.bitmap_bucket_number(place).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((MAP_BITS // 32_768, 4096), np.uint8)
    for row in found.toLocalIterator():
        bits[row.k - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def marked(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    place = ids % MAP_BITS
    return bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0

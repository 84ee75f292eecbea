"""Which keys may be in a table: a bitmap of fixed size, small enough for every task.

It spares a shuffle most of the rows that can't have a partner. Rows that pass must still be joined, so
false hits cost time only. A table with very many keys fills the bitmap, and then all rows pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26


class Members:
    """Bits of the hashes seen, at most 8 MB."""

    def __init__(self, keys: DataFrame, key: str):
        """``key`` names a column of 64-bit hashes."""
        place = F.shiftrightunsigned(key, 64 - BITS) + 1
        rows = keys.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
        self.bits = np.zeros((1 << BITS) // 8, np.uint8)
        for row in rows:
            part = np.frombuffer(bytes(row.bits), np.uint8)
            self.bits[(row.part - 1) * len(part) : row.part * len(part)] = part

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes.view(np.uint64) >> np.uint64(64 - BITS)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def column(self, hashes: Column) -> Column:
        """``may_hold`` for a column without nulls."""
        @F.pandas_udf("boolean")
        def run(values: pd.Series) -> pd.Series:
            return pd.Series(self.may_hold(values.to_numpy()))

        return run(hashes)

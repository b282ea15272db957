"""Blocked Bloom filter for pre-filtering the large side of a join without a shuffle.

Each key sets a few bits in one word of a bounded-size table, which is broadcast. A row whose bits
aren't all set has no match. The remaining rows may match, so they still go through the join: adding
keys only raises the false positive rate and never changes the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from matchform.sources.scratch import materialize

# Maximum number of 64-bit words to broadcast.
WORDS = 2**20


def _word_index_and_mask(key: Sequence[str]) -> tuple[Column, Column]:
    """Return a key's word index and its three-bit mask within that word."""
    hash_sql = f"xxhash64({', '.join(key)})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (40, 48, 56)
    )
    return expr(f"pmod({hash_sql}, {WORDS})"), expr(mask_sql)


@dataclass(frozen=True)
class BloomFilter:
    """A materialized Bloom filter. Probe keys must have the same types as the build keys."""

    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> Self:
        """Build a Bloom filter containing every ``key`` in ``rows``."""
        word_index, mask = _word_index_and_mask(key)
        return cls(
            materialize(
                rows.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_set"))
            )
        )

    def mark(self, rows: DataFrame, key: Sequence[str], name: str) -> DataFrame:
        """Add the boolean column ``name``, which is false only if the key is definitely absent."""
        word_index, mask = _word_index_and_mask(key)
        joined = rows.withColumn("_word", word_index).join(
            broadcast(self.words), "_word", "left"
        )
        might_contain = col("_set").bitwiseAND(mask).eqNullSafe(mask)
        return joined.withColumn(name, might_contain).drop("_word", "_set")

    def passing(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return all rows whose key is in the set, plus any false positives."""
        return self.mark(rows, key, "_passes").filter("_passes").drop("_passes")

    def held_back(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return rows whose key is definitely absent, the complement of :meth:`passing`."""
        return self.mark(rows, key, "_passes").filter("NOT _passes").drop("_passes")

"""Skew-tolerant joins against lookup tables of any size that have one row per join key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from matchform.sources.scratch import Workspace

# Maximum row count for broadcasting a narrow table.
MAX_BROADCAST_ROWS = 200_000
# A key referenced by more rows than this is hot, and is salted to spread its rows across tasks.
MAX_ROWS_PER_KEY = 100_000
# The hot key threshold scales with the input so that there are never more hot keys than this.
MAX_HOT_KEYS = 100_000
# Expected number of sampled rows for a key right at the hot key threshold.
_HOT_KEY_SAMPLE_HITS = 16


def broadcast_if_small(table: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table of at most ``rows`` rows, if it is small enough."""
    return broadcast(table) if rows <= MAX_BROADCAST_ROWS else table


def with_key_counts(
    rows: DataFrame, count: int, key: str, salt_column: str
) -> DataFrame:
    """Add a ``uses`` column with the number of rows per key, in a single shuffle.

    ``count`` is the total row count. Hot keys are detected by sampling and stay spread across
    partitions, so their ``uses`` is an estimate, always greater than 1.
    """
    sample_interval = -(
        -max(MAX_ROWS_PER_KEY, count // MAX_HOT_KEYS) // _HOT_KEY_SAMPLE_HITS
    )
    sample_df = rows.filter(pmod(xxhash64(salt_column), lit(sample_interval)) == 0)
    hot_keys = (
        sample_df.groupBy(key)
        .agg(F.count("*").alias("_shown"))
        .filter(f"_shown >= {_HOT_KEY_SAMPLE_HITS}")
    )
    key_window = Window.partitionBy(key, when(col("_shown") > 0, col(salt_column)))
    key_count = coalesce(col("_shown") * sample_interval, F.count("*").over(key_window))
    return (
        rows.join(broadcast(hot_keys), key, "left")
        .withColumn("uses", key_count)
        .drop("_shown")
    )


@dataclass(frozen=True)
class Lookup:
    """A persisted narrow table with one row per key. ``uses`` holds each key's reference count."""

    table: DataFrame
    key: str
    size: int
    all_uses: int
    most_uses: int

    @classmethod
    def store(cls, workspace: Workspace, table: DataFrame, key: str) -> "Lookup":
        """Write ``table`` to the workspace, collecting its statistics during the write."""
        table, metrics = workspace.save(table, total=F.sum("uses"), most=F.max("uses"))
        return cls(
            table, key, metrics["rows"], metrics["total"] or 0, metrics["most"] or 0
        )

    def attach_to(
        self, rows: DataFrame, salt_column: str, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to the table. Rows that share a hot key must differ in ``salt_column``."""
        threshold = max(MAX_ROWS_PER_KEY, self.all_uses // MAX_HOT_KEYS)
        if self.size <= MAX_BROADCAST_ROWS or self.most_uses <= threshold:
            return rows.join(broadcast_if_small(self.table, self.size), self.key, how)
        num_salts = greatest(ceil(col("uses") / threshold), lit(1))
        hot_keys = self.table.filter(col("uses") > threshold).select(
            self.key, num_salts.alias("_salts")
        )
        salt = pmod(xxhash64(salt_column), coalesce("_salts", lit(1)))
        salted_df = rows.join(broadcast(hot_keys), self.key, "left").withColumn(
            "_salt", salt
        )
        replicated_df = self.table.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [self.key, "_salt"], how).drop(
            "_salt", "_salts"
        )

"""Ordered window functions that stay balanced under key skew.

A plain window sends all rows of a key to one task. A :class:`Timeline` range-partitions each hot
key into consecutive *segments* and evaluates the window per segment. Only *lead-in* rows cross a
segment boundary: copies of the last few rows before the segment, the last of which carries the
running totals so far. Boundaries affect only load balancing; the result is always exact.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    isnull,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from matchform.session import get_max_parallelism
from matchform.sources.scratch import materialize

# A key is hot if it exceeds this fraction of the rows per core, assuming at least 8 cores.
HOT_SHARE, MIN_WIDTH = 1 / 2, 8
# Regardless of its share, a key is not split below the first size and is split above the second.
MIN_HOT_ROWS, MAX_WHOLE_ROWS = 50_000, 5_000_000
MAX_WHOLE_ROWS_SETTING = "spark.matchform.timeline.maxWholeRows"
# Expected sample count for a key at the hot threshold, and the number of samples per segment.
SAMPLES_PER_HOT_KEY, SAMPLES_PER_SEGMENT = 256, 16
# Maximum parallelism to split keys for, which bounds the sample at 2^20 rows
# and the broadcast boundaries at 2^16.
MAX_WIDTH = 2048


def _hot_key_threshold(spark: SparkSession, total_rows: int) -> float:
    """Return the row count above which a key is split into segments."""
    share_threshold = (
        HOT_SHARE * total_rows / max(MIN_WIDTH, get_max_parallelism(spark))
    )
    max_unsplit_rows = int(spark.conf.get(MAX_WHOLE_ROWS_SETTING, str(MAX_WHOLE_ROWS)))
    return max(
        min(max(share_threshold, MIN_HOT_ROWS), max_unsplit_rows),
        HOT_SHARE * total_rows / MAX_WIDTH,
    )


@dataclass(frozen=True)
class Timeline:
    """A skew-aware window, partitioned by ``key`` and sorted by ``order`` (unique within a key).

    ``cuts`` has one row per hot key with its segment boundaries, or is None if no key is hot.
    Each boundary is the ``order`` value that starts a segment.
    """

    key: Sequence[str]
    order: Sequence[str]
    cuts: pa.Table | None = None

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        draw_by: Sequence[str] = (),
    ) -> Self:
        """Detect hot keys and choose segment boundaries from a row count and a bounded sample.

        ``df`` only needs to approximate the data to be scanned, so a cheaper proxy works. Rows are
        sampled by a hash of ``draw_by``; if those are stored columns, this happens in the scan.
        """
        total_rows = df.count()
        hot_threshold = _hot_key_threshold(df.sparkSession, total_rows)
        if total_rows <= hot_threshold:
            return cls(key, order)

        sample_rate = min(1.0, SAMPLES_PER_HOT_KEY / hot_threshold)
        step = max(
            1,
            round(
                sample_rate * hot_threshold * SAMPLES_PER_SEGMENT / SAMPLES_PER_HOT_KEY
            ),
        )
        sample_hash = xxhash64(*(draw_by or [*key, *order])) / 2.0**64 + 0.5
        boundaries = (
            df.filter(sample_hash <= sample_rate)
            .groupBy(*key)
            .agg(sort_array(collect_list(struct(*order))).alias("_drawn"))
            .filter(size("_drawn") > sample_rate * hot_threshold)
            .selectExpr(
                *key, f"filter(_drawn, (_, i) -> i > 0 AND i % {step} = 0) AS _cuts"
            )
            .toArrow()
        )
        return cls(key, order, boundaries if boundaries.num_rows else None)

    def scan(
        self,
        df: DataFrame,
        *,
        totals: Mapping[str, Column] | None = None,
        inclusive: bool = False,
        recent: Callable[[WindowSpec], Mapping[str, Column]] | None = None,
        lookback: int = 1,
    ) -> DataFrame:
        """Add running totals and bounded-lookback window columns to ``df``.

        Each of ``totals`` is summed over all preceding rows of the key, plus the current row if
        ``inclusive``; an empty sum is 0. ``recent`` receives the ordered window and returns
        columns that look back at most ``lookback`` rows. Lookahead stops at a segment boundary.

        ``df`` is shuffled once. If there are hot keys, it is read again for their lead-in rows.
        """
        totals, segmented_df, partition_cols = totals or {}, df, list(self.key)
        if self.cuts is not None:
            lead_ins_df = self._lead_ins(df, totals, max(1, lookback))
            segmented_df = self._with_segment(df).unionByName(
                lead_ins_df, allowMissingColumns=True
            )
            partition_cols.append("_segment")
            # Force a shuffle, or Spark would reuse an upstream join's partitioning by key alone.
            segmented_df = segmented_df.repartition(*partition_cols)
            totals = {
                name: when(isnull("_lead_in"), value).otherwise(col(f"_lead_in.{name}"))
                for name, value in totals.items()
            }
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )
        running_totals = {
            name: zeroifnull(F.sum(value).over(running_window))
            for name, value in totals.items()
        }
        result_df = segmented_df.withColumns(
            {**running_totals, **(recent(window) if recent else {})}
        )
        if self.cuts is None:
            return result_df
        return result_df.filter("_lead_in IS NULL").drop("_segment", "_lead_in")

    def number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self.scan(df, totals={output_col: lit(1)}, inclusive=True)

    def join(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Inner-join ``df`` to a lookup table with one row per key, salting hot keys by segment.

        The lookup table is replicated per segment and materialized, so Spark knows when it is
        small enough to broadcast and can avoid shuffling ``df``.
        """
        if self.cuts is None:
            return df.join(lookup_df, list(self.key))
        segments = expr(
            "explode(sequence(0, zeroifnull(array_size(_cuts)))) AS _segment"
        )
        replicated_df = materialize(
            self._with_cuts(lookup_df, "left").select(*lookup_df.columns, segments)
        )
        return (
            self._with_segment(df)
            .join(replicated_df, [*self.key, "_segment"])
            .drop("_segment")
        )

    def _with_cuts(self, df: DataFrame, how: str) -> DataFrame:
        hot_key_cols = [f"_hot_{name}" for name in self.key]
        boundaries_df = df.sparkSession.createDataFrame(
            self.cuts.rename_columns([*hot_key_cols, "_cuts"])
        )
        join_condition = [expr(f"{name} <=> _hot_{name}") for name in self.key]
        return df.join(broadcast(boundaries_df), join_condition, how).drop(
            *hot_key_cols
        )

    def _with_segment(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add each row's segment index by binary search on the boundaries. Unsplit keys get 0."""
        df = self._with_cuts(df, how).withColumn("_segment", lit(0))
        sort_key = f"struct({', '.join(self.order)})"
        for power in reversed(range(max(map(len, self.cuts["_cuts"])).bit_length())):
            boundary_reached = f"get(_cuts, _segment + {2**power - 1}) <= {sort_key}"
            df = df.withColumn(
                "_segment", expr(f"_segment + IF({boundary_reached}, {2**power}, 0)")
            )
        return df.drop("_cuts")

    def _lead_ins(
        self, df: DataFrame, totals: Mapping[str, Column], lookback: int
    ) -> DataFrame:
        """Return copies of the ``lookback`` rows before each segment, assigned to that segment."""
        for name in self.key:
            # A filter drops non-hot keys more cheaply than the join would.
            df = df.filter(col(name).isin(self.cuts[name].to_pylist()) | isnull(name))
        desc_window = Window.partitionBy(*self.key, "_segment").orderBy(
            *map(desc, self.order)
        )
        segment_window = desc_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        segment_sums = {
            f"_sum_{name}": F.sum(value).over(segment_window)
            for name, value in totals.items()
        }
        tails_df = (
            self._with_segment(df, "inner")
            .repartition(*self.key, "_segment")
            .withColumns({"_from_end": row_number().over(desc_window), **segment_sums})
            .filter(col("_from_end") <= lookback)
        )

        key_window = Window.partitionBy(*self.key).orderBy(*self.order)
        running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
        window_cols = {
            name: expr(f"sum(IF(_from_end = 1, {name}, 0))").over(running_window)
            for name in segment_sums
        }
        window_cols["_next"] = lead("_segment").over(key_window)
        # A segment may be shorter than the lookback, so a row can be copied to several segments.
        window_cols["_reached"] = collect_set("_segment").over(
            key_window.rowsBetween(1, lookback)
        )
        tails_df = tails_df.withColumns(window_cols)
        carried_totals = [
            expr(f"IF(_segment = _next, _sum_{name}, 0) AS {name}") for name in totals
        ]
        replicated_df = tails_df.withColumn(
            "_segment", expr("explode(array_remove(_reached, _segment))")
        )
        return replicated_df.select(
            *df.columns, "_segment", struct(*carried_totals).alias("_lead_in")
        )

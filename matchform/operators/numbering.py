"""Gapless global row numbering, without the single-task bottleneck of an unpartitioned window."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, monotonically_increasing_id, shiftright

from matchform.sources.scratch import Materializer, materialize

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    start: int = 1,
    store: Materializer = materialize,
) -> DataFrame:
    """Add ``output_column`` with consecutive row numbers from ``start``, sorted by ``order_by``.

    The rows are range-sorted and materialized, which keeps partitions stable across task retries.
    Only one count per partition is collected to the driver.
    """
    sorted_df = store(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = np.fromiter(accumulate(preceding_sizes, initial=start), np.int64)
    row_number = get(lit(offsets), partition_id) + col("_id") % (1 << _ROW_BITS)
    return sorted_df.withColumn(output_column, row_number).drop("_id")

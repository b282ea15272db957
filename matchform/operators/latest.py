"""Deduplicate a DataFrame to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def latest_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    **aggregates: Column
) -> DataFrame:
    """Return each key's latest row by ``order_by``, with ``aggregates`` over all of its rows.

    Rows that tie on ``order_by`` must be exact duplicates. This uses an aggregation instead of a
    ranking window, so duplicates are combined map-side and unused columns are never shuffled.
    """
    sort_key = order_by[0] if len(order_by) == 1 else struct(*order_by)
    value_columns = [
        name
        for name in df.columns
        if name not in key_columns and name not in aggregates
    ]
    return df.groupBy(*key_columns).agg(
        *[max_by(name, sort_key).alias(name) for name in value_columns],
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )

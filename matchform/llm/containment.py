"""An exact set-containment join with prefix, length and positional filters.

The filters come from PPJoin (Xiao, Wang, Lin and Yu, 2008). With tokens in one global order, rarest
first, a set that meets the containment threshold must share a token with the template's prefix and
have enough tokens remaining from that position. Only these candidate pairs are verified in full.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    explode,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
)


def _ranks_by_frequency(sets_df: DataFrame, vocab_size: int) -> np.ndarray:
    """Rank tokens by the number of sets that contain them, rarest first."""
    frequencies = np.zeros(vocab_size, np.int64)
    counts_df = (
        sets_df.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    for token, frequency in counts_df.collect():
        frequencies[token] = frequency
    return np.argsort(np.argsort(frequencies, kind="stable")).astype(np.int32)


def containment_join(
    sets_df: DataFrame, templates: Sequence[set[int]], threshold: float
) -> DataFrame:
    """Join rows to templates where the row contains at least ``threshold`` of the template's tokens.

    Template token ids start at 0. The ``tokens`` column lists a row's distinct template tokens; other
    tokens can't affect containment. The output replaces it with ``template``, an index into
    ``templates``, and ``containment``, the fraction matched. ``sets_df`` is scanned twice and never
    shuffled. The data collected and broadcast is bounded by the size of the templates.
    """
    if not 0 < threshold <= 1 or not templates or not all(templates):
        raise ValueError(
            "Needs a threshold above 0 and up to 1, and templates that have tokens"
        )
    ranks = _ranks_by_frequency(sets_df, max(map(max, templates)) + 1)
    prefix_entries = []
    for template_id, tokens in enumerate(templates):
        template_ranks = sorted(ranks[list(tokens)].tolist())
        required_overlap = max(math.ceil(threshold * len(template_ranks) - 1e-9), 1)
        entry = {
            "template": template_id,
            "wanted": template_ranks,
            "needed": required_overlap,
        }
        prefix_entries += [
            entry | {"rank": rank}
            for rank in template_ranks[: len(template_ranks) - required_overlap + 1]
        ]
    min_overlap = min(entry["needed"] for entry in prefix_entries)
    prefix_index_df = sets_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(prefix_entries),
        "template int, wanted array<int>, needed int, rank int",
    )

    length_filtered_df = sets_df.filter(size("tokens") >= min_overlap)
    sorted_ranks = sort_array(transform("tokens", lambda token: get(lit(ranks), token)))
    prefix = F.slice("tokens", 1, size("tokens") - min_overlap + 1)
    positional_filter = size("tokens") - col("position") >= col("needed")
    candidates_df = (
        length_filtered_df.withColumn("tokens", sorted_ranks)
        .select("*", posexplode(prefix).alias("position", "rank"))
        .join(broadcast(prefix_index_df), "rank")
        .filter(positional_filter)
        .withColumn("shared", array_intersect("wanted", "tokens"))
    )
    # Deduplicate pairs that join on several tokens by keeping the match on the first shared token.
    verified_df = candidates_df.filter(
        "size(shared) >= needed AND array_min(shared) = rank"
    )
    passthrough_columns = [name for name in sets_df.columns if name != "tokens"]
    containment = size("shared") / size("wanted")
    return verified_df.select(
        *passthrough_columns, "template", containment.alias("containment")
    )

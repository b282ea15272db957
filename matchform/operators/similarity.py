"""Exact string similarity join for edit distance <= 2, without a cross join.

When a string is split into segments, two edits affect at most two of them. Two similar strings
therefore match once some pair of segments is masked, so an equi-join on the unmasked text finds
them. Names with long common substrings produce oversized buckets. Instead of being joined
directly, these are split again in the same way using only the masked text, which is about a third
as long and still within two edits.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, expr, levenshtein, lit, xxhash64

from matchform.session import repartition_across_cluster
from matchform.sources.scratch import Workspace, materialize

MAX_EDITS = 2
NUM_SEGMENTS = 6
# Join a bucket once either side has at most this many strings, so pairs stay linear in the input.
SPARSE_BUCKET = 32
# Possible length changes of the two masked segments within the edit limit.
_LENGTH_DELTAS = [
    pair for pair in product(range(-2, 3), repeat=2) if sum(map(abs, pair)) <= MAX_EDITS
]


def _inline_rows_sql(names: str, rows: Iterable[tuple[int, ...]]) -> str:
    return f"inline(array({', '.join(f'struct{row}' for row in rows)})) AS ({names})"


def _split_buckets_by_mask(strings_df: DataFrame) -> DataFrame:
    """Assign each string to one sub-bucket per mask, keeping the masked text as ``rest``.

    Known strings are split evenly. Queries are split once per possible length change, to align
    with any known string they could match.
    """
    strings_df = repartition_across_cluster(strings_df, "text").selectExpr(
        "*", _inline_rows_sql("grow_i, grow_j", _LENGTH_DELTAS)
    )
    return (
        strings_df.filter("is_query OR (grow_i = 0 AND grow_j = 0)")
        .selectExpr("*", "length(rest) - grow_i - grow_j AS size")
        .filter("size >= 0")
        .selectExpr("*", _inline_rows_sql("i, j", combinations(range(NUM_SEGMENTS), 2)))
        .selectExpr(
            "*",
            f"int(i * size DIV {NUM_SEGMENTS}) AS from_i",
            f"int((i + 1) * size DIV {NUM_SEGMENTS}) + grow_i AS to_i",
            f"int(j * size DIV {NUM_SEGMENTS}) + grow_i AS from_j",
            f"int((j + 1) * size DIV {NUM_SEGMENTS}) + grow_i + grow_j AS to_j",
        )
        .filter("from_i <= to_i AND from_j <= to_j")
        .selectExpr(
            "is_query",
            "text",
            "xxhash64(bucket, size, i, j, left(rest, from_i),"
            " substr(rest, to_i + 1, from_j - to_i), substr(rest, to_j + 1)) AS bucket",
            "substr(rest, from_i + 1, to_i - from_i) || substr(rest, from_j + 1, to_j - from_j)"
            " AS rest",
        )
    )


def _find_shared_buckets(bucketed_df: DataFrame) -> DataFrame:
    """Return buckets with both query and known strings, flagging oversized ones as ``crowded``."""
    # Two characters cannot be masked any further, and such strings are true matches.
    is_oversized = expr(
        f"least(count_if(is_query), count_if(NOT is_query)) > {SPARSE_BUCKET}"
        f" AND max(IF(is_query, 0, length(rest))) > {MAX_EDITS} AS crowded"
    )
    is_shared = expr("any(is_query) AND any(NOT is_query) AS shared")
    return (
        bucketed_df.groupBy("bucket")
        .agg(is_oversized, is_shared)
        .filter("shared")
        .drop("shared")
    )


def _join_candidate_pairs(strings_df: DataFrame) -> DataFrame:
    queries_df = strings_df.filter("is_query").selectExpr("bucket", "text AS query")
    known_df = strings_df.filter("NOT is_query").selectExpr("bucket", "text AS known")
    return queries_df.join(known_df, "bucket").drop("bucket")


def similar_strings(
    queries_df: DataFrame, known_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return all (``query``, ``known``) string pairs within two edits, with their ``distance``.

    Each input has one string column plus the ``scope`` columns, on which a pair must match exactly.
    An edit inserts, deletes or replaces a single code point.
    """

    def prepare_input(rows: DataFrame, is_query: bool) -> DataFrame:
        (text_col,) = rows.drop(*scope).columns
        bucket = xxhash64(lit(0), *scope)
        return rows.select(lit(is_query), text_col, bucket).toDF(
            "is_query", "text", "bucket"
        )

    strings_df = prepare_input(queries_df, True).union(prepare_input(known_df, False))
    strings_df = strings_df.dropna().distinct().selectExpr("*", "text AS rest")
    with Workspace(queries_df.sparkSession) as workspace:
        # Each scope is an initial bucket, joined without masking if it is small enough.
        bucketed_df = (
            workspace.store(strings_df) if scope else _split_buckets_by_mask(strings_df)
        )
        candidate_dfs, has_oversized = [], True
        while has_oversized:
            shared_buckets_df, metrics = workspace.save(
                _find_shared_buckets(bucketed_df), crowded=bool_or("crowded")
            )
            flagged_df, _ = workspace.save(
                bucketed_df.join(shared_buckets_df, "bucket").distinct()
            )
            candidate_dfs.append(
                _join_candidate_pairs(flagged_df.filter("NOT crowded"))
            )
            bucketed_df, has_oversized = (
                _split_buckets_by_mask(flagged_df.filter("crowded")),
                metrics["crowded"],
            )

        pairs_df = reduce(DataFrame.unionByName, candidate_dfs)
        distances_df = pairs_df.withColumn(
            "distance", levenshtein("query", "known", MAX_EDITS)
        )
        return materialize(distances_df.filter("distance >= 0").distinct())

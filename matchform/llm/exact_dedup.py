"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame APIs.

The leading bits of a text's hash select a directory slot, which points to a bucket. A bucket over
capacity splits on the next bit, and the directory doubles whenever a split exceeds its global depth
(Fagin, Nievergelt, Pippenger and Strong, 1979). A bucket is thus a key range. The task processing
it chains texts that share a key and compares their bytes, so hash collisions never merge texts.

Splitting cannot separate duplicates of one text. A bucket that stays over capacity gets overflow
pages instead. Each page is deduplicated independently, and only its top-ranked row for each text is
compared across pages.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    expr,
    first,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    replace,
    row_number,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from matchform.session import get_max_parallelism
from matchform.sources.scratch import Workspace, new_scratch_path, write_parquet

# The directory has at most 2 ** MAX_DEPTH slots, which bounds its broadcast size.
MAX_DEPTH = 20
# Extra splits allowed beyond what a uniform load needs, before a bucket gets overflow pages.
SPARE_DEPTH = 3
# Per-row overhead in bytes, added to the text size when computing a bucket's load.
ROW_BYTES = 64
# Average load per shuffle partition, as a multiple of the bucket capacity.
BUCKETS_PER_PARTITION = 8

_ENTRY_COLUMNS = ["bucket", "page", "key", "link"]


def remove_whitespace(text: Column) -> Column:
    """Return the text as UTF-8 bytes with ASCII whitespace removed. Null is treated as empty."""
    text = coalesce(text, lit(""))
    for char in " \t\n\v\f\r":
        text = replace(text, lit(char))
    return text.cast("binary")


@dataclass(frozen=True)
class HashIndex:
    """A persisted hash index: the directory and one entry per indexed row.

    ``link`` is a text's position in its key's collision chain. Within a page, ``head`` flags the
    top-ranked row of each duplicate group, and only that entry stores its input row as ``record``.
    """

    directory: DataFrame
    entries: DataFrame
    id_column: str = "doc_id"
    text_column: str = "text"

    @classmethod
    def open(cls, spark: SparkSession, path: str, **columns: str) -> "HashIndex":
        """Load the index that :func:`build_index` wrote to ``path``."""
        tables = (
            spark.read.parquet(f"{path}/{name}") for name in ("directory", "entries")
        )
        return cls(*tables, **columns)

    def verdicts(self) -> DataFrame:
        """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
        return self._resolved().select(
            col("id").alias(self.id_column),
            col("best.id").alias("keep_id"),
            col("copies").alias("group_size"),
            col("head").alias("kept"),
            "text_sha256",
        )

    def survivors(self, *previous_indexes: "HashIndex") -> DataFrame:
        """Return deduplicated rows with all columns, excluding texts in ``previous_indexes``."""
        deduped_df = self._heads(self._resolved())
        for index in previous_indexes:
            existing_df = index._heads(index.entries).select("key", "body")
            deduped_df = deduped_df.join(existing_df, ["key", "body"], "left_anti")
        return deduped_df.select("record.*")

    def _heads(self, entries: DataFrame) -> DataFrame:
        normalized_text = remove_whitespace(col("record")[self.text_column])
        return entries.filter("head").withColumn("body", normalized_text)

    def _resolved(self) -> DataFrame:
        """Return entries with ``best``, ``copies`` and ``head`` merged across a bucket's pages."""
        overflow_df = self.entries.filter("overflow")
        cross_page_df = (
            self._heads(overflow_df)
            .groupBy("key", "body")
            .agg(
                F.min(struct("best", "page")).alias("winner"),
                F.sum("copies").alias("copies"),
                collect_list(struct(*_ENTRY_COLUMNS)).alias("one_per_page"),
            )
            .select(inline("one_per_page"), "winner", "copies")
        )
        is_global_head = col("head") & (col("page") == col("winner.page"))
        merged_df = (
            overflow_df.drop("copies")
            .join(cross_page_df, _ENTRY_COLUMNS)
            .withColumns({"best": col("winner.best"), "head": is_global_head})
        )
        return self.entries.filter("NOT overflow").unionByName(merged_df.drop("winner"))


def _grow_directory(
    workspace: Workspace, cell_loads: DataFrame, capacity: int, depth_limit: int
) -> tuple[DataFrame, int]:
    """Split oversized buckets up to ``depth_limit`` and return the directory and its global depth.

    ``cell_loads`` holds the load of each key range at the maximum depth. A parent's load is at
    least its child's, so a single pass finds every split that row-by-row insertion would make.
    """
    prefix_loads = (
        cell_loads.withColumn("depth", explode(sequence(lit(0), lit(depth_limit))))
        .groupBy(
            "depth", expr(f"shiftright(cell, {MAX_DEPTH} - depth)").alias("prefix")
        )
        .agg(F.sum("load").alias("load"))
    )
    oversized, metrics = workspace.save(
        prefix_loads.filter(col("load") > capacity), deepest=F.max("depth")
    )
    global_depth = min(metrics["deepest"] + 1, depth_limit) if metrics["rows"] else 0

    root = cell_loads.sparkSession.range(0, 1, 1, 1).selectExpr(
        "0 AS depth", "id AS prefix"
    )
    children = oversized.filter(col("depth") < depth_limit).selectExpr(
        "depth + 1 AS depth", "explode(array(2 * prefix, 2 * prefix + 1)) AS prefix"
    )
    is_leaf = col("load").isNull() | (col("depth") == depth_limit)
    buckets = (
        root.union(children)
        .join(oversized, ["depth", "prefix"], "left")
        .filter(is_leaf)
    )
    num_slots = expr(f"shiftleft(1L, {global_depth} - depth)")
    first_slot = col("prefix") * num_slots
    directory = buckets.select(
        explode(sequence(first_slot, first_slot + num_slots - 1)).alias("slot"),
        first_slot.alias("bucket"),
        col("depth").alias("local_depth"),
        coalesce(ceil(col("load") / capacity), lit(1)).alias("pages"),
    )
    return directory, global_depth


def _rank_duplicates(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Build index entries by sorting each page by key and text bytes and ranking duplicates."""
    text = col("record")[text_column]
    row_id = col("record")[id_column]
    sort_key = struct(
        (-coalesce(length(text), lit(0))).alias("shortness"),
        row_id.isNull().alias("nameless"),
        row_id.alias("id"),
    )
    group_window = Window.partitionBy("bucket", "page", "key", "body").orderBy("rank")
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chain_window = Window.partitionBy("bucket", "page", "key").orderBy("body")
    ranked_df = df.withColumns(
        {"body": remove_whitespace(text), "rank": sort_key}
    ).withColumns(
        {
            "head": row_number().over(group_window) == 1,
            "best": first("rank").over(full_window),
            "copies": count(lit(1)).over(full_window),
        }
    )
    return ranked_df.withColumn("link", dense_rank().over(chain_window)).select(
        *_ENTRY_COLUMNS,
        (col("pages") > 1).alias("overflow"),
        row_id.alias("id"),
        sha2("body", 256).alias("text_sha256"),
        "head",
        "best",
        "copies",
        when(col("head"), col("record")).alias("record"),
    )


def build_index(
    docs: DataFrame,
    path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = 2 << 20,
    hash_of: Callable[[Column], Column] = xxhash64,
) -> HashIndex:
    """Index all rows by text and write the index to ``path``, a new location on shared storage.

    Texts are duplicates if they match after removing whitespace. Null is treated as empty, so all
    blank texts form one group. Each group keeps the row with the most characters, breaking ties by
    smallest id, nulls last. Exactly one row is kept even if several share both text and id. Other
    columns pass through unchanged, regardless of their names. Empty input produces an empty index.

    Bucket capacity is ``bucket_bytes``, or more if the data would outgrow the maximum directory
    size. A text that exceeds the capacity is still stored and compared in full.
    """
    spark = docs.sparkSession
    path = path or new_scratch_path(spark, "hash-index")
    keyed_df = docs.select(
        struct("*").alias("record"),
        hash_of(remove_whitespace(col(text_column))).alias("key"),
    )
    cell = shiftrightunsigned("key", 64 - MAX_DEPTH)
    row_size = coalesce(octet_length(col("record")[text_column]), lit(0)) + ROW_BYTES

    with Workspace(spark) as workspace:
        cell_loads = keyed_df.groupBy(cell.alias("cell")).agg(
            F.sum(row_size).alias("load")
        )
        cell_loads, metrics = workspace.save(cell_loads, load=F.sum("load"))
        total_bytes = metrics["load"] or 0
        capacity = max(bucket_bytes, total_bytes >> (MAX_DEPTH - 1))
        depth_limit = min(
            (total_bytes // capacity).bit_length() + SPARE_DEPTH, MAX_DEPTH
        )
        directory, global_depth = _grow_directory(
            workspace, cell_loads, capacity, depth_limit
        )
        directory = write_parquet(directory, f"{path}/directory")

    # Include the input partition id in the salt so rows with duplicate ids also spread over pages.
    salt = xxhash64(col("record")[id_column], spark_partition_id())
    num_partitions = max(
        get_max_parallelism(spark), total_bytes // (capacity * BUCKETS_PER_PARTITION)
    )
    partitioned_df = (
        keyed_df.withColumn("slot", shiftright(cell, MAX_DEPTH - global_depth))
        .join(broadcast(directory), "slot", "left")
        .withColumn("page", pmod(salt, "pages"))
        .repartition(num_partitions, "bucket", "page")
    )
    entries = write_parquet(
        _rank_duplicates(partitioned_df, id_column, text_column), f"{path}/entries"
    )
    return HashIndex(directory, entries, id_column, text_column)

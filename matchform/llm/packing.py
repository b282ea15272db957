"""Pack documents into fixed-length sequences along a space-filling curve.

Documents are range-sorted by the Hilbert key of their projected token counts and concatenated, and
the token stream is split into sequences. Each sequence therefore holds related documents, and only
the last one needs padding. The token ids are shuffled once.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    xxhash64,
)

from matchform.llm.arrays import (
    map_chunks,
    sizes_to_offsets,
    to_binary_array,
    to_ragged_array,
)
from matchform.llm.columns import text_or_empty
from matchform.llm.encoders import Encoder, load_encoder
from matchform.llm.hilbert import curve_positions
from matchform.llm.merges import ID_BYTES, ID_TYPE
from matchform.session import get_max_parallelism
from matchform.sources.scratch import new_scratch_path

# Target number of tokens per range partition. Each range is sorted by one task.
RANGE_TOKENS = 4 << 20
# Approximate cap on the range count, since one row per range is collected to the driver. Beyond
# it, the ranges grow instead.
MAX_RANGES = 1 << 18


def _tokenize(text: Column, encode: Encoder, end_id: int) -> Column:
    def tokenize_chunk(texts: pa.Array) -> pa.Array:
        ids, offsets = to_ragged_array(encode(texts), ID_TYPE)
        terminated_ids = to_binary_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        return pa.StructArray.from_arrays(
            [terminated_ids, curve_positions(ids, offsets)], ["ids", "curve"]
        )

    return map_chunks(
        text, tokenize_chunk, "ids binary, curve bigint", max_bytes=4 << 20
    )


def _add_token_offsets(docs: DataFrame) -> DataFrame:
    """Add ``position``, the total token count of all documents with a smaller ``key``.

    A first pass sorts only the keys to compute the range boundaries and each range's token offset.
    Fixing these up front keeps document positions deterministic across task retries.
    """
    total_tokens = docs.agg(F.sum("doc_tokens")).first()[0] or 0
    num_ranges = min(
        max(total_tokens // RANGE_TOKENS, get_max_parallelism(docs.sparkSession)),
        MAX_RANGES,
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_in_range = F.sum("doc_tokens").over(running_window) - col("doc_tokens")
    # Spark balances ranges by row count, so ranges with long documents are split further.
    ranges = (
        docs.select("key", "doc_tokens")
        .repartitionByRange(num_ranges, "key")
        .withColumn("range", spark_partition_id())
        .withColumn(
            "part", floor(offset_in_range / (1 + 1.25 * total_tokens / num_ranges))
        )
        .groupBy("range", "part")
        .agg(F.min("key").alias("first"), F.sum("doc_tokens").alias("tokens"))
        .toArrow()
        .sort_by("first")
    )
    bounds = np.array(ranges["first"].to_pylist()[1:], bytes)
    range_offsets = sizes_to_offsets(ranges["tokens"].to_numpy())

    def assign_ranges(keys: pa.Array) -> pa.Array:
        range_ids = np.searchsorted(bounds, np.array(keys.to_pylist(), bytes), "right")
        fields = [range_ids.astype(np.int32), range_offsets[range_ids]]
        return pa.StructArray.from_arrays(fields, ["range", "earlier"])

    with_range = docs.withColumn(
        "at", map_chunks(col("key"), assign_ranges, "range int, earlier bigint")
    )
    partitioned = (
        with_range.select("*", "at.*")
        .drop("at")
        .repartitionById(len(bounds) + 1, "range")
    )
    return partitioned.withColumn("position", col("earlier") + offset_in_range)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and split them into pieces at sequence boundaries.

    Each piece has the document id, its ``start`` and ``length`` within the document, the document's
    ``doc_tokens`` and ``hilbert_key``, its ``sequence_id`` and ``offset`` within that sequence, and
    its ``ids`` as little-endian unsigned 32-bit integers. Sequences are numbered from 0 in Hilbert
    order.

    A null or empty text yields only the end id, and a long text spans several sequences. Ties on
    the Hilbert key are broken by a hash of the id and tokens, so the result doesn't depend on
    partitioning. Duplicate rows and null ids are packed like any other row. Other columns are
    ignored, and empty input gives empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    tokenized = docs.select(
        col(id_column).alias("id"),
        _tokenize(
            text_or_empty(text_column), load_encoder(tokenizer_file), end_id
        ).alias("tokens"),
    ).select("id", "tokens.*")
    # The row id makes keys unique, so even duplicate rows are distributed across ranges.
    sort_columns = ("curve", xxhash64("id", "ids"), monotonically_increasing_id())
    keyed = tokenized.withColumns(
        {
            "key": concat(*(lpad(F.hex(column), 16, "0") for column in sort_columns)),
            "doc_tokens": expr(f"octet_length(ids) DIV {ID_BYTES}"),
        }
    )
    scratch_path = new_scratch_path(docs.sparkSession, "tokens")
    keyed.write.parquet(scratch_path, compression="zstd")
    with_offsets = _add_token_offsets(
        docs.sparkSession.read.schema(keyed.schema).parquet(scratch_path)
    )

    first_sequence = f"position DIV {sequence_length}"
    last_sequence = f"(stop - 1) DIV {sequence_length}"
    sequence_start = col("sequence_id") * sequence_length
    piece_start = greatest("position", sequence_start)
    length = least("stop", sequence_start + sequence_length) - piece_start
    start = piece_start - col("position")
    return (
        with_offsets.withColumn("stop", col("position") + col("doc_tokens"))
        .withColumn(
            "sequence_id", explode(expr(f"sequence({first_sequence}, {last_sequence})"))
        )
        .select(
            col("id").alias(id_column),
            start.alias("start"),
            length.alias("length"),
            "doc_tokens",
            col("curve").alias("hilbert_key"),
            "sequence_id",
            (piece_start - sequence_start).alias("offset"),
            substr("ids", start * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` and piece ``offsets``."""
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return grouped.select(
        "sequence_id",
        rpad(concatenated_ids, sequence_length * ID_BYTES, padding).alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, shiftleft, xxhash64

from matchform.llm import queries, queries_sql
from matchform.llm.exact_dedup import HashIndex, build_index
from tests.llm.made_up import random_text
from tests.llm.support import DOCS_SCHEMA, assert_leading_columns_match_sql
from tests.support import make_df, to_sorted_tuples


def test_query_matches_reference_sql(spark, corpus):
    result = queries.exact_duplicates(spark, corpus)
    assert_leading_columns_match_sql(result, queries_sql.EXACT_DUPLICATES, corpus)


@pytest.mark.parametrize("kept_bits", [0, 3])
def test_resolves_hash_collisions_by_comparing_bytes(spark, odd_corpus, kept_bits):
    def weak_hash(body):
        return shiftleft(pmod(xxhash64(body), lit(2**kept_bits)), 61)

    index = build_index(
        queries.read_corpus(spark, odd_corpus), bucket_bytes=999, hash_of=weak_hash
    )
    assert index.entries.filter("link > 1").count() > 0
    assert_leading_columns_match_sql(
        index.verdicts(), queries_sql.EXACT_DUPLICATES, odd_corpus
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "ab\n"),
        (None, "\tab"),
        (4, "a\u00a0b"),
        (5, None),
        (5, ""),
    ]
    result = (
        build_index(make_df(spark, DOCS_SCHEMA, rows)).verdicts().drop("text_sha256")
    )
    duplicate_group = [(doc_id, 2, 4, doc_id == 2) for doc_id in (1, 2, 3, None)]
    other_rows = [(4, 4, 1, True), (5, 5, 2, True), (5, 5, 2, False)]
    assert to_sorted_tuples(result) == to_sorted_tuples(duplicate_group + other_rows)


def test_splits_buckets_and_distributes_duplicates_across_pages(spark, out_dir):
    rows = [(n, random_text(n if n % 3 else 0, 10)) for n in range(3000)]
    index = build_index(make_df(spark, DOCS_SCHEMA, rows), out_dir, bucket_bytes=10_000)
    slots = defaultdict(list)
    for entry in spark.read.parquet(f"{out_dir}/directory").collect():
        slots[entry.bucket, entry.local_depth].append(entry.slot)
    global_depth = max(local_depth for _, local_depth in slots)
    assert sorted(sum(slots.values(), [])) == list(range(2**global_depth))
    assert len({local_depth for _, local_depth in slots}) > 1
    for (bucket, local_depth), bucket_slots in slots.items():
        assert sorted(bucket_slots) == list(
            range(bucket, bucket + 2 ** (global_depth - local_depth))
        )

    assert (
        index.entries.groupBy("bucket", "page").count().agg(F.max("count")).first()[0]
        < 150
    )
    assert to_sorted_tuples(
        index.verdicts().filter("kept").groupBy("group_size").count()
    ) == [
        (1, 2000),
        (1000, 1),
    ]


def test_deduplication_preserves_all_columns(spark, odd_corpus):
    docs = queries.read_corpus(spark, odd_corpus)
    index = build_index(docs, bucket_bytes=999)
    deduplicated_df = index.survivors()
    assert deduplicated_df.dtypes == docs.dtypes and set(
        to_sorted_tuples(deduplicated_df)
    ) < set(to_sorted_tuples(docs))
    retained_df = index.verdicts().filter("kept")
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == to_sorted_tuples(
        retained_df.select("doc_id")
    )


def test_deduplicates_new_batch_against_persisted_index(spark, out_dir):
    build_index(make_df(spark, DOCS_SCHEMA, [(1, "old news"), (2, None)]), out_dir)
    batch_index = build_index(
        make_df(spark, DOCS_SCHEMA, [(3, "oldnews"), (4, " "), (5, "new"), (6, "new")])
    )
    assert to_sorted_tuples(batch_index.survivors(HashIndex.open(spark, out_dir))) == [
        (5, "new")
    ]

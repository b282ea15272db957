"""Tests for scalability properties of the query plans and shared join helpers."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import count, spark_partition_id

from matchform.llm import queries
from matchform.llm.joins import Lookup, with_key_counts
from matchform.sources.scratch import Workspace
from tests.support import override_settings, final_plan, capture_write_plans

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.url_verdicts])
def test_no_python_runs_on_executors(spark, small_dir, out_dir, query):
    with capture_write_plans(spark) as plans:
        query(spark, small_dir).write.parquet(out_dir)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|SinglePartition", "".join(plans)
    )


@pytest.mark.parametrize(
    ("query", "calls"), [(queries.page_texts, 1), (queries.token_round_trip, 2)]
)
def test_row_level_udfs_run_once_without_shuffle(spark, small_dir, query, calls):
    plan = final_plan(query(spark, small_dir))
    assert plan.count("by_chunk(") == calls and "Exchange" not in plan


def test_skewed_key_count_and_lookup_are_distributed_across_partitions(
    spark, as_if_large
):
    skewed_df = spark.range(3000).selectExpr("id", "IF(id < 2000, 0, id DIV 2) AS key")
    with override_settings(spark, NO_COALESCE_SETTINGS), Workspace(spark) as workspace:
        counts = Lookup.store(
            workspace, skewed_df.groupBy("key").agg(count("*").alias("uses")), "key"
        )
        for result in (
            counts.attach_to(skewed_df, "id"),
            with_key_counts(skewed_df, 3000, "key", "id"),
        ):
            rows = result.withColumn("task", spark_partition_id()).collect()
            assert Counter(row.uses for row in rows) == {2000: 2000, 2: 1000}
            assert max(Counter(row.task for row in rows).values()) < 600

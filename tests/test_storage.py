from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from matchform.sources import versioned
from matchform.sources.scratch import (
    RollingCheckpoint,
    Workspace,
    materialize,
    get_checkpoint_dir,
)
from matchform.sources.versioned import VersionedTable, VersionLog
from tests.support import make_df, to_sorted_tuples


def pairs(spark, **values):
    return make_df(spark, "key string, value int", values.items())


def test_replace_overwrites_table_atomically(spark, out_dir):
    table = VersionedTable(spark, out_dir)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(spark, a=1))
    table.replace(pairs(spark, b=2))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('stopped'), id) AS key")
        )
    assert to_sorted_tuples(table.read()) == [("b", 2)]


@pytest.mark.parametrize("most_change_sets", [2, 64], ids=["folded", "piled up"])
def test_upsert_inserts_updates_and_deletes_by_key(
    spark, out_dir, monkeypatch, most_change_sets
):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", most_change_sets)
    table = VersionedTable(spark, out_dir, key=["key"])
    table.replace(pairs(spark, a=1, b=1, c=1, d=1))
    change_sets = (
        {"b": 2, "c": None, "e": 2},
        {"b": 3, "d": None, "z": None},
        {"c": 4, "e": None},
    )
    for changes in change_sets:
        table.upsert(pairs(spark, **changes), delete_if=isnull("value"))
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 3), ("c", 4)]


def test_batch_replay_is_idempotent_and_returns_stored_rows(spark, out_dir):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    table = VersionedTable(spark, out_dir, key=["key"])
    table.merge(pairs(spark, a=1, b=1), sum_by_key, batch_id=0)
    for _ in range(2):
        assert to_sorted_tuples(
            table.merge(pairs(spark, a=5), sum_by_key, batch_id=1)
        ) == [("a", 6)]
    assert to_sorted_tuples(table.read()) == [("a", 6), ("b", 1)]


def test_rejects_stale_batch_id_after_checkpoint_loss(spark, out_dir):
    VersionedTable(spark, out_dir).append(pairs(spark, a=1), batch_id=7)
    with pytest.raises(ValueError, match="past batch 0"):
        VersionedTable(spark, out_dir).append(pairs(spark, b=1), batch_id=0)


def test_compaction_preserves_all_appended_rows(spark, out_dir, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 2)
    for batch_id in range(5):
        VersionedTable(spark, out_dir).append(pairs(spark, a=batch_id // 2), batch_id)
    assert to_sorted_tuples(VersionedTable(spark, out_dir).read()) == [
        ("a", value) for value in (0, 0, 1, 1, 2)
    ]


def test_version_log_returns_latest_version(spark, out_dir):
    version_log = VersionLog(spark, out_dir)
    for i in range(18):
        with version_log.publish() as version:
            version.details["nth"] = i
        assert version_log.current().details == {"nth": i}


def test_only_one_concurrent_publish_succeeds(spark, out_dir):
    version_log = VersionLog(spark, out_dir)
    with pytest.raises(
        FileExistsError
    ), version_log.publish(), version_log.publish() as first_commit:
        first_commit.details["by"] = "the quicker run"
    assert version_log.current().details == {"by": "the quicker run"}


def test_workspace_cleans_up_only_its_own_intermediate_data(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    assert str(checkpoint_dir) == spark.conf.get("spark.checkpoint.dir")
    initial_paths = set(checkpoint_dir.iterdir())
    with Workspace(spark) as workspace:
        intermediate_df, metrics = workspace.save(spark.range(4), top=F.max("id"))
        materialized_df = materialize(intermediate_df)
    assert metrics == {"rows": 4, "top": 3} and materialized_df.count() == 4
    assert [
        path.name.split("-")[0]
        for path in set(checkpoint_dir.iterdir()) ^ initial_paths
    ] == ["table"]


def test_rolling_checkpoint_retains_only_latest_state(spark):
    def count_checkpoints() -> int:
        return len(list(Path(get_checkpoint_dir(spark)).glob("state-*")))

    with RollingCheckpoint() as state:
        state.advance(spark.range(3))
        for _ in range(2):
            state.advance(state.rows.selectExpr("2 * id AS id"))
        spark.catalog.clearCache()
        assert (
            to_sorted_tuples(state.rows) == [(0,), (4,), (8,)]
            and count_checkpoints() == 1
        )
    assert count_checkpoints() == 0


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col, collect_list, count, lit

from matchform.operators.timeline import Timeline
from tests.support import make_df, to_sorted_tuples

KEYS = st.sampled_from(["hot", "warm", None])


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(KEYS, st.none() | st.integers(-9, 9)), min_size=20, max_size=40
    ),
    split_points=st.dictionaries(
        KEYS, st.sets(st.integers(-2, 42), min_size=1, max_size=20), min_size=1
    ),
    lookback=st.integers(1, 6),
    inclusive=st.booleans(),
)
@example(
    rows=[("hot", 1)] * 9,
    split_points={"hot": set(range(12))},
    lookback=4,
    inclusive=False,
)
@example(rows=[], split_points={None: {0}}, lookback=1, inclusive=True)
def test_scan_is_correct_for_any_split_points(
    spark, rows, split_points, lookback, inclusive
):
    boundaries = [
        [{"at": position} for position in sorted(points)]
        for points in split_points.values()
    ]
    boundary_table = pa.table(
        {"key": pa.array(list(split_points), pa.string()), "_cuts": boundaries}
    )
    result_df = Timeline(["key"], ["at"], boundary_table).scan(
        make_df(
            spark,
            "at bigint, key string, value int",
            [(position, *row) for position, row in enumerate(rows)],
        ),
        totals={"total": col("value")},
        inclusive=inclusive,
        recent=lambda w: {
            "before": collect_list("at").over(w.rowsBetween(-lookback, -1))
        },
        lookback=lookback,
    )
    expected = []
    for position, (key, value) in enumerate(rows):
        prior_positions = [i for i in range(position) if rows[i][0] == key]
        total = sum(rows[i][1] or 0 for i in prior_positions + [position] * inclusive)
        expected.append((position, key, value, total, prior_positions[-lookback:]))
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


def test_skewed_key_is_split_across_window_partitions(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS key", "id AS at"
    )
    timeline = Timeline.measure(df, ["key"], ["at"])
    assert timeline.cuts["key"].to_pylist() == [-1]

    def count_partition_rows(window_spec):
        unbounded_window = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {"size": count("*").over(unbounded_window)}

    result_df = timeline.scan(
        df, totals={"earlier": lit(1)}, recent=count_partition_rows
    )
    max_partition_size, totals_correct = result_df.selectExpr(
        "max(size)", "every(key >= 0 OR earlier = at / 3)"
    ).first()
    assert max_partition_size < 15_000 and totals_correct


def test_uniformly_distributed_keys_are_not_split(spark):
    df = spark.range(300_000).selectExpr("id % 1000 AS key", "id AS at")
    assert Timeline.measure(df, ["key"], ["at"]).cuts is None

"""Tests for the linear models on inputs too large for a single wave of tasks."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql.functions import spark_partition_id

from matchform.features.form import FORM_COLUMNS
from matchform.jobs import baselines
from tests.support import assert_same_rows, to_sorted_tuples


def test_goals_model_limits_rows_per_partition(spark, out_dir, monkeypatch):
    features_df = spark.range(1000, numPartitions=1).selectExpr(
        "IF(id < 900, 'train', 'validation') AS split",
        "'lines' AS origin",
        "id AS line_id",
        "'Ash' AS home_team",
        "'Birch' AS away_team",
        "int(id % 4) AS fthg",
        "int(id % 3) AS ftag",
        *[f"double(id % {5 + i}) AS {name}" for i, name in enumerate(FORM_COLUMNS)],
    )
    expected = to_sorted_tuples(baselines.expected_goals(features_df, out_dir))
    partition_sizes = []
    original_fit = GeneralizedLinearRegression.fit

    def fit_spy(estimator, train_df):
        partition_sizes.extend(
            n for _, n in train_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, train_df)

    monkeypatch.setattr(GeneralizedLinearRegression, "fit", fit_spy)
    monkeypatch.setattr(baselines, "MAX_TASK_ROWS", 100)
    assert_same_rows(baselines.expected_goals(features_df, out_dir), expected)
    assert sum(partition_sizes) == 2 * 900 and max(partition_sizes) < 150

"""MLlib linear baselines that predict outcomes and expected goals from the form columns.

Each is saved as a single ``PipelineModel`` that includes missing value imputation.
"""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expm1, greatest, lit, log1p

from matchform.features.form import FORM_COLUMNS
from matchform.functions.matches import OUTCOME_LABELS, encode_result, has_both_teams
from matchform.functions.probabilities import (
    PROBABILITY_COLUMNS,
    MIN_PROBABILITY,
    most_probable,
)
from matchform.jobs.train import ROW_ID
from matchform.session import get_max_parallelism, repartition_across_cluster
from matchform.sources.scratch import materialize
from matchform.sources.versioned import VersionLog

# Goal difference is collinear with two other columns, so the models need light L2 regularization.
RIDGE = 0.001
# Huber loss threshold, in standard deviations from a typical score. It caps the influence of
# outliers on the goals model, so data entry errors can't dominate the fit.
HUBER_DEVIATIONS = 6.0
# A cached example takes about 200 bytes, far more than on disk, so tasks are sized by row count.
MAX_TASK_ROWS = 200_000
# With log-scaled inputs, expected goals grow as a small power of extreme form, not exponentially.
_SIGNED_LOG = "sign({0}) * log1p(abs({0}))"
_EXPECTED_GOALS_COLUMNS = {"fthg": "expected_home", "ftag": "expected_away"}


def load_linear_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest model version from ``model_dir``."""
    return PipelineModel.load(VersionLog(spark, model_dir).current().folder)


def _fit_and_score(
    rows: DataFrame,
    estimators: Sequence[Estimator],
    model_dir: str,
    transform_sql: str = "{0}",
) -> DataFrame:
    """Fit and save a pipeline that imputes training means, then score the validation split."""
    train = rows.filter("split = 'train'")
    feature_exprs = [transform_sql.format(name) for name in FORM_COLUMNS]
    count, *means = train.selectExpr(
        "count(*)", *[f"avg({expr})" for expr in feature_exprs]
    ).first()
    if not count:
        raise ValueError("There are no rows to fit")
    imputed_exprs = [
        f"coalesce({expr}, {mean or 0.0!r}D)"
        for expr, mean in zip(feature_exprs, means)
    ]
    input_cols = [f"{name}_filled" for name in FORM_COLUMNS]
    imputed_sql = ", ".join(
        f"{expr} AS {name}" for expr, name in zip(imputed_exprs, input_cols)
    )
    preprocessing = [
        SQLTransformer(statement=f"SELECT *, {imputed_sql} FROM __THIS__"),
        VectorAssembler(inputCols=input_cols, outputCol="features"),
    ]
    target_cols = [
        name for name in rows.columns if name not in ("split", *ROW_ID, *FORM_COLUMNS)
    ]
    if count > MAX_TASK_ROWS:
        waves = math.ceil(
            count / (MAX_TASK_ROWS * get_max_parallelism(rows.sparkSession))
        )
        train = repartition_across_cluster(train, *ROW_ID, waves=waves)
    examples = (
        PipelineModel(preprocessing)
        .transform(train)
        .select("features", *target_cols)
        .persist()
    )
    try:
        model = PipelineModel(
            [*preprocessing, *(estimator.fit(examples) for estimator in estimators)]
        )
    finally:
        examples.unpersist()
    with VersionLog(rows.sparkSession, model_dir).publish() as version:
        model.save(version.folder)
    return model.transform(rows.filter("split = 'validation'"))


def logistic_baseline(features: DataFrame, artifacts_dir: str) -> DataFrame:
    """Score the validation split with a multinomial logistic regression, saved as ``logistic_model``."""
    label_metadata = {"ml_attr": {"type": "nominal", "vals": OUTCOME_LABELS}}
    target = encode_result("ftr").alias("target", metadata=label_metadata)
    rows = features.filter(has_both_teams()).select(
        "split", *ROW_ID, *FORM_COLUMNS, target
    )
    regression = LogisticRegression(
        labelCol="target", family="multinomial", regParam=RIDGE
    )
    rows = materialize(rows.filter("target IS NOT NULL"))
    predictions = _fit_and_score(rows, [regression], f"{artifacts_dir}/logistic_model")
    probability_array = vector_to_array(col("probability"))
    probabilities = [
        greatest(probability_array[code], lit(MIN_PROBABILITY)).alias(name)
        for code, name in enumerate(PROBABILITY_COLUMNS)
    ]
    return predictions.select(*ROW_ID, "target", *probabilities).withColumn(
        "predicted", most_probable()
    )


def _huber_weights(train: DataFrame, deviations: float) -> dict[str, Column]:
    """Return Huber weights for the scores, centred on a geometric mean for robustness to outliers."""
    geometric_means = train.agg(
        *(expm1(avg(log1p(goals_col))) for goals_col in _EXPECTED_GOALS_COLUMNS)
    ).first()
    weights = {}
    for goals_col, centre in zip(
        _EXPECTED_GOALS_COLUMNS, (mean or 0.0 for mean in geometric_means)
    ):
        threshold = lit(deviations * (1 + centre) ** 0.5)
        weights[f"{goals_col}_weight"] = threshold / greatest(
            F.abs(col(goals_col) - centre), threshold
        )
    return weights


def expected_goals(
    features: DataFrame, artifacts_dir: str, huber_deviations: float = HUBER_DEVIATIONS
) -> DataFrame:
    """Predict validation goals with one Poisson regression per side, saved as ``goals_model``."""
    valid_matches = features.filter(has_both_teams()).filter("fthg >= 0 AND ftag >= 0")
    rows = materialize(
        valid_matches.select("split", *ROW_ID, *_EXPECTED_GOALS_COLUMNS, *FORM_COLUMNS)
    )
    rows = rows.withColumns(
        _huber_weights(rows.filter("split = 'train'"), huber_deviations)
    )
    # Newton's method converges quadratically: after a step below `tol`, the error is about its square.
    options = {"family": "poisson", "regParam": RIDGE, "tol": 0.01}
    regressions = [
        GeneralizedLinearRegression(
            labelCol=goals_col,
            weightCol=f"{goals_col}_weight",
            predictionCol=prediction_col,
            **options,
        )
        for goals_col, prediction_col in _EXPECTED_GOALS_COLUMNS.items()
    ]
    predictions = _fit_and_score(
        rows, regressions, f"{artifacts_dir}/goals_model", _SIGNED_LOG
    )
    return predictions.select(
        *ROW_ID, *_EXPECTED_GOALS_COLUMNS, *_EXPECTED_GOALS_COLUMNS.values()
    )

"""Batch inference on DataFrames. The model is sent to the executors to avoid shuffling rows."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, pmod, struct, xxhash64

from matchform.boosting.arrays import input_matrix, input_struct, log_losses, softmax
from matchform.boosting.forest import Forest
from matchform.boosting.leaves import LeafIndex
from matchform.functions.probabilities import PROBABILITY_COLUMNS, most_probable
from matchform.session import repartition_across_cluster
from matchform.sources.scratch import Materializer, materialize

_PROBABILITY_FIELDS = ", ".join(f"{name} double" for name in PROBABILITY_COLUMNS)
# Target number of rows from one group that a task scores at a time.
GROUP_SLICE_ROWS = 100_000


def score(df: DataFrame, forest: Forest, feature_cols: Sequence[str]) -> DataFrame:
    """Add ``prob_h``, ``prob_d``, ``prob_a`` and the most probable class code, ``predicted``."""
    index = LeafIndex(forest, len(feature_cols))

    @arrow_udf(_PROBABILITY_FIELDS)
    def predict_probabilities(batch: pa.Array) -> pa.Array:
        probabilities = softmax(index.margins(input_matrix(batch)))
        return pa.StructArray.from_arrays(list(probabilities), PROBABILITY_COLUMNS)

    scored = df.withColumn("_scores", predict_probabilities(input_struct(feature_cols)))
    return scored.select(*df.columns, "_scores.*").withColumn(
        "predicted", most_probable()
    )


def score_per_group(
    df: DataFrame,
    trees: DataFrame,
    group_col: str,
    feature_cols: Sequence[str],
    materializer: Materializer = materialize,
) -> DataFrame:
    """Score each group with its model from ``trees``, as in :func:`score`; add ``model_rounds``.

    The number of models is unbounded, so they are cogrouped with their rows instead of broadcast.
    Large groups are salted into slices, and the model is replicated to each slice. Groups without
    a model are dropped.
    """
    slice_counts = df.groupBy(group_col).agg(
        ceil(F.count("*") / GROUP_SLICE_ROWS).alias("_slices")
    )
    slice_counts = materializer(slice_counts)
    salted = df.join(slice_counts, group_col).select(
        group_col,
        pmod(xxhash64(*df.columns), "_slices").alias("_slice"),
        struct(*df.columns).alias("row"),
        input_struct(feature_cols),
    )
    replicated_trees = trees.join(slice_counts, group_col).selectExpr(
        group_col,
        "explode(sequence(0, _slices - 1)) AS _slice",
        "round_no",
        "class_code",
        "nodes",
    )
    output_exprs = [
        *[f"double(NULL) AS {name}" for name in PROBABILITY_COLUMNS],
        "int(NULL) AS model_rounds",
    ]
    schema = salted.selectExpr("row", *output_exprs).schema

    def score_slice(batch: pa.Table, model: pa.Table) -> pa.Table:
        forest = Forest.from_arrow(model)
        batch = batch if forest.rounds else batch.slice(0, 0)
        features = input_matrix(batch["inputs"].combine_chunks())
        probabilities = softmax(LeafIndex(forest, len(features)).margins(features))
        rounds = np.full(len(batch), forest.rounds, np.int32)
        return pa.table([batch["row"], *probabilities, rounds], names=schema.names)

    keys = group_col, "_slice"
    cogrouped = (
        repartition_across_cluster(salted, *keys)
        .groupBy(*keys)
        .cogroup(repartition_across_cluster(replicated_trees, *keys).groupBy(*keys))
    )
    scored = cogrouped.applyInArrow(score_slice, schema).withColumn(
        "predicted", most_probable()
    )
    return scored.select("row.*", *PROBABILITY_COLUMNS, "predicted", "model_rounds")


def _mean_losses(
    df: DataFrame,
    feature_cols: Sequence[str],
    variant_col: str,
    compute_margins: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Compute each model variant's mean log loss in one pass that emits only partial sums."""

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = 0.0, 0
        for batch in batches:
            features = input_matrix(batch["inputs"])
            labels = batch["target"].to_numpy()
            count += len(labels)
            for chunk in LeafIndex.chunks(features):
                total += log_losses(
                    compute_margins(features[:, chunk]), labels[chunk]
                ).sum(axis=1)
        if count:
            variant_ids = np.arange(len(total), dtype=np.int32)
            counts = np.full(len(total), count)
            yield pa.record_batch(
                {variant_col: variant_ids, "loss": total, "n": counts}
            )

    partial_sums = df.select(input_struct(feature_cols), "target").mapInArrow(
        sum_losses, f"{variant_col} int, loss double, n bigint"
    )
    return partial_sums.groupBy(variant_col).agg(
        (F.sum("loss") / F.sum("n")).alias("log_loss")
    )


def loss_by_round(
    df: DataFrame, forest: Forest, feature_cols: Sequence[str]
) -> DataFrame:
    """Return the ``log_loss`` on ``target`` of the forest truncated after each ``round_no``."""
    return _mean_losses(
        df,
        feature_cols,
        "round_no",
        LeafIndex(forest, len(feature_cols)).margins_by_round,
    )


def loss_by_ablated_input(
    df: DataFrame, forest: Forest, feature_cols: Sequence[str]
) -> DataFrame:
    """Return the ``log_loss`` with each ``input_no`` set to null, plus one row without ablation."""
    index = LeafIndex(forest, len(feature_cols))
    null_masks = np.eye(len(feature_cols) + 1, len(feature_cols), dtype=bool)[
        :, :, None
    ]

    def compute_margins(features: np.ndarray) -> np.ndarray:
        return np.stack(
            [index.margins(np.where(mask, np.nan, features)) for mask in null_masks]
        )

    return _mean_losses(df, feature_cols, "input_no", compute_margins)


def explain(df: DataFrame, forest: Forest, feature_cols: Sequence[str]) -> DataFrame:
    """Add ``predicted`` and decompose its margin into ``base_margin`` and ``contributions``.

    The base margin is computed with all features null. The contributions are exact Shapley
    values, where a feature is excluded by setting it to null.
    """
    num_features = len(feature_cols)
    index = LeafIndex(forest, num_features)
    baseline = index.margins(np.full((num_features, 1), np.nan))[:, 0]

    @arrow_udf("predicted int, base_margin double, contributions array<double>")
    def explain_batch(batch: pa.Array) -> pa.Array:
        features = input_matrix(batch)
        predicted = softmax(index.margins(features)).argmax(axis=0).astype(np.int32)
        shap_values = index.shapley_values(features, predicted).T.ravel()
        contributions = pa.ListArray.from_arrays(
            np.arange(0, len(shap_values) + 1, num_features, np.int32), shap_values
        )
        return pa.StructArray.from_arrays(
            [predicted, baseline[predicted], contributions],
            ["predicted", "base_margin", "contributions"],
        )

    # Mark the expensive UDF nondeterministic so Spark doesn't duplicate it in downstream filters.
    explanation = explain_batch.asNondeterministic()(input_struct(feature_cols))
    return df.withColumn("_explanation", explanation).select(
        *df.columns, "_explanation.*"
    )

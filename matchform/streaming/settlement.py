"""Evaluate a stream of forecasts against the stream of results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr, isnull, struct

from matchform.evaluation.forecasts import FORECAST_KEY, settle, get_latest_forecasts
from matchform.functions.matches import MATCH_KEY_COLUMNS
from matchform.results.resolve import get_latest_updates, get_latest_messages
from matchform.sources.versioned import build_date_filter
from matchform.streaming.job import StreamJob

_MODEL_DAY_KEY = ["match_day", "model_name"]


def union_forecasts_and_results(forecasts: DataFrame, feed: DataFrame) -> DataFrame:
    """Union the two streams so they share one checkpoint and can advance independently."""
    return forecasts.select(struct("*").alias("forecast")).unionByName(
        feed.select(struct("*").alias("message")), allowMissingColumns=True
    )


class LiveSettlement(StreamJob):
    """Maintains correct prediction counts and log loss per model and match day.

    Consumes the output of :func:`union_forecasts_and_results`. Spark's stream-stream join can't
    retract emitted rows, so both sides are stored and metrics are recomputed for the dates each
    batch affects. This also handles corrected and voided results.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.forecasts = self.table("standing_forecasts", key=FORECAST_KEY)
        self.words = self.table("last_words", key=MATCH_KEY_COLUMNS)
        self.figures = self.table("daily_figures", key=_MODEL_DAY_KEY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        forecasts = batch.filter("forecast IS NOT NULL").select("forecast.*")
        messages = batch.filter("message IS NOT NULL").select("message.*")
        forecast_updates = self.forecasts.merge(
            forecasts, get_latest_forecasts, batch_id
        )
        result_updates = self.words.merge(
            get_latest_updates(messages), get_latest_messages, batch_id
        )

        affected_days = forecast_updates.select("match_day").union(
            result_updates.select("match_day")
        )
        date_filter = build_date_filter(affected_days, "match_day")
        latest_forecasts = self.forecasts.read().filter(date_filter)
        results = self.words.read().filter(date_filter).filter("kind = 'result'")
        metrics = (
            settle(latest_forecasts, results)
            .groupBy(*_MODEL_DAY_KEY)
            .agg(
                count("*").alias("settled"),
                expr("count_if(predicted_result = outcome) AS correct"),
                avg("loss").alias("log_loss"),
            )
        )
        if self.figures.exists():
            existing_keys = (
                self.figures.read().filter(date_filter).select(*_MODEL_DAY_KEY)
            )
            metrics = metrics.join(existing_keys, _MODEL_DAY_KEY, "full")
        self.figures.upsert(metrics, batch_id, delete_if=isnull("settled"))

    def result(self) -> DataFrame:
        metrics = self.figures.read()
        return metrics.select(
            "model_name", "match_day", "settled", "correct", "log_loss"
        )

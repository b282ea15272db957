"""Run streaming inference on fixtures as they are announced."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.features.fixtures import look_up_form, recorded_form
from matchform.functions.matches import MATCH_KEY_COLUMNS
from matchform.functions.probabilities import PROBABILITY_COLUMNS
from matchform.jobs.model import OutcomeModel
from matchform.jobs.predict import unscored_lines
from matchform.operators.latest import latest_per_key
from matchform.streaming.job import StreamJob


class LiveScoring(StreamJob):
    """Upserts one prediction per match into ``predictions``; rejects go to ``unscored_lines``.

    The model and history are static while the job runs, so form is computed once at startup.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, model: OutcomeModel, history: DataFrame
    ):
        super().__init__(spark, out_dir)
        self.model = model
        self.form = self.table("history_form").replace(
            recorded_form(history, model.window)
        )
        self.unscored = self.table("unscored_lines")
        self.predictions = self.table("predictions", key=MATCH_KEY_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def deduplicate(df: DataFrame) -> DataFrame:
            line_count = F.sum("announcements")
            return latest_per_key(
                df, MATCH_KEY_COLUMNS, ["last_line_id"], announcements=line_count
            )

        self.unscored.append(unscored_lines(batch, self.model.teams), batch_id)
        scored = self.model.predict(look_up_form(batch, self.form)).selectExpr(
            *MATCH_KEY_COLUMNS,
            "predicted_result",
            *PROBABILITY_COLUMNS,
            "1L AS announcements",
            "line_id AS last_line_id",
        )
        self.predictions.merge(scored, deduplicate, batch_id)

    def result(self) -> DataFrame:
        return self.predictions.read().select(
            *MATCH_KEY_COLUMNS,
            "predicted_result",
            *PROBABILITY_COLUMNS,
            "announcements",
            "last_line_id",
        )

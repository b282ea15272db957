"""The outcome model artifact shared by training and prediction."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from matchform.boosting.forest import Forest
from matchform.boosting.scoring import score
from matchform.features.form import DEFAULT_WINDOW
from matchform.features.teams import encode_teams
from matchform.features.training import MODEL_INPUTS
from matchform.functions.matches import decode_result
from matchform.sources.tables import read_table
from matchform.sources.versioned import VersionLog


@dataclass(frozen=True)
class OutcomeModel:
    """A trained forest and its feature metadata: team codes, form window and input order."""

    forest: Forest
    teams: DataFrame
    window: int = DEFAULT_WINDOW
    inputs: Sequence[str] = tuple(MODEL_INPUTS)

    @classmethod
    def from_tables(cls, spark: SparkSession, model_dir: str, **details) -> Self:
        """Load the model from the ``model_trees`` and ``model_teams`` tables in ``model_dir``."""
        forest = Forest.load(read_table(spark, model_dir, "model_trees"))
        return cls(forest, read_table(spark, model_dir, "model_teams"), **details)

    @classmethod
    def load(cls, spark: SparkSession, artifacts_dir: str) -> Self:
        """Load the latest model version from ``artifacts_dir``."""
        version = VersionLog(spark, f"{artifacts_dir}/model").current()
        return cls.from_tables(spark, version.folder, **version.details)

    def save(self, artifacts_dir: str) -> Self:
        """Publish all artifacts as a single version and return the model reloaded from storage."""
        spark = self.teams.sparkSession
        with VersionLog(spark, f"{artifacts_dir}/model").publish() as version:
            trees = self.forest.to_frame(spark)
            teams = self.teams.select("team", "team_code")
            trees.write.parquet(f"{version.folder}/model_trees.parquet")
            teams.write.parquet(f"{version.folder}/model_teams.parquet")
            version.details.update(window=self.window, inputs=list(self.inputs))
        return self.load(spark, artifacts_dir)

    def score(self, df: DataFrame) -> DataFrame:
        """Add probabilities and ``predicted`` to ``df``, which must contain all model inputs."""
        return score(df, self.forest, self.inputs)

    def predict(self, features: DataFrame) -> DataFrame:
        """Score ``features`` and add ``predicted_result``, dropping rows with unknown teams."""
        predictions = self.score(encode_teams(features, self.teams))
        return predictions.withColumn("predicted_result", decode_result("predicted"))

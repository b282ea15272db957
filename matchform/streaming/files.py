"""Incrementally ingest season files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from matchform.features.lines import with_match_day
from matchform.sources.season_files import (
    FILE_KEY,
    empty_season_files,
    parse_season_files,
    watched_root,
)
from matchform.streaming.job import StreamJob


class SeasonFileLoader(StreamJob):
    """Appends each file's records to ``matches`` exactly once, and its statistics to ``ledger``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.matches = self.table("matches")
        self.ledger = self.table("ledger")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        stored = self.matches.append(
            parse_season_files(batch).drop("record_no"), batch_id
        )
        file_stats = (
            with_match_day(stored)
            .groupBy(*FILE_KEY)
            .agg(
                count("*").alias("records"),
                count("match_day").alias("dated_records"),
                expr("count(match_day, fthg, ftag) AS scored_records"),
                F.min("match_day").alias("first_day"),
                F.max("match_day").alias("last_day"),
            )
        )
        files = batch.select(*FILE_KEY)
        if root := watched_root(batch):
            empty_files = empty_season_files(self.spark, root)
            if self.ledger.exists():
                empty_files = empty_files.join(
                    self.ledger.read(), FILE_KEY, "left_anti"
                )
            files = files.unionByName(empty_files.select(*FILE_KEY))
        self.ledger.append(files.join(file_stats, FILE_KEY, "left").fillna(0), batch_id)

    def result(self) -> DataFrame:
        return self.ledger.read()

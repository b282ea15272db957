"""Streaming jobs for the result feed, handling late data, duplicates, corrections and voids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from matchform.features.lines import with_match_day
from matchform.functions.matches import MATCH_KEY_COLUMNS
from matchform.operators.latest import latest_per_key
from matchform.results.resolve import (
    MESSAGE_ORDER,
    message_rejection_reason,
    filter_invalid_messages,
    filter_valid_messages,
)
from matchform.sources.versioned import VersionedTable, build_date_filter
from matchform.streaming.job import StreamJob

# A message that takes longer than this to arrive is late.
LATE_THRESHOLD_SECONDS = 3600
_SENT_DAY = "CAST(sent_at AS DATE) AS sent_day"


def _append_new_messages(
    batch: DataFrame, inbox: VersionedTable, batch_id: int
) -> DataFrame:
    """Deduplicate the batch, then append and return the messages not already in ``inbox``."""
    deliveries = batch.selectExpr("*", _SENT_DAY)
    messages = deliveries.distinct()
    if inbox.exists():
        # A duplicate has the same sent date as its original, so other dates can be skipped.
        seen = inbox.read().filter(build_date_filter(deliveries, "sent_day"))
        messages = messages.join(seen, "message_id", "left_anti")
    return inbox.append(messages, batch_id)


class LiveResults(StreamJob):
    """Upserts the latest valid message per match into ``results``.

    Invalid messages are quarantined in ``unusable_messages``.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.inbox = self.table("inbox")
        self.unusable = self.table("unusable_messages")
        self.results = self.table("results", key=MATCH_KEY_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def deduplicate(df: DataFrame) -> DataFrame:
            return latest_per_key(
                df, MATCH_KEY_COLUMNS, MESSAGE_ORDER, messages=F.sum("messages")
            )

        messages = _append_new_messages(batch, self.inbox, batch_id)
        self.unusable.append(filter_invalid_messages(messages), batch_id)
        updates = filter_valid_messages(messages).selectExpr(
            *MATCH_KEY_COLUMNS,
            "IF(kind = 'result', 'played', 'void') AS status",
            *[
                f"IF(kind = 'result', {goals}, NULL) AS {goals}"
                for goals in ("fthg", "ftag")
            ],
            "competition",
            "season",
            *MESSAGE_ORDER,
            "1L AS messages",
        )
        self.results.merge(updates, deduplicate, batch_id)

    def result(self) -> DataFrame:
        return self.results.read().drop("sent_at")


class FeedHealth(StreamJob):
    """Tracks duplicate, invalid and late messages by hour sent in the ``health`` table."""

    _HOUR = ("sent_day", "sent_hour")
    _COUNTS = ("deliveries", "messages", "unusable", "late")

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.inbox = self.table("inbox")
        self.health = self.table("health", key=self._HOUR)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        hour_exprs = (_SENT_DAY, "hour(sent_at) AS sent_hour")
        delay = expr("received_at - sent_at").cast("decimal(19, 6)").cast("double")
        new_messages = with_match_day(_append_new_messages(batch, self.inbox, batch_id))
        message_metrics = new_messages.withColumns(
            {"fault": message_rejection_reason(), "delay": delay}
        ).selectExpr(
            *hour_exprs,
            "1L AS messages",
            "bigint(fault IS NOT NULL) AS unusable",
            f"bigint(delay > {LATE_THRESHOLD_SECONDS}) AS late",
            "delay AS max_delay_seconds",
        )
        delivery_metrics = batch.selectExpr(*hour_exprs, "1L AS deliveries")
        metrics = delivery_metrics.unionByName(
            message_metrics, allowMissingColumns=True
        )
        self.health.merge(metrics, self._add_up, batch_id)

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._HOUR).agg(
            *[F.sum(name).alias(name) for name in self._COUNTS],
            F.max("max_delay_seconds").alias("max_delay_seconds"),
        )

    def result(self) -> DataFrame:
        return self.health.read()

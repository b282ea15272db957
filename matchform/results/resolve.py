"""Validate and deduplicate match lines and feed messages to resolve each match's result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, struct, when

from matchform.features.lines import filter_dated_lines, with_match_day
from matchform.functions.matches import (
    MATCH_KEY_COLUMNS,
    outcome,
    pairing_error,
    score_error,
)
from matchform.operators.latest import latest_per_key

_HAS_DISTINCT_TEAMS = "home_team != away_team"
_HAS_VALID_SCORE = "fthg >= 0 AND ftag >= 0"
# Sort order for deduplicating a match's valid messages; the latest takes precedence.
MESSAGE_ORDER = ["sent_at", "message_id"]


def filter_complete_lines(lines: DataFrame) -> DataFrame:
    """Return lines with a valid date, two distinct teams and non-negative goal counts."""
    return filter_dated_lines(
        lines.filter(f"{_HAS_DISTINCT_TEAMS} AND {_HAS_VALID_SCORE}")
    )


def _select_rejected(lines: DataFrame, reason: Column) -> DataFrame:
    with_reason = with_match_day(lines).withColumn("reason", reason)
    return with_reason.filter("reason IS NOT NULL").drop("match_day")


def filter_incomplete_lines(lines: DataFrame) -> DataFrame:
    """Return incomplete lines with their original columns and a rejection ``reason``."""
    return _select_rejected(lines, coalesce(pairing_error(), score_error()))


def resolve_match_results(lines: DataFrame) -> DataFrame:
    """Return the latest complete line per match, with its ``outcome`` and ``versions`` count."""
    complete = filter_complete_lines(lines).drop("match_date")
    latest = latest_per_key(
        complete, MATCH_KEY_COLUMNS, ["line_id"], versions=count("*")
    )
    return latest.withColumn("outcome", outcome())


def filter_valid_messages(feed: DataFrame) -> DataFrame:
    """Return dated messages with distinct teams that void a match or report a valid score."""
    has_valid_payload = f"kind = 'void' OR kind = 'result' AND {_HAS_VALID_SCORE}"
    return filter_dated_lines(
        feed.filter(f"{_HAS_DISTINCT_TEAMS} AND ({has_valid_payload})")
    )


def message_rejection_reason() -> Column:
    """Return a message's rejection reason, or null if valid. Requires a ``match_day`` column."""
    kind = col("kind")
    payload_error = when(kind == "void", None).when(kind == "result", score_error())
    return coalesce(pairing_error(), payload_error.otherwise("unknown_kind"))


def filter_invalid_messages(feed: DataFrame) -> DataFrame:
    """Return invalid messages with their original columns and a rejection ``reason``."""
    return _select_rejected(feed, message_rejection_reason())


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the most recently sent message per match. Expects valid messages."""
    return latest_per_key(messages, MATCH_KEY_COLUMNS, MESSAGE_ORDER)


def get_latest_updates(feed: DataFrame) -> DataFrame:
    """Return the kind and score of each match's latest valid message, ignoring arrival order."""
    valid = filter_valid_messages(feed)
    return get_latest_messages(
        valid.select(*MATCH_KEY_COLUMNS, *MESSAGE_ORDER, "kind", "fthg", "ftag")
    )


def compute_result_changes(results: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates from :func:`get_latest_updates` that change ``results``.

    ``change`` is ``inserted``, ``updated`` or ``deleted``.
    """
    stored = results.select(*MATCH_KEY_COLUMNS, struct("fthg", "ftag").alias("stored"))
    change = expr("""CASE WHEN kind = 'void' THEN IF(stored IS NULL, NULL, 'deleted')
                WHEN stored IS NULL THEN 'inserted'
                WHEN stored != struct(fthg, ftag) THEN 'updated' END AS change""")
    classified = updates.join(stored, MATCH_KEY_COLUMNS, "left").select(
        *MATCH_KEY_COLUMNS, "fthg", "ftag", change
    )
    return classified.filter("change IS NOT NULL")


def compute_changes_since(
    original: DataFrame, stored: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the rows that ``updates`` change in ``stored``, a modified copy of ``original``.

    ``updates`` comes from :func:`get_latest_updates`. ``change`` is ``deleted`` for a voided match.
    Otherwise it is relative to ``original``: ``inserted``, ``updated`` or, if a correction was
    reverted, ``kept``.
    """
    baseline = original.select(
        *MATCH_KEY_COLUMNS, struct("fthg", "ftag").alias("first")
    )
    current = stored.select(
        *MATCH_KEY_COLUMNS, struct("fthg", "ftag", "change").alias("now")
    )
    change = expr(
        """CASE WHEN kind = 'void' THEN 'deleted' WHEN first IS NULL THEN 'inserted'
                WHEN first != struct(fthg, ftag) THEN 'updated' ELSE 'kept' END"""
    )
    classified = (
        updates.join(baseline, MATCH_KEY_COLUMNS, "left")
        .join(current, MATCH_KEY_COLUMNS, "left")
        .withColumn("change", change)
    )
    has_changed = (
        "now IS DISTINCT FROM IF(kind = 'void', NULL, struct(fthg, ftag, change))"
    )
    return classified.filter(has_changed).select(
        *MATCH_KEY_COLUMNS, "fthg", "ftag", "change"
    )

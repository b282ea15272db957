"""URL filtering with rules and character n-gram models, using only DataFrame functions.

URLs that match a rule take its verdict. These and any labelled URLs train two character-level
Markov models, one for allowed URLs and one for blocked URLs. Both are variable-order: they
interpolate context lengths with Witten-Bell smoothing and back off from rare contexts. A URL that
matches no rule is classified by its per-character log-likelihood ratio, calibrated on held-out
examples.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    left,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    right,
    struct,
    tanh,
    var_pop,
    when,
)

from matchform.llm.columns import in_fold, lower_ascii, text_or_empty
from matchform.llm.joins import Lookup
from matchform.sources.scratch import Workspace, materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")
# Number of characters in the uniform base distribution.
ALPHABET_SIZE = 256
# A model backs off from contexts it has seen fewer times than this.
MIN_CONTEXT_COUNT = 2
# One of these folds is held out from training to calibrate the ratio.
CALIBRATION_FOLDS = 5

# Start and end markers are control characters, which never appear in valid URLs.
_START, _END = "\x02", "\x03"


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _parse_urls(
    pages: DataFrame, id_column: str, url_column: str, label: Column
) -> DataFrame:
    """Extract each URL's host, path and ``address`` (the URL after the scheme, host lowercased)."""
    url, pattern = text_or_empty(url_column), r"(?s)://([^/?#]*)([^?#]*)(.*)"
    host, path, rest = (regexp_extract(url, pattern, group) for group in (1, 2, 3))
    parsed = pages.select(
        col(id_column).alias("id"),
        lower_ascii(host).alias("host"),
        path.alias("path"),
        rest.alias("rest"),
        when(label.isin(*VERDICTS), label).alias("label"),
    )
    return parsed.withColumn("address", concat("host", "path", "rest")).drop("rest")


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    matched_rule = when(
        lit(False), lit(None).cast("struct<rule: string, ruling: string>")
    )
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        if verdict not in VERDICTS:
            raise ValueError(f"A rule's verdict is one of {VERDICTS}, not {verdict!r}")
        host_matches = concat(lit("."), "host").endswith(lower_ascii(lit(f".{host}")))
        rule_struct = struct(
            lit(host + path).alias("rule"), lit(verdict).alias("ruling")
        )
        matched_rule = matched_rule.when(
            host_matches & col("path").startswith(path), rule_struct
        )
    return matched_rule


def _count_ngrams_by_order(ngrams: DataFrame, order: int) -> list[DataFrame]:
    """Return per-model counts and weights for each n-gram order, starting with unigrams.

    Lower-order n-grams are weighted by continuation count: the number of longer n-grams ending in
    them. Raw counts would penalize the same unexpected character again at every order.
    """
    levels = [
        ngrams.withColumns({f"{verdict}_weight": col(verdict) for verdict in VERDICTS})
    ]
    for length in range(order, 0, -1):
        by_suffix = levels[0].groupBy(right("gram", lit(length)).alias("gram"))
        counts = [F.sum(name).alias(name) for name in ("uses", *VERDICTS)]
        weights = [count_if(col(v) > 0).alias(f"{v}_weight") for v in VERDICTS]
        levels.insert(0, by_suffix.agg(*counts, *weights))
    return levels


def _witten_bell_probability(verdict: str, context_window: WindowSpec) -> Column:
    """Apply Witten-Bell smoothing: more distinct continuations give the lower order more weight."""
    weight = col(f"{verdict}_weight")
    backoff_prob = col(f"{verdict}_chance")
    distinct_chars = count_if(weight > 0).over(context_window)
    smoothed_prob = (weight + distinct_chars * backoff_prob) / (
        F.sum(weight).over(context_window) + distinct_chars
    )
    has_min_count = F.sum(verdict).over(context_window) >= MIN_CONTEXT_COUNT
    return (
        when(has_min_count, smoothed_prob)
        .otherwise(backoff_prob)
        .alias(f"{verdict}_chance")
    )


def _compute_ngram_log_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the allow/block log-probability ratio of each distinct n-gram's last character.

    The models are built one order at a time, so the alphabet size bounds the rows per key.
    """
    estimates = None
    for length, level in enumerate(_count_ngrams_by_order(ngrams, order)):
        if estimates is None:
            level = level.withColumns(
                {f"{v}_chance": lit(1 / ALPHABET_SIZE) for v in VERDICTS}
            )
        else:
            lower_order = estimates.drop("uses").withColumnRenamed("gram", "tail")
            level = level.withColumn("tail", right("gram", lit(length))).join(
                lower_order, "tail"
            )
        context_window = Window.partitionBy(left("gram", lit(length)))
        estimates = level.select(
            "gram",
            "uses",
            *(_witten_bell_probability(v, context_window) for v in VERDICTS),
        )
    return estimates.selectExpr(
        "gram", "uses", f"ln({ALLOW}_chance / {BLOCK}_chance) AS ratio"
    )


def _calibrated_log_odds(scored: DataFrame) -> Column:
    """Convert the ratio to log-odds, assuming Gaussian classes with equal priors and variance.

    Falls back to the raw ratio unless the held-out data shows that allowed URLs score higher.
    """
    calibration_stats = (
        scored.filter("calibrates").groupBy("label").agg(avg("ratio"), var_pop("ratio"))
    )
    moments = {row[0]: row[1:] for row in calibration_stats.collect()}
    if len(moments) < len(VERDICTS) or moments[ALLOW][0] <= moments[BLOCK][0]:
        return col("ratio")
    (allow_mean, allow_variance), (block_mean, block_variance) = (
        moments[ALLOW],
        moments[BLOCK],
    )
    variance = max((allow_variance + block_variance) / 2, 1e-6)
    return (col("ratio") - (allow_mean + block_mean) / 2) * (
        (allow_mean - block_mean) / variance
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = 4,
    min_score: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
    label_column: str | None = None,
) -> DataFrame:
    """Classify URLs, returning each id, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The longest matching rule applies, with ties going to the first listed. If none matches,
    ``rule`` is null and the URL is allowed when ``score``, the calibrated probability of the allow
    class, is at least ``min_score``. Contexts have up to ``order`` characters, and URLs are never
    truncated.

    Rows whose ``label_column`` is ``allow`` or ``block`` are used as examples alongside rule
    matches. Rules override labels, and other label values are ignored.

    A null URL or one without ``://`` is classified with an empty host and path. If either class
    has no training URLs, every score is 0.5. Duplicate rows and null ids each get their own result.
    Other columns are ignored, and empty input gives empty output.
    """
    held_out = in_fold(col("address"), CALIBRATION_FOLDS, 0)
    label = (col(label_column) if label_column else lit(None)).cast("string")
    urls = (
        _parse_urls(pages, id_column, url_column, label)
        .withColumn("found", _match_longest_rule(rules))
        .select(monotonically_increasing_id().alias("row"), "*", "found.*")
        .drop("found")
        .withColumn("label", coalesce("ruling", "label"))
        .withColumn("calibrates", held_out & col("label").isNotNull())
        .withColumn("trains", when(~held_out, col("label")))
    )
    count_exprs = {verdict: count_if(col("trains") == verdict) for verdict in VERDICTS}
    padded = concat(lit(_START * order), "address", lit(_END))
    ngram_array = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."))

    with Workspace(pages.sparkSession) as workspace:
        urls, train_counts = workspace.save(urls, **count_exprs)
        url_ngrams = urls.select("row", "trains", explode(ngram_array).alias("gram"))
        counts = [count.alias(verdict) for verdict, count in count_exprs.items()]
        ngrams = workspace.store(
            url_ngrams.groupBy("gram").agg(F.count("*").alias("uses"), *counts)
        )
        ratios = Lookup.store(
            workspace, _compute_ngram_log_ratios(ngrams, order), "gram"
        )
        mean_ratios = (
            ratios.attach_to(url_ngrams, "row").groupBy("row").agg(avg("ratio"))
        )
        scored = materialize(urls.join(mean_ratios.toDF("row", "ratio"), "row"))

    log_odds = (
        _calibrated_log_odds(scored)
        if train_counts[ALLOW] and train_counts[BLOCK]
        else lit(0.0)
    )
    score = F.round((1 + tanh(log_odds / 2)) / 2, 9)
    prediction = when(score >= min_score, ALLOW).otherwise(BLOCK)
    return scored.select(
        col("id").alias(id_column),
        "host",
        "path",
        "rule",
        coalesce("ruling", prediction).alias("verdict"),
        score.alias("score"),
    )

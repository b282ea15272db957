"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
import zlib
from collections import Counter, defaultdict
from statistics import fmean, pvariance

import pytest

from matchform.llm import queries, queries_sql
from matchform.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tests.llm.support import assert_leading_columns_match_sql
from tests.support import assert_same_rows, make_df, to_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string"
RULES = [Rule(ALLOW, "a.test"), Rule(BLOCK, "b.test")]
TOPICS = {
    ALLOW: "science library history maps".split(),
    BLOCK: "casino pills bets win".split(),
}


def make_address(seed: int, verdict: str, site: str) -> str:
    rng = random.Random(seed)
    subdomain, slug_prefix, slug_suffix = rng.choices(
        TOPICS[verdict] * 3 + TOPICS[ALLOW] + TOPICS[BLOCK], k=3
    )
    return f"{subdomain}.{site}.test/{slug_prefix}-{slug_suffix}/{rng.randrange(99)}"


def make_labelled_addresses() -> list[tuple[str, str]]:
    labelled_sites = [(ALLOW, "a"), (BLOCK, "b")] * 1000
    return [
        (make_address(n, verdict, site), verdict)
        for n, (verdict, site) in enumerate(labelled_sites)
    ]


def reference_scores(
    labelled: list[tuple[str, str]], addresses: list[str], order: int
) -> list[float]:
    def extract_ngrams(text: str) -> list[tuple[str, str]]:
        padded = "^" * order + text + "$"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts = defaultdict(Counter)
    weights = defaultdict(Counter)
    held_out = defaultdict(list)
    for text, verdict in labelled:
        if zlib.crc32(text.encode()) % 5 == 0:
            held_out[verdict].append(text)
            continue
        for context, character in extract_ngrams(text):
            for start in range(order + 1):
                counts[verdict, context[start:]][character] += 1
    for (verdict, context), next_char_counts in counts.items():
        if len(context) == order:
            weights[verdict, context] = next_char_counts
        if context:
            weights[verdict, context[1:]].update(set(next_char_counts))

    def probability(verdict: str, context: str, character: str) -> float:
        backoff_prob = (
            probability(verdict, context[1:], character) if context else 1 / 256
        )
        char_weights = weights[verdict, context]
        if counts[verdict, context].total() < 2:
            return backoff_prob
        return (char_weights[character] + len(char_weights) * backoff_prob) / (
            char_weights.total() + len(char_weights)
        )

    def mean_log_likelihood_ratio(text: str) -> float:
        return fmean(
            math.log(probability(ALLOW, *ngram) / probability(BLOCK, *ngram))
            for ngram in extract_ngrams(text)
        )

    allow_ratios, block_ratios = (
        [mean_log_likelihood_ratio(text) for text in held_out[verdict]]
        for verdict in (ALLOW, BLOCK)
    )
    slope = (
        2
        * (fmean(allow_ratios) - fmean(block_ratios))
        / (pvariance(allow_ratios) + pvariance(block_ratios))
    )
    midpoint = (fmean(allow_ratios) + fmean(block_ratios)) / 2
    return [
        1 / (1 + math.exp(slope * (midpoint - mean_log_likelihood_ratio(text))))
        for text in addresses
    ]


@pytest.mark.parametrize("large", [False, True])
def test_scores_match_reference_implementation(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    labelled = make_labelled_addresses()
    addresses = [text for text, _ in labelled] + [
        make_address(n, ALLOW, "c") for n in range(30)
    ]
    addresses.append("😀/é")
    pages = make_df(
        spark, PAGES_SCHEMA, [(n, f"http://{text}") for n, text in enumerate(addresses)]
    )
    scores = classify_urls(pages, RULES, order=2).select("page_id", "score")
    assert_same_rows(
        scores, enumerate(reference_scores(labelled, addresses, 2)), tolerance=1e-7
    )


def test_model_classifies_urls_without_matching_rule(spark):
    training_rows = [(None, f"https://{text}") for text, _ in make_labelled_addresses()]
    true_labels = [ALLOW, BLOCK] * 200
    unmatched_rows = [
        (n, f"https://{make_address(10_000 + n, verdict, 'c')}")
        for n, verdict in enumerate(true_labels)
    ]
    predictions = (
        classify_urls(
            make_df(spark, PAGES_SCHEMA, training_rows + unmatched_rows), RULES
        )
        .filter("rule IS NULL")
        .collect()
    )
    # A fifth of the words come from the other class's topics, so the best possible accuracy is 0.9.
    assert (
        sum(row.verdict == true_labels[row.page_id] for row in predictions)
        / len(true_labels)
        > 0.75
    )


def test_trains_on_labels_unless_overridden_by_rule(spark):
    labelled = make_labelled_addresses()
    unlabelled = make_address(0, BLOCK, "c")
    rows = [(n, f"http://{text}", ALLOW) for n, (text, _) in enumerate(labelled)]
    rows.append((len(rows), f"http://{unlabelled}", "unsure"))
    pages = make_df(spark, f"{PAGES_SCHEMA}, rule string", rows)
    result = classify_urls(pages, [Rule(BLOCK, "b.test")], order=2, label_column="rule")
    expected = reference_scores(
        labelled, [*(text for text, _ in labelled), unlabelled], 2
    )
    assert_same_rows(
        result.select("page_id", "score"), enumerate(expected), tolerance=1e-7
    )


def test_only_rules_block_when_training_data_lacks_a_class(spark):
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(1, "http://b.test/x"), (2, "http://bb.test/x"), (3, None)],
    )
    result = classify_urls(pages, RULES).select("page_id", "verdict", "score")
    assert to_sorted_tuples(result) == [
        (1, BLOCK, 0.5),
        (2, ALLOW, 0.5),
        (3, ALLOW, 0.5),
    ]


def test_rules_match_reference_sql_and_override_model(spark, corpus):
    result = queries.url_verdicts(spark, corpus)
    assert_leading_columns_match_sql(result, queries_sql.URL_RULINGS, corpus)
    verdicts_by_rule = {
        rule.host + rule.path: {rule.verdict} for rule in queries.URL_RULES
    }
    assert all(
        row.verdict in verdicts_by_rule.get(row.rule, {ALLOW, BLOCK})
        for row in result.collect()
    )

import random

import pytest

from matchform.llm import queries, queries_sql
from matchform.llm.containment import containment_join
from matchform.llm.licenses import scan_licenses
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_leading_columns_match_sql,
    read_table_rows,
)
from tests.support import assert_same_rows, make_df, to_sorted_tuples


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(1)

    def random_tokens(max_size: int) -> set[int]:
        return {int(30 * rng.random() ** 2) for _ in range(rng.randint(2, max_size))}

    templates = [random_tokens(12) for _ in range(15)] + [set(range(30))]
    token_sets = [random_tokens(40) for _ in range(300)] + [set()]
    df = make_df(spark, "n int, tokens array<int>", enumerate(map(list, token_sets)))
    expected = [
        (n, template_id, containment)
        for n, tokens in enumerate(token_sets)
        for template_id, template in enumerate(templates)
        if (containment := len(tokens & template) / len(template)) >= threshold
    ]
    assert expected
    assert_same_rows(containment_join(df, templates, threshold), expected)


def test_license_phrases_match_reference_sql(spark, corpus):
    result = queries.license_findings(spark, corpus)
    assert_leading_columns_match_sql(result, queries_sql.LICENSE_PHRASES, corpus)
    for row in result.filter("n_base > 0").collect():
        assert set(row.base_labels.split(",")) <= set(row.labels.split(","))


def test_detects_wrapped_or_reworded_notices(spark):
    # Synthetic data: a line-wrapped notice with one word changed, plus near misses.
    wrapped_notice = """Intro.\n * Redistribution and use in source and binary forms, with or
        * without modification, are allowed provided that the following\n * conditions are met:"""
    texts = [
        wrapped_notice,
        "Licensed under CC BY-NC 4.0.",
        "Text: licensed under CC BY-NC.\nPictures: licensed under CC BY.",
        "All rights.\nReserved seats only.",
        None,
    ]
    scan = scan_licenses(make_df(spark, DOCS_SCHEMA, enumerate(texts)))
    labels = dict(scan.documents.select("doc_id", "labels").collect())
    assert labels == {
        0: ["bsd"],
        1: ["cc-by-nc"],
        2: ["cc-by", "cc-by-nc"],
        3: [],
        4: [],
    }
    blocks_df = scan.blocks.filter("doc_id = 0").drop("template")
    assert_same_rows(blocks_df, [(0, 1, 21, "bsd", 18 / 19)])


def test_only_documents_with_a_notice_are_labelled(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    notices = (
        "mit license",
        "apache license",
        "public license",
        "cc by-nc",
        "rights reserved",
    )
    expected = [
        (n,) for n, text in docs if any(notice in text.lower() for notice in notices)
    ]
    labelled_df = queries.license_findings(spark, data_dir).filter("labels != ''")
    assert to_sorted_tuples(labelled_df.select("doc_id")) == to_sorted_tuples(expected)

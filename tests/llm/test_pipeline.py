import pytest

import corpus_pipeline
from matchform.llm import queries
from matchform.sources.scratch import materialize
from tests.support import to_sorted_tuples


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, odd_corpus):
    docs = queries.read_corpus(spark, odd_corpus)
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, odd_corpus))
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
        dropped_ids[name] = sorted(
            (row.doc_id for row in docs.exceptAll(filtered_df).collect()), key=str
        )
        docs = filtered_df
    assert {None, 103, 104, 105, 106} <= set(dropped_ids["language_id"])
    assert set(dropped_ids["language_id"]).isdisjoint(range(103))
    assert dropped_ids["exact_dedup"] == [100, 100, None]
    assert dropped_ids["near_dedup"] == [102]

    pieces = corpus_pipeline.run(spark, odd_corpus)
    assert to_sorted_tuples(
        pieces.filter("start = 0").select("doc_id")
    ) == to_sorted_tuples(docs.select("doc_id"))


def test_clean_sample_documents_pass_language_filter(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = queries.read_corpus(spark, data_dir)
    rejected_df = docs.exceptAll(
        corpus_pipeline.filter_known_languages(spark, docs, data_dir)
    )
    assert all(len(row.text.split()) < 4 for row in rejected_df.collect())


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.document_languages,
        queries.exact_duplicates,
        queries.language_model_scores,
        queries.license_findings,
        queries.near_duplicates,
        queries.nearest_embeddings,
        queries.packed_pieces,
        queries.page_texts,
        queries.token_round_trip,
        queries.url_verdicts,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []

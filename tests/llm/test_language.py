import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from matchform.llm import queries
from matchform.llm.language import LanguageProfiles, compute_profiles, letter_vectors
from tests.llm.made_up import replace_random_words, random_text
from tests.llm.support import read_table_rows
from tests.support import make_df, to_sorted_tuples

LABELLED_DOCS_SCHEMA = "doc_id bigint, text string, lang string"


def reference_profile(text: str, dimensions: int) -> np.ndarray:
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    padded = f" {' '.join(words)} "
    profile = np.zeros(dimensions)
    for trigram, count in Counter(zip(padded, padded[1:], padded[2:])).items():
        first, second, third = letter_vectors(
            np.array(list(map(ord, trigram))), dimensions
        )
        profile += round(count**0.5) * (
            np.roll(first, 2) * np.roll(second, 1) * third
        ).astype(int)
    return profile


def test_trigram_profiles_match_reference_implementation():
    cjk_text = "".join(map(chr, range(0x4E00, 0x5E00)))
    texts = [
        "",
        "42!",
        "A",
        "Ab, ab ab AB!",
        " ü😀x ",
        cjk_text,
        random_text(1, 500, "el"),
    ]
    profiles, weights = compute_profiles(pa.array(texts), 100)
    assert np.array_equal(profiles, [reference_profile(text, 100) for text in texts])
    assert weights[:-1].tolist() == [0, 0, 1, 6, 3, len(cjk_text)]


def test_predicts_language_of_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    true_labels = dict(read_table_rows(data_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_returns_one_row_per_edge_case_document(spark, odd_corpus):
    rows = queries.document_languages(spark, odd_corpus).collect()
    assert len(rows) == len(read_table_rows(odd_corpus, "documents", "doc_id"))
    undetermined = [(row.doc_id, row.score) for row in rows if row.lang_pred == "und"]
    assert to_sorted_tuples(undetermined) == to_sorted_tuples(
        (n, 0.0) for n in (None, 103, 104, 105, 106)
    )
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in rows)


def test_prototypes_do_not_depend_on_partitioning(spark, small_dir):
    docs = queries.read_corpus(spark, small_dir)
    baseline = LanguageProfiles.fit(docs)
    repartitioned = LanguageProfiles.fit(docs.repartition(5))
    assert baseline.languages == ["de", "en", "es", "fr"]
    assert np.array_equal(baseline.prototypes, repartitioned.prototypes)


def test_breaks_language_ties_alphabetically(spark):
    docs = make_df(
        spark, LABELLED_DOCS_SCHEMA, [(1, "same", "b"), (2, "same", "a"), (3, "1", "0")]
    )
    prediction = LanguageProfiles.fit(docs).predict("text")["language"]
    assert to_sorted_tuples(docs.select("doc_id", prediction)) == [
        (1, "a"),
        (2, "a"),
        (3, "und"),
    ]


def test_rejects_texts_with_unidentified_language(spark):
    valid_rows = [
        (n, random_text(n, 80, lang), lang) for n, lang in enumerate(["en", "de"] * 3)
    ]
    valid_rows.append((6, "Ay.", None))
    docs = make_df(
        spark,
        LABELLED_DOCS_SCHEMA,
        [*valid_rows, (7, random_text(7, 80, "el")), (8, "123"), (9, None)],
    )
    assert to_sorted_tuples(
        LanguageProfiles.fit(docs).keep_identified(docs)
    ) == to_sorted_tuples(valid_rows)
    empty_profiles = LanguageProfiles.fit(docs.filter("lang IS NULL"))
    assert empty_profiles.keep_identified(docs).count() == len(valid_rows) + 1


@pytest.mark.parametrize("unlearned", ["de", "es"])
def test_rejects_unseen_language_with_same_script(spark, data_root, unlearned):
    docs = queries.read_corpus(spark, str(data_root / "sf0.01"))
    profiles = LanguageProfiles.fit(docs.filter(col("lang") != unlearned))
    counts_before, counts_after = (
        Counter(row.lang for row in df.select("lang").collect())
        for df in (docs, profiles.keep_identified(docs))
    )
    assert counts_after.pop(unlearned, 0) < 0.2 * counts_before.pop(unlearned)
    assert counts_after == counts_before


def test_prototypes_are_robust_to_duplicates_and_long_texts(spark, small_dir):
    clean_rows = read_table_rows(small_dir, "documents", "doc_id", "text", "lang")
    # Synthetic data: exact and near duplicates of one mislabelled text make up most rows for that label.
    spam = random_text(1, 300, "el")
    mislabelled_texts = (
        [spam] * 300
        + [replace_random_words(spam, n, 1) for n in range(300)]
        + [random_text(2, 100_000, "el")]
    )
    docs = make_df(spark, LABELLED_DOCS_SCHEMA, clean_rows)
    noisy_profiles = LanguageProfiles.fit(
        make_df(
            spark,
            LABELLED_DOCS_SCHEMA,
            clean_rows + [(0, t, "en") for t in mislabelled_texts],
        )
    )
    assert (
        np.corrcoef(
            noisy_profiles.prototypes[1], LanguageProfiles.fit(docs).prototypes[1]
        )[0, 1]
        > 0.99
    )
    assert noisy_profiles.keep_identified(docs).count() == len(clean_rows)


def test_learns_every_language_from_small_sample(spark, data_root):
    docs = queries.read_corpus(spark, str(data_root / "sf0.01"))
    sampled_profiles = LanguageProfiles.fit(docs, texts_per_language=20)
    full_profiles = LanguageProfiles.fit(docs)
    assert sampled_profiles.languages == full_profiles.languages
    assert (sampled_profiles.prototypes != full_profiles.prototypes).any(axis=1).all()
    correct_df = docs.filter(
        sampled_profiles.predict("text")["language"] == col("lang")
    )
    assert correct_df.count() > 0.98 * docs.count()

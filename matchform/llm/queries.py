"""Predefined queries over a directory of ``documents``, ``pages`` and ``embeddings`` tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    expr,
    length,
    sha2,
    size,
    sort_array,
)

from matchform.llm.bpe import ByteBpe
from matchform.llm.class_lm import ClassModel
from matchform.llm.columns import in_fold
from matchform.llm.exact_dedup import build_index
from matchform.llm.html_text import main_text
from matchform.llm.language import LanguageProfiles
from matchform.llm.licenses import scan_licenses
from matchform.llm.merges import ID_BYTES
from matchform.llm.near_dedup import near_duplicate_classes
from matchform.llm.neighbours import NeighbourIndex
from matchform.llm.packing import pack_documents
from matchform.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning pieces with token ids and checksums."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return pack_documents(docs, tokenizer_path, END_ID).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "hilbert_key",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing the corpus in Hilbert order."""
    return build_training_pieces(read_corpus(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return build_index(read_corpus(spark, data_dir).select("doc_id", "text")).verdicts()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return near_duplicate_classes(read_corpus(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on six of seven folds."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(col("doc_id"), 7, 2)
    scores = ClassModel.fit(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions or quotes, with the positions of the mentions."""
    return scan_licenses(read_corpus(spark, data_dir)).documents.select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        array_join(sort_array(array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with profiles trained on three of four folds."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(col("doc_id"), 4, 2)
    prediction = LanguageProfiles.fit(docs.filter(~held_out)).predict("text")
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.language AS lang_pred", "guess.score"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE ids and of the decoded text."""
    tokenizer = ByteBpe.from_file(resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    encoded = read_corpus(spark, data_dir).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        expr(f"octet_length(ids) DIV {ID_BYTES}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on rule matches."""
    return classify_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)

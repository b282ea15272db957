"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Stage outputs are written to shared storage
and read back, so an executor failure only triggers recomputation within the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from matchform.llm.exact_dedup import build_index
from matchform.llm.language import LanguageProfiles
from matchform.llm.near_dedup import drop_near_duplicates
from matchform.llm.queries import read_corpus, build_training_pieces
from matchform.sources.scratch import new_scratch_path, write_parquet


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled documents and drop texts that match no profile.

    Texts that are null, empty or contain no letters are dropped. Unlabelled documents are kept if
    they match a profile.
    """
    return LanguageProfiles.fit(docs).keep_identified(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Null texts are treated as empty, null ids sort last, and identical rows count as duplicates.
    """
    return build_index(docs).survivors()


def drop_near_duplicate_docs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Null texts are treated as empty, null ids sort last, and identical rows count as duplicates.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into training sequence pieces, treating null texts as empty."""
    return build_training_pieces(docs)


STAGES = [
    ("language_id", filter_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicate_docs),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the corpus in ``sf_dir`` by language, deduplicate it and return the packed pieces.

    The filtering stages preserve all columns. Empty input produces empty output.
    """
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), new_scratch_path(spark, name))
    return docs

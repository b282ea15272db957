"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by binding its letters:
each vector is rotated by its position, and the three are multiplied element-wise. A text's profile
is the sum of its trigram vectors, and a language's prototype aggregates its texts' profiles. A text
is assigned the language with the highest cosine similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    collect_list,
    length,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from matchform.llm.arrays import (
    Batches,
    chunks,
    code_points,
    map_chunks,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
)
from matchform.llm.bag_minhash import shingle_bags
from matchform.llm.columns import text_or_empty
from matchform.session import get_max_parallelism
from matchform.sources.scratch import Workspace

UNDETERMINED = "und"
# Prototypes are collected to the driver, so inputs with more labels than this are rejected.
MAX_LANGUAGES = 10_000
# Texts with fewer characters have too few trigrams to be rejected for low cosine similarity.
MIN_JUDGED_LENGTH = 24

_NGRAM_SIZE = 3
_NGRAMS_PER_CHUNK = 2048
_FINGERPRINT_SHINGLE_WIDTH = 5
_FINGERPRINT_COLUMNS = ["lowest", "highest"]
# Profiles are summed as fixed-point integers so that the result doesn't depend on partitioning.
_FIXED_POINT_SCALE = 2**30


def letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a vector for each code point. Vectors are derived by hashing, so any script works."""
    seeds = letters.astype(np.int64)[:, None] << 32 | np.arange(-(-dimensions // 64))
    bits = np.unpackbits(mix64(seeds).astype("<u8").view(np.uint8), axis=1)[
        :, :dimensions
    ]
    return 1 - 2 * bits.view(np.int8)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk's alphabet, and each trigram's row index and integer code in that alphabet.

    Texts are lowercased and padded with spaces, and each run of non-letters collapses to one space.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    chars, offsets = code_points(padded)
    unique_chars = np.flatnonzero(np.bincount(chars))
    alphabet = np.array(
        [ord(" "), *(char for char in unique_chars if chr(char).isalpha())]
    )
    char_to_id = np.zeros(unique_chars[-1] + 1, np.int64)
    char_to_id[alphabet] = np.arange(len(alphabet))
    letter_ids = char_to_id[chars]

    keep_mask = (letter_ids | np.roll(letter_ids, 1)) > 0
    keep_mask[offsets[:-1]] = True
    letter_ids = letter_ids[keep_mask]
    row_indices = offsets_to_row_indices(offsets)[keep_mask]
    codes = (letter_ids[:-2] * len(alphabet) + letter_ids[1:-1]) * len(
        alphabet
    ) + letter_ids[2:]
    in_same_row = row_indices[:-2] == row_indices[2:]
    return alphabet, row_indices[:-2][in_same_row], codes[in_same_row]


def compute_profiles(texts: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute each text's profile and total trigram weight.

    Each trigram is weighted by the rounded square root of its count so that frequent trigrams don't
    dominate. Integer weights sum exactly, so results don't depend on the other texts in the chunk.
    """
    alphabet, row_indices, codes = _trigrams(texts)
    encoded = pa.array(codes).dictionary_encode()
    pair_keys = encoded.indices.to_numpy().astype(np.int64) * len(texts) + row_indices
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    trigram_ids, row_indices = np.divmod(pair_keys, len(texts))
    weights = np.rint(np.sqrt(counts))

    vectors = letter_vectors(alphabet, dimensions)
    rotated = [
        np.roll(vectors, _NGRAM_SIZE - 1 - pos, axis=1) for pos in range(_NGRAM_SIZE)
    ]
    letter_ids = np.unravel_index(
        encoded.dictionary.to_numpy(), (len(alphabet),) * _NGRAM_SIZE
    )
    profiles = np.zeros((len(texts), dimensions))
    for start in range(0, len(encoded.dictionary), _NGRAMS_PER_CHUNK):
        stop = start + _NGRAMS_PER_CHUNK
        first, second, third = (
            table[ids[start:stop]] for table, ids in zip(rotated, letter_ids)
        )
        trigram_vectors = (first * second * third).astype(np.float32)
        chunk = slice(*np.searchsorted(trigram_ids, [start, stop]))
        weight_matrix = np.zeros((len(texts), len(trigram_vectors)), np.float32)
        weight_matrix[row_indices[chunk], trigram_ids[chunk] - start] = weights[chunk]
        profiles += weight_matrix @ trigram_vectors
    return profiles, np.bincount(row_indices, weights, len(texts))


def _normalized_profiles(
    texts: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scale the output of :func:`compute_profiles` so that texts with letters have unit norm."""
    profiles, weights = compute_profiles(texts, dimensions)
    norms = np.maximum(np.linalg.norm(profiles, axis=1), 1)
    return profiles / norms[:, None], weights / norms


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    """Return each text's min and max shingle hash. Near-duplicates rarely differ in both."""
    bags = shingle_bags(texts, _FINGERPRINT_SHINGLE_WIDTH)
    offsets = sizes_to_offsets(np.bincount(bags.owners))
    hashes = bags.shingles.view(np.int64)
    return pa.StructArray.from_arrays(
        [hashes[offsets[:-1]], hashes[offsets[1:] - 1]], _FINGERPRINT_COLUMNS
    )


def _sample_per_language(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to about ``sample_size`` distinct texts per label, adding a row hash as ``lot``."""
    labelled_df = labelled_df.withColumn("lot", xxhash64("label", "text"))
    counts_df = labelled_df.groupBy("label").agg(
        approx_count_distinct("lot").alias("size")
    )
    counts_table = counts_df.limit(MAX_LANGUAGES + 1).toArrow()
    if len(counts_table) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    counts_df = labelled_df.sparkSession.createDataFrame(counts_table, counts_df.schema)
    sample_df = labelled_df.join(broadcast(counts_df), "label").filter(
        pmod("lot", "size") < sample_size
    )
    return sample_df.drop("size").distinct()


def _deduplicate_by_fingerprint(sample_df: DataFrame) -> DataFrame:
    fingerprints = map_chunks(
        col("text"), _compute_fingerprints, "lowest bigint, highest bigint"
    )
    deduped_df = sample_df.withColumn("families", fingerprints).select(
        "label", "lot", "families.*"
    )
    for column in _FINGERPRINT_COLUMNS:
        row_number = F.row_number().over(
            Window.partitionBy("label", column).orderBy("lot")
        )
        deduped_df = deduped_df.withColumn("place", row_number).filter("place = 1")
    return sample_df.join(deduped_df, "lot", "left_semi")


def _sum_profiles_by_label(examples: DataFrame, dimensions: int) -> DataFrame:
    """Sum the profiles for each ``label`` into a ``vector``, with the total weight appended."""

    def sum_partition(batches: Batches) -> Batches:
        totals = {}
        for chunk in chunks(batches):
            vectors = np.column_stack(_normalized_profiles(chunk["text"], dimensions))
            vectors = np.rint(vectors * _FIXED_POINT_SCALE).astype(np.int64)
            for label, vector in zip(chunk["label"].to_pylist(), vectors):
                totals[label] = totals.get(label, 0) + vector
        for label, vector in totals.items():
            if vector.any():
                yield pa.record_batch({"label": [label], "vector": [vector]})

    return (
        examples.mapInArrow(sum_partition, "label string, vector array<bigint>")
        .select("label", posexplode("vector").alias("place", "value"))
        .groupBy("label", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("label")
        .agg(
            sort_array(collect_list(struct("place", "value")))["value"].alias("vector")
        )
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype (mean trigram vector) per language, sorted by language name."""

    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        label_column: str = "lang",
        dimensions: int = 2048,
        texts_per_language: int = 5000,
    ) -> "LanguageProfiles":
        """Fit prototypes on the full text of rows that have a label and at least one letter.

        Languages with more than ``texts_per_language`` distinct texts are downsampled by hash to
        about that many. Exact duplicates and most near-duplicates count once, and profiles are
        normalized, so neither repeated nor long texts can dominate a prototype. Other columns are
        ignored. If no rows qualify, the model has no languages.
        """
        labelled_df = docs.select(
            col(label_column).cast("string").alias("label"),
            text_or_empty(text_column).alias("text"),
        ).filter("label IS NOT NULL")
        with Workspace(
            docs.sparkSession, 2 * get_max_parallelism(docs.sparkSession)
        ) as workspace:
            examples = _deduplicate_by_fingerprint(
                workspace.store(_sample_per_language(labelled_df, texts_per_language))
            )
            label_rows = sorted(_sum_profiles_by_label(examples, dimensions).collect())
        sums = np.array([row.vector for row in label_rows], float).reshape(
            -1, dimensions + 1
        )
        return cls([row.label for row in label_rows], sums[:, :-1] / sums[:, -1:])

    def predict(self, text: Column | str) -> Column:
        """Classify each text, returning a struct of ``language``, ``score`` and ``likeness``.

        ``score`` is the cosine similarity, floored at 0. Since it grows with text length,
        ``likeness`` adds two standard errors and divides by the similarity expected for a text in
        that language with the same number of trigrams. It is about 1 or more for a correct match.

        Ties go to the first language by name. The result is ``und``, with both values 0, if the
        text is null or has no letters, or if the model has no languages. The full text is used
        regardless of length and other columns are ignored, so duplicate rows get identical results.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        dimensions = self.prototypes.shape[1]
        norms = np.append(np.linalg.norm(self.prototypes, axis=1), 0)
        # Trigram sampling noise and the random letter vectors both add to the standard error.
        std_errors = np.sqrt((norms**2 + 1) / dimensions)

        def predict_chunk(texts: pa.Array) -> pa.Array:
            profiles, weights = _normalized_profiles(texts, dimensions)
            similarities = np.full((len(texts), len(labels)), -np.inf)
            similarities[:, :-1] = profiles @ self.prototypes.T / norms[:-1]
            label_ids = np.where(
                weights > 0, similarities.argmax(axis=1), len(labels) - 1
            )
            scores = similarities.max(axis=1).clip(0, 1).round(12)
            expected = np.minimum(weights * norms[label_ids], 1)
            likeness = (scores + 2 * std_errors[label_ids]) / np.where(
                expected > 0, expected, np.inf
            )
            fields = [labels.take(label_ids), scores, likeness]
            return pa.StructArray.from_arrays(fields, ["language", "score", "likeness"])

        output_schema = "language string, score double, likeness double"
        return map_chunks(text_or_empty(text), predict_chunk, output_schema)

    def keep_identified(
        self,
        docs: DataFrame,
        text_column: str = "text",
        min_score: float | None = None,
        min_likeness: float = 0.6,
    ) -> DataFrame:
        """Filter to rows whose text matches one of the model's languages, leaving them unchanged.

        ``min_score`` defaults to twice the standard deviation of the cosine similarity between
        unrelated vectors, which rejects unseen scripts. ``min_likeness`` rejects unseen languages
        in a known script. When these checks are uninformative, because the text is only a word or
        two or the model has no languages, any row containing a letter is kept.
        """
        if not self.languages:
            return docs.filter(text_or_empty(text_column).rlike(r"\p{L}"))
        if min_score is None:
            min_score = 2 / self.prototypes.shape[1] ** 0.5
        prediction = self.predict(text_column)
        is_confident = (prediction["score"] >= min_score) & (
            prediction["likeness"] >= min_likeness
        )
        is_too_short = length(text_column) < MIN_JUDGED_LENGTH
        return docs.filter(
            (prediction["language"] != UNDETERMINED) & (is_confident | is_too_short)
        )

"""Text scoring with a class-based bigram language model (Brown et al., 1992).

A word's probability is P(class | previous class) * P(word | class), with classes learned by exchange
clustering. Each word that reaches a minimum count is its own clustering unit. Rarer words have too
few neighbours for that, so they share a unit per suffix bucket, which also gives out-of-vocabulary
words a class. Exact counts are kept for every word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    conv,
    count,
    explode,
    inline,
    lag,
    lead,
    least,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    right,
    struct,
    when,
)

from matchform.llm.arrays import (
    Batches,
    chunks,
    limit_arrow_batch_size,
    map_chunks,
    to_binary_array,
    split_words,
    to_ragged_array,
)
from matchform.llm.columns import text_or_empty
from matchform.llm.joins import Lookup
from matchform.llm.word_classes import (
    COUNTS_SCHEMA,
    Grid,
    cluster_units,
    count_pairs,
    build_neighbour_table,
)
from matchform.operators.numbering import number_rows
from matchform.sources.scratch import Workspace, materialize

# Maximum number of words to broadcast. Counts and classes for the rest are looked up with a join.
MAX_BROADCAST_WORDS = 1 << 20
# A word's suffix bucket is its trailing bytes, read as an integer, modulo this prime.
SUFFIX_BUCKETS = 1021
SUFFIX_BYTES = 4
# Additive smoothing applied to every word in a class, and to one unknown word.
PSEUDO_COUNT = 0.5

# A task aggregates its buffered word counts at this size, and flushes them if most rows remain.
_MAX_PENDING_COUNTS = 400_000
# Longer words are replaced by a digest followed by their suffix.
_MAX_WORD_LENGTH = 40
# Every chunk is probed with the whole broadcast vocabulary, so use larger chunks than usual.
_LOOKUP_BYTES = 2 << 20


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the dictionary of distinct tokens, each token's index into it, and per-text offsets.

    An empty token is appended to every text as the end-of-text marker.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    data, bounds = to_ragged_array(words)
    tokens = to_binary_array(
        data, np.insert(bounds, offsets[1:], bounds[offsets[1:]])
    ).dictionary_encode()
    dictionary = tokens.dictionary
    is_long = pc.greater(pc.binary_length(dictionary), _MAX_WORD_LENGTH)
    hashed_words = [
        b" " + sha256(w).digest() + w[-SUFFIX_BYTES:]
        for w in dictionary.filter(is_long).tolist()
    ]
    dictionary = pc.replace_with_mask(
        dictionary, is_long, pa.array(hashed_words, pa.binary())
    )
    return dictionary, tokens.indices.to_numpy(), offsets + np.arange(len(offsets))


def _lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in the large ``vocabulary``, or -1. Only ``words`` is hash-indexed."""
    words = words.dictionary_encode()
    matches = pc.index_in(vocabulary, words.dictionary).fill_null(-1).to_numpy()
    vocab_indices = np.full(len(words.dictionary), -1)
    vocab_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return vocab_indices[words.indices.to_numpy()]


def words_to_unit_ids(
    words: pa.Array, clustered_words: pa.Array, num_non_broadcast: int = 0
) -> np.ndarray:
    """Map words to unit ids, falling back to the suffix bucket if not in ``clustered_words``.

    Id 0 is end-of-text, then ``clustered_words``, ``num_non_broadcast`` more words, and the buckets.
    """
    data, bounds = to_ragged_array(words)
    lengths = np.diff(bounds)
    suffixes = np.zeros(len(words), np.int64)
    for i in range(SUFFIX_BYTES):
        has_byte = lengths > i
        suffixes[has_byte] |= (
            data[bounds[1:][has_byte] - 1 - i].astype(np.int64) << 8 * i
        )
    indices = _lookup_word_indices(words, clustered_words)
    fallback = len(clustered_words) + num_non_broadcast + suffixes % SUFFIX_BUCKETS
    return (1 + np.where(indices >= 0, indices, fallback)) * (lengths > 0)


def _suffix_bucket(word_column: str) -> Column:
    return (
        conv(right(F.hex(word_column), lit(2 * SUFFIX_BYTES)), 16, 10).cast("long")
        % SUFFIX_BUCKETS
    )


def _count_words(batches: Batches) -> Batches:
    def aggregate_counts(partial_counts: list[pa.RecordBatch]) -> pa.RecordBatch:
        words, counts = pa.concat_batches(partial_counts).columns
        words = words.dictionary_encode()
        totals = np.bincount(words.indices, counts).astype(np.int64)
        return pa.record_batch({"word": words.dictionary, "count": totals})

    pending = []
    for chunk in chunks(batches):
        dictionary, indices, _ = tokenize(chunk["text"])
        pending.append(
            pa.record_batch({"word": dictionary, "count": np.bincount(indices)})
        )
        if sum(map(len, pending)) >= _MAX_PENDING_COUNTS:
            pending = [aggregate_counts(pending)]
            if len(pending[0]) > 0.6 * _MAX_PENDING_COUNTS:
                yield pending.pop()
    if pending:
        yield aggregate_counts(pending)


def _frequent_words(vocabulary_df: DataFrame) -> tuple[pa.Table, int]:
    """Return the words to broadcast, sorted by unit with nulls last, and the total vocabulary size.

    The count threshold is the smallest power of two that keeps at most ``MAX_BROADCAST_WORDS``.
    """
    histogram = vocabulary_df.groupBy(length(F.bin("count"))).agg(count("*")).collect()
    vocab_size, min_count = 0, 1
    for bit_length, num_words in sorted(histogram, reverse=True):
        vocab_size += num_words
        if vocab_size > MAX_BROADCAST_WORDS:
            min_count = max(min_count, 1 << bit_length)
    frequent_words = vocabulary_df.filter(col("count") >= min_count).toArrow()
    return frequent_words.sort_by("unit").combine_chunks(), vocab_size


def _store_bigrams(
    workspace: Workspace, texts_df: DataFrame, vocabulary_df: DataFrame, grid: Grid
) -> DataFrame:
    """Store the neighbour table of all units, using joins for bigrams the broadcast can't resolve."""
    frequent_words, num_clustered = _frequent_words(
        vocabulary_df.filter("unit IS NOT NULL")
    )
    broadcast_words = texts_df.sparkSession.sparkContext.broadcast(
        frequent_words["word"]
    )
    num_non_broadcast = num_clustered - len(frequent_words)

    def resolve_units(batches: Batches) -> Iterator[tuple]:
        for chunk in chunks(batches, _LOOKUP_BYTES):
            dictionary, indices, _ = tokenize(chunk["text"])
            units = words_to_unit_ids(
                dictionary, broadcast_words.value, num_non_broadcast
            )[indices]
            is_resolved = (units <= num_clustered) | (not num_non_broadcast)
            yield dictionary, indices, units, is_resolved & np.roll(is_resolved, 1)

    def count_resolved_pairs(batches: Batches) -> Batches:
        pairs = (
            (np.roll(units, 1)[is_resolved], units[is_resolved])
            for *_, units, is_resolved in resolve_units(batches)
        )
        return count_pairs(pairs, grid)

    def emit_unresolved_pairs(batches: Batches) -> Batches:
        for dictionary, indices, _, is_resolved in resolve_units(batches):
            words = [
                dictionary.take(side[~is_resolved])
                for side in (np.roll(indices, 1), indices)
            ]
            yield pa.record_batch(words, names=["word", "other"])

    def count_joined_pairs(batches: Batches) -> Batches:
        pairs = (
            (batch["first"].to_numpy(), batch["unit"].to_numpy()) for batch in batches
        )
        return count_pairs(pairs, grid)

    counts_df = texts_df.mapInArrow(count_resolved_pairs, COUNTS_SCHEMA)
    if num_non_broadcast:
        fallback_unit = when(
            length("word") > 0, 1 + num_clustered + _suffix_bucket("word")
        ).otherwise(0)
        unit_lookup = vocabulary_df.withColumn("unit", coalesce("unit", fallback_unit))
        unit_lookup = Lookup.store(
            workspace, unit_lookup.withColumnRenamed("count", "uses"), "word"
        )
        pairs_df = unit_lookup.attach_to(
            texts_df.mapInArrow(emit_unresolved_pairs, "word binary, other binary"),
            "other",
        )
        pairs_df = pairs_df.selectExpr(
            "unit AS first", "other AS word", "word AS other"
        )
        pairs_df = unit_lookup.attach_to(pairs_df, "other").select("first", "unit")
        counts_df = counts_df.unionByName(
            pairs_df.mapInArrow(count_joined_pairs, COUNTS_SCHEMA)
        )
    neighbours_df = workspace.store(build_neighbour_table(counts_df, grid))
    broadcast_words.destroy()
    return neighbours_df


@dataclass(frozen=True)
class ClassModel:
    """A fitted class bigram model. ``vocabulary`` stores every ``word`` with its ``count``.

    Its ``unit`` column indexes ``classes`` for individually clustered words and is null otherwise.
    """

    vocabulary: DataFrame
    classes: np.ndarray
    transitions: np.ndarray
    words_per_class: np.ndarray

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        text_column: str = "text",
        class_count: int = 32,
        sweeps: int = 8,
        min_count: int = 10,
    ) -> "ClassModel":
        """Fit the model on the full text of every row, including duplicates. Null counts as empty.

        Words seen at least ``min_count`` times are clustered individually, in ``sweeps`` passes
        over the stored bigram counts. Ties are broken by word sort order and by lowest class id.
        """
        if class_count < 1:
            raise ValueError("Needs a class")
        limit_arrow_batch_size(docs_df.sparkSession)
        texts_df = docs_df.select(text_or_empty(text_column).alias("text"))
        counts_df = texts_df.mapInArrow(_count_words, "word binary, count bigint")
        counts_df = materialize(
            counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        )
        is_word = length("word") > 0
        is_common = is_word & (col("count") >= min_count)
        common_df = counts_df.filter(is_common).withColumn("rarity", -col("count"))
        common_df = number_rows(common_df, ["rarity", "word"], "unit", start=1).drop(
            "rarity"
        )
        rare_df = counts_df.filter(~is_common)
        vocabulary_df = common_df.unionByName(rare_df, allowMissingColumns=True)

        num_clustered = common_df.count()
        num_units = 1 + num_clustered + SUFFIX_BUCKETS
        max_pairs = counts_df.agg(F.sum(least("count", lit(num_units)))).first()[0]
        grid = Grid.holding(num_units, max_pairs or 0)
        with Workspace(docs_df.sparkSession) as workspace:
            neighbours_df = _store_bigrams(workspace, texts_df, vocabulary_df, grid)
            classes, transitions = cluster_units(
                neighbours_df, grid, class_count, sweeps
            )

        words_per_unit = np.append(np.ones(1 + num_clustered), np.zeros(SUFFIX_BUCKETS))
        for bucket, num_words in (
            rare_df.filter(is_word).groupBy(_suffix_bucket("word")).count().collect()
        ):
            words_per_unit[1 + num_clustered + bucket] = num_words
        words_per_class = np.bincount(classes, words_per_unit, class_count + 1)
        return cls(vocabulary_df, classes, transitions, words_per_class)

    @cached_property
    def clustered(self) -> pa.Array:
        """The individually clustered words in unit order, collected to the driver for inspection."""
        words = self.vocabulary.filter("unit IS NOT NULL").toArrow()
        return words.sort_by("unit")["word"].combine_chunks()

    def _log_steps(self) -> np.ndarray:
        """Return the log10 probability of each class transition followed by an unknown word.

        Transitions are smoothed towards the class priors. The end-of-text token has its own class.
        """
        class_totals = self.transitions.sum(axis=1)
        priors = (class_totals + 1) / (class_totals + 1).sum()
        transition_probs = (self.transitions + len(class_totals) * priors) / (
            class_totals[:, None] + len(class_totals)
        )
        unknown_probs = PSEUDO_COUNT / (
            class_totals + PSEUDO_COUNT * (self.words_per_class + 1)
        )
        unknown_probs[0] = PSEUDO_COUNT / (class_totals[0] + PSEUDO_COUNT)
        return np.log10(transition_probs * unknown_probs)

    def _read(
        self,
        text: Column,
        broadcast_vocab: Broadcast,
        is_full_vocab: bool,
        num_non_broadcast: int,
    ) -> Column:
        """Compute partial scores from the broadcast vocabulary, listing unresolved words in ``rest``.

        If some clustered words weren't broadcast, ``spots`` holds each unresolved word's position
        and the classes assumed for it and for the previous and next tokens.
        """
        classes = self.classes
        log_probs = self._log_steps()
        num_broadcast = len(classes) - 1 - SUFFIX_BUCKETS - num_non_broadcast

        def score_chunk(texts: pa.Array) -> pa.Array:
            dictionary, indices, offsets = tokenize(texts)
            words = broadcast_vocab.value["word"]
            vocab_indices = _lookup_word_indices(dictionary, words)
            counts = np.zeros(len(dictionary))
            counts[vocab_indices >= 0] = broadcast_vocab.value["count"].to_numpy()[
                vocab_indices[vocab_indices >= 0]
            ]
            token_classes = classes[
                words_to_unit_ids(dictionary, words[:num_broadcast], num_non_broadcast)
            ][indices]
            per_token = {
                "n_known": (counts > 0).astype(np.int64)[indices],
                "base_score": np.log10(1 + counts)[indices],
                "score": np.log10(1 + counts / PSEUDO_COUNT)[indices],
            }
            per_token["score"] += log_probs[np.roll(token_classes, 1), token_classes]
            sums = [
                np.add.reduceat(values, offsets[:-1]) for values in per_token.values()
            ]

            def group_by_text(positions: np.ndarray, values: pa.Array) -> pa.Array:
                bounds = np.searchsorted(positions, offsets).astype(np.int32)
                return pa.ListArray.from_arrays(bounds, values)

            unresolved = np.flatnonzero(
                (per_token["n_known"] == 0) & (not is_full_vocab)
            )
            to_correct = unresolved if num_non_broadcast else unresolved[:0]
            contexts = [
                to_correct,
                *(
                    token_classes.take(to_correct + shift, mode="wrap")
                    for shift in (-1, 0, 1)
                ),
            ]
            contexts = pa.StructArray.from_arrays(
                [values.astype(np.int32) for values in contexts],
                ["at", "before", "assumed", "after"],
            )
            list_fields = group_by_text(
                unresolved, dictionary.take(indices[unresolved])
            ), group_by_text(to_correct, contexts)
            fields = [np.diff(offsets), *list_fields, *sums]
            return pa.StructArray.from_arrays(
                fields, ["n_tokens", "rest", "spots", *per_token]
            )

        schema = (
            "n_tokens long, rest array<binary>,"
            " spots array<struct<at int, before int, assumed int, after int>>,"
            " n_known long, base_score double, score double"
        )
        return map_chunks(text, score_chunk, schema, max_bytes=_LOOKUP_BYTES)

    def _with_own_classes(
        self, workspace: Workspace, partial_df: DataFrame, word_lookup: Lookup
    ) -> DataFrame:
        """Correct the scores for transitions to and from clustered words that weren't broadcast."""
        classes = self.classes
        log_probs = self._log_steps()

        @arrow_udf("double")
        def compute_correction(contexts: pa.Array) -> pa.Array:
            columns = {
                field.name: np.asarray(contexts.field(field.name))
                for field in contexts.type
            }
            actual_class = classes[columns["unit"]]
            assumed_class = columns["assumed"]
            next_class = columns["after"]
            prev_class = np.where(
                columns["previous"] > 0, classes[columns["previous"]], columns["before"]
            )
            incoming_delta = (
                log_probs[prev_class, actual_class]
                - log_probs[columns["before"], assumed_class]
            )
            outgoing_delta = (
                log_probs[actual_class, next_class]
                - log_probs[assumed_class, next_class]
            )
            # When two such words are adjacent, only the second corrects the transition between them.
            return pa.array(incoming_delta + outgoing_delta * (columns["next"] == 0))

        unit_lookup = Lookup.store(
            workspace, word_lookup.table.filter("unit IS NOT NULL"), "word"
        )
        contexts_df = partial_df.select("row", inline(arrays_zip("rest", "spots")))
        contexts_df = unit_lookup.attach_to(
            contexts_df.selectExpr("row", "rest AS word", "spots.*"), "row"
        )
        window = Window.partitionBy("row").orderBy("at")
        for name, shift in (("previous", lag), ("next", lead)):
            is_adjacent = F.abs(shift("at").over(window) - col("at")) == 1
            adjacent_unit = when(is_adjacent, shift("unit").over(window)).otherwise(0)
            contexts_df = contexts_df.withColumn(name, adjacent_unit)
        correction = compute_correction(
            struct("before", "assumed", "after", "previous", "unit", "next")
        )
        corrections_df = (
            contexts_df.withColumn("gain", correction)
            .groupBy("row")
            .agg(F.sum("gain").alias("gain"))
        )
        corrected_score = col("score") + coalesce("gain", lit(0))
        return partial_df.join(corrections_df, "row", "left").withColumn(
            "score", corrected_score
        )

    def score(
        self, docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Score each text in full. Tokens are its ASCII-lowercased words plus an end-of-text token.

        Returns the id, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, the log10
        probabilities ``base_score`` (add-one unigrams) and ``score`` (this model), and this model's
        ``perplexity``. Null or empty text has only the end-of-text token. Duplicate rows and null
        ids are all scored, other columns are ignored, and empty input yields empty output. A model
        fitted on no rows treats every token as unknown and all classes as equally likely.
        """
        frequent_words, vocab_size = _frequent_words(self.vocabulary)
        train_tokens = int(self.transitions.sum())
        broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(
            frequent_words.drop_columns("unit")
        )
        num_non_broadcast = (
            len(self.classes)
            - 1
            - SUFFIX_BUCKETS
            - pc.count(frequent_words["unit"]).as_py()
        )
        sums = self._read(
            text_or_empty(text_column),
            broadcast_vocab,
            len(frequent_words) == vocab_size,
            num_non_broadcast,
        )
        partial_df = docs_df.select(col(id_column).alias("id"), sums.alias("sums"))

        with Workspace(docs_df.sparkSession) as workspace:
            row_id = monotonically_increasing_id().alias("row")
            partial_df = workspace.store(partial_df.select(row_id, "id", "sums.*"))
            broadcast_vocab.destroy()
            unresolved_df = partial_df.select("row", explode("rest").alias("word"))
            lookup_keys_df = unresolved_df.groupBy("word").agg(count("*").alias("uses"))
            word_lookup = Lookup.store(
                workspace, lookup_keys_df.join(self.vocabulary, "word", "left"), "word"
            )
            deltas = struct(
                count("count").alias("n_known"),
                F.sum(log10(1 + col("count"))).alias("base_score"),
                F.sum(log10(1 + col("count") / PSEUDO_COUNT)).alias("score"),
            )
            deltas = (
                word_lookup.attach_to(unresolved_df, "row")
                .groupBy("row")
                .agg(deltas.alias("gains"))
            )
            if num_non_broadcast:
                partial_df = self._with_own_classes(workspace, partial_df, word_lookup)
            n_known, base_score, score = (
                col(name) + coalesce(f"gains.{name}", lit(0))
                for name in ("n_known", "base_score", "score")
            )
            log_normalizer = col("n_tokens") * log10(lit(train_tokens + vocab_size + 1))
            scored_df = partial_df.join(deltas, "row", "left").select(
                col("id").alias(id_column),
                "n_tokens",
                n_known.alias("n_known"),
                lit(train_tokens).cast("long").alias("train_tokens"),
                (base_score - log_normalizer).alias("base_score"),
                score.alias("score"),
                F.pow(10, -score / col("n_tokens")).alias("perplexity"),
            )
            return materialize(scored_df)

"""License detection by exact phrase matching and template token containment in text blocks."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from matchform.llm.arrays import (
    map_chunks,
    sizes_to_offsets,
    offsets_to_row_indices,
    split_words,
)
from matchform.llm.columns import text_or_empty
from matchform.llm.containment import containment_join
from matchform.llm.license_templates import PHRASES, TEMPLATES
from matchform.sources.scratch import materialize

LabelledTexts = Sequence[tuple[str, str]]

_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
# Split after sentence-ending lines or at blank lines, so a line-wrapped notice stays in one block.
_BLOCK_END = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?][ \r]\n)|[ \t\r]*\n)")
_SCAN_SCHEMA = (
    "n_words bigint, places array<struct<word bigint, label string>>, "
    "blocks array<struct<first_word bigint, block_words bigint, tokens array<int>>>"
)


@dataclass(frozen=True)
class LicenseScan:
    """Results of a license scan. Word positions are zero-based within each document.

    ``blocks`` has one row per matching (block, template) pair: the id, ``first_word``,
    ``block_words``, ``template`` (an index into the template list), ``label`` and ``containment``.

    ``documents`` has one row per input row: the id, ``n_words``, ``places`` (phrase matches as
    word position and label), the sorted ``labels`` of phrase and block matches, and ``score``,
    the highest containment of any matching template, or 0 if none matches.
    """

    blocks: DataFrame
    documents: DataFrame


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts.cast(pa.string())), _IS_WORD_BYTE)


def _group_into_lists(row_indices: np.ndarray, num_rows: int, values) -> pa.Array:
    """Group values into one list per row. The values must already be sorted by row index."""
    offsets = sizes_to_offsets(np.bincount(row_indices, minlength=num_rows)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, values)


@dataclass(frozen=True)
class _TextScanner:
    """Extracts phrase matches and each block's set of template tokens from texts."""

    # Template words come first, followed by words that appear only in phrases.
    vocabulary: pa.Array
    template_words: int
    phrases: list[tuple[str, list[int]]]

    def __call__(self, texts: pa.Array) -> pa.Array:
        blocks = pa.array(
            [_BLOCK_END.split(text) for text in texts.cast(pa.binary()).to_pylist()]
        )
        words, block_offsets = _tokenize(blocks.flatten())
        tokens = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        text_offsets = block_offsets[blocks.offsets.to_numpy()]
        fields = [
            np.diff(text_offsets),
            self._places(tokens, text_offsets),
            self._sets(
                tokens,
                block_offsets,
                offsets_to_row_indices(blocks.offsets.to_numpy()),
                text_offsets,
            ),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "places", "blocks"])

    def _places(self, tokens: np.ndarray, text_offsets: np.ndarray) -> pa.Array:
        text_indices = offsets_to_row_indices(text_offsets)
        hits = [np.zeros((0, 2), np.int64)]
        for phrase_id, (_, phrase) in enumerate(self.phrases):
            starts = np.flatnonzero(tokens == phrase[0])
            starts = starts[
                starts + len(phrase) <= text_offsets[text_indices[starts] + 1]
            ]
            for offset, token in enumerate(phrase):
                starts = starts[tokens[starts + offset] == token]
            hits.append(np.column_stack([starts, np.full(len(starts), phrase_id)]))
        starts, phrase_ids = np.unique(np.concatenate(hits), axis=0).T
        labels = pa.array([label for label, _ in self.phrases], pa.string()).take(
            phrase_ids
        )
        fields = [starts - text_offsets[text_indices[starts]], labels]
        matches = pa.StructArray.from_arrays(fields, ["word", "label"])
        return _group_into_lists(text_indices[starts], len(text_offsets) - 1, matches)

    def _sets(self, tokens, block_offsets, block_to_text, text_offsets) -> pa.Array:
        in_template = (tokens >= 0) & (tokens < self.template_words)
        keys = (
            offsets_to_row_indices(block_offsets)[in_template] * self.template_words
            + tokens[in_template]
        )
        block_ids, token_ids = np.divmod(np.unique(keys), self.template_words)
        block_ids, row_indices = np.unique(block_ids, return_inverse=True)
        fields = [
            block_offsets[block_ids] - text_offsets[block_to_text[block_ids]],
            np.diff(block_offsets)[block_ids],
            _group_into_lists(row_indices, len(block_ids), token_ids.astype(np.int32)),
        ]
        token_sets = pa.StructArray.from_arrays(
            fields, ["first_word", "block_words", "tokens"]
        )
        return _group_into_lists(
            block_to_text[block_ids], len(text_offsets) - 1, token_sets
        )


def _drop_subsumed_matches(matches: DataFrame) -> DataFrame:
    """Drop matches whose template is a proper subset of one that fully matches the same block.

    For example, "CC BY-NC" contains every token of "CC BY" but doesn't grant that license.
    """
    match = struct("template", "inside", "label", "containment")
    by_block = matches.groupBy("row", "first_word").agg(
        collect_list(match).alias("found")
    )
    is_subsumed = (
        "exists(found, b -> array_contains(a.inside, b.template) AND b.containment = 1)"
    )
    return by_block.selectExpr("row", f"inline(filter(found, a -> NOT {is_subsumed}))")


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.9,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LicenseScan:
    """Scan full documents for ``templates`` and ``phrases``, both given as (label, text) pairs.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.
    A block matches a template if it contains at least a ``threshold`` fraction of the template's
    distinct words, in any order.

    Null or empty texts have no words and no matches. Rows are scanned independently, so null and
    duplicate ids are preserved. Other columns are ignored, and empty input gives empty output.
    """
    vocabulary: dict[bytes, int] = {}

    def encode(text: str) -> list[int]:
        words = _tokenize(pa.array([text]))[0].to_pylist()
        if not words:
            raise ValueError(f"{text!r} has no words")
        return [vocabulary.setdefault(word, len(vocabulary)) for word in words]

    token_sets = [set(encode(text)) for _, text in templates]
    num_template_words = len(vocabulary)
    encoded_phrases = [(label, encode(text)) for label, text in phrases]
    scanner = _TextScanner(
        pa.array(list(vocabulary), pa.binary()), num_template_words, encoded_phrases
    )
    scanned = docs.select(
        col(id_column).alias("id"),
        map_chunks(text_or_empty(text_column), scanner, _SCAN_SCHEMA).alias("read"),
    )
    scanned = materialize(
        scanned.select(monotonically_increasing_id().alias("row"), "id", "read.*")
    )

    template_metadata = {
        "template": range(len(token_sets)),
        "label": [label for label, _ in templates],
        "inside": [
            [i for i, other in enumerate(token_sets) if tokens < other]
            for tokens in token_sets
        ],
    }
    template_metadata = docs.sparkSession.createDataFrame(
        pa.table(template_metadata), "template int, label string, inside array<int>"
    )
    matches = containment_join(
        scanned.select("row", "id", inline("blocks")), token_sets, threshold
    )
    matches = matches.join(broadcast(template_metadata), "template")

    summaries = (
        _drop_subsumed_matches(matches)
        .groupBy("row")
        .agg(collect_set("label").alias("matched"), F.max("containment").alias("score"))
    )
    labels = array_union(col("places.label"), coalesce("matched", array()))
    doc_id = col("id").alias(id_column)
    return LicenseScan(
        matches.select(
            doc_id, "first_word", "block_words", "template", "label", "containment"
        ),
        scanned.join(summaries, "row", "left").select(
            doc_id,
            "n_words",
            "places",
            sort_array(labels).alias("labels"),
            coalesce("score", lit(0.0)).alias("score"),
        ),
    )

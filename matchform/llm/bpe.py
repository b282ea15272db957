"""Byte-level BPE encoding and decoding by forced-boundary splitting.

No token can span a byte pair that occurs in no vocabulary entry, so every such pair is a guaranteed
token boundary, like the pre-tokenizer's word boundaries. The fragments between boundaries are encoded
independently and their ids concatenated. Fragments are short and often repeat, so each task
deduplicates and caches them, applying merges to all cache misses in one batch.
"""

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit
from tokenizers import Regex, normalizers

from matchform.llm.arrays import (
    MemoizedFunction,
    code_points,
    concatenate_rows,
    map_chunks,
    offsets_to_row_indices,
    to_binary_array,
    to_ragged_array,
)
from matchform.llm.columns import text_or_empty
from matchform.llm.merges import ID_BYTES, ID_TYPE, Merges, bytes_to_unicode

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Contraction suffixes (after the apostrophe) that the pre-tokenizer treats as separate words.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _character_categories() -> np.ndarray:
    """Return the category of every code point, using the ``tokenizers`` library's Unicode tables."""
    all_characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    categories = np.full(0x110000, _OTHER, np.uint8)
    for category, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        members = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_characters
        )
        categories[list(map(ord, members))] = category
    return categories


def _require_plain_byte_level(spec: dict) -> None:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        spec["normalizer"]
        or (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers without a normalizer are supported"
        )


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer whose encoding and decoding match the ``tokenizers`` library."""

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: Merges
    special_ids: dict[bytes, int]
    inside_a_token: np.ndarray
    character_kinds: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a tokenizer from its JSON file. Executors don't need access to the file."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(spec)
        vocabulary = spec["model"]["vocab"]
        byte_decoder = {
            ord(character): byte for byte, character in enumerate(bytes_to_unicode())
        }
        ids = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocabulary.items()
        }
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in [*ids.items(), *special_ids.items()]
        }
        tokens = pa.array(
            [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)]
        )

        data, offsets = to_ragged_array(tokens)
        same_token = np.diff(offsets_to_row_indices(offsets)) == 0
        pair_in_vocabulary = np.zeros((256, 256), bool)
        pair_in_vocabulary[data[:-1][same_token], data[1:][same_token]] = True

        return cls(
            tokens=tokens,
            byte_ids=np.array([ids[bytes([byte])] for byte in range(256)]),
            merges=Merges.from_model(spec["model"]),
            special_ids=special_ids,
            inside_a_token=pair_in_vocabulary,
            character_kinds=_character_categories(),
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids packed as ``ID_TYPE``. Null or empty text yields no ids.

        Special tokens in the text are recognized, but none are added. Merge ties are broken
        leftmost first, and text is never truncated. Rows are encoded independently, so duplicates
        get identical ids, other columns have no effect, and empty input yields empty output.
        """
        encode_fragments = MemoizedFunction(self.merge)

        def encode_chunk(texts: pa.Array) -> pa.Array:
            fragments, offsets = self.fragments(texts)
            return concatenate_rows(encode_fragments(fragments), offsets)

        return map_chunks(text_or_empty(text), encode_chunk, "binary")

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to text, keeping special tokens. Null is treated as empty.

        Out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        tokens = pa.concat_arrays([self.tokens, pa.array([b""])])

        def decode_chunk(packed_ids: pa.Array) -> pa.Array:
            token_ids, offsets = to_ragged_array(packed_ids, ID_TYPE)
            texts = concatenate_rows(
                tokens.take(np.minimum(token_ids, len(tokens) - 1)), offsets
            )
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

        return map_chunks(coalesce(ids, lit(b"")), decode_chunk, "string")

    def fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at guaranteed token boundaries; return the fragments and per-text offsets."""
        data, offsets = to_ragged_array(texts)
        special_spans = self._special_spans(data, offsets)
        is_segment_start = np.zeros(len(data) + 1, bool)
        is_segment_start[offsets] = is_segment_start[special_spans.ravel()] = True

        is_boundary = is_segment_start.copy()
        is_boundary[1:-1] |= ~self.inside_a_token[data[:-1], data[1:]]
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        is_boundary[
            char_starts[
                self._word_starts(code_points(texts)[0], is_segment_start[char_starts])
            ]
        ] = True
        for start, stop in special_spans:
            is_boundary[start + 1 : stop] = False
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        text_bounds = zip(offsets[:-1], offsets[1:])
        spans = [
            match.span()
            for bounds in text_bounds
            for match in pattern.finditer(data.data, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _word_starts(
        self, characters: np.ndarray, is_segment_start: np.ndarray
    ) -> np.ndarray:
        """Return a mask of word starts. Preceding context is ignored at each ``is_segment_start``.

        A word is a contraction, or a run of one character category with an optional leading space.
        """
        categories = self.character_kinds[characters]
        is_start = np.append(is_segment_start, True)
        is_start[1:-1] |= categories[1:] != categories[:-1]
        last_spaces = np.flatnonzero(
            (categories[:-1] == _SPACE)
            & (categories[1:] != _SPACE)
            & ~is_segment_start[1:]
        )
        is_start[last_spaces] = True
        is_start[last_spaces[characters[last_spaces] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero((characters == ord("'")) & is_start[:-1])
        lookahead = np.append(np.where(is_segment_start, 0, characters), [0, 0])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[lookahead[matches + offset] == letter]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start[:-1]

    def merge(self, fragments: pa.Array) -> pa.Array:
        """Encode each fragment as packed token ids, using its special token id or BPE merges."""
        data, offsets = to_ragged_array(fragments)
        special_indices = pc.index_in(
            fragments, pa.array(list(self.special_ids), pa.binary())
        )
        packed_special_ids = [
            token_id.to_bytes(ID_BYTES, "little")
            for token_id in self.special_ids.values()
        ]
        merged = self.merges.apply(self.byte_ids[data], offsets)
        return pc.coalesce(
            pa.array(packed_special_ids, pa.binary()).take(special_indices), merged
        )

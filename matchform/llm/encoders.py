"""Text encoders that produce packed token ids matching the ``tokenizers`` library.

Any tokenizer file is supported. Tokenizers that mark word ends and drop whitespace encode words
independently, so each task encodes a distinct word only once and merges plain words in batches.
"""

import json
import re
import string
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from matchform.llm.arrays import (
    MemoizedFunction,
    concatenate_rows,
    sizes_to_offsets,
    to_binary_array,
    split_words,
    to_ragged_array,
)
from matchform.llm.merges import ID_TYPE, Merges, bytes_to_unicode

Encoder = Callable[[pa.Array], pa.Array]

# The normalizer and pre-tokenizer configuration required for word-by-word encoding.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# The steps above only lowercase these Latin and Cyrillic letters and never split a run of them.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-įı-žЀ-џ]+$"


class _LibraryEncoder:
    """Encodes whole texts with ``tokenizers``. Sent to executors as JSON and parsed on first use."""

    def __init__(self, spec_json: str):
        self._spec = spec_json

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._spec)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def __call__(self, texts: pa.Array) -> pa.Array:
        dict_encoded = texts.cast(pa.string()).dictionary_encode()
        unique_texts = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in unique_texts
        ]
        packed_ids = to_binary_array(
            np.fromiter(chain(*ids), ID_TYPE), sizes_to_offsets(list(map(len, ids)))
        )
        return packed_ids.take(dict_encoded.indices)


def _splits_into_words(spec: dict) -> bool:
    model = spec["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    return (
        (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and bool(model.get("end_of_word_suffix"))
        and not any(model.get(option) for option in unsupported_options)
        and all(
            re.fullmatch(r"<\S*>", token["content"]) for token in spec["added_tokens"]
        )
    )


def _make_word_encoder(model: dict, library_encoder: Encoder) -> Encoder:
    merges = Merges.from_model(model)
    byte_ids, end_of_word_ids = (
        np.array(
            [model["vocab"][character + suffix] for character in bytes_to_unicode()]
        )
        for suffix in ("", model["end_of_word_suffix"])
    )

    def encode_plain_words(words: pa.Array) -> pa.Array:
        dict_encoded = pc.utf8_lower(words.cast(pa.string())).dictionary_encode()
        data, offsets = to_ragged_array(dict_encoded.dictionary)
        symbols = byte_ids[data]
        last_indices = offsets[1:][np.diff(offsets) > 0] - 1
        symbols[last_indices] = end_of_word_ids[data[last_indices]]
        return merges.apply(symbols, offsets).take(dict_encoded.indices)

    @MemoizedFunction
    def encode_words(words: pa.Array) -> pa.Array:
        trimmed = pc.ascii_rtrim(words.cast(pa.string()), string.punctuation)
        plain_lengths = pc.if_else(
            pc.match_substring_regex(trimmed, _PLAIN_WORD), pc.binary_length(trimmed), 0
        )
        data, offsets = to_ragged_array(words)
        parts = to_binary_array(
            data, np.sort(np.append(offsets, offsets[:-1] + plain_lengths.to_numpy()))
        )
        ids = encode_plain_words(parts[::2]), library_encoder(parts[1::2])
        return pc.binary_join_element_wise(*ids, b"")

    def encode(texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts)
        return concatenate_rows(encode_words(words), offsets)

    return encode


def load_encoder(tokenizer_path: str) -> Encoder:
    """Load an encoder with no added special tokens, truncation or padding. Executors need no file."""
    spec_json = Path(tokenizer_path).read_text(encoding="utf-8")
    spec = json.loads(spec_json)
    library_encoder = _LibraryEncoder(spec_json)
    return (
        _make_word_encoder(spec["model"], library_encoder)
        if _splits_into_words(spec)
        else library_encoder
    )

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchform.llm import queries
from matchform.llm.arrays import MemoizedFunction, concatenate_rows
from matchform.llm.bpe import ByteBpe
from matchform.llm.encoders import load_encoder
from matchform.llm.merges import ID_TYPE
from tests.llm.support import read_table_rows
from tests.support import make_df, to_sorted_tuples

# Edge cases for word boundaries, contractions and special tokens.
EDGE_CASE_FRAGMENTS = [
    *"' s t r e v l m d a S 1 ½ ! é 中 😀".split(),
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]
SPACES = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\u00a0", "\u3000", "\x00"]


@pytest.fixture(scope="module")
def vocabulary() -> ByteBpe:
    return ByteBpe.from_file(queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER))


def pack_ids(ids) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS + SPACES), max_size=30).map(
            "".join
        )
        | st.text("atin", min_size=40, max_size=120),
        min_size=1,
    )
)
def test_fragment_encoding_matches_full_text_encoding(vocabulary, library, texts):
    fragments, offsets = vocabulary.fragments(pa.array(texts))
    encoded = concatenate_rows(
        MemoizedFunction(vocabulary.merge)(fragments), offsets
    ).to_pylist()
    assert encoded == [
        pack_ids(library.encode(text, add_special_tokens=False).ids) for text in texts
    ]


def test_per_word_encoding_matches_reference_tokenizer():
    path = queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    rng = random.Random(0)
    fragments = [*EDGE_CASE_FRAGMENTS, *SPACES, *".,?Σ", "e\u0301", "Word", "ab" * 40]
    texts = [f"{c} a{c}. {c}B!? {c}" for c in map(chr, range(0x600))]
    texts += ["".join(rng.choices(fragments, k=size % 20)) for size in range(5000)]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert load_encoder(path)(pa.array(texts)).to_pylist() == [
        pack_ids(e.ids) for e in expected
    ]


def test_splits_word_at_byte_pair_absent_from_all_tokens(vocabulary):
    assert not any(b"qj" in token for token in vocabulary.tokens.to_pylist())
    assert vocabulary.fragments(pa.array(["Iraqjam"]))[0].to_pylist() == [
        b"Iraq",
        b"jam",
    ]


def test_round_trip_query_matches_reference_tokenizer(spark, corpus, library):
    expected = []
    for doc_id, text in read_table_rows(corpus, "documents", "doc_id", "text"):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert decoded == (text or "")
        digests = (
            sha256(data).hexdigest() for data in (pack_ids(ids), decoded.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert to_sorted_tuples(
        queries.token_round_trip(spark, corpus)
    ) == to_sorted_tuples(expected)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, vocabulary, library):
    rng = np.random.default_rng(0)
    id_lists = [
        rng.integers(0, upper_bound, 12).tolist() for upper_bound in (256, 60_000) * 50
    ] + [[50256], []]
    df = make_df(
        spark, "n int, ids binary", [*enumerate(map(pack_ids, id_lists)), (-1, None)]
    )
    expected = [
        (n, library.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(id_lists)
    ]
    assert to_sorted_tuples(
        df.select("n", vocabulary.decode("ids"))
    ) == to_sorted_tuples([*expected, (-1, "")])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(queries.resolve_tokenizer_path(queries.WORD_TOKENIZER))


def test_memoization_computes_each_key_once_until_cache_is_full():
    computed_keys = []

    def double_keys(keys: pa.Array) -> pa.Array:
        computed_keys.extend(keys.to_pylist())
        return pa.array([key * 2 for key in keys.to_pylist()])

    memoized = MemoizedFunction(double_keys, max_bytes=100)
    for keys in ([b"a", b"b", b"a"], [b"b", b"c" * 50], [b"a"]):
        assert memoized(pa.array(keys)).to_pylist() == [key * 2 for key in keys]
    assert computed_keys == [b"a", b"b", b"c" * 50, b"a"]

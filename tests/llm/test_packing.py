import zlib
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchform.llm import packing, queries
from matchform.llm.hilbert import hilbert_keys
from matchform.llm.packing import assemble_sequences, pack_documents
from tests.llm.made_up import random_text
from tests.llm.support import DOCS_SCHEMA, read_table_rows
from tests.support import make_df, to_sorted_tuples


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 1), (2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_fill_sequences_and_reconstruct_documents(spark, corpus):
    pieces = queries.build_training_pieces(queries.read_corpus(spark, corpus)).collect()
    reconstructed, position = [], 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, 2048)
        assert 0 < piece.length == len(piece.ids) // 4 <= 2048 - piece.offset
        assert piece.ids_crc32 == zlib.crc32(piece.ids)
        if piece.start == 0:
            reconstructed.append([piece.doc_id, piece.doc_tokens, b""])
        assert piece.start == len(reconstructed[-1][2]) // 4
        reconstructed[-1][2] += piece.ids
        position += piece.length

    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    expected = []
    for doc_id, text in read_table_rows(corpus, "documents", "doc_id", "text"):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, len(ids), np.array(ids, "<u4").tobytes()))
    assert to_sorted_tuples(reconstructed) == to_sorted_tuples(expected)


def test_packing_does_not_depend_on_partitioning(spark, small_dir, monkeypatch):
    expected = to_sorted_tuples(queries.packed_pieces(spark, small_dir))
    monkeypatch.setattr(packing, "RANGE_TOKENS", 9000)
    docs = queries.read_corpus(spark, small_dir).repartition(3)
    assert to_sorted_tuples(queries.build_training_pieces(docs).drop("ids")) == expected


def test_hilbert_order_groups_similar_documents(spark):
    languages = ["en", "de", "el"] * 60
    docs = make_df(
        spark,
        DOCS_SCHEMA,
        [(n, random_text(n, 300, lang)) for n, lang in enumerate(languages)],
    )
    first_pieces = (
        queries.build_training_pieces(docs)
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
    )
    ids, keys = zip(*first_pieces.select("doc_id", "hilbert_key").collect())
    assert list(keys) == sorted(keys)
    assert np.mean([languages[a] == languages[b] for a, b in zip(ids, ids[1:])]) > 0.85


def test_balances_duplicate_rows_across_partitions_by_token_count(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANGE_TOKENS", 400)
    rows = [(7, "same text")] * 800 + [(8, "long " * 99)] * 40
    pieces = queries.build_training_pieces(make_df(spark, DOCS_SCHEMA, rows))
    by_partition = pieces.selectExpr("spark_partition_id() AS task", "length").groupBy(
        "task"
    )
    assert (
        max(token_count for _, token_count in by_partition.sum("length").collect())
        < 620
    )


def test_sequences_are_assembled_and_padded(spark):
    path = queries.resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    a, b, c, d, e = Tokenizer.from_file(path).encode("a b c d e").ids
    docs = make_df(spark, DOCS_SCHEMA, [(1, "a b c d e"), (2, "a b c d e")])
    sequences = assemble_sequences(
        pack_documents(docs, path, 9, sequence_length=8), 7, 8
    )
    result = [
        (n, np.frombuffer(ids, "<u4").tolist(), *rest)
        for n, ids, *rest in to_sorted_tuples(sequences)
    ]
    assert result == [
        (0, [a, b, c, d, e, 9, a, b], 8, [0, 6]),
        (1, [c, d, e, 9, 7, 7, 7, 7], 4, [0]),
    ]

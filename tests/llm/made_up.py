"""Synthetic documents, pages and embeddings for tests, including edge cases."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """row id key record score kept rank host path block node digest label tokens ids count
    held_out keep_id start bucket read found guess vector _salt""".split()

SYLLABLES = {
    "en": "th er an ing the ou st".split(),
    "de": "sch ung ein ber ü keit zu".split(),
    "el": "κα λο με τι σο πα νη".split(),
}


def random_text(seed: int, num_words: int, language: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def _make_documents() -> list[tuple]:
    rows = [
        (n, random_text(n, 20 + 3 * n, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 12)
    ]
    base_text = random_text(100, 200)
    long_text = random_text(101, 200_000)
    return rows + [
        (100, base_text, "en"),
        (100, base_text, "en"),
        (101, base_text.replace(" ", " \t"), None),
        (102, replace_random_words(base_text, 1, 1), "en"),
        (None, base_text, "en"),
        (None, random_text(102, 50), "en"),
        (None, None, None),
        (103, None, "en"),
        (104, "", "de"),
        (105, " \t\n\v\f\r", "de"),
        (106, "12 34 !!! \x00 \u00a0", "el"),
        (107, f"{long_text} MIT License", "en"),
        (107, "the MIT  license; Apache-License\nGENERAL public license mit", "en"),
        (108, "license İ ẞ 😀 e\u0301 <|endoftext|> it's 中文 MİT License", "en"),
        (-109, "a" * 70_000, "en"),
        (2**62, "th", "en"),
    ]


def _make_pages() -> list[tuple]:
    article = "<nav><a href=/>Home</a></nav><article><p>One &amp; two, 😀</p></article>"
    urls = [
        "http://A.Example.NET/en/x?y=/z#top",
        "https://example.net/de/1",
        "https://badexample.net/en/",
        "http://example.com/de/",
        "http://example.com/DE/",
        "ftp://org/fr/",
        "http://a.net",
        "http://a.net?x=/",
        "http://a.net:80/",
        "http://ÄB.net/\n://c",
        "://net/",
        "no scheme.net/",
        "",
        None,
        "http://long.example.org/fr/" + "é😀" * 40_000,
    ]
    rows = [(page_id, url, article) for page_id, url in enumerate(urls)]
    edge_cases = [
        (None, None, None),
        (50, urls[0], ""),
        (51, urls[1], "<div>" * 50_000 + "deep"),
    ]
    return rows + rows[:1] + edge_cases


def _make_embeddings() -> list[tuple]:
    vectors = np.random.default_rng(1).integers(-3, 4, (260, 6)).astype(float).tolist()
    nan, inf = float("nan"), float("inf")
    invalid = [
        None,
        [],
        [0.0] * 6,
        [1.0] * 5 + [None],
        [nan] + [1.0] * 5,
        [inf] + [1.0] * 5,
    ]
    return [
        *enumerate(vectors),
        *((1000 + index, vectors[0]) for index in range(130)),
        *((2000 + 100 * index, vector) for index, vector in enumerate(invalid)),
        (3000, [1e30] * 6),
        (3100, [1.0, 2.0]),
        (100, vectors[100]),
        (None, vectors[200]),
    ]


def write_corpus(out_dir: Path, empty: bool = False) -> str:
    """Write the three corpus tables, each with extra columns to test for name collisions."""
    int_type, string_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            {"doc_id": int_type, "text": string_type, "lang": string_type},
            _make_documents,
        ),
        "pages": (
            {"page_id": int_type, "url": string_type, "html": string_type},
            _make_pages,
        ),
        "embeddings": (
            {"vec_id": int_type, "embedding": pa.list_(pa.float32())},
            _make_embeddings,
        ),
    }
    for name, (columns, make_rows) in tables.items():
        rows = [dict(zip(columns, row)) for row in ([] if empty else make_rows())]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        for column in [*CONFLICTING_COLUMNS, "a.b c"]:
            table = table.append_column(
                column, pa.array([column] * len(table), string_type)
            )
        pq.write_table(table, out_dir / f"{name}.parquet")
    return str(out_dir)

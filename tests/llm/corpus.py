"""Synthetic text generators and DataFrame helpers for the corpus tests."""

from __future__ import annotations

import random

import duckdb
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th ing wh sh ed ly ou er".split(),
    "de": "sch ung keit pf ä ver ei er".split(),
    "fr": "eau oi é ment ç eux ou que".split(),
    "es": "ción ñ rr ado ll os ez que".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 !!!",
    "\x00 nul \x00",
    "ΟΔΟΣ İstanbul ǅ ß\xa0no break é \U0001f331 語言 ▁mark <s> <|endoftext|>",
    "z" * 60_000,
    "again and " * 20_000,
]


def words(seed: int, n_words: int, lang: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def prose(seed: int, n_words: int = 80, lang: str = "en") -> str:
    return " ".join(words(seed, n_words, lang))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.randrange(4)}"
    return " ".join(tokens)


def create_documents_df(spark, texts, langs=None):
    """Create a documents DataFrame from the texts, with sequential ids starting at 0."""
    langs = langs or ["en"] * len(texts)
    rows = [
        (i, text, lang, f"src{i % 3}", text and len(text) or 0)
        for i, (text, lang) in enumerate(zip(texts, langs))
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def column(df, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[name]
        for row in sorted(
            df.select("doc_id", name).collect(), key=lambda row: row.doc_id
        )
    ]


def read_sample_texts(sample) -> list[str]:
    return (
        pq.read_table(f"{sample.folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def stated(data_dir: str, query: str):
    """Run a DuckDB query on the documents and benchmark tables in ``data_dir`` and return a pandas DataFrame."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return conn.sql(query).df()

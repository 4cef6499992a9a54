"""Small synthetic test corpora and plain Python reference implementations for checking the operators."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {
    "en": "th er on an ing wh st ed ly ble".split(),
    "de": "sch ung ein keit pf tz ü ä ber ach".split(),
    "fr": "eau é è aux oi que ç ier ment ou".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "12 34",
    "\x00",
    "é É 😀 漢字 ﻿",
    "a\n\n\nb\n",
]


def words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate ``n_words`` random pseudo-words from the syllables of ``lang``."""
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, deletions or insertions to the text."""
    rng, tokens = random.Random(seed), words(text)
    for edit in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = rng.choice(
            [[f"new{seed}x{edit}"], [], [tokens[index], "also"]]
        )
    return " ".join(tokens)


def make_documents_df(
    spark,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    **columns: Sequence,
):
    """Create a ``(doc_id, text, ...)`` DataFrame with three partitions."""
    base_columns = {
        "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(base_columns | extra_columns)).repartition(3)


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def read_table_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_equals_sql(df, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query, ignoring row order."""
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
    expected = connection.sql(sql)
    assert (df.columns, sorted(df.collect())) == (
        expected.columns,
        sorted(expected.fetchall()),
    )


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def format_spans(spans: Iterable[tuple[int, int, int, str]]) -> str:
    """Sort ``(start, rank, end, kind)`` spans and format them as comma-separated ``kind:start:end`` entries."""
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))

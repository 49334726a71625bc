"""Small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CLASHING_NAMES = (
    "doc row words place first digest score label fold key features lines removed tree spans "
    "position shingle kept perplexity token_ids block count original_id"
).split()

_SYLLABLES = "ka lo mi ne ru sa ti vo pe du ña zé".split()
_VOCABULARY = [
    a + b + c for c in ["", *_SYLLABLES] for b in _SYLLABLES for a in _SYLLABLES
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]


def generate_text(seed: int, num_words: int) -> str:
    """Generate one line of synthetic words with Zipf-distributed frequencies."""
    return " ".join(
        random.Random(seed).choices(_VOCABULARY, _ZIPF_WEIGHTS, k=num_words)
    )


def apply_random_edits(line: str, rng: random.Random, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(line))
        line = line[:pos] + rng.choice(["", "x", "😀"]) + line[pos + rng.randrange(2) :]
    return line


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls, empty and very long texts, special characters, and duplicate IDs and rows."""
    duplicate_row = (-7, f"{generate_text(901, 40)}\n{generate_text(902, 30)}")
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\n\x0b\r "),
        (-4, "x"),
        (-5, "ÉCOLE İstanbul \x00     😀😀 ǅ ß A\x1fB"),
        (-6, "\n".join(generate_text(1000 + line, 60) for line in range(400))),
        duplicate_row,
        duplicate_row,
        (-8, generate_text(903, 25)),
        (-8, generate_text(904, 25)),
        (None, generate_text(905, 25)),
        (None, None),
        (2**62, "y" * 30_000),
    ]


def make_documents_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the ``DOCUMENTS`` schema from ``(doc_id, text[, lang])`` tuples."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": (*lang, None)[0],
            "n_chars": len(text or ""),
        }
        for doc_id, text, *lang in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS)


def with_clashing_columns(table: pa.Table) -> pa.Table:
    for name in CLASHING_NAMES:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return table


def documents(spark, rows: list[tuple]):
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    return spark.createDataFrame(
        with_clashing_columns(make_documents_table(rows))
    ).repartition(3)


def write_corpus(data_dir: Path, rows=(), labels=(), items=(), pages=()) -> str:
    """Write document, label, benchmark item and page tuples as Parquet files in ``data_dir``."""
    pq.write_table(make_documents_table(rows), data_dir / "documents.parquet")
    other_tables = {
        "labels": (
            labels,
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "benchmark": (items, {"item_id": pa.int64(), "text": pa.string()}),
        "pages": (
            pages,
            {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
        ),
    }
    for name, (table_rows, types) in other_tables.items():
        records = [dict(zip(types, row, strict=True)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(types)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: crc32(text.encode()), [str], int
        )
        for name in ("documents", "labels", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create(name)
        return connection.sql(statement).to_arrow_table()


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, ignoring order but preserving duplicates."""
    return Counter(map(repr, map(_normalize_value, rows)))


def _normalize_value(value):
    return (
        [_normalize_value(item) for item in value]
        if isinstance(value, (tuple, list))
        else value
    )


def split_on_whitespace(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def classes(num_nodes: int, has_edge) -> list[int]:
    """Label each node with the smallest index in its connected component, checking all pairs."""
    labels = list(range(num_nodes))
    for i in range(num_nodes):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        previous, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(previous[j] + 1, row[j - 1] + 1, previous[j - 1] + (a != b)))
    return row[-1]

"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "number",
    "fingerprint",
    "spans",
    "role",
    "origin",
    "lane",
    "found",
    "a.b",
)


def generate_text(seed, num_words):
    """Generate lines of random pseudo-words with no long repeated passages."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "er",
        "tion",
        "ße",
        "é",
        "ou",
        "th",
        "ing",
        "ka",
        "lo",
        "mi",
        "ur",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words)


def make_edge_case_documents():
    """Return ``(doc_id, text)`` pairs covering nulls, empty and very long texts, ties and duplicate rows."""
    passage = generate_text("passage", 60)
    return [
        (7, generate_text(1, 80) + passage),
        (3, passage + generate_text(2, 40)),
        (
            4,
            generate_text(3, 30) + passage.replace(" ", "  ", 1) + generate_text(4, 30),
        ),
        (5, None),
        (6, ""),
        (8, " \t\n\r\v\f"),
        (9, "One"),
        (10, "TWO words"),
        (11, "İstanbul ΟΔΟΣ é 漢字 😀\x00nul\x1cseparator <|endoftext|> it's 1234!!"),
        (12, "a" * 700),
        (13, "ab ab " * 200),
        (14, generate_text(5, 40_000)),
        (-(2**63), generate_text(6, 50)),
        (2**63 - 1, generate_text(6, 50)),
        (20, generate_text(7, 50)),
        (20, generate_text(7, 50)),
        (None, generate_text(8, 50)),
    ]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` pairs, with extra columns to test for name collisions."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array([f"own {name}"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def read_snapshot_rows(data_dir, table_name, *columns):
    """Read the given columns of a snapshot table as a list of tuples."""
    arrow_table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def sort_by_id(rows):
    """Sort rows by their first column, ascending with nulls last."""
    return sorted(rows, key=lambda row: (row[0] is None, row[0]))


def assert_no_python_udfs(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "InArrow"))

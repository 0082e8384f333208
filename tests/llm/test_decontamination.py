"""Tests for benchmark overlap detection against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from playmill.llm import decontamination, queries
from playmill.llm.decontamination import Decontaminator
from playmill.llm.words import NOT_ALPHANUMERIC, Words, split_words
from tests.comparing import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_documents,
    generate_text,
    read_snapshot_rows,
)

# Synthetic benchmark items.
QUESTION = "Which of the seven blue herons crossed the wide river first on the morning of the fair?"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (10, f"Quiz: {QUESTION}"),
    (2, "Short, item"),
    (3, "?!"),
    (4, None),
    (None, "one"),
]


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_overlap(rows, items):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_window[tuple(words[start : start + 13])].add(
                "" if item_id is None else str(item_id)
            )
    window_lengths = set(map(len, item_ids_by_window))
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in window_lengths:
            for start in range(len(words) - length + 1):
                if (
                    window := tuple(words[start : start + length])
                ) in item_ids_by_window:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_window[window]
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids), bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(words)


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("broadcast_bytes", [10**6, 80])
def test_edge_cases_match_reference_with_single_or_multiple_scans(
    spark, broadcast_bytes
):
    rows = [
        *make_edge_case_documents(),
        (30, f"{generate_text(1, 323)} {QUESTION.upper().replace(' ', ' - ')}"),
        (31, f"{generate_text(1, 324)} {QUESTION}"),
        (32, f"{QUESTION} short item short"),
        (33, "item " + QUESTION[:60]),
        (34, QUESTION[60:] + " shorter item"),
    ]
    decontaminator = Decontaminator(
        benchmark(spark, BENCHMARK_ITEMS), broadcast_bytes=broadcast_bytes
    )
    expected = list(reference_overlap(rows, BENCHMARK_ITEMS))
    docs_df = documents(spark, rows, partitions=1)
    assert_rows(
        decontaminator.report(docs_df).select(
            "doc_id", "n_words", "n_hit", "items", "contaminated"
        ),
        expected,
    )
    passthrough_values = [f"own {name}" for name in CONFLICTING_COLUMN_NAMES]
    clean_rows = [
        (*row, *passthrough_values)
        for row, (*_, contaminated) in zip(rows, expected, strict=True)
        if not contaminated
    ]
    assert {30, 31} - {row[0] for row in clean_rows} == {30}
    assert_rows(decontaminator.drop_documents(docs_df), clean_rows)


def test_cut_spans_removes_matched_text(spark):
    docs_df = documents(
        spark, [(1, f"Größe. {QUESTION} Später: SHORT item."), (2, None), (3, "clean")]
    )
    cleaned_df = Decontaminator(benchmark(spark, BENCHMARK_ITEMS)).cut_spans(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        [(1, "Größe. ? Später: ."), (2, None), (3, "clean")],
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.ones(len(words.starts), np.uint64)
    )
    window_index = decontamination._build_window_index(
        pa.table({"item_id": ["1"], "text": [b"short item"]}), 13
    )
    words = split_words(pa.array([b"any other short item"]), NOT_ALPHANUMERIC)
    assert list(decontamination._find_window_matches(window_index, words)) == [
        (0, 2, 4, {"1"})
    ]


def test_handles_empty_tables(spark):
    assert (
        Decontaminator(benchmark(spark, []))
        .drop_documents(documents(spark, [(1, QUESTION)]))
        .count()
        == 1
    )
    assert_rows(
        Decontaminator(benchmark(spark, BENCHMARK_ITEMS)).report(documents(spark, [])),
        [],
    )


def test_benchmark_overlap_query_matches_reference(spark, medium_data):
    rows = read_snapshot_rows(medium_data, "documents", "doc_id", "text")
    expected = [
        (
            *id_and_counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *id_and_counts, item_ids, contaminated in reference_overlap(
            rows, read_snapshot_rows(medium_data, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_overlap(spark, medium_data), expected)

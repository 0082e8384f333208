"""Test substring deduplication against a reference that tracks previously seen substrings in a set."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from playmill.llm import anchored_pieces, queries
from playmill.llm.substring_dedup import deduplicate_substrings
from tests.comparing import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    sort_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    read_snapshot_rows,
)


def reference_substring_dedup(rows, length):
    seen = set()
    for doc_id, text in sort_by_id(rows):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(content[start : start + length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, spans, bytes(
            byte
            for byte, removed in zip(content, removal_mask, strict=True)
            if not removed
        )


@pytest.mark.parametrize("anchor_shares", [(), (0.37, 0.93), (0.37, 0.97)])
def test_deduplicates_edge_cases_with_and_without_anchor_pruning(spark, anchor_shares):
    passage = (
        generate_text("edge", 40).encode()[:100].decode(errors="ignore").ljust(100, "z")
    )
    rows = [
        *make_edge_case_documents(),
        (30, f"1{passage}2"),
        (31, f"3{passage}4"),
        (32, f"5{passage[:60]}"),
        (33, passage[60:]),
    ]
    result_df = deduplicate_substrings(documents(spark, rows), 100, anchor_shares)
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "removed",
        "kept",
    ]
    assert_rows(
        result_df.select("doc_id", "removed", "kept"),
        reference_substring_dedup(rows, 100),
    )


@pytest.mark.parametrize(
    ("length", "anchor_shares"), [(1, (0.5,)), (17, ()), (35, (0.3,)), (70, (0.2, 0.8))]
)
def test_deduplicates_across_partitions_and_arrow_batches(
    spark, configure, monkeypatch, no_broadcast, length, anchor_shares
):
    monkeypatch.setattr(anchored_pieces, "PIECES_PER_SHARD", 50)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    rng = random.Random(length)
    parts = [
        "a" * 90,
        "ab" * 20,
        "é" * 9,
        "c",
        "\0\0",
        *(generate_text(i, 6) for i in range(6)),
    ]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 9)))) for i in range(60)]
    result_df = deduplicate_substrings(
        documents(spark, rows), length, anchor_shares, seed_bytes=4
    )
    assert_rows(
        result_df.select("doc_id", "removed", "kept"),
        reference_substring_dedup(rows, length),
    )


def test_empty_input(spark):
    assert_rows(deduplicate_substrings(documents(spark, [])), [])


def test_removed_repeats_query_matches_reference(spark, medium_data):
    rows = read_snapshot_rows(medium_data, "documents", "doc_id", "text")
    sizes = {doc_id: len((text or "").encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, spans, deduplicated in reference_substring_dedup(rows, 100)
    ]
    assert_rows(queries.removed_repeats(spark, medium_data), expected)

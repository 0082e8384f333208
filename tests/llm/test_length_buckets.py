"""Test bucket boundaries against a brute-force search and batches against the reference tokenizer."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from playmill.llm import queries
from playmill.llm.length_buckets import collate, find_optimal_boundaries, pack_documents
from playmill.llm.tokenizing import tokenizer_path
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_snapshot_rows,
)
from tests.llm.test_token_store import reference_token_ids


def padded_size(histogram, boundaries):
    return sum(
        count * min(bound for bound in boundaries if bound >= length)
        for length, count in histogram.items()
    )


@settings(max_examples=200)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    *shorter, longest = sorted(histogram)
    candidates = (
        [*inner, longest]
        for count in range(num_buckets)
        for inner in combinations(shorter, count)
    )
    boundaries = find_optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, candidate) for candidate in candidates
    )


def assert_packed(sequences_df, rows, max_length, num_buckets, token_budget):
    expected = [
        (doc_id, start // max_length, ids[start : start + max_length])
        for (doc_id, _), ids in zip(
            rows, reference_token_ids([text for _, text in rows]), strict=True
        )
        for start in range(0, len(ids), max_length)
    ]
    assert_rows(sequences_df.select("doc_id", "piece", "input_ids"), expected)
    boundaries = find_optimal_boundaries(
        Counter(len(ids) for *_, ids in expected), num_buckets
    )
    batches = defaultdict(list)
    for n_tokens, bucket_length, batch_id, slot in collect_rows(
        sequences_df.drop("doc_id", "piece", "input_ids")
    ):
        assert bucket_length == min(bound for bound in boundaries if bound >= n_tokens)
        batches[batch_id, bucket_length].append(slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    assert all(
        len(slots) * length <= token_budget for (_, length), slots in batches.items()
    )
    partial_batches = Counter(
        length
        for (_, length), slots in batches.items()
        if len(slots) < token_budget // length
    )
    assert set(partial_batches.values()) <= {1}


def test_packs_each_token_exactly_once_for_edge_case_documents(spark):
    rows = (
        make_edge_case_documents()
        + [(100 + i, generate_text(i, i)) for i in range(80)]
        + [(1, "copy")] * 300
    )
    sequences_df = pack_documents(
        documents(spark, rows),
        tokenizer_path(),
        end_id=2,
        max_length=128,
        buckets=4,
        token_budget=512,
    )
    assert_packed(sequences_df, rows, 128, 4, 512)
    batches = collect_rows(collate(sequences_df, pad_id=-1))
    assert sum(len(lengths) for _, _, lengths, _ in batches) == sequences_df.count()
    for _, bucket_length, lengths, input_ids in batches:
        assert [(len(ids), len(ids) - ids.count(-1)) for ids in input_ids] == [
            (bucket_length, n) for n in lengths
        ]


def test_empty_input(spark):
    assert_rows(pack_documents(documents(spark, []), tokenizer_path(), end_id=2), [])


def test_length_bucketed_batches_query_matches_reference(spark, small_data):
    rows = read_snapshot_rows(small_data, "documents", "doc_id", "text")
    assert_packed(
        queries.length_bucketed_batches(spark, small_data), rows, 8192, 16, 65_536
    )

"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from playmill.llm import queries, simhash
from playmill.session import create_local_dataframe
from tests.comparing import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    sort_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
    read_snapshot_rows,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows):
    """Return two lists in ID order: each row's fingerprint and the index of the first row in its group."""
    fingerprints = [reference_fingerprint(text) for _, text in sort_by_id(rows)]
    groups = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            low, high = sorted([groups[i], groups[j]])
            groups = [low if group == high else group for group in groups]
    return fingerprints, groups


def signed(value):
    return value - (value >> 63 << 64)


def make_near_duplicate_chain():
    """Yield documents with cumulative one-word edits, so the first and last are not near duplicates."""
    words = generate_text("chain", 600).split()
    rng = random.Random(0)
    for i in range(40):
        words[rng.randrange(len(words))] = f"edit{i}"
        yield 200 - i, " ".join(words)


def test_nearest_anchors_are_codewords_within_covering_radius():
    words = np.random.default_rng(0).integers(0, 2**64, 10_000, np.uint64)
    anchors = simhash.nearest_anchors(words)
    assert not simhash.compute_syndromes(anchors).any()
    assert np.bitwise_count(words ^ anchors).max() == simhash.COVERING_RADIUS


@pytest.mark.parametrize("filter_fits", [True, False])
@pytest.mark.parametrize("distance", [1, 2, 3])
def test_finds_all_pairs_within_hamming_distance(
    spark, monkeypatch, distance, filter_fits
):
    if not filter_fits:
        monkeypatch.setattr(simhash, "_FILTER_WORDS", 1)
    rng, values = random.Random(distance), {0, 1, 2**63, 2**64 - 1}
    for centre in [0, *(rng.getrandbits(64) for _ in range(40))]:
        bits = rng.sample(range(64), 7)
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            for _ in range(15)
        }
    expected = [
        sorted(map(signed, pair))
        for pair in combinations(values, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    assert_rows(
        simhash.find_close_pairs(
            create_local_dataframe(spark, fingerprint=list(map(signed, values))),
            distance,
        ),
        expected,
    )


def test_deduplicates_edge_cases_and_transitive_near_duplicates(spark, no_broadcast):
    rows = sort_by_id(
        [
            *make_edge_case_documents(),
            *make_near_duplicate_chain(),
            *((1000 + i, "the same copy") for i in range(400)),
        ]
    )
    fingerprints, groups = reference_groups(rows)
    df = documents(spark, rows)
    expected = [
        (row[0], signed(value), rows[group][0])
        for row, value, group in zip(rows, fingerprints, groups, strict=True)
    ]
    assert_rows(simhash.near_duplicate_groups(df), expected)
    passthrough_values = [f"own {name}" for name in CONFLICTING_COLUMN_NAMES]
    assert_rows(
        simhash.drop_near_duplicates(df),
        [(*rows[group], *passthrough_values) for group in set(groups)],
    )


def test_empty_input(spark):
    assert_rows(simhash.near_duplicate_groups(documents(spark, [])), [])


def test_simhash_groups_query_matches_reference(spark, small_data):
    rows = sort_by_id(read_snapshot_rows(small_data, "documents", "doc_id", "text"))
    fingerprints, groups = reference_groups(rows)
    expected = [
        (row[0], f"{value:016x}", rows[group][0])
        for row, value, group in zip(rows, fingerprints, groups, strict=True)
    ]
    assert_rows(queries.simhash_groups(spark, small_data), expected)

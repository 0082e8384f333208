"""Test grammar compression and token store round trips, using direct tokenizer output as the reference."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmill.llm import queries
from playmill.llm.arrays import pack_integers, unpack_integers
from playmill.llm.grammar import compress
from playmill.llm.token_store import read_token_range, read_tokens, write_tokens
from playmill.llm.tokenizing import WORD_TOKENIZER, Encoder, tokenizer_path
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    sort_by_id,
    documents,
    make_edge_case_documents,
    read_snapshot_rows,
)


def load_reference_tokenizer(name=WORD_TOKENIZER):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(texts, tokenizer=None):
    encodings = (tokenizer or load_reference_tokenizer()).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def reference_token_store(rows):
    doc_ids, texts = zip(*sort_by_id(rows), strict=True)
    token_ids = reference_token_ids(texts)
    offsets = accumulate(map(len, token_ids), initial=0)
    return [
        (*row, len(ids), np.array(ids, "<u4").tobytes())
        for *row, ids in zip(doc_ids, offsets, token_ids, strict=False)
    ]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def both_encoders(request):
    tokenizer = load_reference_tokenizer(request.param)
    return tokenizer, Encoder(tokenizer.to_str())


@settings(max_examples=400)
@given(
    st.lists(
        st.text(
            st.characters(max_codepoint=0x320) | st.sampled_from(" aes'.,!$&"),
            max_size=30,
        ),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(both_encoders, texts):
    tokenizer, encoder = both_encoders
    ids, lengths = encoder.encode(pa.array(["cut off", *texts])[1:], 2)
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == reference_token_ids(texts, tokenizer)


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 3), min_size=1, max_size=4), st.integers(1, 60)
        ),
        min_size=1,
    ),
    st.data(),
)
def test_grammar_expands_any_range_to_original_ids(runs, data):
    ids = np.array(
        [value for pattern, repeats in runs for value in pattern * repeats], np.uint16
    )
    grammar = compress(ids)
    start, end = sorted(data.draw(st.tuples(*[st.integers(0, len(ids))] * 2)))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, end).tolist() == ids[start:end].tolist()


@pytest.mark.parametrize("alphabet", [50, 200_000])
def test_repeats_are_compressed_by_nested_rules(alphabet):
    ids = np.tile(
        np.random.default_rng(0).integers(
            0, alphabet, 1000 if alphabet == 50 else 50_000
        ),
        8,
    )
    grammar = compress(ids)
    assert len(grammar.sequence) + 2 * len(grammar.lefts) < len(ids) / 2
    assert grammar.lengths.max() > 8
    assert np.array_equal(grammar.expand(3000, len(ids) - 7), ids[3000:-7])


@pytest.mark.parametrize("values", [[], [0], [255, 256], [2**64 - 1, 0, 2**32]])
def test_integer_packing_round_trip(values):
    assert (
        unpack_integers(pack_integers(np.array(values, np.uint64))).tolist() == values
    )


def test_edge_case_documents_round_trip_by_full_scan_id_and_range(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = str(tmp_path / "store")
    expected = reference_token_store(make_edge_case_documents())
    write_tokens(
        documents(spark, make_edge_case_documents()),
        path,
        tokenizer_path(),
        end_id=2,
        shard_bytes=600,
    )
    assert_rows(read_tokens(spark, path), expected)
    assert_rows(
        read_tokens(spark, path, [4, 5, 20, 999]),
        [row for row in expected if row[0] in (4, 5, 20)],
    )
    stream = b"".join(row[3] for row in expected)
    assert (
        b"".join(
            ids
            for _, ids in sorted(collect_rows(read_token_range(spark, path, 70, 9000)))
        )
        == stream[280:36_000]
    )


def test_empty_input(spark, tmp_path):
    write_tokens(documents(spark, []), str(tmp_path), tokenizer_path(), end_id=2)
    assert_rows(read_tokens(spark, str(tmp_path)), [])


def test_stored_token_digests_query_matches_reference(spark, medium_data):
    expected = reference_token_store(
        read_snapshot_rows(medium_data, "documents", "doc_id", "text")
    )
    assert_rows(
        queries.stored_token_digests(spark, medium_data),
        [(*row, zlib.crc32(ids)) for *row, ids in expected],
    )

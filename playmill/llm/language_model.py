"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of each order.
Mixture weights are bucketed by the length and frequency of the longest observed context. They are fitted by
expectation-maximization on a tuning split of the training documents, whose counts are excluded from the estimates
during fitting. Scoring then uses the counts of all training documents.

A corpus has nearly as many distinct n-grams as tokens, so the counts always stay distributed. Documents are packed
into blocks. Each block sends its distinct n-grams and their local counts to the shards that own them, and receives
the global counts in the same order. Block and shard sizes are bounded, and even the most frequent word adds only
one entry per block to its shard. No n-grams are pruned. N-grams are identified by 61-bit hashes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.llm.arrays import (
    run_start_mask,
    mix64,
    lengths_to_offsets,
    pack_integers,
    unpack_integers,
)
from playmill.llm.interpolation import (
    Estimates,
    estimate_probabilities,
    held_out_events,
    learn_weights,
)
from playmill.llm.tasks import (
    Batches,
    chunk_slices,
    map_batches,
    materialize_compressed,
    utf8,
)
from playmill.llm.words import WHITE_SPACE, split_words
from playmill.sources.scratch import free

# A document's role in training. Documents of every role are scored.
_SCORED_ONLY, _COUNTED, _TUNING = range(3)

# Sentinel hashes for the start-of-document and end-of-document tokens.
_START, _END = np.uint64(1), np.uint64(2)

# The low bits of an n-gram's key hold its order.
_ORDER_BITS = np.uint64(7)

# Additive smoothing constant for the unigram baseline.
_BASELINE_PRIOR = 0.1

_BLOCK_SCHEMA = "role int, n_tokens bigint, doc_ids array<bigint>, lengths binary, vocabulary binary, tokens binary"
_REQUEST_SCHEMA = "shard int, block bigint, role int, keys binary, counts binary"
_RESPONSE_SCHEMA = (
    "block bigint, shard int, counts binary, tuning_counts binary, n_types bigint"
)
_SCORE_SCHEMA = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class ScoredCorpus:
    """Per-document ``scores`` and the mixture ``weights`` by bucket and order, with the uniform component first."""

    scores: DataFrame
    weights: np.ndarray
    train_tokens: int
    vocabulary_size: int


@dataclass(frozen=True)
class _ModelParams:
    """The model order and corpus statistics that a task needs in addition to its n-gram counts."""

    order: int
    documents: int
    tokens: int
    vocabulary_size: int


def _build_block_row(
    role: int, documents: list[tuple[int | None, np.ndarray]]
) -> pa.RecordBatch:
    doc_ids, sequences = zip(*documents, strict=True)
    tokens = pa.array(np.concatenate(sequences)).dictionary_encode()
    return pa.record_batch(
        {
            "role": pa.array([role], pa.int32()),
            "n_tokens": [len(tokens)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": [
                pack_integers(np.array([len(sequence) for sequence in sequences]))
            ],
            "vocabulary": [tokens.dictionary.to_numpy().tobytes()],
            "tokens": [pack_integers(tokens.indices.to_numpy())],
        }
    )


def _pack_blocks(block_tokens: int, batches: Batches) -> Batches:
    """Tokenize documents and pack them into blocks by role."""
    buffers = defaultdict(list)
    token_counts = defaultdict(int)
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            words = split_words(batch["text"][rows], WHITE_SPACE)
            tokens = np.insert(words.hashes(), words.bounds[1:], _END)
            sequences = np.split(tokens, np.cumsum(np.diff(words.bounds) + 1)[:-1])
            for doc_id, role, sequence in zip(
                batch["doc_id"][rows].to_pylist(),
                batch["role"][rows].to_pylist(),
                sequences,
                strict=True,
            ):
                buffers[role].append((doc_id, sequence.copy()))
                token_counts[role] += len(sequence)
                if token_counts[role] >= block_tokens:
                    token_counts[role] = 0
                    yield _build_block_row(role, buffers.pop(role))
    for role, documents in buffers.items():
        yield _build_block_row(role, documents)


def _ngram_keys(block: dict, order: int) -> np.ndarray:
    """Return the hash keys of the n-grams ending at each token of a block, with one row per order."""
    tokens = np.frombuffer(block["vocabulary"], np.uint64)[
        unpack_integers(block["tokens"])
    ]
    doc_starts = lengths_to_offsets(unpack_integers(block["lengths"]))[:-1]
    keys = np.empty((order, len(tokens)), np.uint64)
    contexts = np.zeros(len(tokens), np.uint64)
    for n in range(order):
        keys[n] = (mix64(mix64(contexts) + tokens) & ~_ORDER_BITS) | np.uint64(n + 1)
        contexts[1:] = keys[n, :-1]
        contexts[doc_starts] = _START
    return keys


def _request_counts(
    order: int, shards: range, shard_count: int, batches: Batches
) -> Batches:
    """Emit each block's sorted, delta-encoded n-gram keys and counts for ``shards``, which own equal key ranges."""
    key_bounds = np.array(
        [
            shard * (2**64 - 1) // shard_count
            for shard in range(shards.start, shards.stop + 1)
        ],
        np.uint64,
    )
    for batch in batches:
        for row in range(len(batch)):
            (block,) = batch.slice(row, 1).to_pylist()
            keys = _ngram_keys(block, order)
            keys, counts = np.unique(
                keys[(keys > key_bounds[0]) & (keys <= key_bounds[-1])],
                return_counts=True,
            )
            shard_offsets = np.searchsorted(keys, key_bounds, side="right")
            target_shards = np.flatnonzero(np.diff(shard_offsets))
            shard_slices = [
                slice(shard_offsets[shard], shard_offsets[shard + 1])
                for shard in target_shards
            ]
            yield pa.record_batch(
                {
                    "shard": (target_shards + shards.start).astype(np.int32),
                    "block": np.full(len(shard_slices), block["block"], np.int64),
                    "role": np.full(len(shard_slices), block["role"], np.int32),
                    "keys": pa.array(
                        [
                            pack_integers(np.diff(keys[span], prepend=np.uint64(0)))
                            for span in shard_slices
                        ],
                        pa.binary(),
                    ),
                    "counts": pa.array(
                        [pack_integers(counts[span]) for span in shard_slices],
                        pa.binary(),
                    ),
                }
            )


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices that reconstruct the input."""
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    is_run_start = run_start_mask(keys)
    inverse = np.empty(len(keys), np.int32)
    inverse[sort_order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return keys[is_run_start], inverse


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Sum one shard's counts by key. The first response also holds the shard's number of distinct training tokens."""
    local_counts = [
        unpack_integers(packed) for packed in requests["counts"].to_pylist()
    ]
    sizes = [len(counts) for counts in local_counts]
    keys, inverse = _unique_with_inverse(
        np.concatenate(
            [
                np.cumsum(unpack_integers(packed), dtype=np.uint64)
                for packed in requests["keys"].to_pylist()
            ]
        )
    )
    roles = requests["role"].to_numpy().astype(np.int8)
    local_counts, entry_roles = np.concatenate(local_counts), np.repeat(roles, sizes)
    training_totals = np.bincount(
        inverse, local_counts * (entry_roles != _SCORED_ONLY)
    ).astype(np.int64)
    tuning_totals = np.bincount(
        inverse, local_counts * (entry_roles == _TUNING)
    ).astype(np.int64)
    indices_by_request = np.split(inverse, np.cumsum(sizes)[:-1])
    n_types = np.count_nonzero(training_totals[(keys & _ORDER_BITS) == 1])
    tuning_counts = [
        pack_integers(tuning_totals[indices]) if role == _TUNING else None
        for indices, role in zip(indices_by_request, roles, strict=True)
    ]
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "counts": [
                pack_integers(training_totals[indices])
                for indices in indices_by_request
            ],
            "tuning_counts": pa.array(tuning_counts, pa.binary()),
            "n_types": [n_types] + [0] * (len(requests) - 1),
        }
    )


def _unpack_response_counts(responses: pa.Table, column: str) -> np.ndarray:
    return np.concatenate(
        [
            unpack_integers(packed)
            for packed in responses.sort_by("shard")[column].to_pylist()
        ]
    )


def _estimate_block(
    model: _ModelParams, block: dict, global_counts: np.ndarray
) -> tuple[Estimates, np.ndarray]:
    """Return a block's per-token estimates and the indices of its n-grams in ``global_counts``."""
    ngram_indices = _unique_with_inverse(_ngram_keys(block, model.order).ravel())[
        1
    ].reshape(model.order, -1)
    doc_starts = lengths_to_offsets(unpack_integers(block["lengths"]))[:-1]
    return (
        estimate_probabilities(
            global_counts[ngram_indices],
            doc_starts,
            model.documents,
            model.tokens,
            model.vocabulary_size,
        ),
        ngram_indices,
    )


def _tuning_events(
    model: _ModelParams, blocks: pa.Table, responses: pa.Table
) -> pa.Table:
    (block,) = blocks.to_pylist()
    estimates, ngram_indices = _estimate_block(
        model,
        block,
        _unpack_response_counts(responses, "counts")
        - _unpack_response_counts(responses, "tuning_counts"),
    )
    return held_out_events(estimates, ngrams=ngram_indices[-1])


def _score_block(
    model: _ModelParams, weights: np.ndarray, blocks: pa.Table, responses: pa.Table
) -> pa.Table:
    (block,) = blocks.to_pylist()
    global_counts = _unpack_response_counts(responses, "counts")
    estimates, ngram_indices = _estimate_block(model, block, global_counts)
    unigram_counts = global_counts[ngram_indices[0]]
    offsets = lengths_to_offsets(unpack_integers(block["lengths"]))
    baseline = (unigram_counts + _BASELINE_PRIOR) / (
        model.tokens + _BASELINE_PRIOR * (model.vocabulary_size + 1)
    )
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "held_out": np.full(len(offsets) - 1, block["role"] == _SCORED_ONLY),
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(
                unigram_counts > 0, offsets[:-1], dtype=np.int64
            ),
            "base_score": np.add.reduceat(np.log10(baseline), offsets[:-1]),
            "score": np.add.reduceat(np.log10(estimates.mixed(weights)), offsets[:-1]),
        }
    )


def _exchange_counts(
    blocks: DataFrame, order: int, shard_count: int, passes: int
) -> DataFrame:
    shards_per_pass = math.ceil(shard_count / passes)
    responses = []
    for first_shard in range(0, shard_count, shards_per_pass):
        build_requests = partial(
            _request_counts,
            order,
            range(first_shard, min(first_shard + shards_per_pass, shard_count)),
            shard_count,
        )
        requests = map_batches(blocks.drop("doc_ids"), build_requests, _REQUEST_SCHEMA)
        responses.append(
            materialize_compressed(
                requests.groupBy("shard").applyInArrow(
                    _aggregate_shard_counts, _RESPONSE_SCHEMA
                )
            )
        )
    return reduce(DataFrame.union, responses)


def score_documents(
    documents: DataFrame,
    training: Column,
    *,
    tuning: Column | None = None,
    order: int = 3,
    passes: int = 3,
    block_tokens: int = 500_000,
) -> ScoredCorpus:
    """Train on the documents that match the ``training`` predicate and score the ``text`` of every document.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Mixture weights are fitted
    on the training documents that match ``tuning``. The default is a 10% sample selected by text hash, so duplicates
    don't leak across the split. Shards are processed in ``passes`` rounds to reduce the shuffle's peak disk usage.
    ``block_tokens`` bounds per-task memory.

    ``scores`` has one row per document: ``doc_id``, ``held_out`` (excluded from training), ``n_tokens``, ``n_known``
    (tokens seen in training), ``base_score`` (log10 probability under add-0.1 unigrams), ``score`` (log10 probability
    under the model) and ``perplexity``. Out-of-vocabulary words share a single vocabulary entry.

    A null text is treated as empty and has only the end token. Null predicates are treated as false. Null ids are
    preserved, and duplicate rows are each counted and scored. Other columns are ignored. Without training documents
    every score is 0, and empty input returns no rows.
    """
    if not 1 <= order <= int(_ORDER_BITS):
        raise ValueError(f"The order must be from 1 to {_ORDER_BITS}")
    tuning = F.pmod(F.xxhash64(utf8()), F.lit(10)) == 0 if tuning is None else tuning
    role = (
        F.when(training & tuning, _TUNING)
        .when(training, _COUNTED)
        .otherwise(_SCORED_ONLY)
    )
    texts = documents.select(
        F.col("doc_id").cast("bigint"), role.alias("role"), utf8().alias("text")
    )
    packed = map_batches(texts, partial(_pack_blocks, block_tokens), _BLOCK_SCHEMA)
    blocks = materialize_compressed(
        packed.withColumn("block", F.monotonically_increasing_id())
    )

    totals_by_role = np.zeros((3, 2), np.int64)
    for block_role, *totals in (
        blocks.groupBy("role")
        .agg(F.sum(F.size("doc_ids")), F.sum("n_tokens"))
        .collect()
    ):
        totals_by_role[block_role] = totals
    shard_count = max(
        math.ceil(order * totals_by_role[:, 1].sum() / (3 * block_tokens)), 1
    )
    responses = _exchange_counts(blocks, order, shard_count, passes)
    vocabulary_size = responses.agg(F.sum("n_types")).first()[0] or 0
    model_without_tuning = _ModelParams(
        order, *totals_by_role[_COUNTED].tolist(), vocabulary_size
    )
    model = _ModelParams(
        order,
        *(totals_by_role[_COUNTED] + totals_by_role[_TUNING]).tolist(),
        vocabulary_size,
    )

    tuning_blocks = blocks.filter(F.col("role") == _TUNING).groupBy("block")
    events = materialize_compressed(
        tuning_blocks.cogroup(
            responses.filter("tuning_counts IS NOT NULL").groupBy("block")
        ).applyInArrow(
            lambda block, counts: _tuning_events(model_without_tuning, block, counts),
            "bucket int, events binary",
        )
    )
    weights = learn_weights(events, order)
    free(events)

    cogrouped = blocks.groupBy("block").cogroup(
        responses.select("block", "shard", "counts").groupBy("block")
    )
    scores = cogrouped.applyInArrow(
        lambda block, counts: _score_block(model, weights, block, counts), _SCORE_SCHEMA
    )
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
    return ScoredCorpus(
        scores.withColumn("perplexity", perplexity),
        weights,
        model.tokens,
        vocabulary_size,
    )

"""Interpolate n-gram estimates and learn the mixture weights, which are tied by context frequency."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmill.llm.tasks import Batches, map_batches

# Number of log2 bands for context counts: 1, 2 to 3, 4 to 7, and so on. The last band is unbounded.
BANDS = 20


@dataclass(frozen=True)
class Estimates:
    """Per-token ``probabilities`` (one row for the uniform distribution, then one per order) and ``buckets``.

    The bucket index is ``BANDS`` times the number of orders with an observed context, plus the longest one's band.
    """

    probabilities: np.ndarray
    buckets: np.ndarray

    def mixed(self, weights: np.ndarray) -> np.ndarray:
        """Return each token's interpolated probability using the weights of its bucket."""
        return sum(
            weights[:, component][self.buckets] * row
            for component, row in enumerate(self.probabilities)
        )


def estimate_probabilities(
    counts: np.ndarray,
    doc_starts: np.ndarray,
    n_documents: int,
    n_tokens: int,
    vocabulary_size: int,
) -> Estimates:
    """Compute maximum-likelihood estimates from the ``counts`` (one row per order) of n-grams ending at each token.

    Every word is followed by a token, so a context's count equals that of the (n-1)-gram ending at the previous
    token. At ``doc_starts``, the first token of each document, the context count is ``n_documents``.
    """
    probabilities = np.empty((len(counts) + 1, counts.shape[1]))
    probabilities[0] = 1 / (vocabulary_size + 1)
    buckets = np.zeros(counts.shape[1], np.int32)
    context_counts = np.full(counts.shape[1], float(n_tokens))
    for order, ngram_counts in enumerate(counts, start=1):
        probabilities[order] = ngram_counts / np.maximum(context_counts, 1)
        bands = np.minimum(np.frexp(context_counts)[1], BANDS) - 1
        np.copyto(buckets, order * BANDS + bands, where=context_counts > 0)
        context_counts[1:] = ngram_counts[:-1]
        context_counts[doc_starts] = n_documents
    return Estimates(probabilities, buckets)


def held_out_events(estimates: Estimates, ngrams: np.ndarray) -> pa.Table:
    """Return a serialized ``events`` matrix per ``bucket`` with each distinct held-out n-gram's count and estimates."""
    _, token_indices, counts = np.unique(ngrams, return_index=True, return_counts=True)
    events = np.vstack([counts, estimates.probabilities[:, token_indices]]).astype(
        np.float32
    )
    buckets = estimates.buckets[token_indices]
    distinct_buckets = np.unique(buckets)
    return pa.table(
        {
            "bucket": distinct_buckets,
            "events": [
                events[:, buckets == bucket].tobytes() for bucket in distinct_buckets
            ],
        }
    )


def _expectation_step(weights: np.ndarray, batches: Batches) -> Batches:
    """Compute the per-bucket log-likelihood and expected component counts for one partition's events."""
    sums = np.zeros((len(weights), weights.shape[1] + 1))
    for batch in batches:
        for bucket, events in zip(
            batch["bucket"].to_pylist(), batch["events"], strict=True
        ):
            matrix = (
                np.frombuffer(events.as_py(), np.float32)
                .reshape(sums.shape[1], -1)
                .astype(float)
            )
            counts, probabilities = matrix[0], matrix[1:]
            mixture = weights[bucket] @ probabilities
            sums[bucket] += [
                counts @ np.log(mixture),
                *(weights[bucket] * (probabilities @ (counts / mixture))),
            ]
    cells = np.flatnonzero(sums)
    yield pa.record_batch({"cell": cells, "amount": sums.ravel()[cells]})


def learn_weights(
    events: DataFrame, order: int, tolerance: float = 1e-3, max_iterations: int = 30
) -> np.ndarray:
    """Fit mixture weights per bucket and component to the ``held_out_events`` by expectation-maximization (EM).

    Each iteration scans all events. Fitting stops once the per-token log-likelihood improves by at most ``tolerance``.
    Orders with an unseen context get zero weight, so every mixture is a valid distribution. The other components get
    a pseudocount of one, which keeps all probabilities positive and gives empty buckets uniform weights.
    """
    observed_orders = np.arange((order + 1) * BANDS) // BANDS
    prior = (np.arange(order + 1) <= observed_orders[:, None]).astype(float)
    weights = prior / prior.sum(axis=1, keepdims=True)
    previous_log_likelihood = -math.inf
    for _ in range(max_iterations):
        partial_sums = map_batches(
            events, partial(_expectation_step, weights), "cell bigint, amount double"
        )
        sums = np.zeros((len(weights), order + 2))
        for cell, amount in partial_sums.groupBy("cell").sum("amount").collect():
            sums.flat[cell] = amount
        log_likelihood = sums[:, 0].sum()
        expected_counts = sums[:, 1:] + prior
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        if log_likelihood - previous_log_likelihood <= tolerance * sums[:, 1:].sum():
            break
        previous_log_likelihood = log_likelihood
    return weights

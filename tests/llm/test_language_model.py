"""Tests for the n-gram model against an in-memory reference implementation."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmill.llm import queries
from playmill.llm.interpolation import BANDS
from playmill.llm.language_model import score_documents
from tests.comparing import assert_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_snapshot_rows,
)


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


def extract_ngrams(text, order):
    padded = ["start"] * (order - 1) + tokenize(text)
    return [tuple(padded[i : i + order]) for i in range(len(padded) - order + 1)]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        ngrams = [ngram for text in texts for ngram in extract_ngrams(text, order)]
        self.ngrams = Counter(
            ngram[-n:] for ngram in ngrams for n in range(1, order + 1)
        )
        self.contexts = Counter(
            ngram[-n:-1] for ngram in ngrams for n in range(1, order + 1)
        )
        self.vocabulary = {ngram[-1] for ngram in ngrams}

    def estimates(self, ngram):
        probabilities = [1 / (len(self.vocabulary) + 1)]
        bucket = 0
        for n in range(1, self.order + 1):
            context_count = self.contexts[ngram[-n:-1]]
            probabilities.append(self.ngrams[ngram[-n:]] / max(context_count, 1))
            bucket = (
                n * BANDS + min(context_count.bit_length(), BANDS) - 1
                if context_count
                else bucket
            )
        return bucket, np.array(probabilities)

    def probability(self, ngram, weights):
        bucket, probabilities = self.estimates(ngram)
        return float(weights[bucket] @ probabilities)

    def base(self, text):
        counts = [self.ngrams[(token,)] for token in tokenize(text)]
        smoothed_total = self.contexts[()] + 0.1 * (len(self.vocabulary) + 1)
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((count + 0.1) / smoothed_total) for count in counts),
        )


@pytest.mark.parametrize(("order", "block_tokens"), [(3, 3000), (2, 500_000)])
def test_scores_match_reference_model(spark, order, block_tokens):
    rows = make_edge_case_documents() + [
        (100 + i, generate_text(i % 25, 200)) for i in range(40)
    ]
    is_training = {doc_id: doc_id is not None and doc_id % 4 != 0 for doc_id, _ in rows}
    corpus = score_documents(
        documents(spark, rows),
        F.col("doc_id") % 4 != 0,
        order=order,
        block_tokens=block_tokens,
    )
    model = ReferenceNgramModel(
        [text for doc_id, text in rows if is_training[doc_id]], order
    )

    def score(text):
        return sum(
            math.log10(model.probability(ngram, corpus.weights))
            for ngram in extract_ngrams(text, order)
        )

    expected = [
        (doc_id, not is_training[doc_id], *model.base(text), score(text))
        for doc_id, text in rows
    ]
    assert_rows(corpus.scores.drop("perplexity"), expected)
    assert (corpus.train_tokens, corpus.vocabulary_size) == (
        model.contexts[()],
        len(model.vocabulary),
    )
    for context in [
        ("start", "start"),
        (b"ab", b"ab"),
        (b"unseen", b"an"),
        (b"an", b"unseen"),
    ]:
        words = [*model.vocabulary, b"unknown"]
        assert sum(
            model.probability((*context, word)[-order:], corpus.weights)
            for word in words
        ) == pytest.approx(1)


def test_interpolation_weights_are_near_optimal_on_tuning_documents(spark):
    rows = [
        (doc_id, generate_text(doc_id, 100) + generate_text(doc_id % 7, 60))
        for doc_id in range(60)
    ]
    corpus = score_documents(
        documents(spark, rows), F.lit(True), tuning=F.col("doc_id") < 15
    )
    model = ReferenceNgramModel([text for _, text in rows[15:]], 3)
    model.vocabulary = ReferenceNgramModel([text for _, text in rows], 3).vocabulary
    held_out = [
        model.estimates(ngram)
        for _, text in rows[:15]
        for ngram in extract_ngrams(text, 3)
    ]
    buckets, estimates = map(np.array, zip(*held_out, strict=True))

    def mean_log_likelihood(weights):
        return np.log((weights[buckets] * estimates).sum(axis=1)).mean()

    uniform_weights = em_weights = (corpus.weights > 0) / (corpus.weights > 0).sum(
        axis=1, keepdims=True
    )
    for _ in range(200):
        weighted_estimates = em_weights[buckets] * estimates
        em_weights = (corpus.weights > 0).astype(float)
        np.add.at(
            em_weights,
            buckets,
            weighted_estimates / weighted_estimates.sum(axis=1, keepdims=True),
        )
        em_weights /= em_weights.sum(axis=1, keepdims=True)
    assert (
        mean_log_likelihood(uniform_weights) + 0.1
        < mean_log_likelihood(corpus.weights)
        == pytest.approx(mean_log_likelihood(em_weights), abs=0.01)
    )


def test_handles_empty_training_set_and_empty_corpus(spark):
    untrained = score_documents(documents(spark, [(1, "a b"), (2, None)]), F.lit(False))
    assert_rows(
        untrained.scores,
        [(1, True, 3, 0, 0.0, 0.0, 1.0), (2, True, 1, 0, 0.0, 0.0, 1.0)],
    )
    assert_rows(score_documents(documents(spark, []), F.lit(True)).scores, [])


def test_scores_query_beats_unigram_baseline_on_held_out_documents(spark, medium_data):
    rows = read_snapshot_rows(medium_data, "documents", "doc_id", "text")
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows
    }
    model = ReferenceNgramModel(
        [text for doc_id, text in rows if not is_held_out[doc_id]], 1
    )
    scores_df = queries.language_model_scores(spark, medium_data)
    baseline_df = scores_df.select(
        "doc_id", "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
    )
    assert_rows(
        baseline_df,
        [
            (doc_id, is_held_out[doc_id], model.contexts[()], *model.base(text))
            for doc_id, text in rows
        ],
    )
    assert (
        scores_df.filter("held_out")
        .agg(F.sum("score") > F.sum("base_score"))
        .first()[0]
    )

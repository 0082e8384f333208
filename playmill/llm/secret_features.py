"""Extract candidate credentials and the features a random forest uses to separate secrets from false positives."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

CONTEXT_BYTES = 48

# Matches private key bodies, quoted assignment values and long runs of characters typical of keys.
_CANDIDATE_PATTERN = re.compile(
    rb"""PRIVATE KEY-----\s*+(?P<body>[\w+/=]{16,}+(?:\s++[\w+/=]++)*+)(?=\s*+-----END)"""
    rb"""|[=:][ \t]*["'](?P<quoted>[!#-&(-~]{8,}+)["']"""
    rb"""|(?<![\w+/-])(?P<bare>[\w+/-]{16,}+(?:\.[\w+/-]{16,}+)*+(?:={1,2}(?![\w"']))?)"""
)
_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_ASSIGNMENT_PATTERN = re.compile(r"""[=:]\s*["']?\Z""")

_CONTEXT_WORDS = 3
_SHORTEST_WORD, _LONGEST_WORD = 3, 16

# The minimum number of findings a context word must appear in for its score to be informative.
_MIN_EVIDENCE = 8


class Candidate(NamedTuple):
    """A potential secret ``value`` with the text just ``before`` and ``after`` it and the ``path`` of its document."""

    value: str
    before: str
    after: str
    path: str


def find_candidates(content: bytes, path: str) -> Iterator[tuple[int, int, Candidate]]:
    """Yield ``(start, end, candidate)`` for each match in ``content``, with offsets in bytes."""
    for match in _CANDIDATE_PATTERN.finditer(content):
        start, end = match.span(match.lastgroup)
        parts = (
            content[start:end],
            content[max(start - CONTEXT_BYTES, 0) : start],
            content[end : end + CONTEXT_BYTES],
        )
        yield start, end, Candidate(
            *(part.decode(errors="ignore") for part in parts), path
        )


def _extract_word_groups(candidate: Candidate) -> list[list[str]]:
    """Return the words before the value, after it, in the path and at its start (a possible vendor prefix)."""
    before, after, path, prefix = (
        [word.lower() for word in _WORD_PATTERN.findall(text)]
        for text in (
            candidate.before,
            candidate.after,
            candidate.path,
            candidate.value[:4],
        )
    )
    return [before[-_CONTEXT_WORDS:], after[:_CONTEXT_WORDS], path, prefix[:1]]


def _character_class(character: str) -> int:
    return (
        0
        if character.islower()
        else 1 if character.isupper() else 2 if character.isdigit() else 3
    )


class Featurizer:
    """Computes features from a candidate's length, character transitions, dictionary coverage, path and context.

    Transitions are scored by character bigram frequency in the ``dictionary``. Path and context words are scored by
    the log odds that the labelled findings they appear in are secrets.
    """

    def __init__(
        self, dictionary: Iterable[str], findings: Sequence[tuple[Candidate, bool]]
    ) -> None:
        self._words = frozenset(
            word.lower() for word in dictionary if len(word) >= _SHORTEST_WORD
        )
        bigram_counts = Counter(
            bigram for word in self._words for bigram in pairwise(word)
        )
        self._pair_scores = {
            bigram: math.log1p(count) for bigram, count in bigram_counts.items()
        }
        counts_by_label = {True: Counter(), False: Counter()}
        for candidate, is_secret in findings:
            groups = enumerate(_extract_word_groups(candidate))
            counts_by_label[is_secret].update(
                {(group, word) for group, words in groups for word in words}
            )
        secret_count = sum(is_secret for _, is_secret in findings)
        prior_odds = (secret_count + 1) / (len(findings) - secret_count + 1)
        self._word_scores = {
            key: math.log(
                (counts_by_label[True][key] + 1)
                / (counts_by_label[False][key] + 1)
                / prior_odds
            )
            for key, count in (counts_by_label[True] + counts_by_label[False]).items()
            if count >= _MIN_EVIDENCE
        }

    def _coverage(self, value: str) -> float:
        """Return the fraction of characters covered by dictionary words, using greedy longest matching."""
        covered = offset = 0
        while offset < len(value):
            lengths = range(
                min(_LONGEST_WORD, len(value) - offset), _SHORTEST_WORD - 1, -1
            )
            length = next(
                (
                    length
                    for length in lengths
                    if value[offset : offset + length] in self._words
                ),
                0,
            )
            covered, offset = covered + length, offset + max(length, 1)
        return covered / len(value)

    def describe(self, candidate: Candidate) -> list[float]:
        """Return the feature vector for a candidate. Its value must not be empty."""
        value = candidate.value
        length = len(candidate.value)
        char_classes = [_character_class(character) for character in value]
        features = [
            length,
            *(char_classes.count(char_class) / length for char_class in range(4)),
            sum(left != right for left, right in pairwise(char_classes)) / length,
            sum(abs(ord(left) - ord(right)) <= 1 for left, right in pairwise(value))
            / length,
            sum(self._pair_scores.get(bigram, 0) for bigram in pairwise(value.lower()))
            / length,
            -sum(
                count / length * math.log2(count / length)
                for count in Counter(value).values()
            ),
            self._coverage(value.lower()),
            _ASSIGNMENT_PATTERN.search(candidate.before) is not None,
        ]
        for group, words in enumerate(_extract_word_groups(candidate)):
            scores = [self._word_scores.get((group, word), 0.0) for word in words]
            features += [max([0.0, *scores]), min([0.0, *scores])]
        return [float(feature) for feature in features]

"""Metrics for non-null text, using built-in Spark expressions. Each is at most O(n log n) for n words.

Words are delimited by ASCII whitespace, which is what ``\\s`` matches in Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmill.llm.tasks import bind

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8


def words(text: Column) -> Column:
    """Split text into words, preserving order."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def lines(text: Column) -> Column:
    """Return the non-blank lines of a text."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


def count_characters(strings: Column) -> Column:
    """Count the code points in an array of strings."""
    return F.length(F.concat_ws("", strings))


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regular expression."""
    return F.regexp_count(text, F.lit(pattern))


def count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return bind(values, lambda items: F.size(items) - F.size(F.array_distinct(items)))


def _window_hashes(word_array: Column, window: int) -> Column:
    """Hash each n-gram of ``window`` words by recursively combining the hashes of two shorter n-grams."""
    if window == 1:
        return F.transform(word_array, lambda word: F.xxhash64(word))
    step = window // 2

    def combine_hashes(hashes: Column) -> Column:
        halves = (
            F.slice(hashes, start, F.size(hashes) - step) for start in (1, 1 + step)
        )
        return F.zip_with(*halves, lambda left, right: F.xxhash64(left, right))

    return bind(_window_hashes(word_array, window - step), combine_hashes)


def _find_repeated_starts(keys: Column, starts: Column) -> Column:
    """Return the ``starts`` whose key occurs more than once, in ascending order."""

    def find_adjacent_duplicates(ordered: Column) -> Column:
        def starts_if_equal(left: Column, right: Column) -> Column:
            return F.when(
                left["key"] == right["key"], F.array(left["start"], right["start"])
            )

        return F.array_compact(
            F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)), starts_if_equal)
        )

    entries = F.zip_with(
        keys,
        starts,
        lambda key, start: F.struct(key.alias("key"), start.alias("start")),
    )
    return F.sort_array(
        F.array_distinct(
            F.flatten(bind(F.sort_array(entries), find_adjacent_duplicates))
        )
    )


def _count_covered_words(starts: Column, window: int) -> Column:
    """Count the words covered by the windows at ``starts``, which must be in ascending order."""
    lengths = F.zip_with(
        starts,
        F.slice(starts, 2, F.size(starts)),
        lambda start, next_start: F.least(next_start - start, F.lit(window)),
    )
    return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)


def count_repeated_words(all_words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Count the words covered by repeated n-grams of ``window`` words, including first occurrences.

    Hashing rules out most texts and finds candidate n-grams in the rest, which are then verified by exact comparison.
    """

    def count(word_array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(word_array) - window + 1)

        def verify_and_count(candidates: Column) -> Column:
            ngrams = F.transform(
                candidates,
                lambda start: F.concat_ws(" ", F.slice(word_array, start, window)),
            )
            return bind(
                _find_repeated_starts(ngrams, candidates),
                lambda verified: _count_covered_words(verified, window),
            )

        def count_from_hashes(hashes: Column) -> Column:
            has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
            return F.when(
                has_duplicates,
                bind(_find_repeated_starts(hashes, starts), verify_and_count),
            ).otherwise(0)

        return F.when(
            F.size(word_array) > window,
            bind(_window_hashes(word_array, window), count_from_hashes),
        ).otherwise(0)

    return bind(all_words, count)

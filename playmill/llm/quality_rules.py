"""Heuristic quality filters as a cascade: a document leaves at the first rule it breaks.

The order decides the cost and never the verdict. Each rule is timed on a sample, and the next rule is always the
one that rejects most of the sample's remaining documents per second. All rules are built-in expressions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.llm import text_measures as measure
from playmill.llm.tasks import bind, text_or_empty

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# A rule can't be timed more finely than this share of a job that does nothing.
_TIMING_RESOLUTION = 0.05


@dataclass(frozen=True)
class Rule:
    """A named condition on a non-null text. Where it is true the document is rejected; null lets it pass."""

    name: str
    rejects: Callable[[Column], Column]


def is_repetitive(repeated_words: Column, words: Column) -> Column:
    """Whether too many of a text's words are in repeated passages."""
    return 100 * repeated_words.cast("bigint") > MAX_REPEATED_PERCENT * words.cast(
        "bigint"
    )


def _has_few_words(text: Column) -> Column:
    return ~text.rlike(rf"\A\s*+(?:\S++\s*+){{{MIN_WORDS}}}")


def _has_repeated_passages(text: Column) -> Column:
    return bind(
        measure.words(text),
        lambda words: is_repetitive(measure.count_repeated_words(words), F.size(words)),
    )


def _has_repeated_lines(text: Column) -> Column:
    def mostly_copies(lines: Column) -> Column:
        return measure.count_characters(
            F.array_distinct(lines)
        ) < 0.6 * measure.count_characters(lines)

    return bind(measure.lines(text), mostly_copies)


def _has_consecutive_repeated_words(text: Column) -> Column:
    def too_many(echoes: Column) -> Column:
        return (echoes > 10) & (echoes > 0.3 * F.size(measure.words(text)))

    return bind(measure.count_matches(text, r"\s(\S++)(?=\s++\1(?!\S))"), too_many)


def _has_many_symbols(text: Column) -> Column:
    def too_many(symbols: Column) -> Column:
        return (symbols > 4) & (symbols > 0.1 * F.size(measure.words(text)))

    return bind(measure.count_matches(text, measure.SYMBOLS), too_many)


def _has_excess_uppercase(text: Column) -> Column:
    return measure.count_matches(text, r"\p{Lu}") > 0.35 * F.length(text)


def _has_few_letters(text: Column) -> Column:
    return measure.count_matches(text, r"[^\p{L}\p{M}\s]") > 0.5 * F.length(text)


def _has_abnormal_words(text: Column) -> Column:
    def odd(words: Column) -> Column:
        mean_length = F.try_divide(measure.count_characters(words), F.size(words))
        # The vocabulary of prose grows at least as the root of its length.
        return ~mean_length.between(2.5, 15) | (
            F.size(F.array_distinct(words)) < 2 * F.sqrt(F.size(words))
        )

    return bind(measure.words(text), odd)


# After the filters of Rae et al. (2021), without those that hold only for English.
BASE_RULES = (
    Rule("few_words", _has_few_words),
    Rule("repeated_passages", _has_repeated_passages),
)
STYLE_RULES = (
    Rule("repeated_lines", _has_repeated_lines),
    Rule("stutter", _has_consecutive_repeated_words),
    Rule("symbols", _has_many_symbols),
    Rule("upper_case", _has_excess_uppercase),
    Rule("few_letters", _has_few_letters),
    Rule("odd_words", _has_abnormal_words),
)
PROSE_RULES = (*BASE_RULES, *STYLE_RULES)


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its ``seconds`` on the sample, and the share it rejects of the documents that get that far."""

    rule: Rule
    seconds: float
    selectivity: float


@dataclass(frozen=True)
class RuleCascade:
    """Rules in the order in which they are tried.

    A null text is judged as the empty text, which the default rules reject. Each row is judged by itself, so
    repeated rows share a verdict. No other column is read, changed or added.
    """

    steps: Sequence[CascadeStep]

    def rejected_by(self, column: str = "text") -> Column:
        """The name of the first rule that a document breaks, or null. Later rules are not evaluated."""
        text = text_or_empty(column)
        verdict = F.when(F.lit(False), F.lit(None).cast("string"))
        for step in self.steps:
            verdict = verdict.when(step.rule.rejects(text), step.rule.name)
        return verdict

    def filter(self, documents: DataFrame) -> DataFrame:
        """The documents that break no rule."""
        return documents.filter(self.rejected_by().isNull())


def order_rules(
    rules: Sequence[Rule],
    seconds: Sequence[float],
    outcomes: Sequence[tuple[Sequence[bool], int]],
) -> RuleCascade:
    """Order rules greedily, given their costs and how many sampled documents break each combination of them."""
    waiting, steps = list(range(len(rules))), []
    while waiting:
        rejected = {
            rule: sum(count for broken, count in outcomes if broken[rule])
            for rule in waiting
        }
        # Half a document is added, so that of rules which reject nothing the cheaper comes first.
        best = max(waiting, key=lambda rule: (rejected[rule] + 0.5) / seconds[rule])
        steps.append(
            CascadeStep(
                rules[best],
                seconds[best],
                rejected[best] / max(sum(count for _, count in outcomes), 1),
            )
        )
        outcomes = [(broken, count) for broken, count in outcomes if not broken[best]]
        waiting.remove(best)
    return RuleCascade(steps)


def _time_condition(sample: DataFrame, condition: Column) -> float:
    started = time.perf_counter()
    sample.select(condition).write.format("noop").mode("append").save()
    return time.perf_counter() - started


def plan_cascade(
    documents: DataFrame, rules: Sequence[Rule] = PROSE_RULES, sample_rows: int = 4000
) -> RuleCascade:
    """Measure the rules on about ``sample_rows`` documents and order them by rejections per second.

    The sample only chooses the order. On an empty table the rules are ordered by cost alone.
    """
    fraction = min(sample_rows / max(documents.count(), 1), 1.0)
    sample = documents.select(text_or_empty().alias("text")).sample(fraction, seed=0)
    sample = sample.repartition(
        documents.sparkSession.sparkContext.defaultParallelism
    ).persist()
    try:
        conditions = [rule.rejects(F.col("text")) for rule in rules]
        outcomes = (
            sample.groupBy(F.array(*conditions).alias("broken")).count().collect()
        )
        idle = min(_time_condition(sample, F.col("text") == "") for _ in range(2))
        seconds = [
            max(_time_condition(sample, condition) - idle, _TIMING_RESOLUTION * idle)
            for condition in conditions
        ]
    finally:
        sample.unpersist()
    return order_rules(rules, seconds, outcomes)

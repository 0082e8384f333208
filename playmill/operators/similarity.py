"""An exact Jaccard similarity join using multi-token prefix filtering.

Each set's tokens are sorted by ascending frequency. If two sets share at least ``o`` tokens, their first ``w``
shared tokens lie within the first ``size - o + w`` tokens of each (Wang, Li and Feng, SIGMOD 2012). So only
sets whose prefixes share a full ``w``-token combination need to be compared. Single tokens are not selective
enough: with a small vocabulary, even the rarest appears in a fixed fraction of all sets.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.operators.pairs import tiled_join
from playmill.operators.sizing import materialize_unless_small
from playmill.operators.skew import lookup_join
from playmill.sources.scratch import materialize

# Approximate limit on combinations per set and signature width. Large sets, which are rare, use narrower signatures.
_MAX_COMBINATIONS = 500


def _widest_for(set_count: int) -> int:
    """Return the maximum signature width for ``set_count`` sets.

    Each extra token makes chance matches about ten times rarer, which keeps them proportional to the number of sets.
    """
    return max(4, len(str(set_count)) - 1)


def _max_spare_tokens(width: int) -> int:
    return max(
        spare
        for spare in range(_MAX_COMBINATIONS)
        if math.comb(spare + width, width) <= _MAX_COMBINATIONS
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    tokens = sets.select("set_id", F.explode("tokens").alias("token"))
    frequencies = materialize_unless_small(
        tokens.groupBy("token").agg(F.count("*").alias("frequency"))
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("frequency", "token")))[
        "token"
    ]
    return (
        lookup_join(tokens, frequencies, "token")
        .groupBy("set_id")
        .agg(sorted_tokens.alias("tokens"))
    )


def _build_signatures(
    sets: DataFrame, threshold: Fraction, max_width: int
) -> DataFrame:
    """Hash each prefix combination into a signature. A pair is matched at the width given by its smaller set's size."""

    def min_overlap(size: Column) -> Column:
        return F.ceil(size * threshold.numerator / threshold.denominator).cast("int")

    def choose_width(size: Column) -> Column:
        max_size_diff = (
            F.floor(size * threshold.denominator / threshold.numerator) - size
        )
        feasible = (
            F.when(max_size_diff <= _max_spare_tokens(width), width)
            for width in range(max_width, 1, -1)
        )
        return F.least(F.coalesce(*feasible, F.lit(1)), min_overlap(size))

    set_size = F.size("tokens")
    widths = F.array_distinct(
        F.transform(F.sequence(min_overlap(set_size), set_size), choose_width)
    )
    spare = set_size - min_overlap(set_size)
    combinations = sets.select(
        "*",
        spare.alias("spare"),
        F.lit(0).alias("pick_0"),
        F.explode(widths).alias("width"),
    )
    for step in range(1, max_width + 1):
        previous_position = F.col(f"pick_{step - 1}")
        next_positions = F.when(
            F.col("width") >= step,
            F.sequence(previous_position + 1, F.col("spare") + step),
        )
        combinations = combinations.withColumn(
            f"pick_{step}", F.explode_outer(next_positions)
        )
    tokens = [
        F.try_element_at("tokens", F.col(f"pick_{step}"))
        for step in range(1, max_width + 1)
    ]
    skipped = F.greatest(*(f"pick_{step}" for step in range(max_width + 1))) - F.col(
        "width"
    )
    return combinations.select(
        F.xxhash64(*tokens).alias("signature"),
        "set_id",
        set_size.alias("size"),
        (set_size - skipped).alias("reach"),
    )


def _find_candidate_pairs(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs of sets that share a signature and have enough tokens after it to meet the threshold.

    ``reach`` is an upper bound on the overlap if the signature holds the first shared tokens. The overlap must cover
    a larger fraction of the smaller set, so that side probes with fewer signatures. This avoids joining sets that
    have only frequent tokens in common.
    """

    def meets_threshold(max_overlap: Column, total_size: Column) -> Column:
        return (
            max_overlap * (threshold.numerator + threshold.denominator)
            >= total_size * threshold.numerator
        )

    probes = signatures.filter(meets_threshold(F.col("reach"), 2 * F.col("size")))
    joined = tiled_join(
        probes,
        signatures.toDF("signature", "other_id", "other_size", "other_reach"),
        "signature",
    )
    total_size = F.col("size") + F.col("other_size")
    pairs = joined.filter("set_id != other_id").filter(
        meets_threshold(F.least("reach", "other_reach"), total_size)
    )
    id_cols = ("set_id", "other_id")
    return pairs.select(
        F.least(*id_cols).alias("first_id"), F.greatest(*id_cols).alias("second_id")
    ).distinct()


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of sets (``first_id`` < ``second_id``) whose ``jaccard`` similarity is at least ``threshold``.

    ``sets`` must have a unique ``set_id`` and ``tokens``, a non-empty array of distinct non-null values.
    It is read several times, so it should be materialized; identical sets are best deduplicated beforehand.
    """
    signatures = materialize(
        _build_signatures(
            _sort_tokens_by_frequency(sets), threshold, _widest_for(sets.count())
        )
    )
    joined = candidates = materialize(_find_candidate_pairs(signatures, threshold))
    for side in ("first", "second"):
        tokens = sets.select("set_id", "tokens").toDF(f"{side}_id", side)
        joined = lookup_join(joined, tokens, f"{side}_id", keys_from=candidates)
    overlap = F.size(F.array_intersect("first", "second"))
    jaccard = (overlap / (F.size("first") + F.size("second") - overlap)).alias(
        "jaccard"
    )
    return joined.select("first_id", "second_id", jaccard).filter(
        F.col("jaccard") >= float(threshold)
    )

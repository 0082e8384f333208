"""Significance tests for differences in playtime by tag.

A Mann-Whitney U test compares each tag's games with all others. Games are ranked once, and each test needs only
the tag's rank sum, which avoids comparing games pairwise.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmill.functions.numbers import round_mean_for_ranking
from playmill.operators.ranking import histogram, mean_position, with_positions
from playmill.operators.skew import lookup_join
from playmill.plans.per_game import playtime_per_game, explode_tags, tag_sets
from playmill.sources.scratch import materialize, materialize_with_metrics

# Formula 26.2.17 of Abramowitz and Stegun for the tail of the normal distribution, accurate to 7.5e-8.
_TAIL_SCALE = 0.2316419
_TAIL_TERMS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def two_sided_p_value(z_score: Column) -> Column:
    """Return the two-sided p-value of ``z_score`` under the standard normal distribution."""
    t = 1 / (1 + _TAIL_SCALE * F.abs(z_score))
    density = F.exp(-z_score * z_score / 2) / math.sqrt(2 * math.pi)
    return (
        2
        * density
        * sum(
            coefficient * F.pow(t, power)
            for power, coefficient in enumerate(_TAIL_TERMS, start=1)
        )
    )


def _with_q_values(results: DataFrame) -> DataFrame:
    """Add the Benjamini-Hochberg adjusted ``q_value``. With one row per tag, an unpartitioned window is safe."""
    window = Window.orderBy(F.desc("p_value"))
    num_tests = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    scaled = results.withColumn(
        "scaled", F.col("p_value") * num_tests / (num_tests + 1 - F.rank().over(window))
    )
    return scaled.withColumn(
        "q_value", F.least(F.min("scaled").over(window), F.lit(1.0))
    )


def tag_playtime_significance(metadata: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return ``game_count``, ``longer_share``, ``z_score`` and ``q_value`` from a Mann-Whitney U test per tag.

    Only games with both playtime and tags are included, and tags shared by all of them are skipped.
    ``longer_share`` is the probability that a game with the tag has more playtime than one without; ties count half.
    """
    playtime = (
        playtime_per_game(reviews)
        .select("app_id", round_mean_for_ranking("avg_hours").alias("playtime"))
        .dropna()
    )
    games = materialize(tag_sets(metadata).join(playtime, "app_id"))
    ties = F.col("ties").cast("double")
    ranks, metrics = materialize_with_metrics(
        with_positions(histogram(games, "playtime"), "playtime").withColumn(
            "rank", mean_position()
        ),
        games=F.sum(ties),
        values=F.count("*"),
        tie_term=F.sum(ties * ties * ties - ties),
    )
    n = metrics["games"] or 0.0
    n_tag = F.col("game_count").cast("double")
    ranked = explode_tags(
        lookup_join(games, ranks.select("playtime", "rank"), "playtime")
    )
    per_tag = ranked.groupBy("tag").agg(
        F.count("*").alias("game_count"), F.avg("rank").alias("mean_rank")
    )
    results = per_tag.filter(n_tag < n).withColumn(
        "longer_share", (F.col("mean_rank") - (n_tag + 1) / 2) / (n - n_tag)
    )
    z_score = F.lit(0.0)
    if metrics["values"] > 1:
        variance_factor = n + 1 - metrics["tie_term"] / (n * (n - 1))
        z_score = (F.col("longer_share") - 0.5) / F.sqrt(
            variance_factor / (12 * n_tag * (n - n_tag))
        )
    results = results.withColumn("z_score", z_score).withColumn(
        "p_value", two_sided_p_value(F.col("z_score"))
    )
    return _with_q_values(results).select(
        "tag", "game_count", "longer_share", "z_score", "q_value"
    )

"""Tag analysis: frequent tag sets, similar games and game families."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.operators.components import connected_components
from playmill.operators.itemsets import frequent_itemsets
from playmill.operators.pairs import tiled_join, tiled_pairs
from playmill.operators.similarity import find_similar_sets
from playmill.operators.sizing import materialize_unless_small
from playmill.operators.skew import lookup_join
from playmill.plans.per_game import tag_sets
from playmill.sources.scratch import materialize, materialize_with_metrics


def find_frequent_tag_sets(
    metadata: DataFrame, min_games: int = 20, min_share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Return the tag sets that occur in at least ``min_games`` games and ``min_share`` of all tagged games."""
    baskets = (
        tag_sets(metadata)
        .groupBy(F.col("tags").alias("items"))
        .agg(F.count("*").alias("weight"))
    )
    baskets, metrics = materialize_with_metrics(baskets, games=F.sum("weight"))
    frequent = frequent_itemsets(
        baskets, max(min_games, math.ceil(min_share * (metrics["games"] or 0)))
    )
    return frequent.select("itemset", F.size("itemset"), "weight").toDF(
        "tags", "set_size", "game_count"
    )


def _deduplicate_tag_sets(
    metadata: DataFrame, min_tags: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct tag sets and a game-to-set mapping. ``set_id`` is the set's lowest ``app_id``."""
    games = (
        tag_sets(metadata)
        .filter(F.size("tags") >= min_tags)
        .withColumnRenamed("tags", "tokens")
    )
    distinct_sets = materialize(
        games.groupBy("tokens").agg(F.min("app_id").alias("set_id"))
    )
    return distinct_sets, materialize(
        lookup_join(games, distinct_sets, "tokens").select("set_id", "app_id")
    )


def find_similar_games(
    metadata: DataFrame, threshold: Fraction = Fraction(4, 5), min_tags: int = 5
) -> DataFrame:
    """Return game pairs with at least ``min_tags`` tags each and a Jaccard similarity of at least ``threshold``.

    Identical tag sets are deduplicated before the similarity search. They are only expanded into game pairs
    at the end, where each pair is an output row.
    """
    distinct_sets, members = _deduplicate_tag_sets(metadata, min_tags)
    identical_pairs = tiled_pairs(members, "set_id", "app_id").withColumn(
        "jaccard", F.lit(1.0)
    )
    similar_set_pairs = materialize(find_similar_sets(distinct_sets, threshold))
    with_first_game = materialize(
        tiled_join(similar_set_pairs, members.toDF("first_id", "one"), "first_id")
    )
    with_both_games = tiled_join(
        with_first_game, members.toDF("second_id", "other"), "second_id"
    )
    similar_pairs = with_both_games.select(
        F.least("one", "other"), F.greatest("one", "other"), "jaccard"
    )
    return identical_pairs.union(similar_pairs).toDF("app_id_a", "app_id_b", "jaccard")


def cluster_game_families(
    metadata: DataFrame, threshold: Fraction = Fraction(4, 5), min_tags: int = 5
) -> DataFrame:
    """Cluster games with at least ``min_tags`` tags into families: connected components of the tag similarity graph.

    ``family_id`` is the family's lowest ``app_id``. Games with identical tags are never paired, so unlike
    ``find_similar_games`` this scales linearly with the number of duplicate tag sets.
    """
    distinct_sets, members = _deduplicate_tag_sets(metadata, min_tags)
    edges = (
        find_similar_sets(distinct_sets, threshold)
        .select("first_id", "second_id")
        .toDF("first", "second")
    )
    labelled = lookup_join(
        members, connected_components(edges).toDF("set_id", "label"), "set_id", "left"
    )
    games = materialize(
        labelled.select("app_id", F.coalesce("label", "set_id").alias("label"))
    )
    families = games.groupBy("label").agg(
        F.min("app_id").alias("family_id"), F.count("*").alias("family_size")
    )
    return lookup_join(games, materialize_unless_small(families), "label").drop("label")

"""Item-based collaborative filtering: recommend the nearest neighbours of the games each user likes.

Neighbours are computed from bounded-size baskets of likes, and each like generates a fixed number of candidates.
The total cost is therefore linear in the number of likes, however many belong to a single user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmill.functions.numbers import round_score
from playmill.models.neighbours import (
    COLLECTOR_LIKES,
    select_top_neighbours,
    count_shared_users,
)
from playmill.operators.blocks import BLOCK, FactBlocks
from playmill.operators.pairs import symmetrize_pairs
from playmill.operators.ranking import top_per_group, with_positions
from playmill.operators.sizing import task_count, materialize_unless_small
from playmill.operators.skew import explode_range, lookup_join
from playmill.sources.scratch import materialize

# Added to a game's like count to down-weight the neighbours of games with few likes.
SHRINKAGE = 10

# Users with more likes than this have them hashed into baskets of about this size. Every like still counts, but
# contributes no more to a game's neighbours than a like from a less active user.
LIKES_PER_BASKET = 50

# Approximate maximum number of candidates that one task aggregates and ranks.
CANDIDATES_PER_BLOCK = 3_000_000


def _find_basket_neighbours(
    likes: DataFrame, users: DataFrame, limit: int
) -> DataFrame:
    multi_basket_users = materialize_unless_small(
        users.filter(F.col("like_count") > LIKES_PER_BASKET)
    )
    basket_count = F.coalesce(F.ceil(F.col("like_count") / LIKES_PER_BASKET), F.lit(1))
    basket_id = F.xxhash64(
        "user_id", F.pmod(F.xxhash64("user_id", "app_id"), basket_count)
    ).alias("basket")
    basket_items = lookup_join(likes, multi_basket_users, "user_id", "left").select(
        basket_id, "app_id"
    )
    return select_top_neighbours(
        symmetrize_pairs(
            count_shared_users(basket_items, "basket"), "app_id", "other_app_id"
        ),
        likes,
        limit,
    )


def _explode_neighbour_candidates() -> Column:
    """Explode ``offers`` into scored candidate rows, plus a null-score row that marks the liked game for exclusion."""
    exclusion_marker = F.array(
        F.struct("app_id", F.lit(None).cast("double").alias("score"))
    )
    candidates = F.arrays_zip(
        F.col("offers.app_id").alias("app_id"), F.col("offers.score").alias("score")
    )
    return F.inline(
        F.coalesce(F.concat(candidates, exclusion_marker), exclusion_marker)
    )


def _get_popular_candidates(
    likes: DataFrame, users: DataFrame, limit: int
) -> DataFrame:
    """Return enough of the most popular games per user to reach ``limit`` even after excluding all their likes."""
    # The hash fraction breaks ties in like count, so a long run of tied games can be ranked in slices.
    sort_key = (
        F.pmod(F.xxhash64("app_id"), F.lit(1 << 20)) / (1 << 20) - F.count("*")
    ).alias("order")
    games = likes.groupBy("app_id").agg(sort_key, F.lit(1).alias("ties"))
    popularity_ranks = with_positions(games, "order", then_by=["app_id"]).select(
        "app_id", (F.col("below") + 1).alias("position")
    )
    positions = explode_range(users, F.col("like_count") + limit, "position")
    score = (1e-6 / F.col("position")).alias("score")
    return lookup_join(
        positions, materialize_unless_small(popularity_ranks), "position"
    ).select("user_id", "app_id", score)


def _select_top_recommendations(
    candidates: DataFrame, limit: int, group_cols: Sequence[str] = ("user_id",)
) -> DataFrame:
    totals = candidates.groupBy(*group_cols, "app_id").agg(
        round_score(F.sum("score"), 12).alias("score"),
        F.bool_or(F.isnull("score")).alias("is_liked"),
    )
    top_recs = top_per_group(
        totals.filter(~F.col("is_liked")),
        group_cols,
        [F.desc("score"), "app_id"],
        limit,
    )
    return top_recs.select(*group_cols, "place", "app_id", "score")


def _get_complete_recommendations(
    likes: DataFrame, neighbours: DataFrame, limit: int
) -> DataFrame:
    """Return the lists filled by neighbours alone, joining per block of likes to avoid shuffling candidates."""
    group_cols = [BLOCK, "user_id"]
    with FactBlocks(
        likes, ["user_id"], "app_id", max(CANDIDATES_PER_BLOCK // (limit + 1), 1)
    ) as blocks:
        top_recs = _select_top_recommendations(
            blocks.join(neighbours, "left").select(
                *group_cols, _explode_neighbour_candidates()
            ),
            limit,
            group_cols,
        )
        with_length = top_recs.withColumn(
            "length", F.count("*").over(Window.partitionBy(*group_cols))
        )
        return materialize(
            with_length.filter(F.col("length") == limit).drop(BLOCK, "length")
        )


def recommend(likes: DataFrame, limit: int = 10) -> DataFrame:
    """Recommend up to ``limit`` games per user, ranked by score and excluding games the user already likes.

    A candidate's ``score`` sums, over the user's liked games, the fraction of each game's fans who also like it.
    Short lists are padded with the most popular games at near-zero scores.
    """
    likes = materialize(likes)
    score = F.col("shared_users") / (F.col("fans") + SHRINKAGE)
    candidate = F.struct(F.col("other_app_id").alias("app_id"), score.alias("score"))
    users = materialize(likes.groupBy("user_id").agg(F.count("*").alias("like_count")))
    neighbour_pairs = _find_basket_neighbours(likes, users, limit)
    # Parallel arrays of ids and scores are more compact than an array of structs.
    candidate_lists = neighbour_pairs.groupBy("app_id").agg(
        F.collect_list(candidate).alias("offers")
    )
    candidate_arrays = F.struct(
        *(F.col("offers")[name].alias(name) for name in ("app_id", "score"))
    )
    neighbours = materialize(candidate_lists.withColumn("offers", candidate_arrays))

    heavy_users = materialize_unless_small(
        users.filter(F.col("like_count") > COLLECTOR_LIKES)
    )
    complete_recs = _get_complete_recommendations(
        lookup_join(likes, heavy_users, "user_id", "left_anti"), neighbours, limit
    )

    # Process heavy users and users with incomplete lists in a second pass, spreading candidates across all tasks.
    remaining_users = materialize(
        users.join(
            complete_recs.filter(F.col("place") == limit), "user_id", "left_anti"
        )
    )
    remaining_likes = lookup_join(likes, remaining_users, "user_id", "left_semi")
    with_neighbours = lookup_join(
        remaining_likes, neighbours, "app_id", "left", keys_from=likes
    )
    candidates = with_neighbours.select(
        "user_id", _explode_neighbour_candidates()
    ).unionByName(_get_popular_candidates(likes, remaining_users, limit))
    return complete_recs.unionByName(_select_top_recommendations(candidates, limit))

"""Find each game's nearest neighbours by the number of users who like both. Results are exact and count every user.

A user who likes ``n`` games generates ``O(n^2)`` pairs, so a few heavy users (collectors or bots) would dominate the
cost. Their likes are never expanded into pairs. Instead, heavy users with identical likes form an equivalence class,
weighted by its user count, and each game gets a mask: the list of classes that like it. Intersecting two games' masks
gives their number of shared heavy users. Any number of heavy users is supported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.models import network
from playmill.operators.pairs import symmetrize_pairs, tiled_pairs
from playmill.operators.ranking import top_per_group, with_positions
from playmill.operators.skew import lookup_join
from playmill.sources.scratch import materialize, materialize_with_metrics

MIN_SHARED_USERS = 2

# Users with more likes than this are treated as heavy users.
COLLECTOR_LIKES = 1000

# A mask entry packs the class rank (most likes first) into the high bits and its weight into this many low bits.
_WEIGHT_BITS = 32


def _find_heavy_users(likes: DataFrame) -> DataFrame:
    """Return each heavy user with their like count and a 128-bit fingerprint of their liked games."""
    digest = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), "app_id")).alias(f"half_{seed}")
            for seed in range(2)
        )
    )
    user_stats = likes.groupBy("user_id").agg(
        F.count("*").alias("like_count"), digest.alias("digest")
    )
    return user_stats.filter(F.col("like_count") > COLLECTOR_LIKES)


def _likes_by_user_class(likes: DataFrame, heavy_users: DataFrame) -> DataFrame:
    """Return one (mask ``entry``, ``app_id``) row per heavy-user class and liked game."""
    classes = heavy_users.groupBy((-F.col("like_count")).alias("order"), "digest").agg(
        F.min("user_id").alias("user_id"),
        F.count("*").alias("weight"),
        F.lit(1).alias("ties"),
    )
    entry = F.shiftleft("below", _WEIGHT_BITS) + F.col("weight")
    entries = materialize(
        with_positions(classes, "order", then_by=["user_id"]).select(
            "user_id", entry.alias("entry")
        )
    )
    return materialize(lookup_join(likes, entries, "user_id").select("entry", "app_id"))


def _count_shared_heavy_users(mask_col: str, other_mask_col: str) -> Column:
    shared_entries = F.coalesce(F.array_intersect(mask_col, other_mask_col), F.array())
    return F.aggregate(
        shared_entries,
        F.lit(0).cast("bigint"),
        lambda acc, entry: acc + entry % (1 << _WEIGHT_BITS),
    )


def _join_game_attribute(
    rows: DataFrame, key: str, games: DataFrame, name: str, likes: DataFrame
) -> DataFrame:
    """Left join ``games`` on ``key``, adding its second column as ``name``."""
    return lookup_join(
        rows,
        games.toDF(key, name),
        key,
        "left",
        keys_from=likes.select(F.col("app_id").alias(key)),
    )


def _heavy_user_neighbours(
    class_likes: DataFrame, masks: DataFrame, limit: int
) -> DataFrame:
    """Return each game's top neighbours, counting only heavy users.

    Games with the same mask are interchangeable here, so masks are compared instead of games, and only the lowest
    game ids per mask can rank in the top results. Likewise, among games that share just one class with a mask, only
    that class's lowest ids qualify. Two masks with two classes in common share one that is not the first entry of
    either, so the largest class never generates a comparison.
    """
    keyed_masks = masks.withColumn("key", F.md5(F.col("mask").cast("string")))
    top_games = materialize(top_per_group(keyed_masks, ["key"], ["app_id"], limit + 1))
    distinct_masks = top_games.filter("place = 1").select("key", "mask")
    entries = distinct_masks.select("key", F.posexplode("mask").alias("index", "entry"))
    mask_pairs = symmetrize_pairs(
        tiled_pairs(entries.filter("index > 0"), "entry", "key").distinct(),
        "key",
        "other_key",
    )
    by_mask = lookup_join(
        mask_pairs.union(distinct_masks.select("key", "key")),
        top_games.select(F.col("key").alias("other_key"), "app_id"),
        "other_key",
    )
    by_class = lookup_join(
        entries,
        materialize(top_per_group(class_likes, ["entry"], ["app_id"], limit + 1)),
        "entry",
    )
    candidates = materialize(
        by_mask.select("key", "app_id")
        .union(by_class.select("key", "app_id"))
        .distinct()
    )
    scored = _join_game_attribute(
        lookup_join(candidates, distinct_masks, "key"),
        "app_id",
        masks,
        "other_mask",
        candidates,
    ).select(
        "key",
        F.col("app_id").alias("other_app_id"),
        _count_shared_heavy_users("mask", "other_mask").alias("shared_users"),
    )
    top_candidates = materialize(
        top_per_group(
            scored, ["key"], [F.desc("shared_users"), "other_app_id"], limit + 1
        )
    )
    neighbours = lookup_join(keyed_masks.drop("mask"), top_candidates, "key").filter(
        F.col("app_id") != F.col("other_app_id")
    )
    return neighbours.select("app_id", "other_app_id", "shared_users")


def count_shared_users(likes: DataFrame, group_col: str = "user_id") -> DataFrame:
    """Count the groups that like both games of each pair ``first`` < ``second``, as ``shared_users``."""
    return (
        tiled_pairs(likes, group_col, "app_id")
        .groupBy("first", "second")
        .agg(F.count("*").alias("shared_users"))
    )


def _generate_candidates(likes: DataFrame, limit: int) -> DataFrame:
    heavy_users, metrics = materialize_with_metrics(
        _find_heavy_users(likes), count=F.count("*")
    )
    if not metrics["count"]:
        return symmetrize_pairs(count_shared_users(likes), "app_id", "other_app_id")
    class_likes = _likes_by_user_class(likes, heavy_users)
    masks = materialize(
        class_likes.groupBy("app_id").agg(
            F.sort_array(F.collect_list("entry")).alias("mask")
        )
    )
    pairs = count_shared_users(
        materialize(
            lookup_join(likes, heavy_users.select("user_id"), "user_id", "left_anti")
        )
    )
    with_masks = _join_game_attribute(
        _join_game_attribute(pairs, "first", masks, "mask", likes),
        "second",
        masks,
        "other_mask",
        likes,
    )
    shared_users = (
        F.col("shared_users") + _count_shared_heavy_users("mask", "other_mask")
    ).alias("shared_users")
    return (
        symmetrize_pairs(
            with_masks.select("first", "second", shared_users), "app_id", "other_app_id"
        )
        .unionByName(_heavy_user_neighbours(class_likes, masks, limit))
        .filter(F.col("shared_users") >= MIN_SHARED_USERS)
        .groupBy("app_id", "other_app_id")
        .agg(F.max("shared_users").alias("shared_users"))
    )


def select_top_neighbours(
    candidates: DataFrame, likes: DataFrame, limit: int
) -> DataFrame:
    """Return each game's top ``limit`` candidates that meet ``MIN_SHARED_USERS``, with both games' like counts."""
    like_counts = materialize(likes.groupBy("app_id").count())
    eligible = candidates.filter(F.col("shared_users") >= MIN_SHARED_USERS)
    top_neighbours = top_per_group(
        eligible, ["app_id"], [F.desc("shared_users"), "other_app_id"], limit
    )
    return _join_game_attribute(
        _join_game_attribute(top_neighbours, "app_id", like_counts, "fans", likes),
        "other_app_id",
        like_counts,
        "other_fans",
        likes,
    )


def find_nearest_games(likes: DataFrame, limit: int = 10) -> DataFrame:
    """Return up to ``limit`` neighbours per game that share at least two users, with both games' like counts.

    ``likes`` must contain distinct (``user_id``, ``app_id``) pairs and should be materialized.
    """
    return select_top_neighbours(_generate_candidates(likes, limit), likes, limit)


def co_recommended_games(reviews: DataFrame, limit: int = 10) -> DataFrame:
    """Return the games most often co-recommended with each game, with the ``cosine`` similarity of their user sets."""
    cosine = F.col("shared_users") / F.sqrt(
        F.col("fans").cast("double") * F.col("other_fans")
    )
    neighbours = find_nearest_games(
        materialize(network.get_positive_edges(reviews)), limit
    )
    return neighbours.select(
        "app_id", "place", "other_app_id", "shared_users", cosine.alias("cosine")
    )

"""Pair generation within groups, using tiles of bounded size.

The number of pairs is quadratic in a group's size, so callers first shrink their groups using exact methods.
Groups that are still large are split across tasks: no tile holds more than about two blocks of members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.operators.sizing import task_count, materialize_unless_small
from playmill.operators.skew import lookup_join

BLOCK_SIZE = 500


def _block_count(size: Column) -> Column:
    return F.ceil(size / BLOCK_SIZE).cast("int")


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a many-to-many inner join, splitting large keys into tiles.

    Each side's rows must be distinct and cheap to read twice. Each row is hashed to one block on its own side and
    replicated for every block on the other.
    """
    keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    blocks = keys.groupBy(key).agg(
        _block_count(F.count_if("is_left")).alias("left_blocks"),
        _block_count(F.count_if(~F.col("is_left"))).alias("right_blocks"),
    )
    large_keys = materialize_unless_small(
        blocks.filter("left_blocks > 1 OR right_blocks > 1")
    )
    tasks = task_count(keys)
    tile_keys = [key, "left_block", "right_block"]

    def assign_tiles(rows: DataFrame, own_side: str, other_side: str) -> DataFrame:
        own_blocks, other_blocks = (
            F.greatest(f"{side}_blocks", F.lit(1)) for side in (own_side, other_side)
        )
        replicated = lookup_join(rows, large_keys, key, "left").select(
            *rows.columns,
            F.pmod(F.xxhash64(*rows.columns), own_blocks)
            .cast("int")
            .alias(f"{own_side}_block"),
            F.explode(F.sequence(F.lit(0), other_blocks - 1)).alias(
                f"{other_side}_block"
            ),
        )
        return replicated.repartition(tasks, *tile_keys)

    # Force a sort-merge join: size estimates ignore the replicated rows, so broadcasting either side is unsafe.
    joined = assign_tiles(left, "left", "right").join(
        assign_tiles(right, "right", "left").hint("merge"), tile_keys
    )
    return joined.drop("left_block", "right_block")


def tiled_pairs(rows: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Return member pairs with ``first`` < ``second``, once for each group that contains both.

    The rows must be distinct and cheap to read twice. Large groups are hashed into blocks, and each
    pair of blocks forms a tile with its own shuffle key.
    """
    large_groups = (
        rows.groupBy(group_col)
        .agg(_block_count(F.count("*")).alias("blocks"))
        .filter("blocks > 1")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    replicated = lookup_join(
        rows.select(group_col, member_col),
        materialize_unless_small(large_groups),
        group_col,
        "left",
    ).select(
        group_col,
        member_col,
        F.pmod(F.hash(member_col), num_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("partner"),
    )
    is_lower = F.col("block") == F.col("lower")
    tiles = (
        replicated.withColumns(
            {
                "lower": F.least("block", "partner"),
                "upper": F.greatest("block", "partner"),
            }
        )
        .repartition(task_count(rows), group_col, "lower", "upper")
        .groupBy(group_col, "lower", "upper")
        .agg(
            F.collect_list(F.when(is_lower, F.col(member_col))).alias("lower_members"),
            F.collect_list(F.when(~is_lower, F.col(member_col))).alias("upper_members"),
        )
    )
    later_members = F.slice(
        "lower_members", F.col("index") + 2, F.size("lower_members")
    )
    other_members = F.when(F.col("lower") == F.col("upper"), later_members).otherwise(
        F.col("upper_members")
    )
    return (
        tiles.select("*", F.posexplode("lower_members").alias("index", "one"))
        .select("one", F.explode(other_members).alias("other"))
        .select(
            F.least("one", "other").alias("first"),
            F.greatest("one", "other").alias("second"),
        )
    )


def symmetrize_pairs(pairs: DataFrame, source: str, target: str) -> DataFrame:
    """Emit each ``first``, ``second`` pair in both directions, preserving the other columns."""
    directions = [("first", "second"), ("second", "first")]
    directed = F.array(
        *(
            F.struct(F.col(src).alias(source), F.col(dst).alias(target))
            for src, dst in directions
        )
    )
    return pairs.select("*", F.inline(directed)).drop("first", "second")

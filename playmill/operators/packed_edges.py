"""Aggregations from items to users and back in a bipartite graph, over edges that are serialized once and cached.

Edges are partitioned by user into blocks, and each block is serialized to one row of compressed arrays. A task
holds a bundle of these rows and deserializes one at a time. An item's value is shuffled once to each bundle that needs
it, and one partial sum is returned. There is one bundle per core until all are full, so up to that point the bound on
an item's replication does not grow with the graph. An item is never replicated more times than it has edges.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.functions.nulls import not_null
from playmill.llm.tasks import Batches, map_batches
from playmill.operators.sizing import task_count_for_rows
from playmill.operators.skew import HotKeys
from playmill.session import shuffle_partitions

# Named functions that compute one value per edge from a block's edge attribute arrays.
Terms = Mapping[str, Callable[[Mapping[str, np.ndarray]], np.ndarray]]

# Bounds task memory to this many packed blocks (a few bytes per edge) plus the values of their items.
_BUNDLE_BLOCKS = 16

_BUNDLE = "bundle"
_PARTS = ("edges", "targets", "items", "split_users")


def _pack(**columns: np.ndarray | pa.Array) -> bytes:
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpack(packed: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_buffer()).read_all()


def _pack_block(batches: Batches) -> Batches:
    """Serialize a partition's edges to a single row, with users and items dictionary-encoded."""
    if not (non_empty_batches := [batch for batch in batches if batch.num_rows]):
        return
    edges = pa.Table.from_batches(non_empty_batches)
    users, items = (
        edges[name].combine_chunks().dictionary_encode() for name in ("user", "item")
    )
    order = pc.sort_indices(users.indices)
    split_user_indices = users.indices.filter(
        edges["is_split"].combine_chunks()
    ).unique()
    parts = (
        _pack(
            user=users.indices.take(order),
            item=items.indices.take(order),
            weight=edges["weight"].take(order),
        ),
        _pack(target=edges["target"].take(order)),
        _pack(item=items.dictionary),
        _pack(
            number=split_user_indices, user=users.dictionary.take(split_user_indices)
        ),
    )
    yield pa.record_batch([[part] for part in parts], names=_PARTS)


def _distinct_items(blocks: pa.Table) -> pa.Table:
    return pa.table(
        {"item": pa.concat_tables(map(_unpack, blocks["items"]))["item"].unique()}
    )


@dataclass(frozen=True)
class _Block:
    """A deserialized block. Each edge has a block-local user index and an index into the bundle's items."""

    users: np.ndarray
    items: np.ndarray
    edges: dict[str, np.ndarray]
    split_users: pa.Table

    def user_sums(self, terms: Terms) -> dict[str, np.ndarray]:
        return {
            name: np.bincount(self.users, term(self.edges))
            for name, term in terms.items()
        }


def _unpack_blocks(blocks: pa.Table, items: pa.Table) -> Iterator[_Block]:
    for row_index in range(blocks.num_rows):
        parts = {
            name: _unpack(blocks[name][row_index])
            for name in _PARTS
            if name in blocks.column_names
        }
        user_indices, block_item_indices, weights = (
            column.to_numpy() for column in parts["edges"].columns
        )
        bundle_item_indices = pc.index_in(
            parts["items"]["item"], items["item"]
        ).to_numpy()[block_item_indices]
        if "value" in items.column_names:
            edges = {
                "weight": weights,
                "value": items["value"].to_numpy()[bundle_item_indices],
            }
        else:
            edges = {"weight": weights, "target": parts["targets"]["target"].to_numpy()}
        yield _Block(user_indices, bundle_item_indices, edges, parts["split_users"])


def _sum_split_users(per_user: Terms, blocks: pa.Table, items: pa.Table) -> pa.Table:
    partial_sums = []
    for block in _unpack_blocks(blocks, items):
        user_indices = block.split_users["number"].to_numpy()
        sums = {
            name: values[user_indices]
            for name, values in block.user_sums(per_user).items()
        }
        partial_sums.append(pa.table({"user": block.split_users["user"], **sums}))
    return pa.concat_tables(partial_sums)


def _sum_items(
    per_user: Terms,
    per_item: Terms,
    whole: pa.Table | None,
    blocks: pa.Table,
    items: pa.Table,
) -> pa.Table:
    """Compute a bundle's partial sums per item. ``whole`` holds the split users' totals across all blocks."""
    totals = {name: np.zeros(items.num_rows) for name in per_item}
    for block in _unpack_blocks(blocks, items):
        for name, sums in block.user_sums(per_user).items():
            if block.split_users.num_rows:
                row_indices = pc.index_in(block.split_users["user"], whole["user"])
                sums[block.split_users["number"].to_numpy()] = (
                    whole[name].take(row_indices).to_numpy()
                )
            block.edges[name] = sums[block.users]
        for name, term in per_item.items():
            totals[name] += np.bincount(block.items, term(block.edges), items.num_rows)
    return pa.table({"item": items["item"], **totals})


class PackedEdges:
    """Context manager that caches ``user, item, weight, target`` edges in blocks of about ``size`` edges.

    The few hot users who would fill much of a block are salted across blocks. The edges are read three times, so
    they must be cheap to compute.
    """

    def __init__(self, edges: DataFrame, size: int) -> None:
        spark = edges.sparkSession
        edges = edges.filter(not_null("user", "item"))
        self._types = dict(edges.dtypes)
        self._held = ExitStack()
        self._block_count = task_count_for_rows(edges, size)
        self._bundle_count = max(
            math.ceil(self._block_count / _BUNDLE_BLOCKS),
            spark.sparkContext.defaultParallelism,
        )
        hot_keys = HotKeys(
            edges, ["user"], max(self._block_count, shuffle_partitions(spark))
        )
        self._has_split_users = hot_keys.is_hot is not None
        salted = hot_keys.scatter(edges).repartition(
            self._block_count, *hot_keys.join_columns
        )
        doubles = (F.col(name).cast("double") for name in ("weight", "target"))
        is_split = hot_keys.is_hot if self._has_split_users else F.lit(False)
        schema = ", ".join(f"{name} binary" for name in _PARTS)
        blocks = map_batches(
            salted.select("user", "item", *doubles, is_split.alias("is_split")),
            _pack_block,
            schema,
        )
        self._blocks = self._deal(
            blocks.withColumn(_BUNDLE, F.spark_partition_id() % self._bundle_count)
        )

    def __enter__(self) -> Self:
        self._held.callback(self._blocks.persist().unpersist)

        def build_routing_table(key: tuple[pa.Scalar], blocks: pa.Table) -> pa.Table:
            items = _distinct_items(blocks)
            return items.append_column(_BUNDLE, pa.repeat(key[0], items.num_rows))

        bundles = self._blocks.select(_BUNDLE, "items").groupBy(_BUNDLE)
        routes = bundles.applyInArrow(
            build_routing_table, f"item {self._types['item']}, {_BUNDLE} int"
        )
        self._routes = routes.repartition(self._block_count, "item")
        self._held.callback(self._routes.persist().unpersist)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._held.close()

    def _deal(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(
            self._bundle_count, F.col(_BUNDLE)
        ).sortWithinPartitions(_BUNDLE)

    def _add_up(
        self,
        sum_bundle: Callable[[pa.Table, pa.Table], pa.Table],
        key: str,
        terms: Terms,
        values: DataFrame | None,
    ) -> DataFrame:
        """Compute each bundle's partial sums from its blocks and items, then aggregate them by ``key``."""
        schema = ", ".join(
            [f"{key} {self._types[key]}", *(f"{name} double" for name in terms)]
        )
        if values is None:
            bundles = self._blocks.groupBy(_BUNDLE)
            sums = bundles.applyInArrow(
                lambda blocks: sum_bundle(blocks, _distinct_items(blocks)), schema
            )
        else:
            routed_values = self._deal(
                self._routes.join(values.hint("shuffle_hash"), "item")
            )
            bundles = (
                self._blocks.drop("targets")
                .groupBy(_BUNDLE)
                .cogroup(routed_values.groupBy(_BUNDLE))
            )
            sums = bundles.applyInArrow(
                lambda blocks, items: sum_bundle(blocks, items.combine_chunks()), schema
            )
        # A bundle emits one partial sum per item, so map-side aggregation would only waste memory.
        return (
            sums.repartition(self._block_count, key)
            .groupBy(key)
            .agg(*(F.sum(name).alias(name) for name in terms))
        )

    def item_sums(
        self, per_user: Terms, per_item: Terms, values: DataFrame | None = None
    ) -> DataFrame:
        """Sum the ``per_item`` terms over the edges of each ``item``.

        Terms receive an edge's ``weight`` and ``target``. If ``values`` is given, it must have an ``item, value`` row
        for every item, and terms receive ``value`` instead of ``target``. The ``per_item`` terms also receive the
        ``per_user`` terms, summed over the user's edges.
        """
        split_user_totals = None
        if self._has_split_users:
            split_user_totals = self._add_up(
                partial(_sum_split_users, per_user), "user", per_user, values
            ).toArrow()
        return self._add_up(
            partial(_sum_items, per_user, per_item, split_user_totals),
            "item",
            per_item,
            values,
        )

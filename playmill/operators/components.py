"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass merges every node into the lowest-priority node it is known to reach and relabels the edges.
With hashes as priorities the graph shrinks by a constant factor per pass regardless of its shape, so even a chain
needs only a logarithmic number of passes. Real graphs need two or three, for two reasons: the first pass uses
ids as priorities, which collapses their hubs, and connectivity is fully resolved within each batch of edges.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.operators.skew import lookup_join
from playmill.sources.scratch import free, materialize, materialize_with_metrics

logger = logging.getLogger(__name__)


def _build_simple_graph(edges: DataFrame) -> tuple[DataFrame, int]:
    endpoints = [
        F.least("first", "second").alias("first"),
        F.greatest("first", "second").alias("second"),
    ]
    distinct_edges = edges.filter("first != second").select(endpoints).distinct()
    materialized, metrics = materialize_with_metrics(distinct_edges, edges=F.count("*"))
    return materialized, metrics["edges"]


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    # A nested function is serialized with its tasks, so executors don't need this package installed.
    def label_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second, *priorities = (column.to_numpy() for column in batch.columns)
            sorted_priorities, first_indices, endpoints = np.unique(
                np.concatenate(priorities), return_index=True, return_inverse=True
            )
            nodes = np.concatenate([first, second])[first_indices]
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(sorted_priorities))
            while (root[endpoints[0]] != root[endpoints[1]]).any():
                np.minimum.at(
                    root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
                )
                while (root[root] != root).any():
                    root = root[root]
            yield pa.record_batch(
                {
                    "node": nodes,
                    "label": nodes[root],
                    "priority": sorted_priorities[root],
                }
            )

    priorities = {
        f"{endpoint}_priority": (
            F.xxhash64(F.lit(seed), endpoint) if seed else F.col(endpoint)
        )
        for endpoint in edges.columns
    }
    candidates = edges.withColumns(priorities).mapInArrow(
        label_local_components, "node bigint, label bigint, priority bigint"
    )
    return materialize(
        candidates.groupBy("node").agg(F.min_by("label", "priority").alias("label"))
    )


def _relabel(df: DataFrame, columns: list[str], labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``columns`` with their labels, leaving unlabelled nodes unchanged."""
    relabelled = df
    for column in columns:
        label_mapping = labels.select(
            F.col("node").alias(column), F.col("label").alias("moved_to")
        )
        joined = lookup_join(relabelled, label_mapping, column, "left", keys_from=df)
        relabelled = joined.withColumn(column, F.coalesce("moved_to", column)).drop(
            "moved_to"
        )
    return relabelled


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``label`` for each ``node`` connected to another, given edges of 64-bit ``first`` and ``second`` ids.

    Two nodes have the same label if and only if they are connected. The label is one of the component's nodes.
    """
    labels_by_pass = []
    edges, edge_count = _build_simple_graph(edges)
    while edge_count or not labels_by_pass:
        labels_by_pass.append(_choose_labels(edges, seed=len(labels_by_pass)))
        contracted, edge_count = _build_simple_graph(
            _relabel(edges, ["first", "second"], labels_by_pass[-1])
        )
        free(edges)
        edges = contracted
    free(edges)
    logger.info("Contracted the graph in %d passes", len(labels_by_pass))
    labels = labels_by_pass.pop()
    while labels_by_pass:
        earlier_labels = labels_by_pass.pop()
        later_labels = labels
        labels = materialize(_relabel(earlier_labels, ["label"], later_labels))
        free(earlier_labels, later_labels)
    return labels.select("node", "label")

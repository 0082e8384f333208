"""Distributed solver for a linear system over a weighted bipartite graph of users and items.

Every node ``v`` has one unknown and one equation::

    (degree(v) + penalty) * x(v) = constant + target(v) + coupling * sum(weight(v, n) * x(n) for n in neighbours(v))

``degree`` and ``target`` are sums over the node's edges. Users only have items as neighbours, so they can be
eliminated exactly. The reduced item system is then solved by conjugate gradients with a diagonal preconditioner,
which needs a few passes over the edges where fixed-point iteration would need dozens.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.operators.packed_edges import PackedEdges
from playmill.sources.scratch import free, materialize_with_metrics

logger = logging.getLogger(__name__)

MAX_PASSES = 500

# Number of edges a task processes at a time.
BLOCK_EDGES = 2_000_000


def _build_item_equations(
    edges: PackedEdges, penalty: float, constant: float, coupling: float
) -> DataFrame:
    """Return each item's ``diagonal``, ``right_side`` and ``row_sum`` after eliminating users from the system."""
    sums = edges.item_sums(
        {
            "user_degree": lambda edge: edge["weight"],
            "user_target": lambda edge: edge["target"],
        },
        {
            "degree": lambda edge: edge["weight"],
            "source": lambda edge: (
                edge["target"]
                + coupling
                * edge["weight"]
                * (edge["user_target"] + constant)
                / (edge["user_degree"] + penalty)
            ),
            "echo": lambda edge: edge["weight"]
            * edge["user_degree"]
            / (edge["user_degree"] + penalty),
        },
    )
    diagonal = F.col("degree") + penalty
    return sums.select(
        "item",
        "degree",
        diagonal.alias("diagonal"),
        (F.col("source") + constant).alias("right_side"),
        (diagonal - coupling**2 * F.col("echo")).alias("row_sum"),
    )


def _with_matvec_product(
    edges: PackedEdges, items: DataFrame, penalty: float, coupling: float
) -> DataFrame:
    """Add ``image``, the system matrix times ``direction``, by propagating values from items to users and back."""
    propagated = edges.item_sums(
        {
            "user_degree": lambda edge: edge["weight"],
            "user_direction": lambda edge: edge["weight"] * edge["value"],
        },
        {
            "returned": lambda edge: edge["weight"]
            * edge["user_direction"]
            / (edge["user_degree"] + penalty)
        },
        items.select("item", F.col("direction").alias("value")),
    )
    matvec = F.col("diagonal") * F.col("direction") - coupling**2 * F.col("returned")
    # A shuffle hash join keeps the sums in the size-bounded tasks that aggregate them and avoids a broadcast.
    return (
        items.join(propagated.hint("shuffle_hash"), "item")
        .withColumn("image", matvec)
        .drop("returned")
    )


def solve_for_items(
    edges: DataFrame,
    *,
    coupling: float,
    penalty: float = 0.0,
    constant: float = 0.0,
    tolerance: float,
    relative: bool = False,
) -> DataFrame:
    """Return each ``item`` with its ``degree`` and ``solution``, given edges ``user, item, weight, target``.

    Duplicate edges are summed. The edges are read several times, so they must be cheap to compute.

    Weights must be positive, and ``abs(coupling)`` below 1, or equal to 1 with a positive penalty. The inverse
    matrix is then non-negative, so the residuals guarantee that every item's error is within ``tolerance``.
    A ``relative`` tolerance requires a positive constant and non-negative targets.
    """
    solution, residual, direction, matvec = map(
        F.col, ("solution", "residual", "direction", "image")
    )
    preconditioned_residual = residual / F.col("diagonal")
    error_bound = F.max(
        F.abs(residual) / F.col("right_side" if relative else "row_sum")
    )
    degree = F.col("degree").cast(edges.agg(F.sum("weight")).schema[0].dataType)

    with PackedEdges(edges, BLOCK_EDGES) as graph:
        equations = _build_item_equations(graph, penalty, constant, coupling)
        materialized, initial_metrics = materialize_with_metrics(
            equations, level=F.sum("right_side") / F.sum("row_sum")
        )
        # Start from the best constant solution, whose residual needs no extra pass over the edges.
        initial_guess = F.lit(initial_metrics["level"]).cast("double")
        items = materialized.withColumns(
            {
                "solution": initial_guess,
                "residual": F.col("right_side") - initial_guess * F.col("row_sum"),
                "direction": F.lit(0.0),
            }
        )
        previous_norm = float("inf")
        for iteration in range(MAX_PASSES):
            norm, error = items.agg(
                F.sum(residual * preconditioned_residual), error_bound
            ).first()
            if error is None or error <= tolerance:
                logger.info("Solved in %d passes", iteration)
                return items.select("item", degree, "solution")
            items = items.withColumn(
                "direction", preconditioned_residual + norm / previous_norm * direction
            )
            with_matvec = _with_matvec_product(graph, items, penalty, coupling)
            with_matvec, step_metrics = materialize_with_metrics(
                with_matvec, curvature=F.sum(direction * matvec)
            )
            free(materialized)
            materialized, step_size, previous_norm = (
                with_matvec,
                norm / step_metrics["curvature"],
                norm,
            )
            items = materialized.withColumns(
                {
                    "solution": solution + step_size * direction,
                    "residual": residual - step_size * matvec,
                }
            )
    raise ArithmeticError(f"No solution within {tolerance} after {MAX_PASSES} passes")

"""Frequent itemset mining by extending frequent prefixes one item at a time.

Spark's FP-growth sends all of an item's conditional transactions to one task, so popular items cause skew.
Here each itemset size is a regular aggregation, partially aggregated before the shuffle.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.operators.skew import lookup_join
from playmill.sources.scratch import materialize, materialize_with_metrics

# Recomputing the prefixes is cheaper than materializing them, but only for a few consecutive iterations.
_MATERIALIZE_INTERVAL = 4


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Extend each prefix with each subsequent item in its basket."""
    return prefixes.select("*", F.posexplode("items").alias("index", "item")).select(
        F.array_append("itemset", F.col("item")).alias("itemset"),
        F.slice("items", F.col("index") + 2, F.size("items")).alias("items"),
        "weight",
    )


def frequent_itemsets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return every sorted ``itemset`` whose baskets have a total ``weight`` of at least ``min_support``.

    ``baskets`` has sorted, distinct ``items`` and a ``weight``, and should be materialized.
    """
    prefixes = baskets.withColumn("itemset", F.slice("items", 1, 0))
    frequent_by_size = []
    for size in count(1):
        candidates = _extend_prefixes(prefixes)
        support = candidates.groupBy("itemset").agg(F.sum("weight").alias("weight"))
        frequent, metrics = materialize_with_metrics(
            support.filter(F.col("weight") >= min_support), sets=F.count("*")
        )
        frequent_by_size.append(frequent)
        # Apriori property: a frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if metrics["sets"] <= size:
            break
        prefixes = lookup_join(
            candidates, frequent.select("itemset"), "itemset", "left_semi"
        )
        if size % _MATERIALIZE_INTERVAL == 0:
            prefixes = materialize(prefixes)
    return reduce(DataFrame.unionByName, frequent_by_size)

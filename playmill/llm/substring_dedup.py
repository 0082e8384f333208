"""Exact substring deduplication (Lee et al., 2022) using a distributed suffix sort, keeping first occurrences.

Prefix doubling finds repeated substrings of the threshold length, but sorts several rows per byte. The corpus is
therefore prefiltered with ``anchored_pieces``, which excludes unique text and the interiors of duplicate passages
from the sort. Prefiltering affects only the cost, not the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.llm.anchored_pieces import find_shared_pieces
from playmill.llm.arrays import to_list_array, merge_spans
from playmill.llm.prefix_doubling import find_repeated_starts
from playmill.llm.spans import replace_spans
from playmill.llm.tasks import (
    Batches,
    bind,
    map_batches,
    materialize_compressed,
    utf8,
    unnest_with_results,
)
from playmill.sources.scratch import free


def _merge_span_batches(batches: Batches) -> Batches:
    for batch in batches:
        packed = batch["stretches"].flatten().to_numpy()
        rows = batch["stretches"].value_parent_indices().to_numpy()
        starts = (rows.astype(np.int64) << 32) + (packed >> 32)
        starts, ends = merge_spans(starts, starts + packed.astype(np.int32))
        spans = pa.record_batch(
            {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
        ).to_struct_array()
        yield batch.drop_columns("stretches").append_column(
            "spans", to_list_array(spans, np.bincount(starts >> 32))
        )


def _merge_spans_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Merge the (``start``, ``size``) intervals for each key into a sorted array of maximal ``spans``."""
    packed = (F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("size")).alias(
        "both"
    )
    grouped = (
        df.select(*keys, packed)
        .repartition(*keys)
        .groupBy(*keys)
        .agg(F.collect_list("both"))
    )
    schema = (
        f"{df.select(*keys).schema.toDDL()}, spans array<struct<start: int, end: int>>"
    )
    return map_batches(grouped.toDF(*keys, "stretches"), _merge_span_batches, schema)


def _prefilter_fragments(
    fragments: DataFrame, length: int, anchor_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return the subfragments that still need ranking and the pieces known to duplicate earlier ones."""

    def extract_spans(content: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_content = F.substring(
                content, span.start - F.col("fragment") + 1, span.end - span.start
            )
            return F.struct(span.start.alias("start"), span_content.alias("content"))

        return F.transform("spans", extract_span)

    pieces = materialize_compressed(
        find_shared_pieces(fragments, length, anchor_length)
    )
    keys = ["document", "fragment"]
    candidate_spans = _merge_spans_by_key(pieces.filter("NOT is_copy"), *keys).hint(
        "shuffle_hash"
    )
    joined = fragments.withColumnRenamed("start", "fragment").join(
        candidate_spans, keys
    )
    candidates = materialize_compressed(
        joined.select("document", F.inline(bind(F.col("content"), extract_spans)))
    )
    return candidates, pieces.filter("is_copy").select("document", "start", "size")


def _assign_document_numbers(documents: DataFrame) -> DataFrame:
    """Assign each ``row`` a unique ``document`` number in id order, reusing the ids if they are already unique."""
    doc_id = F.col("doc_id").cast("bigint")
    if documents.agg(F.count_distinct(doc_id) == F.count("*")).first()[0]:
        return documents.select(F.struct("*").alias("row"), doc_id.alias("document"))
    sort_keys = [F.col("row.doc_id").asc_nulls_last(), F.xxhash64("row.text"), "origin"]
    nested = documents.select(
        F.struct("*").alias("row"), F.spark_partition_id().alias("origin")
    )
    ordered = nested.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return materialize_compressed(
        ordered.select("row", F.monotonically_increasing_id().alias("document"))
    )


def deduplicate_substrings(
    documents: DataFrame,
    length: int = 100,
    anchor_ratios: Sequence[float] = (0.37, 0.97),
    seed_bytes: int = 32,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``length``-byte substring that has an earlier occurrence.

    An occurrence is earlier if it has a smaller ``doc_id``, or a smaller offset in the same document. Matches never
    cross documents, may overlap, and are evaluated against the original input. Every row is returned with
    ``removed``, its merged removed byte spans, and ``kept``, the remaining bytes. A span boundary may split a
    multibyte character, so ``kept`` is binary.

    One prefilter pass runs per value in ``anchor_ratios``, using anchors of that fraction of ``length``. Short
    anchors produce fewer pieces, while long ones leave less to rank. With no ratios, every position is ranked. Prefix
    doubling starts from at most ``seed_bytes``. The input is scanned several times, so it should be materialized.

    Null text is treated as empty. Null ids sort last and ties are ordered deterministically, so the second of two
    identical rows is treated as an ordinary duplicate. Other columns pass through, but existing ``removed`` and
    ``kept`` columns are overwritten. Empty input returns no rows.
    """
    if min(length, seed_bytes) < 1 or not all(
        0 < ratio <= 1 for ratio in anchor_ratios
    ):
        raise ValueError(
            "Lengths must be positive, and the share of an anchor above 0 and at most 1"
        )
    corpus = _assign_document_numbers(documents)
    fragments = corpus.select(
        "document", F.lit(0).alias("start"), utf8("row.text").alias("content")
    )
    fragments = fragments.filter(F.length("content") >= length)
    materialized = []
    duplicates = []
    for ratio in anchor_ratios:
        fragments, duplicate_pieces = _prefilter_fragments(
            fragments, length, max(round(ratio * length), 1)
        )
        free(*materialized)
        materialized = [fragments]
        duplicates.append(duplicate_pieces)
    duplicates.append(
        find_repeated_starts(fragments, length, seed_bytes).withColumn(
            "size", F.lit(length)
        )
    )
    free(*materialized)

    spans = _merge_spans_by_key(
        reduce(DataFrame.unionByName, duplicates), "document"
    ).hint("shuffle_hash")
    with_spans = corpus.join(spans, "document", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return unnest_with_results(
        with_spans,
        removed=F.col("spans"),
        kept=replace_spans(utf8("row.text"), F.col("spans")),
    )

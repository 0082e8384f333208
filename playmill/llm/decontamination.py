"""Detect benchmark contamination in training documents and remove the matching spans or documents.

Hashes of the benchmark's word windows are broadcast as an index. Every document window is looked up in the index,
and each hash match is verified against the item's words. The corpus is never shuffled. A benchmark that is too
large for a single broadcast is partitioned, and the corpus is scanned once per partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.llm.arrays import SpanHasher, to_list_array, merge_spans, concat_ranges
from playmill.llm.spans import replace_spans, total_span_length
from playmill.llm.tasks import (
    chunk_slices,
    apply_text_udf,
    materialize_compressed,
    text_or_empty,
    utf8,
    unnest_with_results,
)
from playmill.llm.words import NOT_ALPHANUMERIC, Words, split_words
from playmill.sources.scratch import free

_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_FINDINGS_SCHEMA = f"n_words bigint, spans {_SPANS_TYPE}, items array<string>"

# A prefilter with this many cells per window rejects nearly all document windows before the binary search.
_CELLS_PER_WINDOW = 16


@dataclass(frozen=True)
class _WindowIndex:
    """Benchmark windows sorted by hash, each with its byte offsets in ``content`` and its item index."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    lengths: list[int]
    content: bytes
    item_ids: list[str]
    occupied: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions in ``hashes`` whose values are present in the index."""
        candidates = np.flatnonzero(
            self.occupied[_hash_to_cells(hashes, len(self.occupied))]
        )
        insertion_points = np.searchsorted(self.hashes, hashes[candidates]).clip(
            max=len(self.hashes) - 1
        )
        return candidates[self.hashes[insertion_points] == hashes[candidates]]

    def verified_items(self, window_hash: np.uint64, window: bytes) -> frozenset[str]:
        """Return the ids of items that contain the window, comparing words to rule out hash collisions."""
        candidates = range(
            self.hashes.searchsorted(window_hash),
            self.hashes.searchsorted(window_hash, side="right"),
        )
        words = window.split()
        matches = (
            i
            for i in candidates
            if self.content[self.starts[i] : self.ends[i]].split() == words
        )
        return frozenset(self.item_ids[self.items[i]] for i in matches)


def _hash_to_cells(hashes: np.ndarray, table_size: int) -> np.ndarray:
    return (hashes >> np.uint64(65 - table_size.bit_length())).view(np.int64)


def _build_window_index(items: pa.Table, window_words: int) -> _WindowIndex:
    texts = items["text"].combine_chunks()
    content = bytearray()
    distinct_lengths = set()
    chunks = [(np.empty(0, np.uint64), *np.empty((3, 0), np.int32))]
    for rows in chunk_slices(texts):
        words = split_words(texts[rows], NOT_ALPHANUMERIC)
        window_lengths = np.minimum(np.diff(words.bounds), window_words)
        counts = np.where(
            window_lengths > 0, np.diff(words.bounds) - window_lengths + 1, 0
        )
        starts = concat_ranges(words.bounds[:-1], counts)
        item_indices = np.repeat(np.arange(len(counts)), counts)
        ends = starts + window_lengths[item_indices]
        locations = np.int32(
            [
                words.starts[starts] + len(content),
                words.ends[ends - 1] + len(content),
                item_indices + rows.start,
            ]
        )
        chunks.append((SpanHasher(words.hashes()).spans(starts, ends), *locations))
        content += words.content
        distinct_lengths.update(window_lengths[window_lengths > 0].tolist())
    columns = [np.concatenate(column) for column in zip(*chunks, strict=True)]
    occupied = np.zeros(
        2 << (_CELLS_PER_WINDOW * len(columns[0]) // 2).bit_length(), bool
    )
    occupied[_hash_to_cells(columns[0], len(occupied))] = True
    sort_order = np.argsort(columns[0])
    sorted_columns = (column[sort_order] for column in columns)
    return _WindowIndex(
        *sorted_columns,
        sorted(distinct_lengths),
        bytes(content),
        items["item_id"].to_pylist(),
        occupied,
    )


def _find_window_matches(
    windows: _WindowIndex, words: Words
) -> Iterator[tuple[int, int, int, frozenset[str]]]:
    """Yield the text index, start word, exclusive end word and item ids of each verified window match."""
    hasher = SpanHasher(words.hashes())
    verify = cache(windows.verified_items)
    for length in windows.lengths:
        hashes = hasher.windows(length)
        starts = windows.find(hashes)
        for start, text_index in zip(
            starts.tolist(), words.text_of(starts).tolist(), strict=True
        ):
            window = words.content[words.starts[start] : words.ends[start + length - 1]]
            if start + length <= words.bounds[text_index + 1] and (
                item_ids := verify(hashes[start], window)
            ):
                yield text_index, start, start + length, item_ids


def _scan(
    windows: Broadcast[_WindowIndex], texts: pa.Array, spans: pa.Array, items: pa.Array
) -> pa.Array:
    """Find matches in the texts and merge them with the ``spans`` and ``items`` from earlier benchmark partitions."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    item_sets = [set(item_ids) for item_ids in items.to_pylist()]
    word_offsets = words.bounds[spans.value_parent_indices().to_numpy()]
    starts, ends = (
        (spans.flatten().field(name).to_numpy() + word_offsets).tolist()
        for name in ("first_word", "end_word")
    )
    for text_index, start, end, item_ids in _find_window_matches(windows.value, words):
        starts.append(start)
        ends.append(end)
        item_sets[text_index] |= item_ids
    # Insert a one-word gap between texts so that spans don't merge across text boundaries.
    shifts = words.text_of(np.array(starts, np.int64))
    starts, ends = merge_spans(np.int64(starts) + shifts, np.int64(ends) + shifts)
    text_index = (
        np.searchsorted(
            words.bounds + np.arange(len(words.bounds)), starts, side="right"
        )
        - 1
    )
    starts = starts - text_index
    ends = ends - text_index
    merged_spans = {
        "first_word": starts - words.bounds[text_index],
        "end_word": ends - words.bounds[text_index],
        "start": words.starts[starts] - words.offsets[text_index],
        "end": words.ends[ends - 1] - words.offsets[text_index],
    }
    findings = {
        "n_words": np.diff(words.bounds),
        "spans": to_list_array(
            pa.record_batch(merged_spans).to_struct_array(),
            np.bincount(text_index, minlength=len(texts)),
        ),
        "items": pa.array(
            [sorted(item_ids) for item_ids in item_sets], pa.list_(pa.string())
        ),
    }
    return pa.record_batch(findings).to_struct_array()


@dataclass(frozen=True)
class Decontaminator:
    """Checks the ``text`` of documents against a ``benchmark`` with ``item_id`` and ``text`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or all words of a shorter item. A document is contaminated if
    it has at least one match and its matches cover at least ``percent`` percent of its words. Each broadcast holds
    about ``broadcast_bytes`` of benchmark text and uses roughly eight times that much memory.

    Null and empty texts have no words, so such documents are clean and such items match nothing. A null item id
    is treated as an empty string. Duplicate documents are checked independently, and items are deduplicated. Other
    columns pass through unless a result column has the same name. An empty benchmark leaves all documents clean,
    and empty input returns no rows.
    """

    benchmark: DataFrame
    window_words: int = 13
    percent: int = 5
    broadcast_bytes: int = 16 * 1024 * 1024

    def _checked(self, documents: DataFrame) -> DataFrame:
        items = self.benchmark.select(
            text_or_empty("item_id").alias("item_id"), utf8().alias("text")
        ).distinct()
        benchmark_bytes = (
            items.agg(F.sum(F.length("text") + F.length("item_id"))).first()[0] or 0
        )
        partition_count = max(math.ceil(benchmark_bytes / self.broadcast_bytes), 1)
        empty_findings = [
            F.array().cast(_SPANS_TYPE).alias("spans"),
            F.array().cast("array<string>").alias("items"),
        ]
        scanned = documents.select(F.struct("*").alias("row"), *empty_findings)
        materialized = []
        for partition in range(partition_count):
            partition_items = items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(partition_count))
                == partition
            ).toArrow()
            windows = documents.sparkSession.sparkContext.broadcast(
                _build_window_index(partition_items, self.window_words)
            )
            findings = apply_text_udf(
                partial(_scan, windows),
                _FINDINGS_SCHEMA,
                utf8("row.text"),
                F.col("spans"),
                F.col("items"),
            )
            scanned = scanned.select("row", findings.alias("found")).select(
                "row", "found.*"
            )
            if partition < partition_count - 1:
                scanned = materialize_compressed(scanned)
                free(*materialized)
                materialized = [scanned]
                windows.unpersist()
        n_hit = F.col("n_hit")
        with_hit_counts = scanned.withColumn(
            "n_hit", total_span_length(F.col("spans"), "first_word", "end_word")
        )
        return with_hit_counts.withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= self.percent * F.col("n_words")),
        )

    def report(self, documents: DataFrame) -> DataFrame:
        """Return all documents with ``n_words``, ``n_hit``, ``contaminated``, ``spans`` and ``items`` added.

        ``spans`` holds the maximal runs of matched words, as word and byte offsets. ``items`` holds the sorted
        string ids of the benchmark items with at least one matching window.
        """
        result_columns = {
            name: F.col(name)
            for name in ("n_words", "n_hit", "contaminated", "spans", "items")
        }
        return unnest_with_results(self._checked(documents), **result_columns)

    def drop_documents(self, documents: DataFrame) -> DataFrame:
        """Filter out contaminated documents and return the rest unchanged."""
        return self._checked(documents).filter("NOT contaminated").select("row.*")

    def cut_spans(self, documents: DataFrame) -> DataFrame:
        """Return all documents with every matched span removed from ``text``."""
        cleaned_text = replace_spans(
            F.col("row.text").cast("binary"), F.col("spans")
        ).cast("string")
        return (
            self._checked(documents)
            .select(F.col("row").withField("text", cleaned_text).alias("row"))
            .select("row.*")
        )

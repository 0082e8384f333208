"""Suffix sorting by prefix doubling (Manber and Myers, 1993) with discarding (Dementiev et al., 2008).

Each row is a position whose ``rank`` orders the ``h`` bytes starting there. The initial rank is the seed bytes
themselves. Each round sorts rows by their rank and the rank ``h`` bytes ahead, then reranks them, which doubles
``h``. Positions with a unique rank can't be part of a duplicate and are dropped. The sort key ends with the position
to avoid skew: even a string that occurs a billion times is range-partitioned across tasks.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.llm.arrays import to_byte_buffer, concat_ranges
from playmill.llm.tasks import (
    Batches,
    chunk_slices,
    map_batches,
    materialize_compressed,
)
from playmill.session import create_local_dataframe
from playmill.sources.scratch import free

# A rank packs the sorted partition's id in the high bits and the row index within it in this many low bits.
_ROW_BITS = 40

# ``roles`` is a bitmask with two bits per round: whether the position supplies a longer string's prefix, or its suffix.
_POSITION_COLUMNS = {"document": "bigint", "start": "int", "roles": "bigint"}
_POSITION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in _POSITION_COLUMNS.items()
)
_SEED_PAIR_SCHEMA = f"rank binary, next_rank binary, {_POSITION_SCHEMA}"
_RANK_SCHEMA = f"{_POSITION_SCHEMA}, rank bigint, leads boolean, edge_pair string"
_PAIR_COLUMNS = ["rank", "next_rank"]


def _prefix_lengths(length: int, seed_bytes: int) -> list[int]:
    """Return two or more ascending lengths from the seed length to ``length``, each at most twice the previous."""
    half = (length + 1) // 2
    return (
        [half, length]
        if half <= seed_bytes
        else [*_prefix_lengths(half, seed_bytes), length]
    )


def _assign_roles(
    offsets: np.ndarray, lengths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions in concatenated fragments needed to rank full-length strings, and their role bitmasks."""
    needed = np.zeros(offsets[-1], bool)
    roles = np.zeros(offsets[-1], np.int64)
    needed[
        concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - lengths[-1] + 1, 0))
    ] = True
    for round_index, step in reversed(list(enumerate(np.diff(lengths)))):
        starts = np.flatnonzero(needed)
        roles[starts] |= 1 << 2 * round_index
        roles[starts + step] |= 2 << 2 * round_index
        needed[starts + step] = True
    return np.flatnonzero(needed), roles[needed]


def _build_seed_pairs(lengths: list[int], batches: Batches) -> Batches:
    """Yield the initial rank pair, as raw seed bytes, for each required position."""
    for batch in batches:
        for rows in chunk_slices(batch["content"]):
            content, offsets = to_byte_buffer(batch["content"][rows])
            positions, roles = _assign_roles(offsets, lengths[1:])
            seeds = np.lib.stride_tricks.sliding_window_view(content, lengths[0])
            pair_columns = {
                name: pa.array(
                    seeds[positions + shift].view(f"S{lengths[0]}").ravel(),
                    pa.binary(lengths[0]),
                )
                for name, shift in zip(
                    _PAIR_COLUMNS, (0, lengths[1] - lengths[0]), strict=True
                )
            }
            fragment_indices = np.searchsorted(offsets, positions, side="right") - 1
            starts = (
                batch["start"][rows].to_numpy()[fragment_indices]
                + positions
                - offsets[fragment_indices]
            ).astype(np.int32)
            position_columns = {
                "document": batch["document"][rows].take(fragment_indices),
                "start": starts,
                "roles": roles,
            }
            yield pa.record_batch(
                {name: seed.cast(pa.binary()) for name, seed in pair_columns.items()}
                | position_columns
            )


def _rank_sorted_partition(batches: Batches) -> Batches:
    """Rank a sorted partition. Also emit its first and last pairs, which may have duplicates in other partitions."""
    row_count = 0
    prev_pair = None
    prev_rank = 0
    schema = None
    for batch in batches:
        first_pair, last_pair = (
            repr([batch[name][row].as_py() for name in _PAIR_COLUMNS])
            for row in (0, -1)
        )
        pair_changed = pc.or_(
            *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in _PAIR_COLUMNS)
        )
        is_run_start = np.append(
            first_pair != prev_pair, pair_changed.to_numpy(zero_copy_only=False)
        )
        row_indices = np.arange(row_count, row_count + len(batch))
        rank = np.maximum.accumulate(
            np.where(
                is_run_start,
                (batch["partition"][0].as_py() << _ROW_BITS) + row_indices,
                prev_rank,
            )
        )
        rank_columns = {
            "rank": rank,
            "leads": is_run_start,
            "edge_pair": pa.nulls(len(batch), pa.string()),
        }
        ranked = pa.record_batch(
            {name: batch[name] for name in _POSITION_COLUMNS} | rank_columns
        )
        is_unique = (
            is_run_start & np.append(is_run_start[1:], False) & (row_indices > 0)
        )
        yield ranked.filter(~is_unique)
        if not row_count:
            schema = ranked.schema
            yield pa.RecordBatch.from_pylist(
                [{"rank": rank[0], "edge_pair": first_pair}], schema
            )
        row_count = row_count + len(batch)
        prev_pair = last_pair
        prev_rank = rank[-1]
    if row_count:
        yield pa.RecordBatch.from_pylist(
            [{"rank": prev_rank, "edge_pair": prev_pair}], schema
        )


def _rerank(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return positions with a new ``rank`` and ``leads`` (first in rank) flag, and the backing materialised data."""
    sort_keys = [*_PAIR_COLUMNS, "document", "start"]
    sorted_pairs = pairs.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    materialized = materialize_compressed(
        map_batches(
            sorted_pairs.withColumn("partition", F.spark_partition_id()),
            _rank_sorted_partition,
            _RANK_SCHEMA,
        )
    )
    # Use each partition's two boundary rows to find runs of equal pairs that span partitions.
    min_rank_by_pair, corrections = {}, {}
    for rank, pair in sorted(
        materialized.filter("edge_pair IS NOT NULL")
        .select("rank", "edge_pair")
        .collect()
    ):
        if min_rank_by_pair.setdefault(pair, rank) != rank:
            corrections[rank] = min_rank_by_pair[pair]
    ranks = materialized.filter("edge_pair IS NULL").drop("edge_pair")
    if corrections:
        corrections_df = create_local_dataframe(
            pairs.sparkSession,
            rank=list(corrections),
            lowest=list(corrections.values()),
        )
        corrected_columns = {
            "rank": F.coalesce("lowest", "rank"),
            "leads": F.col("leads") & F.col("lowest").isNull(),
        }
        ranks = (
            ranks.join(F.broadcast(corrections_df), "rank", "left")
            .withColumns(corrected_columns)
            .drop("lowest")
        )
    return ranks, materialized


def _build_rank_pairs(ranks: DataFrame, round_index: int, step: int) -> DataFrame:
    """Join each position's rank to the rank ``step`` bytes ahead, where neither position has been discarded."""
    prefixes, suffixes = (
        ranks.filter(F.bit_get("roles", F.lit(2 * round_index + role)) == 1)
        for role in range(2)
    )
    next_ranks = suffixes.select(
        "document",
        (F.col("start") - step).alias("start"),
        F.col("rank").alias("next_rank"),
    )
    return prefixes.join(next_ranks.hint("shuffle_hash"), ["document", "start"]).drop(
        "leads"
    )


def find_repeated_starts(
    fragments: DataFrame, length: int, seed_bytes: int
) -> DataFrame:
    """Return the ``document`` and ``start`` of each ``length``-byte substring that also occurs earlier.

    A fragment is ``length`` or more bytes of ``content`` at offset ``start`` in a numbered ``document``. Fragments
    must not overlap, and only substrings contained in a single fragment are compared. The initial prefix length is at
    most ``seed_bytes``.
    """
    lengths = _prefix_lengths(length, seed_bytes)
    ranks, materialized = _rerank(
        map_batches(fragments, partial(_build_seed_pairs, lengths), _SEED_PAIR_SCHEMA)
    )
    for round_index, step in enumerate(np.diff(lengths[1:]).tolist()):
        if ranks.filter("NOT leads").isEmpty():
            break
        pairs = materialize_compressed(_build_rank_pairs(ranks, round_index, step))
        free(materialized)
        ranks, materialized = _rerank(pairs)
        free(pairs)
    return ranks.filter("NOT leads").select("document", "start")

"""Exact prefilter that prunes most of the text a search for long repeated substrings would have to rank.

A window is a substring of the threshold length. Its anchor (minimizer) is its shorter substring with the lowest hash
(Schleimer et al., 2003), so equal windows have equal anchors. Consecutive windows sharing an anchor form a piece.

* Among identical pieces, only the first needs ranking. The windows of the others are duplicates by definition.
* If no different piece has the same anchor, none of that first piece's windows can be a duplicate.

Pieces are compared by 128 bits of hashes. They are shuffled as packed arrays to the shard that owns their anchor.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmill.llm.arrays import (
    SpanHasher,
    to_byte_buffer,
    run_start_mask,
    mix64,
    concat_ranges,
)
from playmill.llm.tasks import CHUNK_BYTES, Batches, chunk_slices, map_batches

PIECES_PER_SHARD = 500_000

_UNDECIDED, _COPY, _CONTESTED = range(3)
_LOCATION_FIELDS = [
    ("document", "<i8"),
    ("fragment", "<i4"),
    ("start", "<i4"),
    ("size", "<i4"),
]
_PIECE_DTYPE = np.dtype(
    [("anchor", "<u8"), ("hash", "<u8"), *_LOCATION_FIELDS, ("verdict", "u1")]
)
_CLASSIFIED_SCHEMA = (
    "document bigint, fragment int, start int, size int, is_copy boolean"
)
_POSITION_MASK = np.uint64(0xFFFFFFFF)

# Cap the distinct pieces per anchor that each block sends to the anchor's shard. These are enough to prove the anchor
# is shared, so the rest bypass that shard and are ranked directly. This stops a frequent passage from causing skew.
_BLOCK_BYTES = 4 * 1024 * 1024
_NUM_REFERENCE_PIECES = 4


def _find_anchor_positions(hashes: np.ndarray, choices: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of ``choices`` hashes, taking the leftmost on ties."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    window_size = 1
    while window_size < choices:
        step = min(window_size, choices - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size += step
    return (minima & _POSITION_MASK).view(np.int64)


def _split_into_pieces(
    fragments: pa.RecordBatch, length: int, anchor_length: int
) -> np.ndarray:
    content, offsets = to_byte_buffer(fragments["content"])
    hasher = SpanHasher(content)
    hashes = hasher.windows(anchor_length)
    anchors = np.empty(len(content), np.int64)
    anchors[: len(content) - length + 1] = _find_anchor_positions(
        hashes, length - anchor_length + 1
    )
    anchors[
        concat_ranges(offsets[1:] - length + 1, np.full(len(offsets) - 1, length - 1))
    ] = -1
    boundaries = np.append(np.flatnonzero(run_start_mask(anchors)), len(content))
    is_piece = anchors[boundaries[:-1]] >= 0
    starts = boundaries[:-1][is_piece]
    ends = boundaries[1:][is_piece] + length - 1
    fragment_indices = np.searchsorted(offsets, starts, side="right") - 1
    pieces = np.zeros(len(starts), _PIECE_DTYPE)
    pieces["anchor"], pieces["hash"] = hashes[anchors[starts]], hasher.spans(
        starts, ends
    )
    pieces["document"], pieces["size"] = (
        fragments["document"].to_numpy()[fragment_indices],
        ends - starts,
    )
    pieces["fragment"] = fragments["start"].to_numpy()[fragment_indices]
    pieces["start"] = pieces["fragment"] + starts - offsets[fragment_indices]
    return pieces


def _mark_duplicates(pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark undecided duplicates in place. Return indices and anchors of the rest that share one, in anchor order."""
    rows = np.flatnonzero(pieces["verdict"] == _UNDECIDED)
    rows = rows[np.argsort(pieces["anchor"][rows])]
    is_first = run_start_mask(pieces["anchor"][rows])
    rows = rows[~(is_first & np.append(is_first, True)[1:])]
    rows = rows[
        np.lexsort(
            [pieces[name][rows] for name in ("start", "document", "hash", "anchor")]
        )
    ]
    is_first_occurrence = run_start_mask(pieces["anchor"][rows], pieces["hash"][rows])
    pieces["verdict"][rows[~is_first_occurrence]] = _COPY
    return rows[is_first_occurrence], pieces["anchor"][rows[is_first_occurrence]]


def _shard_pieces(
    length: int, anchor_length: int, shards: int, batches: Batches
) -> Batches:
    for block in (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["content"], _BLOCK_BYTES)
    ):
        chunks = chunk_slices(block["content"], CHUNK_BYTES // 4)
        pieces = np.concatenate(
            [_split_into_pieces(block[rows], length, anchor_length) for rows in chunks]
        )
        rows, anchors = _mark_duplicates(pieces)
        pieces["verdict"][
            rows[_NUM_REFERENCE_PIECES:][
                anchors[_NUM_REFERENCE_PIECES:] == anchors[:-_NUM_REFERENCE_PIECES]
            ]
        ] = _CONTESTED
        salt = (pieces["document"] + pieces["start"]).view(np.uint64)
        shard_ids = (
            mix64(np.where(pieces["verdict"] == _UNDECIDED, pieces["anchor"], salt))
            % shards
        ).astype(np.int32)
        unique_shard_ids, counts = np.unique(shard_ids, return_counts=True)
        shard_groups = np.split(
            pieces.take(np.argsort(shard_ids)), np.cumsum(counts)[:-1]
        )
        yield pa.record_batch(
            {
                "shard": unique_shard_ids,
                "pieces": [group.tobytes() for group in shard_groups],
            }
        )


def _classify_shard(parcels: pa.Table) -> pa.Table:
    pieces = np.frombuffer(
        bytearray().join(parcels["pieces"].to_pylist()), _PIECE_DTYPE
    )
    rows, anchors = _mark_duplicates(pieces)
    shares_anchor = anchors[1:] == anchors[:-1]
    pieces["verdict"][
        np.concatenate([rows[1:][shares_anchor], rows[:-1][shares_anchor]])
    ] = _CONTESTED
    classified = np.flatnonzero(pieces["verdict"] != _UNDECIDED)
    classified = pieces.take(classified[np.argsort(pieces["document"][classified])])
    locations = {name: classified[name].copy() for name, _ in _LOCATION_FIELDS}
    return pa.table(locations | {"is_copy": classified["verdict"] == _COPY})


def find_shared_pieces(
    fragments_df: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the ``document``, ``start`` and ``size`` of each piece that is a duplicate (``is_copy``) or needs ranking.

    A fragment is at least ``length`` bytes of ``content`` at offset ``start`` in a numbered ``document``. Each piece's
    ``fragment`` column holds the start offset of its source fragment.
    """
    num_windows = (
        fragments_df.agg(F.sum(F.length("content") - length + 1)).first()[0] or 1
    )
    shards = math.ceil(
        2 * num_windows / (length - anchor_length + 2) / PIECES_PER_SHARD
    )
    df = map_batches(
        fragments_df,
        partial(_shard_pieces, length, anchor_length, shards),
        "shard int, pieces binary",
    )
    return df.groupBy("shard").applyInArrow(_classify_shard, _CLASSIFIED_SCHEMA)

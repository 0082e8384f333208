"""Near-duplicate detection with SimHash (Charikar, 2002) and an anchor-point join (Afrati et al., 2012 and 2014).

The anchors form a Hamming code: the 64-bit words whose set bit positions XOR to zero. Its covering radius is 1, so
every fingerprint is at most one bit from its nearest anchor. If two fingerprints are within ``d`` bits, each is
within ``1 + d`` bits of the other's nearest anchor. Each fingerprint probes all anchors in that radius and is
compared with the fingerprints assigned to them. No pair is missed, and because fingerprints are deduplicated first,
at most 64 are assigned to any anchor, regardless of data skew.
"""

from __future__ import annotations

from functools import cache, partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from playmill.llm.arrays import mix64
from playmill.llm.tasks import (
    Batches,
    map_batches,
    apply_text_udf,
    materialize_compressed,
    utf8,
)
from playmill.operators.components import connected_components
from playmill.operators.sizing import task_count
from playmill.operators.skew import lookup_join
from playmill.sources.scratch import free

COVERING_RADIUS = 1
MAX_DISTANCE = 3

_SEED = 42

# The Bloom filter of non-empty anchors is capped at this many 64-bit words (32 MB) and saturates above the given load.
_FILTER_WORDS = 1 << 22
_MAX_ANCHORS_PER_WORD = 8

_PROBE_BATCH_SIZE = 1 << 18


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[shift:] for shift in range(width)), strict=False)
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        np.frombuffer(
            b"".join(
                _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
            ),
            "<i8",
        )
    )


def fingerprint(column: str = "text", shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit SimHash: the bitwise majority of the XXH64 hashes of a text's word shingles.

    The text is split on ASCII whitespace and A-Z is lowercased. A text shorter than ``shingle_words`` forms a single
    shingle. Null texts and texts with no words have fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words), "bigint", utf8(column)
    )


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the XOR of each word's set bit positions. Anchors have syndrome 0."""
    masks = [
        sum(1 << bit for bit in range(64) if bit >> digit & 1) for digit in range(6)
    ]
    return sum(
        (np.bitwise_count(words & np.uint64(mask)) & 1) << digit
        for digit, mask in enumerate(masks)
    )


def nearest_anchors(words: np.ndarray) -> np.ndarray:
    """Return the nearest anchor for each word."""
    error_bit = compute_syndromes(words).astype(np.uint64)
    return words ^ ((error_bit > 0).astype(np.uint64) << error_bit)


@cache
def paths_to_anchors(radius: int) -> list[np.ndarray]:
    """Return, indexed by syndrome, all XOR masks of at most ``radius`` bits that map a word to an anchor."""
    bits = [1 << bit for bit in range(64)]
    masks = np.array(
        [
            sum(subset)
            for count in range(radius + 1)
            for subset in combinations(bits, count)
        ],
        np.uint64,
    )
    mask_syndromes = compute_syndromes(masks)
    return [masks[mask_syndromes == syndrome] for syndrome in range(64)]


def _bloom_positions(anchors: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's word index in a blocked Bloom filter and the mask of its four bits in that word."""
    hashes = mix64(anchors)
    bits = [
        np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
        for shift in (40, 46, 52, 58)
    ]
    return (hashes & np.uint64(size - 1)).view(np.int64), bits[0] | bits[1] | bits[
        2
    ] | bits[3]


def _build_bloom_entries(size: int, batches: Batches) -> Batches:
    for batch in batches:
        word_indices, bits = _bloom_positions(
            nearest_anchors(batch["fingerprint"].to_numpy().view(np.uint64)), size
        )
        yield pa.record_batch({"word": word_indices, "bits": bits.view(np.int64)})


def _broadcast_anchor_bloom_filter(
    fingerprints: DataFrame, count: int
) -> Broadcast[np.ndarray]:
    size = min(1 << (count // 2).bit_length(), _FILTER_WORDS)
    entries = map_batches(
        fingerprints, partial(_build_bloom_entries, size), "word bigint, bits bigint"
    )
    merged = entries.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return fingerprints.sparkSession.sparkContext.broadcast(
        bloom_filter.view(np.uint64)
    )


def _to_anchor_batch(anchors: np.ndarray, fingerprints: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"anchor": anchors.view(np.int64), "fingerprint": fingerprints.view(np.int64)}
    )


def _assign_nearest_anchors(batches: Batches) -> Batches:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        yield _to_anchor_batch(nearest_anchors(fingerprints), fingerprints)


def _probe_anchors(
    radius: int, inhabited: Broadcast[np.ndarray] | None, batches: Batches
) -> Batches:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        syndromes = compute_syndromes(fingerprints)
        for syndrome, masks in enumerate(paths_to_anchors(radius)):
            group = fingerprints[syndromes == syndrome]
            for chunk in np.array_split(
                group, len(group) * len(masks) // _PROBE_BATCH_SIZE + 1
            ):
                anchors = (chunk[:, None] ^ masks).ravel()
                probe_indices = np.arange(len(anchors))
                if inhabited is not None:
                    word_indices, bits = _bloom_positions(anchors, len(inhabited.value))
                    probe_indices = np.flatnonzero(
                        inhabited.value[word_indices] & bits == bits
                    )
                yield _to_anchor_batch(
                    anchors[probe_indices], chunk[probe_indices // len(masks)]
                )


def find_close_pairs(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return distinct ``fingerprint`` pairs (``first`` < ``second``) within Hamming distance ``max_distance``.

    At distance 2, each fingerprint has 683 anchors to probe, nearly all of them empty. A size-capped Bloom filter
    prunes those probes. If the input exceeds the filter's capacity, a meet-in-the-middle join is used instead: a
    pair's midpoint also has a nearest anchor, so each side probes only the 33 anchors within the covering radius
    plus half the distance.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {MAX_DISTANCE}")
    count = fingerprints.count()
    schema = "anchor bigint, fingerprint bigint"
    fingerprints = fingerprints.select("fingerprint")
    repartitioned = fingerprints.repartition(task_count(fingerprints), "fingerprint")
    if count <= _FILTER_WORDS * _MAX_ANCHORS_PER_WORD:
        probe = partial(
            _probe_anchors,
            COVERING_RADIUS + max_distance,
            _broadcast_anchor_bloom_filter(fingerprints, count),
        )
        left = map_batches(fingerprints, _assign_nearest_anchors, schema)
        right = map_batches(repartitioned, probe, schema)
    else:
        probe = partial(_probe_anchors, COVERING_RADIUS + (max_distance + 1) // 2, None)
        left = right = map_batches(repartitioned, probe, schema)
    pairs = left.toDF("anchor", "first").join(right.toDF("anchor", "second"), "anchor")
    distance = F.bit_count(F.col("first").bitwiseXOR(F.col("second")))
    return (
        pairs.filter((F.col("first") < F.col("second")) & (distance <= max_distance))
        .drop("anchor")
        .distinct()
    )


def _with_component_min_rank(
    df: DataFrame, rank: Column, max_distance: int
) -> DataFrame:
    """Add ``least``, the minimum ``rank`` in each row's connected component of near-duplicate fingerprints."""
    distinct = materialize_compressed(
        df.groupBy("fingerprint").agg(F.min(rank).alias("least"))
    )
    labels = connected_components(
        find_close_pairs(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labeled = materialize_compressed(distinct.join(labels, "fingerprint"))
    min_ranks = materialize_compressed(
        labeled.groupBy("label").agg(F.min("least").alias("leader"))
    )
    ranked = lookup_join(labeled, min_ranks, "label").select("fingerprint", "leader")
    groups = materialize_compressed(
        distinct.join(ranked, "fingerprint", "left").select(
            "fingerprint", F.coalesce("leader", "least").alias("least")
        )
    )
    free(distinct, labeled, min_ranks)
    return lookup_join(df, groups.hint("shuffle_hash"), "fingerprint")


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Null and empty texts have fingerprint
    0 and are matched normally. Rows with null ids are kept, but ``component_id`` is null only if every id in the
    group is null. Duplicate rows are preserved and other columns are ignored. Empty input returns no rows.
    """
    fingerprinted = materialize_compressed(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    grouped = _with_component_min_rank(fingerprinted, F.col("doc_id"), max_distance)
    return grouped.select("doc_id", "fingerprint", F.col("least").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns regardless of name.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and ties go to the first row read.
    """
    fingerprinted = materialize_compressed(
        documents.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("number"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    rank = F.struct(
        F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "number"
    )
    return (
        _with_component_min_rank(fingerprinted, rank, max_distance)
        .filter("number = least.number")
        .select("row.*")
    )

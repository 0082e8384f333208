"""Build training batches from length buckets whose boundaries minimise padding.

Every sequence is padded to the length of its bucket, so a trainer sees only a few shapes. The boundaries are optimal:
they are computed by dynamic programming over the full length histogram, which has at most ``max_length`` rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmill.llm.arrays import (
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from playmill.llm.tasks import (
    Batches,
    chunk_slices,
    map_batches,
    materialize_compressed,
    text_or_empty,
)
from playmill.llm.tokenizing import (
    TOKENIZING_BYTES,
    Encoder,
    encoder_for,
    broadcast_tokenizer,
)

_BATCH_ASSIGNMENT_SCHEMA = "doc_id bigint, piece int, n_tokens int, bucket_length int, batch_id bigint, slot int"


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending bucket lengths that minimise padding for a length histogram."""
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = lengths_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    # min_cost[j] is the minimum token count, including padding, for the j shortest lengths with the buckets so far.
    min_cost, splits = cum_counts * np.append(0, lengths), []
    for _ in range(min(buckets, len(lengths)) - 1):
        costs = (
            min_cost[:end] + (cum_counts[end] - cum_counts[:end]) * lengths[end - 1]
            for end in range(1, len(cum_counts))
        )
        best = [(0, 0), *((cost.min(), cost.argmin()) for cost in costs)]
        min_cost, split = np.array(best).T
        splits.append(split)
    ends = [len(lengths)]
    for split in reversed(splits):
        ends.append(split[ends[-1]])
    return sorted({int(lengths[end - 1]) for end in ends if end})


def _split_sequences(
    tokenizer: Broadcast[str], end_id: int, max_length: int, batches: Batches
) -> Batches:
    for batch in batches:
        for rows in chunk_slices(batch["text"], TOKENIZING_BYTES):
            ids, lengths = encoder_for(tokenizer.value).encode(
                batch["text"][rows], end_id
            )
            piece_counts = -(-lengths // max_length)
            doc_indices = np.repeat(np.arange(len(lengths)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(lengths), piece_counts)
            piece_lengths = np.minimum(
                lengths[doc_indices] - piece_indices * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "n_tokens": piece_lengths.astype(np.int32),
                    "ids": [
                        part.tobytes()
                        for part in np.split(ids, np.cumsum(piece_lengths)[:-1])
                    ],
                }
            )


def _unpack_ids(id_type: np.dtype, batches: Batches) -> Batches:
    for batch in batches:
        for rows in chunk_slices(batch["ids"], TOKENIZING_BYTES):
            content, offsets = to_byte_buffer(batch["ids"][rows])
            ids = to_list_array(
                content.view(id_type).astype(np.int32),
                np.diff(offsets) // id_type.itemsize,
            )
            yield batch[rows].drop_columns("ids").append_column("input_ids", ids)


def _assign_batch_slots(
    sequences: DataFrame, buckets: int, token_budget: int
) -> DataFrame:
    """Assign each sequence a batch and slot, numbering rows per input partition to avoid one task per bucket."""
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bucket_cases, first_batch_id, prev_boundary = [], 0, 0
    for boundary in find_optimal_boundaries(histogram, buckets) or [token_budget]:
        batch_size = token_budget // boundary
        bucket_spec = F.struct(
            F.lit(boundary).alias("length"),
            F.lit(batch_size).alias("rows"),
            F.lit(first_batch_id).cast("bigint").alias("first"),
        )
        bucket_cases.append(F.when(F.col("n_tokens") <= boundary, bucket_spec))
        n_sequences = sum(
            count
            for length, count in histogram.items()
            if prev_boundary < length <= boundary
        )
        first_batch_id, prev_boundary = (
            first_batch_id + -(-n_sequences // batch_size),
            boundary,
        )
    bucketed = sequences.withColumn("bucket", F.coalesce(*bucket_cases)).withColumn(
        "bucket_length", F.col("bucket.length")
    )

    keys = ["bucket_length", "lane"]
    offset = F.sum("count").over(
        Window.partitionBy("bucket_length").orderBy("lane")
    ) - F.col("count")
    partition_offsets = (
        bucketed.groupBy(keys).count().select(*keys, offset.alias("before"))
    )
    numbered = bucketed.withColumn(
        "number",
        F.row_number().over(Window.partitionBy(keys).orderBy("doc_id", "piece", "ids")),
    )
    index_in_bucket = F.col("before") + F.col("number") - 1
    slot = index_in_bucket % F.col("bucket.rows")
    batch_id = F.col("bucket.first") + F.call_function(
        "div", index_in_bucket, F.col("bucket.rows")
    )
    return numbered.join(partition_offsets.hint("shuffle_hash"), keys).select(
        "doc_id",
        "piece",
        "n_tokens",
        "bucket_length",
        batch_id.alias("batch_id"),
        slot.cast("int").alias("slot"),
        "ids",
    )


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    *,
    end_id: int,
    max_length: int = 8192,
    buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and assign each sequence to a batch slot.

    Documents longer than ``max_length`` tokens are split into several sequences, not truncated. Output columns are
    ``doc_id``, ``piece`` (from 0), ``n_tokens``, ``bucket_length``, ``batch_id``, ``slot`` and ``input_ids``. A batch
    has ``token_budget // bucket_length`` slots, all filled except in the last batch of a bucket. Batch ids are
    consecutive, starting at 0.

    Null text is treated as empty and produces only the end id. Null ids are kept, and duplicate rows each get a slot.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "There must be a bucket, and the longest sequence must fit the token budget"
        )
    tokenizer_bc = broadcast_tokenizer(documents.sparkSession, tokenizer)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    split_fn = partial(_split_sequences, tokenizer_bc, end_id, max_length)
    sequences = map_batches(
        texts, split_fn, "doc_id bigint, piece int, n_tokens int, ids binary"
    )
    assigned = _assign_batch_slots(
        materialize_compressed(sequences.withColumn("lane", F.spark_partition_id())),
        buckets,
        token_budget,
    )
    return map_batches(
        assigned,
        partial(_unpack_ids, Encoder(tokenizer_bc.value).id_type),
        f"{_BATCH_ASSIGNMENT_SCHEMA}, input_ids array<int>",
    )


def collate(sequences: DataFrame, pad_id: int) -> DataFrame:
    """Group ``pack_documents`` output into one row per batch, with ``lengths`` and padded ``input_ids`` by slot."""
    padded = F.concat(
        "input_ids",
        F.array_repeat(F.lit(pad_id), F.col("bucket_length") - F.col("n_tokens")),
    )
    slots = F.sort_array(
        F.collect_list(F.struct("slot", "n_tokens", padded.alias("ids")))
    )
    batches = sequences.groupBy("batch_id", "bucket_length").agg(slots.alias("slots"))
    return batches.withColumns(
        {"lengths": F.col("slots.n_tokens"), "input_ids": F.col("slots.ids")}
    ).drop("slots")

"""Storage for a tokenized corpus in grammar-compressed shards, readable in full, by document or by token range.

A store is a directory with two Parquet tables, so it works on any file system and tolerates task retries. ``shards``
has one row per shard: its document ids, their lengths, and its ``Grammar`` arrays serialized with
``arrays.pack_integers``. ``parts`` holds the global token offset of each sorted partition of the corpus. A shard's
``offset`` is relative to its partition.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import fields
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmill.llm.arrays import lengths_to_offsets, pack_integers, unpack_integers
from playmill.llm.grammar import Grammar, compress
from playmill.llm.tasks import (
    PARQUET_OPTIONS,
    Batches,
    bulky_rows,
    chunk_slices,
    map_batches,
    text_or_empty,
)
from playmill.llm.tokenizing import TOKENIZING_BYTES, encoder_for, broadcast_tokenizer

_GRAMMAR_FIELDS = [field.name for field in fields(Grammar)]
_SHARD_SCHEMA = (
    "offset bigint, n_tokens bigint, first_id bigint, last_id bigint, doc_ids array<bigint>, doc_lengths binary, "
    + ", ".join(f"{name} binary" for name in _GRAMMAR_FIELDS)
)


def _compress_shards(
    tokenizer: Broadcast[str], end_id: int, shard_bytes: int, batches: Batches
) -> Batches:
    offset = 0
    for batch in batches:
        for rows in chunk_slices(batch["text"], shard_bytes):
            token_ids, lengths = encoder_for(tokenizer.value).encode(
                batch["text"][rows], end_id
            )
            grammar, doc_ids = compress(token_ids), batch["doc_id"][rows]
            shard = {
                "offset": [offset],
                "n_tokens": [len(token_ids)],
                "first_id": pa.array([pc.min(doc_ids)]),
                "last_id": pa.array([pc.max(doc_ids)]),
                "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                "doc_lengths": [pack_integers(lengths)],
            }
            yield pa.record_batch(
                shard
                | {
                    name: [pack_integers(getattr(grammar, name))]
                    for name in _GRAMMAR_FIELDS
                }
            )
            offset += len(token_ids)


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    *,
    end_id: int,
    shard_bytes: int = TOKENIZING_BYTES,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the token ids to a new store in ``doc_id`` order.

    Each shard holds whole documents totaling about ``shard_bytes`` of text. Null text is treated as empty and yields
    only ``end_id``. Null document ids sort last. Rows with duplicate ids are all stored, in deterministic order.
    Other columns are ignored, and empty input produces an empty store. An existing store is never overwritten.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), "origin"]
    ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = map_batches(
        ordered,
        partial(
            _compress_shards, broadcast_tokenizer(spark, tokenizer), end_id, shard_bytes
        ),
        _SHARD_SCHEMA,
    )
    with bulky_rows(spark):
        shards.withColumn("part", F.spark_partition_id()).write.options(
            **PARQUET_OPTIONS
        ).parquet(f"{path}/shards")
    partition_sizes = (
        spark.read.parquet(f"{path}/shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    partition_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    partition_sizes.select("part", partition_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    # Safe to broadcast: there is one row per write task, regardless of corpus size.
    partitions = F.broadcast(spark.read.parquet(f"{path}/parts"))
    shards = spark.read.parquet(f"{path}/shards").join(partitions, "part")
    return shards.withColumn("start", F.col("part_start") + F.col("offset"))


def _deserialize_shards(batches: Batches) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row in range(len(batch)):
            (shard,) = batch.slice(row, 1).to_pylist()
            yield shard, Grammar(
                *(unpack_integers(shard[name]) for name in _GRAMMAR_FIELDS)
            )


def _expand_documents(wanted: frozenset[int] | None, batches: Batches) -> Batches:
    for shard, grammar in _deserialize_shards(batches):
        offsets = lengths_to_offsets(unpack_integers(shard["doc_lengths"]))
        rows = [
            row
            for row, doc_id in enumerate(shard["doc_ids"])
            if wanted is None or doc_id in wanted
        ]
        if wanted is None:
            token_ids = np.split(grammar.expand(0, shard["n_tokens"]), offsets[1:-1])
        else:
            token_ids = [grammar.expand(offsets[row], offsets[row + 1]) for row in rows]
        yield pa.record_batch(
            {
                "doc_id": pa.array([shard["doc_ids"][row] for row in rows], pa.int64()),
                "start": shard["start"] + offsets[rows],
                "n_tokens": np.diff(offsets)[rows],
                "ids": pa.array(
                    [ids.astype("<u4", copy=False).tobytes() for ids in token_ids],
                    pa.binary(),
                ),
            }
        )


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read documents from a store. If ``doc_ids`` is given, only those documents are decompressed and returned.

    The output columns are ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``
    (token ids as little-endian unsigned 32-bit integers).
    """
    shards = _read_shards(spark, path)
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    if requested_ids is not None:
        shards = shards.filter(
            (F.col("last_id") >= min(requested_ids, default=1))
            & (F.col("first_id") <= max(requested_ids, default=0))
        )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(shards, partial(_expand_documents, requested_ids), schema)


def _expand_range(start: int, end: int, batches: Batches) -> Batches:
    for shard, grammar in _deserialize_shards(batches):
        local_start = max(start - shard["start"], 0)
        local_end = min(end - shard["start"], shard["n_tokens"])
        token_ids = grammar.expand(local_start, local_end).astype("<u4", copy=False)
        yield pa.record_batch(
            {"start": [shard["start"] + local_start], "ids": [token_ids.tobytes()]}
        )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the token ids at positions ``[start, end)``, returning one row of ``start`` and ``ids`` per shard."""
    overlap = F.least(F.col("start") + F.col("n_tokens"), F.lit(end)) - F.greatest(
        "start", F.lit(start)
    )
    shards = (
        _read_shards(spark, path)
        .filter(overlap > 0)
        .select("start", "n_tokens", *_GRAMMAR_FIELDS)
    )
    return map_batches(
        shards, partial(_expand_range, start, end), "start bigint, ids binary"
    )

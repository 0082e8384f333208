"""Write WARC files and read them in parallel without mistaking payload bytes for record boundaries.

A task that starts mid-file can only scan for a record's magic bytes, but an archived page may contain those bytes,
or even a whole archive. Tasks therefore only emit candidate records, each with the offset of its successor.
The valid records are those reachable along this chain from the start of the file. Pointer jumping finds them, first
within each split and then across splits, in a number of passes logarithmic in the number of splits per file.
Payloads are never shuffled.

Tasks open the files through ``pyarrow.fs``, which supports shared mounts, HDFS, S3 and GCS.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmill.errors import PlaymillError
from playmill.llm import warc_records
from playmill.llm.tasks import (
    Batches,
    bulky_rows,
    chunk_slices,
    map_batches,
    materialize_compressed,
    utf8,
)
from playmill.operators.skew import explode_range, lookup_join
from playmill.session import shuffle_partitions
from playmill.sources import files
from playmill.sources.scratch import free

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Maps output columns to WARC header fields.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "page_id": "warc-page-id",
}
_RECORD_SCHEMA = f"path string, offset bigint, {', '.join(f'{name} string' for name in _HEADER_FIELDS)}, payload binary"


class CorruptArchiveError(PlaymillError, ValueError):
    """Raised when the record chain from the start of a file breaks before the end of the file."""


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, url, digest)))}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else "about:blank"


def _serialize_page(page: dict, date: str, compress: bool) -> bytes:
    original = page["original"]
    block = _HTTP_HEADER % page["size"] + page["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            original["page_id"], original["url"], page["digest"]
        )
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    return warc_records.serialize_record(fields, block, compress)


def _write_partition(
    folder: str, date: str, compress: bool, batches: Batches
) -> Batches:
    """Write a partition to a hidden temp file and rename it, so failed or duplicate task attempts are safe."""
    pages = (
        page
        for batch in batches
        for chunk in chunk_slices(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    file_system, root = _resolve_filesystem(folder)
    file_name = (
        f"part-{TaskContext.get().partitionId():05d}.warc{'.gz' if compress else ''}"
    )
    temp_path = f"{root}/.{file_name}.{TaskContext.get().taskAttemptId()}"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as output:
        for page in chain([first_page], pages):
            output.write(_serialize_page(page, date, compress))
            record_count += 1
    file_system.move(temp_path, f"{root}/{file_name}")
    yield pa.record_batch({"records": [record_count]})


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    revisit_bytes: int = 1000,
    compress: bool = True,
    date: datetime | None = None,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to an empty folder and return the record count.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id (ties broken by
    largest URL) is stored as a response and the rest as revisits of it. The id is written to ``WARC-Page-ID``.

    Null html is treated as empty, a missing URL becomes ``about:blank``, and URL characters outside printable ASCII
    are percent-encoded. Null ids sort lowest. Duplicate rows each get a record, with the same type and record id.
    Other columns are ignored, and empty input produces no archive file.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.has_data(spark, folder):
        raise FileExistsError(folder)
    files.write_text(spark, f"{folder}/_STARTED", "")
    page_key = F.struct("page_id", "url")
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        utf8("html").alias("payload"),
    )
    # Deduplicate on SHA-256: the WARC digest uses SHA-1, which is vulnerable to collision attacks.
    hashed = payloads.withColumns(
        {"size": F.length("payload"), "content": F.sha2("payload", 256)}
    )
    by_content = hashed.filter(F.col("size") >= revisit_bytes).groupBy("content")
    originals = materialize_compressed(
        by_content.agg(
            F.max(page_key).alias("original"), F.count("*").alias("copies")
        ).filter("copies > 1")
    )
    with_originals = lookup_join(hashed, originals, "content", "left")
    original = F.when(F.col("original") != page_key, F.col("original"))
    payload = F.when(original.isNull(), F.col("payload")).otherwise(F.lit(b""))
    records = with_originals.select(
        "page_id",
        "url",
        "size",
        F.sha1("payload").alias("digest"),
        original.alias("original"),
        payload.alias("payload"),
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    partition_counts = map_batches(
        records,
        partial(_write_partition, folder, timestamp, compress),
        "records bigint",
    )
    with bulky_rows(spark):
        record_count = partition_counts.agg(F.sum("records")).first()[0] or 0
    files.write_text(spark, f"{folder}/_SUCCESS", "")
    free(originals)
    return record_count


def _open_archives(batches: Batches) -> Iterator[tuple[dict, pa.NativeFile, bool]]:
    """Yield each row with its open file and whether the file is gzip-compressed."""
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_system, path = _resolve_filesystem(row["path"])
        with file_system.open_input_file(path) as source:
            yield row, source, source.read_at(
                len(warc_records.GZIP_MAGIC), 0
            ) == warc_records.GZIP_MAGIC


def _find_chain_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the offset at which each candidate's chain leaves the split's candidates. ``offsets`` must be sorted."""
    indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    pointers = np.where(
        offsets[indices] == successors, indices, np.arange(len(offsets))
    )
    while (pointers[pointers] != pointers).any():
        pointers = pointers[pointers]
    return successors[pointers]


def _find_candidates(split_bytes: int, batches: Batches) -> Batches:
    for split, source, compressed in _open_archives(batches):
        magic = warc_records.GZIP_MAGIC if compressed else warc_records.PLAIN_MAGIC
        content = source.read_at(split_bytes + len(magic) - 1, split["offset"])
        edges = []
        position = -1
        while (position := content.find(magic, position + 1)) >= 0:
            if record := warc_records.parse_record(
                source, split["offset"] + position, compressed, with_block=False
            ):
                edges.append((split["offset"] + position, record.successor))
        if edges:
            offsets, successors = np.array(edges).T
            exits = _find_chain_exits(offsets, successors)
            yield pa.record_batch(
                {
                    "path": [split["path"]] * len(edges),
                    "offset": offsets,
                    "target": exits,
                }
            )


def _find_reachable(edges: DataFrame, reachable: DataFrame, hops: int) -> DataFrame:
    """Expand ``reachable`` to include all offsets within ``hops`` edges. Each pass doubles the jump length."""
    for remaining_passes in reversed(range(hops.bit_length())):
        targets = edges.join(reachable, ["path", "offset"], "left_semi").select(
            "path", "target"
        )
        stale = [reachable, edges]
        reachable = materialize_compressed(reachable.union(targets).distinct())
        if remaining_passes:
            next_edges = edges.select(
                "path",
                F.col("offset").alias("target"),
                F.col("target").alias("further"),
            )
            edges = materialize_compressed(
                edges.join(next_edges, ["path", "target"]).select(
                    "path", "offset", F.col("further").alias("target")
                )
            )
        free(*stale)
    return reachable


def _read_records(split_bytes: int, batches: Batches) -> Batches:
    """Read each split sequentially from its first valid record to the end of the split."""
    for entry_point, source, compressed in _open_archives(batches):
        offset, records = entry_point["offset"], {}
        split_end = min((offset // split_bytes + 1) * split_bytes, source.size())
        while offset < split_end:
            if (
                record := warc_records.parse_record(source, offset, compressed)
            ) is None:
                raise CorruptArchiveError(
                    f"No complete record starts at byte {offset} of {entry_point['path']}"
                )
            records[offset], offset = record, record.successor
        if records:
            fields = {
                column: pa.array(
                    [record.fields.get(name) for record in records.values()],
                    pa.string(),
                )
                for column, name in _HEADER_FIELDS.items()
            }
            locations = {
                "path": [entry_point["path"]] * len(records),
                "offset": list(records),
            }
            yield pa.record_batch(
                locations
                | fields
                | {"payload": [record.payload for record in records.values()]}
            )


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 1024 * 1024
) -> DataFrame:
    """Read the WARC files at ``path``, which may be uncompressed or gzip-compressed per record.

    The columns are ``path``, ``offset``, ``record_id``, ``record_type``, ``url``, ``date``, ``payload_digest``,
    ``refers_to``, ``page_id`` and ``payload``. Missing header fields are null, and revisit records have an empty
    payload. Empty files and folders yield no records. A corrupt or truncated file fails the job with its path and
    the offset, rather than silently dropping the remaining records.
    """
    archives = materialize_compressed(
        spark.read.format("binaryFile").load(path).select("path", "length")
    )
    split_count = F.ceil(F.col("length") / split_bytes)
    max_splits, total_splits = archives.agg(
        F.max(split_count), F.sum(split_count)
    ).first()
    num_partitions = min(total_splits or 1, shuffle_partitions(spark))
    splits = explode_range(archives, split_count, "number").withColumn(
        "offset", (F.col("number") - 1) * split_bytes
    )
    scan_splits = partial(_find_candidates, split_bytes)
    candidates = materialize_compressed(
        map_batches(
            splits.repartition(num_partitions),
            scan_splits,
            "path string, offset bigint, target bigint",
        )
    )
    file_starts = materialize_compressed(
        archives.select("path", F.lit(0).cast("bigint").alias("offset"))
    )
    # A chain only enters a split at another edge's target, so about one candidate per split needs traversing.
    entry_offsets = (
        candidates.select("path", F.col("target").alias("offset"))
        .union(file_starts)
        .distinct()
    )
    edges = materialize_compressed(
        candidates.join(
            entry_offsets.hint("shuffle_hash"), ["path", "offset"], "left_semi"
        )
    )
    entry_points = _find_reachable(
        edges, file_starts, hops=max((max_splits or 0) - 1, 1)
    )
    free(archives, candidates)
    records = map_batches(
        entry_points.repartition(num_partitions),
        partial(_read_records, split_bytes),
        _RECORD_SCHEMA,
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response each revisit refers to; null for other records."""
    responses = records.filter("record_type = 'response'").groupBy(
        F.col("record_id").alias("refers_to")
    )
    originals = responses.agg(F.first(F.struct(*columns)).alias("original"))
    revisits = lookup_join(
        records.filter("refers_to IS NOT NULL"), originals, "refers_to", "left"
    )
    return records.filter("refers_to IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )

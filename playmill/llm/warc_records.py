"""Serialize and parse individual WARC 1.1 records (ISO 28500), uncompressed or as one gzip member each."""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_READ_BYTES = 8 * 1024

_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD_LINES = re.compile(rb"(?:(?:[\w-]+:|[ \t])[^\r\n]*\r\n)*+")
_OPEN_LINE = re.compile(rb"[^\r\n]*\r?")


@dataclass(frozen=True)
class Record:
    """A parsed record: header ``fields`` keyed by lowercase name, content ``block``, and the next record's offset."""

    fields: dict[str, str]
    block: bytes
    successor: int

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    """Serialize a record, omitting header fields whose value is ``None``."""
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    ]
    record = b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )
    return zlib.compress(record, 3, _GZIP_WINDOW) if compress else record


def _parse_header(
    source: pa.NativeFile, offset: int
) -> tuple[dict[str, str], int] | None:
    """Return the header fields at ``offset`` and the block's start offset. Stop at the first non-field line."""
    read_size = _READ_BYTES
    while version := _VERSION.match(buffer := source.read_at(read_size, offset)):
        end = _FIELD_LINES.match(buffer, version.end()).end()
        if buffer.startswith(b"\r\n", end):
            unfolded = re.sub(
                r"\r\n[ \t]+", " ", buffer[version.end() : end].decode(errors="replace")
            )
            pairs = (line.partition(":") for line in unfolded.split("\r\n"))
            return {
                name.lower(): value.strip(" \t") for name, _, value in pairs
            }, offset + end + 2
        if len(buffer) < read_size or not _OPEN_LINE.fullmatch(buffer, end):
            break
        read_size *= 4
    return None


def _parse_uncompressed(
    source: pa.NativeFile, offset: int, with_block: bool
) -> Record | None:
    fields, start = _parse_header(source, offset) or ({}, 0)
    if not re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", "")):
        return None
    end = start + int(fields["content-length"])
    if end > source.size() or source.read_at(len(_BLANK_LINE), end) != _BLANK_LINE:
        return None
    return Record(
        fields,
        source.read_at(end - start, start) if with_block else b"",
        end + len(_BLANK_LINE),
    )


def _parse_gzip_member(
    source: pa.NativeFile, offset: int, with_block: bool
) -> Record | None:
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    content = bytearray()
    while not decompressor.eof:
        chunk = source.read_at(_READ_BYTES, offset)
        offset += len(chunk)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk or not PLAIN_MAGIC.startswith(content[: len(PLAIN_MAGIC)]):
            return None
    record = _parse_uncompressed(pa.BufferReader(content), 0, with_block)
    if record is None or record.successor != len(content):
        return None
    return Record(record.fields, record.block, offset - len(decompressor.unused_data))


def parse_record(
    source: pa.NativeFile, offset: int, compressed: bool, with_block: bool = True
) -> Record | None:
    """Parse the record at ``offset``, or return ``None`` if no complete, well-formed record starts there."""
    return (_parse_gzip_member if compressed else _parse_uncompressed)(
        source, offset, with_block
    )

"""Test WARC round trips with synthetic pages, including payloads that look like WARC records."""

from __future__ import annotations

import gzip
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from playmill.llm import queries
from playmill.llm.warc import read_warc, write_warc
from playmill.llm.warc_records import serialize_record
from tests.comparing import assert_rows
from tests.llm.corpora import generate_text, read_snapshot_rows

FORGED_RECORD = serialize_record(
    {"WARC-Type": "response", "WARC-Page-ID": 666}, b"forged", compress=False
)


def create_pages_df(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return pages_df.withColumns(
        {"payload": F.lit(1), "original": F.lit("own")}
    ).coalesce(2)


@pytest.mark.parametrize(
    ("compress", "split_bytes"), [(False, 97), (False, 10**6), (True, 97)]
)
def test_embedded_records_are_read_as_payload(spark, tmp_path, compress, split_bytes):
    # The last embedded record ends at the same offset as its page, so a real record follows it.
    bodies = [
        FORGED_RECORD.decode() * 20,
        "WARC/1.1\r\n" * 50,
        "x" + FORGED_RECORD.decode()[:-4],
        generate_text(1, 300),
        "\r\n\r\n",
        "",
    ]
    rows = [
        (i, f"http://example.com/{i}", f"{i}{body}")
        for i, body in enumerate(bodies * 3)
    ]
    archive_dir = str(tmp_path / "an archive")
    assert write_warc(
        create_pages_df(spark, rows), archive_dir, compress=compress
    ) == len(rows)
    records_df = read_warc(spark, archive_dir, split_bytes)
    assert_rows(
        records_df.select("page_id", "url", F.col("payload").cast("string")), rows
    )


def test_gzip_members_inside_stored_block_are_read_as_payload(spark, tmp_path):
    inner = gzip.compress(FORGED_RECORD) * 3
    outer = gzip.compress(
        serialize_record(
            {"WARC-Type": "resource", "WARC-Note": "a\r\n folded line"}, inner, False
        ),
        0,
    )
    (tmp_path / "other.warc.gz").write_bytes(outer * 2)
    records_df = read_warc(spark, str(tmp_path), split_bytes=64).select(
        "offset", "record_type", "payload"
    )
    assert_rows(records_df, [(0, "resource", inner), (len(outer), "resource", inner)])


@pytest.mark.parametrize(
    "content",
    [
        FORGED_RECORD * 3 + FORGED_RECORD[:-9],
        FORGED_RECORD * 3 + b"junk" + FORGED_RECORD,
    ],
)
def test_corrupt_file_raises(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(
        Exception, match=f"No complete record starts at byte {3 * len(FORGED_RECORD)}"
    ):
        read_warc(spark, str(tmp_path), split_bytes=100).collect()


def test_revisit_records_and_edge_case_pages_round_trip(spark, no_broadcast, tmp_path):
    large = "é" * 500
    small = "x" * 999
    huge = generate_text(1, 400_000)
    rows = [
        *((i, "http://example.com/copy", large) for i in range(300)),
        (None, "http://example.com/unnumbered", large),
        *[(300, "http://example.com/\r\nWARC-Type: revisit", large)] * 2,
        (401, None, small),
        (402, "", small),
        (403, "http://example.com/ä b", None),
        (404, "http://example.com/huge", huge),
    ]
    create_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == large and page_id != 300
        return (
            page_id,
            len(payload),
            sha1(payload).hexdigest(),
            *(("revisit", 300) if is_revisit else ("response", None)),
        )

    assert_rows(
        queries.archived_pages(spark, str(tmp_path)),
        [build_expected_row(page_id, html) for page_id, _, html in rows],
    )


def test_write_accepts_empty_input_and_refuses_to_overwrite(spark, tmp_path):
    assert write_warc(create_pages_df(spark, []), str(tmp_path)) == 0
    assert_rows(read_warc(spark, str(tmp_path)), [])
    (tmp_path / "earlier.warc").write_bytes(FORGED_RECORD)
    with pytest.raises(FileExistsError):
        write_warc(create_pages_df(spark, []), str(tmp_path))


def test_archived_pages_query_preserves_payloads(spark, small_data):
    payloads = [
        (page_id, (html or "").encode())
        for page_id, html in read_snapshot_rows(small_data, "pages", "page_id", "html")
    ]
    expected = [
        (page_id, len(payload), sha1(payload).hexdigest())
        for page_id, payload in payloads
    ]
    assert_rows(
        queries.archived_pages(spark, small_data).drop("record_type", "refers_to"),
        expected,
    )

"""Tests that CSV parsing is independent of input splits, in batch and streaming modes. All files are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest

from playmill.errors import EmptyInputError
from playmill.operators.conversion import UNCLOSED_QUOTE_REASON
from playmill.plans import staging
from playmill.schemas import REVIEWS, STAGING
from playmill.sources import csv_files, csv_lines
from playmill.sources.inputs import stream_files
from playmill.sources.tables import LoadReport
from playmill.streaming import ingest
from tests.comparing import assert_rows, collect_rows
from tests.measuring import measured

HEADER = ",".join(REVIEWS.names)


def review(number, date=""):
    return f"1,0,0,{date},true,1.5,1,{number}"


MULTILINE_RECORD = review(4, '"a\r\nb"')
OPEN = '1,"0,0,,true,1.5,1,90'
RAGGED = review("9,1")
EDGE_CASE_CSV = (
    f"\N{ZERO WIDTH NO-BREAK SPACE}{HEADER}\n{review(1)}\r\n{review(2)}\r{OPEN}\n{review(3)}\n   \n\n"
    f"{MULTILINE_RECORD}\r\n{RAGGED}\n{OPEN}\n" + "\n".join(map(review, range(5, 40)))
)


@pytest.fixture
def tiny_splits(monkeypatch, configure, no_broadcast):
    monkeypatch.setattr(csv_lines, "STRETCH_LINES", 7)
    configure("spark.sql.files.maxPartitionBytes", "200")


def stream_into(warehouse, folder):
    ingest.start_review_staging(
        warehouse, stream_files(warehouse.spark, str(folder))
    ).awaitTermination()


@pytest.mark.parametrize("way", ["whole", "split", "open quote found late", "stream"])
def test_edge_case_file_loads_identically_in_all_read_modes(
    warehouse, tmp_path, request, monkeypatch, way
):
    (tmp_path / "reviews [1].csv").write_bytes(EDGE_CASE_CSV.encode())
    if way == "split":
        request.getfixturevalue("tiny_splits")
    if way == "open quote found late":
        monkeypatch.setattr(csv_files, "_FIRST_LINES", 1)
    if way == "stream":
        stream_into(warehouse, tmp_path)
    else:
        assert staging.load_reviews(warehouse, str(tmp_path)) == LoadReport(
            42, 0, 3, 39
        )
    table = warehouse.table(STAGING, "recommendations")
    assert_rows(
        table.read(),
        [(1, 0, 0, None, True, 1.5, 1, review_id) for review_id in range(1, 40)],
    )
    assert_rows(
        table.quarantine(),
        [
            (UNCLOSED_QUOTE_REASON, OPEN),
            (UNCLOSED_QUOTE_REASON, OPEN),
            ("wrong number of fields", RAGGED),
        ],
    )


@pytest.mark.parametrize(
    "load",
    [
        lambda warehouse, folder: staging.load_reviews(warehouse, str(folder)),
        stream_into,
    ],
)
def test_large_valid_file_is_scanned_once_in_parallel(
    spark, warehouse, tmp_path, configure, load
):
    configure("spark.sql.files.maxPartitionBytes", "200k")
    records = (
        review(i, '"2022-01-01"') + ["\n", "\r\n", "\r \n"][i % 3]
        for i in range(50_000)
    )
    (tmp_path / "reviews.csv").write_bytes(
        f"\N{ZERO WIDTH NO-BREAK SPACE}{HEADER}\r\n{''.join(records)}".encode()
    )
    with measured(spark) as metrics:
        load(warehouse, tmp_path)
    assert sum(metrics.read) < 55_000 and metrics.tasks[metrics.read.index(50_000)] > 5
    assert (
        warehouse.table(STAGING, "recommendations")
        .read()
        .filter("date IS NOT NULL")
        .count()
        == 50_000
    )


@pytest.mark.parametrize(
    ("encoding", "line_end"),
    [("ISO-8859-1", "\n"), ("UTF-8", "\r\n"), ("UTF-16", "\r")],
)
def test_multiline_records_are_reassembled_across_splits(
    spark, tmp_path, tiny_splits, encoding, line_end
):
    rng, expected = random.Random(encoding), []

    def generate_field():
        length = rng.choice([1, 2, 5] * 9 + [500])
        text = "".join(
            rng.choices(['""', ",", "\n", "\r\n", "\r", "é", "a", " ", "\\"], k=length)
        )
        return rng.choice([f'"{text}"', f'"{text}"', "plain é", '5" disk', ""])

    for name in ("a.csv", "b.csv"):
        records = [
            f"{generate_field()},{generate_field()},{generate_field()}{line_end * rng.choice([1, 1, 2])}"
            for _ in range(60)
        ]
        # These lines are ambiguous: the quote on each could either open or close a field.
        records += [f'",\n",,{line_end}'] * 5
        (tmp_path / name).write_bytes(
            f"x.y,text,z{line_end}{''.join(records)}".encode(encoding)
        )
        rows = csv.reader(io.StringIO("".join(records), newline=""))
        expected += [(row[2] or None, row[0] or None, None) for row in rows if row]
    actual_df = csv_files.read_records(
        spark, str(tmp_path), ["z", "x.y"], encoding=encoding, in_order=True
    )
    assert collect_rows(actual_df.orderBy("position").drop("position")) == expected


def test_multiline_header_is_parsed_and_missing_header_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text('\nid,"two\nlines"\n1,2\nid,x\n')
    records_df = csv_files.read_records(spark, str(tmp_path / "a.csv"))
    assert records_df.columns[:2] == ["id", "two\nlines"]
    assert_rows(records_df, [("1", "2", None), ("id", "x", None)])
    (tmp_path / "b.csv").write_text("\n  \n")
    with pytest.raises(EmptyInputError):
        csv_files.read_records(spark, str(tmp_path / "b.csv"))


@pytest.mark.parametrize(
    ("header", "names"),
    [
        (",a,b", "Unnamed: 0,a,b"),
        ("a,a,A", "a,a.1,A.2"),
        ("a,a,a.1", "a,a.2,a.1"),
        (",Unnamed: 0", "Unnamed: 0.1,Unnamed: 0"),
        ("load_id,reject_reason", "load_id,reject_reason.1"),
    ],
)
def test_column_names_are_made_unique(header, names):
    assert csv_files.column_names(header.split(",")) == names.split(",")

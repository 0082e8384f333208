"""Test CSV ingestion. The malformed records in these tests are synthetic."""

from __future__ import annotations

import gzip
from datetime import datetime

import pytest

from playmill.errors import ColumnMismatchError, EmptyInputError, RejectedRecordError
from playmill.plans import staging
from playmill.schemas import GAMES, REVIEWS, STAGING
from playmill.sources.tables import LoadReport
from tests.comparing import assert_rows, collect_rows

USERS_HEADER = "user_id,products,reviews"
GAMES_HEADER = ",".join(GAMES.names)
REVIEWS_HEADER = ",".join(REVIEWS.names)


@pytest.fixture
def write(tmp_path):
    def write_lines(name, *lines):
        (tmp_path / name).write_bytes("".join(line + "\n" for line in lines).encode())
        return str(tmp_path / name)

    return write_lines


def make_game_line(app_id, title, released="2020-01-01", price="1"):
    return f"{app_id},{title},{released},true,maybe,,Mixed,50,10,{price},1,0,true"


def test_missing_and_empty_inputs_raise_distinct_errors_before_any_write(
    warehouse, write, tmp_path
):
    games_path = write("games.csv", GAMES_HEADER)
    users_path = write("users.csv", USERS_HEADER)
    with pytest.raises(FileNotFoundError):
        staging.load_csv_delivery(
            warehouse,
            games=games_path,
            users=users_path,
            reviews=str(tmp_path / "reviews-*.csv"),
        )
    with pytest.raises(EmptyInputError):
        staging.load_csv_delivery(
            warehouse, games=games_path, users=users_path, reviews=write("reviews.csv")
        )
    assert not warehouse.table(STAGING, "games").exists()


def test_glob_loads_compressed_and_uncompressed_files(warehouse, write, tmp_path):
    write("users-1.csv", USERS_HEADER, "1,2,3")
    write("notes.txt", "not a table")
    (tmp_path / "users-2.csv.gz").write_bytes(
        gzip.compress(f"{USERS_HEADER}\r\n4,5,6\r\n".encode())
    )
    staging.load_users(warehouse, str(tmp_path / "users-*"))
    assert_rows(warehouse.table(STAGING, "users").read(), [(1, 2, 3), (4, 5, 6)])


def test_columns_are_resolved_by_name(warehouse, write):
    header = "\N{ZERO WIDTH NO-BREAK SPACE}reviews,extra,user_id,products"
    staging.load_users(warehouse, write("users.csv", header, "3,x,1,2"))
    assert_rows(warehouse.table(STAGING, "users").read(), [(1, 2, 3)])
    with pytest.raises(ColumnMismatchError, match="products"):
        staging.load_users(
            warehouse, write("other.csv", "user_id,owned,reviews", "1,2,3")
        )


def test_load_fails_on_header_mismatch_between_files(warehouse, write, tmp_path):
    write("a.csv", USERS_HEADER, "1,2,3")
    write("b.csv", "reviews,products,user_id", "3,2,1")
    with pytest.raises(Exception, match="CSV header does not conform"):
        staging.load_users(warehouse, str(tmp_path))
    assert not warehouse.table(STAGING, "users").exists()


def test_input_splits_do_not_change_load_results(warehouse, write, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "20")
    path = write(
        "a.csv",
        "\N{ZERO WIDTH NO-BREAK SPACE}" + USERS_HEADER,
        '1,"2\n2",3',
        "3,1,204,3",
        "4,5,6",
    )
    assert staging.load_users(warehouse, path) == LoadReport(3, 0, 2, 1)
    write("b.csv", "reviews,products,user_id", "3,2,1")
    with pytest.raises(Exception, match="CSV header does not conform"):
        staging.load_users(warehouse, str(tmp_path))
    assert_rows(warehouse.table(STAGING, "users").read(), [(4, 5, 6)])


def test_unclosed_quote_does_not_consume_rest_of_file(warehouse, write):
    users_path = write("users.csv", USERS_HEADER, '1,"2,3', *["4,5,6"] * 1000)
    assert staging.load_users(warehouse, users_path) == LoadReport(1001, 0, 1, 1000)
    games_path = write(
        "games.csv",
        GAMES_HEADER,
        make_game_line(1, '"Open'),
        make_game_line(2, "A DLC"),
        *[make_game_line(3, '"Fine, too"')] * 1000,
    )
    assert staging.load_games(warehouse, games_path) == LoadReport(1002, 1, 1, 1000)
    with pytest.raises(RejectedRecordError, match="never closed"):
        staging.load_games(warehouse, games_path, fail_on_reject=True)


def test_lenient_load_reports_ragged_records_without_shifting_columns(warehouse, write):
    path = write(
        "games.csv",
        GAMES_HEADER,
        make_game_line(1, "Hello, World"),
        make_game_line(2, "Hello, World DLC"),
        "3,Short",
    )
    assert staging.load_games(warehouse, path) == LoadReport(3, 1, 0, 2, rows_ragged=2)
    assert_rows(
        warehouse.table(STAGING, "games").read(),
        [(1, *[None] * 12), (3, "Short", *[None] * 11)],
    )


def test_dates_are_parsed_only_in_configured_format(warehouse, write):
    dates = [
        " 08/09/2016 02:30",
        "14/03/2021 02:30",
        "30/02/2023 00:00",
        "8/9/2016 02:30",
        "2016-09-08",
    ]
    path = write(
        "reviews.csv",
        REVIEWS_HEADER,
        *(f"1,0,0,{date},true,1,1,{key}" for key, date in enumerate(dates)),
    )
    expected = [(0, datetime(2016, 9, 8, 2, 30)), (1, datetime(2021, 3, 14, 2, 30))]
    for clean, null_dates in ((False, [(2, None), (3, None), (4, None)]), (True, [])):
        staging.load_reviews(
            warehouse, path, date_format="dd/MM/yyyy HH:mm", clean=clean
        )
        assert_rows(
            warehouse.table(STAGING, "recommendations")
            .read()
            .select("review_id", "date"),
            expected + null_dates,
        )

    path = write(
        "games.csv",
        GAMES_HEADER,
        make_game_line(1, "A", '"Sep 8, 2016"'),
        make_game_line(2, "B", "31/12/2023"),
    )
    assert staging.load_games_strictly(
        warehouse, path, date_format="MMM d, yyyy"
    ) == LoadReport(2, 0, 1, 1)
    staging.load_games(warehouse, path, date_format="MMM d, yyyy")
    release_dates_df = warehouse.table(STAGING, "games").read().select("date_release")
    assert_rows(release_dates_df, [("2016-09-08 00:00:00",), ("31/12/2023",)])


def test_load_games_filters_out_only_dlc(warehouse, write):
    titles = {
        1: "Café",
        2: '" a, ""b""\\\nc "',
        3: "NA",
        4: "Big dlc",
        "5.5": "Half",
        "x": "#1",
    }
    path = write(
        "games.csv",
        GAMES_HEADER,
        *(make_game_line(*game) for game in titles.items()),
        make_game_line(1, "Café"),
    )
    assert staging.load_games(warehouse, path) == LoadReport(7, 1, 0, 6)
    staged_df = warehouse.table(STAGING, "games").read()
    expected = [
        (1, "CafÃ©"),
        (1, "CafÃ©"),
        (2, ' a, "b"\\\nc '),
        (3, None),
        (None, "Half"),
        (None, "#1"),
    ]
    assert_rows(staged_df.select("app_id", "title"), expected)
    assert_rows(
        staged_df.select("win", "mac", "linux").distinct(), [(True, None, None)]
    )
    assert_rows(staging.retained_game_ids(warehouse), [(1,), (2,), (3,)])

    staging.load_games(warehouse, path, encoding="UTF-8")
    assert (
        warehouse.table(STAGING, "games").read().filter("title = 'Café'").count() == 2
    )


def test_strict_games_load_keeps_dlc_and_rejects_invalid_values(warehouse, write):
    records = [
        make_game_line("1.9", "DLC", "2020-01-01T10:00:00.5"),
        make_game_line(2, "", "", "NA"),
    ]
    records += [
        make_game_line("", "No id"),
        make_game_line(3, "Date", released="2023-02-30"),
        make_game_line(4, "Price", price="Free"),
    ]
    assert staging.load_games_strictly(
        warehouse, write("games.csv", GAMES_HEADER, *records)
    ) == LoadReport(5, 0, 3, 2)
    staged_df = (
        warehouse.table(STAGING, "games")
        .read()
        .select("app_id", "title", "date_release", "price_final")
    )
    assert_rows(
        staged_df, [(1, "DLC", datetime(2020, 1, 1, 10), 1.0), (2, None, None, None)]
    )


def test_invalid_records_are_quarantined_and_later_records_still_load(warehouse, write):
    path = write(
        "users.csv",
        USERS_HEADER,
        "1,,3",
        "2,3000000000,3",
        "3,1,204,3",
        "4,1",
        " 12.7 ,007,-1",
    )
    assert staging.load_users(warehouse, path) == LoadReport(5, 0, 4, 1)
    table = warehouse.table(STAGING, "users")
    assert_rows(table.read(), [(12, 7, -1)])
    assert_rows(
        table.quarantine(),
        [
            (
                "products is missing or not a valid int",
                '{"user_id":"1","products":null,"reviews":"3"}',
            ),
            (
                "products is missing or not a valid int",
                '{"user_id":"2","products":"3000000000","reviews":"3"}',
            ),
            ("wrong number of fields", "3,1,204,3"),
            ("wrong number of fields", "4,1"),
        ],
    )


def test_fail_on_reject_preserves_existing_table(warehouse, write, configure):
    staging.load_users(
        warehouse, write("good.csv", USERS_HEADER, "1,2,3"), fail_on_reject=True
    )
    configure("spark.sql.files.maxPartitionBytes", "100")
    bad_csv_path = write(
        "bad.csv", USERS_HEADER, *["4,5,6"] * 70, "", "7,8,x", *["x,8,9"] * 70
    )
    with pytest.raises(
        RejectedRecordError, match="Record 71 of .*bad.csv.* reviews is missing"
    ) as exc_info:
        staging.load_users(warehouse, bad_csv_path, fail_on_reject=True)
    assert exc_info.value.record_number == 71
    assert_rows(warehouse.table(STAGING, "users").read(), [(1, 2, 3)])


def test_row_counts_reconcile_after_cleaning(warehouse, write):
    path = write(
        "users.csv",
        USERS_HEADER,
        "1,2,3",
        "1,2,3",
        "01,2,3",
        "2,,3",
        "2,,3",
        "3,x,3",
        "4,1.5,3",
    )
    report = staging.load_users(warehouse, path, clean=True)
    assert (report, report.rows_repeated) == (LoadReport(7, 4, 0, 2), 1)
    assert_rows(warehouse.table(STAGING, "users").read(), [(1, 2, 3), (1, 2, 3)])


def test_single_nonconforming_value_widens_inferred_type(warehouse, write):
    path = write(
        "users.csv",
        "a,b,c,d,e,f.g",
        " +1 ,1,1,NA,true,1",
        "NA,12.0,x,,false,99999999999999999999",
    )
    staging.load_users_inferred(warehouse, path)
    staged_df = warehouse.table(STAGING, "users").read()
    assert [dtype for _, dtype in staged_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "string",
        "double",
    ]
    assert_rows(
        staged_df,
        [(1, 1.0, "1", None, "true", 1.0), (None, 12.0, "x", None, "false", 1e20)],
    )


def test_load_reviews_rejects_invalid_numbers_and_nulls_invalid_dates(warehouse, write):
    records = [
        "1,0,0,soon,maybe,,1,1",
        "1,0.9,0,2021-03-14 02:30:00.5,Y,-1.5,1,2",
        "1,0,0,2022-01-01,true,12k,1,3",
    ]
    assert staging.load_reviews(
        warehouse, write("reviews.csv", REVIEWS_HEADER, *records)
    ) == LoadReport(3, 0, 1, 2)
    expected = [
        (1, 0, 0, None, None, None, 1, 1),
        (1, 0, 0, datetime(2021, 3, 14, 2, 30), True, -1.5, 1, 2),
    ]
    assert_rows(warehouse.table(STAGING, "recommendations").read(), expected)


def test_duplicate_games_do_not_duplicate_reviews(warehouse, write):
    game_lines = [
        make_game_line(20, "A"),
        make_game_line(20, "A"),
        make_game_line(30, "DLC"),
        make_game_line("", "B"),
    ]
    staging.load_games(warehouse, write("games.csv", GAMES_HEADER, *game_lines))
    path = write(
        "reviews.csv",
        REVIEWS_HEADER,
        "20.0,0.5,,,,x,1,1",
        "30,0,0,,,,1,2",
        ",0,0,,,,1,3",
    )
    report = staging.load_reviews_of_games(
        warehouse, path, warehouse.table(STAGING, "games").read()
    )
    assert report == LoadReport(3, 2, 0, 1)
    assert_rows(
        warehouse.table(STAGING, "recommendations").read(),
        [(20, None, None, None, None, None, 1, 1)],
    )


def test_append_csv_creates_table_and_enforces_its_schema(warehouse, write):
    table = warehouse.table("uploads", "things")
    path = write("things.csv", "id,price,in stock,name", "1,2.5,true,a", ",,,")
    staging.append_csv(table, path)
    staging.append_csv(table, path)
    staging.append_csv(
        table, write("reordered.csv", "name,in stock,price,id", "7,no,3,2")
    )
    expected = [(1, 2.5, True, "a"), (None, None, None, None)] * 2 + [
        (2, 3.0, False, "7")
    ]
    assert_rows(table.read(), expected)
    with pytest.raises(RejectedRecordError):
        staging.append_csv(
            table,
            write("misfit.csv", "id,price,in stock,name", "3,1,true,a", "3.5,1,true,a"),
        )
    with pytest.raises(ValueError, match="colour"):
        staging.append_csv(
            table, write("wider.csv", "id,price,in stock,name,colour", "3,1,true,a,red")
        )
    assert len(collect_rows(table.read())) == len(expected)


def test_append_csv_accepts_arbitrary_headers_and_preserves_precision(warehouse, write):
    table = warehouse.table("uploads", "things")
    long_ids = ["12345678901234567890", "12345678901234567891"]
    records = (f"0,{key},0.30000000000000004,x,1" for key in long_ids)
    staging.append_csv(table, write("things.csv", ",a,a,load_id,count", *records))
    assert table.read().columns == ["Unnamed: 0", "a", "a.1", "load_id", "count"]
    assert_rows(table.read(), [(0, key, 0.1 + 0.2, "x", 1) for key in long_ids])

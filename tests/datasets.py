"""Builders for small test datasets. All rows are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmill.sources.dataset import TABLES

MAX_BIGINT = 2**63 - 1
GAME_IDS = [None, -5, 0, 1, 1, 1, 2**53 + 1, MAX_BIGINT, *range(2, 24)]
USER_IDS = [None, -1, 1, 1, 1, 1, 1, 1, MAX_BIGINT, *range(2, 30)]
TAGS = [
    "Action",
    "action",
    "Action ",
    "",
    None,
    "Café",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "\U0001f419",
    "Ａ",
]
TAGS += ['a,"b"', "Indie", "RPG"]
TITLES = [
    None,
    "",
    "NA",
    "Alpha",
    " pad ",
    "bundlcake",
    "My SOUNDTRACK",
    "Soundtrac\N{KELVIN SIGN}",
]
TITLES += ["Café", "\U0001f419" * 255]
TITLES += ["x" * 256, 'Be, "Gold"', "two\nlines", "cr\r\nlf", "back\\slash\\", "#hash"]
PRICES = [
    None,
    -0.0,
    0.0,
    0.99,
    1.0,
    2.0,
    2.01,
    9.99,
    40.0,
    40.5,
    41.0,
    45.99,
    110.0,
    111.0,
    300.0,
    300.01,
    1e21,
]
VALID_TIMESTAMPS = [
    "2020-01-31",
    "2021-03-14 02:30:00",
    "2019-12-31T23:59:59.999",
    " 2022-02-28 ",
    "2024-02-29",
]
INVALID_TIMESTAMPS = [
    "2023-02-30",
    "2020-1-1",
    "2020-01-01 24:00:00",
    "2020",
    "31/12/2023",
]
INVALID_VALUES = [
    None,
    "",
    "NA",
    "#N/A",
    "nan",
    " ",
    "x",
    "12k",
    "1,204",
    "1\n2",
    "Infinity",
    "1e999",
    "1d",
    "0x10",
    "٣",
]


def to_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dictionaries. Columns missing from a dictionary are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(schema, rows), schema)


def write_dataset(data_dir, **tables):
    """Write a dataset directory; omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [(None,) * len(rows[0])]
    rng.shuffle(rows)
    return rows


def generate_edge_case_reviews(rng, count):
    """Generate reviews with nulls, duplicates, many ties, a skewed game ID, and timestamps in a DST gap."""
    timestamps = [
        datetime(2021, 3, 14, 2, 30),
        datetime(2021, 11, 7, 1, 30, 0, 999_999),
    ]
    timestamps += [datetime(1969, 12, 31, 23, 59, 59, 5)]
    timestamps += [
        datetime(2022, 12, 25) + timedelta(hours=12 * step) for step in range(30)
    ]
    timestamps += [
        datetime(2023, 6, 30),
        datetime(2023, 7, 1),
        datetime(2023, 9, 3),
        None,
    ]
    rows = [
        (
            rng.choice([1] * 12 + GAME_IDS[:-3] + [99]),
            rng.choice([0, 0, 0, 1, 7, -1, 2**31 - 1, None]),
            rng.choice([0, 0, 0, 0, 2, None]),
            rng.choice(timestamps),
            rng.choice([True, True, True, False, False, None]),
            rng.choice(
                [
                    None,
                    -0.0,
                    0.0,
                    -1.5,
                    0.5,
                    1.5,
                    2.5,
                    2.75,
                    3e9,
                    rng.randrange(4000) / 8,
                ]
            ),
            rng.choice(USER_IDS),
            rng.choice([None, MAX_BIGINT, *rng.sample(range(count), 8)]),
        )
        for _ in range(count)
    ]
    return _with_duplicates(rng, rows)


def _generate_json_line(rng):
    app_id = rng.choice(
        [
            *GAME_IDS,
            70,
            71,
            "20",
            " +21 ",
            "5.9",
            "x",
            5.9,
            -0.5,
            True,
            False,
            [1],
            {"a": 1},
            2**63,
        ]
    )
    malformed_tags = [None, '["a"]', {"a": 1}, [1, True, ["x"], {"b": 2}]]
    tags = rng.choice([rng.choices(TAGS, k=rng.randrange(4))] * 6 + malformed_tags)
    line = json.dumps(
        {"app_id": app_id, "note": 'a "tags": 1', "tags": tags},
        ensure_ascii=rng.random() < 0.5,
    )
    variants = [
        "",
        " ",
        line[:-1],
        line + "x",
        f"[{line}]",
        "7",
        '{"app_id": 3}',
        '{"tags": ["Early"], ' + line[1:],
    ]
    variants += [
        '{"Tags": 1.0, "a.b": {"app_id": 1}, "": null, ' + line[1:],
        line.replace("app_id", "app\\u005fid"),
    ]
    return rng.choice([line] * 20 + variants)


def generate_edge_case_tables(seed=7):
    """Generate all eight tables, covering as many edge cases as their column types allow."""
    rng = random.Random(seed)

    def random_field(*values):
        return rng.choice(INVALID_VALUES if rng.random() < 0.04 else values)

    def random_int(*values):
        value = rng.choice([value for value in values if value is not None])
        return random_field(
            *[str(value)] * 24,
            f" {value} ",
            f"{value}.0",
            f"{value}.7",
            "007",
            "1.25e2",
            ".5",
            "3000000000",
        )

    def random_bool():
        return random_field("true", "TRUE", " t ", "Yes", "1", "false", "N", "0")

    def random_double():
        return random_field(
            "2", "2.01", ".5", "+7.", "1.25e1", "-1.5", "41", "3e9", "1e21"
        )

    def random_timestamp():
        return random_field(*VALID_TIMESTAMPS * 10, *INVALID_TIMESTAMPS)

    def number_and_shuffle(rows):
        rows = [(3 * index + 1, *row) for index, row in enumerate(rows)]
        rng.shuffle(rows)
        return rows

    games = [
        {
            "app_id": rng.choice(GAME_IDS),
            "title": rng.choice(TITLES),
            "date_release": rng.choice(
                [*VALID_TIMESTAMPS * 3, *INVALID_TIMESTAMPS, None, "NA"]
            ),
            "rating": rng.choice(["Mixed", " mixed ", None]),
            "positive_ratio": rng.choice([None, -3, 0, 10, 50, 70, 90, 100, 2**40]),
            "user_reviews": rng.choice([None, 5, 10, 20, 2**31]),
            "price_final": rng.choice(PRICES),
            **dict.fromkeys(
                ["win", "mac", "linux", "steam_deck"],
                rng.choice([True, True, False, None]),
            ),
            **dict.fromkeys(["price_original", "discount"], 1.0),
        }
        for _ in range(60)
    ]
    raw_games = [
        (
            random_int(*GAME_IDS, 70),
            rng.choice(TITLES),
            random_timestamp(),
            random_bool(),
            random_bool(),
            random_bool(),
            random_field("Mixed", "Très bien"),
        )
        + (
            random_int(10, 50, 70, 90),
            random_int(5, 2**63),
            random_double(),
            random_double(),
            random_double(),
            random_bool(),
        )
        for _ in range(120)
    ]
    raw_reviews = [
        (
            random_int(*GAME_IDS),
            random_int(0, 3),
            random_int(0, 1),
            random_timestamp(),
            random_bool(),
            random_double(),
        )
        + (random_int(*USER_IDS), random_int(*range(500, 700)))
        for _ in range(400)
    ]
    counts = [None, -1, 0, 1, 9, 10, 99, 100, 1000]
    users = [
        (rng.choice(USER_IDS[:-4] + [77]), rng.choice(counts), rng.choice(counts))
        for _ in range(40)
    ]
    raw_users = [
        (random_int(*USER_IDS), random_int(*counts), random_int(*counts))
        for _ in range(80)
    ]
    tagged_app_ids = dict.fromkeys(GAME_IDS[2:] + [99, 100])
    return {
        "games": games + games[:8],
        "recommendations": generate_edge_case_reviews(rng, 600),
        "users": _with_duplicates(rng, users),
        "games_metadata": [
            (app_id, rng.choices(TAGS, k=rng.choice([0, 1, 3, 14, 20, 20, 30])))
            for app_id in tagged_app_ids
        ],
        "raw_games": number_and_shuffle(_with_duplicates(rng, raw_games)),
        "raw_recommendations": number_and_shuffle(_with_duplicates(rng, raw_reviews)),
        "raw_users": number_and_shuffle(_with_duplicates(rng, raw_users)),
        "raw_metadata": number_and_shuffle(
            [(_generate_json_line(rng),) for _ in range(200)]
        ),
    }

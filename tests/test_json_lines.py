"""Tests for parsing and loading loosely typed JSON Lines. The malformed lines are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmill.errors import RejectedRecordError
from playmill.functions.json_objects import parse_object_members
from playmill.operators.screening import OUTCOME
from playmill.plans import staging
from playmill.schemas import STAGING
from playmill.sources import json_lines
from playmill.sources.tables import LoadReport
from tests.comparing import assert_rows, collect_rows
from tests.datasets import MAX_BIGINT, create_df

JSON_TYPES = {
    str: "string",
    int: "integer",
    float: "float",
    bool: "boolean",
    list: "array",
    dict: "object",
}
VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e300, 1e300)
    | st.text('a"\\[{:,é\n'),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=2), children, max_size=3),
    max_leaves=4,
)


def create_lines_df(spark, lines):
    return create_df(spark, "position bigint, line string", list(enumerate(lines)))


@given(
    records=st.lists(
        st.dictionaries(st.text(max_size=3), VALUES, max_size=4),
        min_size=30,
        max_size=30,
    )
)
def test_member_names_and_types_match_stdlib_json(spark, records):
    members = parse_object_members("line")
    parsed_df = create_lines_df(spark, map(json.dumps, records)).select(
        members["name"], members["json_type"]
    )
    expected_types = [
        [JSON_TYPES.get(type(value), "null") for value in record.values()]
        for record in records
    ]
    assert_rows(parsed_df, zip(map(list, records), expected_types, strict=True))


def test_parse_object_members_requires_single_valid_object(spark):
    invalid = ["", " ", "7", "null", '"{}"', "[]", "[{}]", '{"a":1', '{"a":"b']
    invalid += ['{"a":1,}', '{"a":01}', '{"a":NaN}', "{'a':1}"]
    invalid += [
        '{"a":"\\x"}',
        '{"a":"\t"}',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{},{"end":0}]',
        "{},",
        '{} "',
    ]
    parsed_df = create_lines_df(spark, [*invalid, " {} \r"]).select(
        "line", F.size(parse_object_members("line"))
    )
    assert dict(collect_rows(parsed_df)) == dict.fromkeys(invalid) | {" {} \r": 0}


def test_app_id_values_are_loaded_filtered_or_rejected(spark):
    cases = {
        **{text: ("loaded", 20) for text in ["20", "20.9", "2e1", '"20"', '" +020 "']},
        **{
            "true": ("loaded", 1),
            "false": ("loaded", 0),
            "-0.5": ("loaded", 0),
            str(MAX_BIGINT): ("loaded", MAX_BIGINT),
        },
        **{
            text: ("filtered", None)
            for text in ['"5.9"', '"abc"', '""', '"true"', '"1e2"']
        },
        **{
            text: ("rejected", None)
            for text in [
                "null",
                "[1]",
                "{}",
                str(MAX_BIGINT + 1),
                f'"{MAX_BIGINT + 1}"',
                "1e400",
            ]
        },
    }
    validated_df = staging.validate_tag_lists(
        create_lines_df(spark, (f'{{"app_id": {text}, "tags": []}}' for text in cases))
    )
    assert collect_rows(
        validated_df.orderBy("position").select(OUTCOME, "app_id")
    ) == list(cases.values())


def test_tag_parsing_preserves_array_elements(spark):
    cases = {
        '["b", "a", "b", null, " \\u00e9"]': ["b", "a", "b", None, " é"],
        '[1999, 1.5, true, [1, "x"], {"z": 1, "a": null}]': [
            "1999",
            "1.5",
            "true",
            '[1,"x"]',
            '{"z":1,"a":null}',
        ],
        '["first"], "tags": ["last"]': ["last"],
        '["first"], "tags": "last"': [],
        '"[\\"a\\"]"': [],
        "null": [],
    }
    validated_df = staging.validate_tag_lists(
        create_lines_df(spark, (f'{{"app_id": 1, "tags": {text}}}' for text in cases))
    )
    assert [
        tags
        for (tags,) in collect_rows(validated_df.orderBy("position").select("tags"))
    ] == list(cases.values())


def test_deduplication_keeps_first_record_across_splits_and_files(
    warehouse, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1500")
    records = [{"app_id": i * 7 % 331, "tags": [str(i)]} for i in range(1200)]
    for name, file_records in {
        "a.json": records[:200],
        "b.json": records[200:],
    }.items():
        (tmp_path / name).write_text(
            "".join(json.dumps(record) + "\r\n" for record in file_records)
        )
    report = staging.load_metadata(warehouse, str(tmp_path))
    assert_rows(
        warehouse.table(STAGING, "metadata").read(),
        [record.values() for record in records[:331]],
    )
    assert (report.rows_submitted, report.rows_repeated) == (1200, 1200 - 331)


def test_load_json_table_infers_schema(warehouse, tmp_path):
    path = tmp_path / "records.json"
    table = warehouse.table(STAGING, "records")
    path.write_text(
        '{"id": 1, "score": 2, "ok": true, "tags": ["a"], "more": {"k": 1}, "mixed": 1, "huge": 1, "a.b": null}\n'
        "cut off {\n"
        '{"id": "early", "id": 2, "ID": "other", "score": 2.5, "mixed": "x", "huge": 99999999999999999999}\n'
    )
    report, _ = staging.load_json_table(table, str(path))
    assert report == LoadReport(3, 0, 1, 2)
    assert dict(table.read().dtypes) == {
        "id": "bigint",
        "score": "double",
        "ok": "boolean",
        "tags": "array<string>",
        "more": "struct<k:bigint>",
        **dict.fromkeys(["ID_", "mixed", "huge", "a.b"], "string"),
    }
    assert_rows(
        table.read().select("id", "score", "mixed"), [(1, 2.0, "1"), (2, 2.5, "x")]
    )
    assert_rows(table.quarantine(), [(json_lines.NOT_AN_OBJECT, "cut off {")])
    with pytest.raises(RejectedRecordError):
        staging.load_json_table(table, str(path), fail_on_reject=True)


def test_schema_inference_covers_all_fields_of_wide_records(warehouse, tmp_path):
    record = {f"field {i}": [i, f"{i}", i + 0.5][i % 3] for i in range(600)}
    (tmp_path / "wide.json").write_text(json.dumps(record))
    table = warehouse.table(STAGING, "wide")
    staging.load_json_table(table, str(tmp_path))
    assert dict(table.read().dtypes) == dict(
        zip(record, ["bigint", "string", "double"] * 200, strict=True)
    )
    assert table.read().first().asDict() == record


def test_schema_inference_preserves_nested_types(warehouse, tmp_path):
    (tmp_path / "nested.json").write_text(
        '{"ids": [1, 2], "deep": {"a b": [1.5, 2], "OBJECT<": null}, "mixed": [1, "x"], "bare": {}, "none": []}\n'
        '{"ids": [], "deep": {"c": {"d": true}}, "twice": {"k": 1, "k": 2}}\n'
    )
    table = warehouse.table(STAGING, "nested")
    staging.load_json_table(table, str(tmp_path))
    assert dict(table.read().dtypes) == {
        "ids": "array<bigint>",
        "deep": "struct<OBJECT<:string,a b:array<double>,c:struct<d:boolean>>",
        "mixed": "array<variant>",
        "bare": "variant",
        "none": "array<string>",
        "twice": "string",
    }
    actual_df = table.read().selectExpr(
        "ids", "deep.`a b`", "deep.c.d", "to_json(mixed)"
    )
    assert_rows(
        actual_df, [([1, 2], [1.5, 2.0], None, '[1,"x"]'), ([], None, True, None)]
    )


def test_profile_fields_counts_only_last_value_of_duplicate_key(spark):
    lines = [
        '{"a": 1, "a": 1.0, "b": {"c": 1}}',
        '{"\\u0061": 1e2, "A": null}',
        "broken",
    ]
    profile_df = json_lines.profile_fields(create_lines_df(spark, lines)).drop(
        "needs_text", "shape"
    )
    assert_rows(profile_df, [("a", "float", 2), ("b", "object", 1), ("A", "null", 1)])

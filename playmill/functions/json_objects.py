"""Extract the top-level members of loosely typed JSON objects.

A typed ``from_json`` can't distinguish ``"5.9"`` from ``5.9`` or a null from a missing key, ``parse_json``
rejects duplicate keys, and both ignore text after the closing brace. Each line is therefore parsed twice: once
unchanged, for the values, and once as a compact skeleton with every string emptied, for the value types.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_STRING_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"?'

_JSON_TYPE_EXPR = """
    CASE
        WHEN shape IS NULL THEN 'null'
        WHEN shape = '' THEN 'string'
        WHEN startswith(shape, '[') THEN 'array'
        WHEN startswith(shape, '{') THEN 'object'
        WHEN shape IN ('true', 'false') THEN 'boolean'
        WHEN shape RLIKE '^-?[0-9]+$' THEN 'integer'
        ELSE 'float'
    END
"""


def parse_object_members(line: str) -> Column:
    """Parse a JSON object's members into ``array<struct<name, json_type, text>>``; any other line yields null.

    Members are returned in source order, including duplicate keys. ``text`` is a string's content, null for a JSON
    null, and compact JSON for every other value.
    """
    # The end sentinel is only reached if the line is exactly one value. Skeleton keys are empty, so none can match it.
    skeleton = f"""concat('[', regexp_replace({line}, r'{_STRING_TOKEN}', '""'), ',{{"end":0}}]')"""
    # Bind the parsed skeleton to a lambda variable so that it is parsed once but used twice.
    return F.expr(f"""
        transform(
            array(from_json({skeleton}, 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})),
            outlines -> CASE WHEN map_contains_key(get(outlines, 1), 'end') THEN zip_with(
                map_entries(from_json({line}, 'map<string,string>', {_STRICT_JSON_OPTIONS})),
                map_values(get(outlines, 0)),
                (entry, shape) -> named_struct('name', entry.key, 'json_type', {_JSON_TYPE_EXPR}, 'text', entry.value)
            ) END
        )[0]
    """)


def get_member(members: str, name: str) -> Column:
    """Return the last member with the given name, or null if the key is absent."""
    return F.try_element_at(
        F.filter(members, lambda entry: entry["name"] == name), F.lit(-1)
    )


def deduplicate_members(members: str) -> Column:
    """Deduplicate members by key, keeping the last occurrence."""
    later_names = f"slice({members}.name, index + 2, size({members}))"
    return F.expr(
        f"filter({members}, (entry, index) -> NOT array_contains({later_names}, entry.name))"
    )


def parse_string_list(member: str) -> Column:
    """Parse a member as a string array, with non-string elements as compact JSON. Non-arrays yield an empty array."""
    return F.expr(
        f"IF({member}.json_type = 'array', from_json({member}.text, 'array<string>'), array())"
    )

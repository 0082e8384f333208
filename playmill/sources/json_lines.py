"""Read UTF-8 JSON Lines files in file order and infer their schema."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from playmill.functions.json_objects import (
    deduplicate_members,
    get_member,
    parse_object_members,
)
from playmill.operators import screening
from playmill.sources.inputs import ORIGIN, Input, check_input, with_position

NOT_AN_OBJECT = "not a JSON object"

# Placeholder column for a table whose records are all empty objects.
NO_FIELDS = "no_fields"


def read_lines(spark: SparkSession, source: Input) -> DataFrame:
    """Read every ``line`` of the input with its ``position``, including blank lines."""
    text_df = spark.read.text(list(check_input(spark, source).paths), lineSep="\n")
    return with_position(text_df.select(F.col("value").alias("line"), *ORIGIN))


def stream_lines(spark: SparkSession, folder: str, **source_options: str) -> DataFrame:
    """Stream lines from files as they arrive in a folder. Apply ``with_position`` to each micro-batch."""
    text_df = spark.readStream.options(**source_options).text(folder, lineSep="\n")
    return text_df.select(F.col("value").alias("line"), *ORIGIN)


def with_members(lines_df: DataFrame) -> DataFrame:
    """Parse each line's JSON object into a ``members`` column, which is null if the line is not a JSON object."""
    return screening.with_pushdown_barrier(
        lines_df.withColumn("members", parse_object_members("line"))
    )


def profile_fields(lines_df: DataFrame) -> DataFrame:
    """Profile each top-level field by JSON type, returning ``record_count``, ``needs_text`` (whether any value can
    only be stored as a string) and ``shape`` (the merged schema of its arrays or objects).
    """
    text = F.col("text")
    json_type = F.col("json_type")
    needs_text = (
        F.when(json_type == "integer", text.try_cast("bigint").isNull())
        .when(json_type == "float", text.try_cast("double").isNull())
        .otherwise(json_type.isin("array", "object") & F.isnull("nested"))
    )
    return (
        with_members(lines_df)
        .select(F.inline(deduplicate_members("members")))
        .withColumn(
            "nested", F.when(json_type.isin("array", "object"), F.try_parse_json(text))
        )
        .groupBy(F.col("name").alias("field_name"), "json_type")
        .agg(
            F.count("*").alias("record_count"),
            F.bool_or(needs_text).alias("needs_text"),
            F.schema_of_variant_agg("nested").alias("shape"),
        )
    )


def _to_parquet_type(data_type: DataType) -> DataType:
    """Return a Parquet-compatible type. Objects with no keys, or with keys that differ only in case, stay variants."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_parquet_type(data_type.elementType))
    if isinstance(data_type, StructType):
        if not data_type.names or len(
            {name.lower() for name in data_type.names if name}
        ) < len(data_type.names):
            return VariantType()
        return StructType(
            [
                StructField(field.name, _to_parquet_type(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, DecimalType) and data_type.scale:
        return DoubleType()
    return StringType() if isinstance(data_type, NullType) else data_type


def _cast_json_field(
    text: Column, json_types: Iterable[str], nested_schema: str | None
) -> Column:
    """Cast a field to the narrowest type that fits all its values, falling back to string for mixed types.

    Mixed-type values inside arrays and objects are stored as variants.
    """
    non_null_types = set(json_types) - {"null"}
    if non_null_types == {"integer"}:
        return text.cast("bigint")
    if non_null_types in ({"float"}, {"integer", "float"}):
        return text.cast("double")
    if non_null_types == {"boolean"}:
        return text.cast("boolean")
    if non_null_types in ({"array"}, {"object"}):
        schema_ddl = re.sub(
            "(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", nested_schema
        )
        return F.parse_json(text).cast(_to_parquet_type(DataType.fromDDL(schema_ddl)))
    return text


def _unique_column_names(fields: Iterable[str]) -> dict[str, str]:
    """Map each field to a unique column name. JSON keys are case-sensitive, but column names are not."""
    used_names = {"", *screening.RESERVED_COLUMNS}
    names = {}
    for field in fields:
        name = field
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names[field] = name
    return names


def parse_and_validate_objects(lines_df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Parse each line into a validated row with one column per profiled field, rejecting non-object lines."""
    effective_type = F.when(F.col("needs_text"), "string").otherwise(F.col("json_type"))
    nested_schema = F.max(
        F.when(effective_type.isin("array", "object"), F.col("shape"))
    )
    fields_df = profile_df.groupBy("field_name").agg(
        F.collect_set(effective_type),
        nested_schema,
        F.sum("record_count").alias("records"),
    )
    type_info_by_field = {
        name: type_info
        for name, *type_info, _ in fields_df.orderBy(
            F.desc("records"), "field_name"
        ).collect()
    }
    columns = [
        _cast_json_field(
            get_member("members", field)["text"], *type_info_by_field[field]
        ).alias(name)
        for field, name in _unique_column_names(type_info_by_field).items()
    ] or [F.lit(None).cast("string").alias(NO_FIELDS)]
    rejection_reason = F.when(F.isnull("members"), NOT_AN_OBJECT)
    return screening.validate_rows(
        with_members(lines_df), columns, reason=rejection_reason, record=F.col("line")
    )

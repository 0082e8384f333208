"""Type conversion: lenient and strict parsing of text records, schema inference and assignment casts of typed rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from playmill.functions.assignment import is_safe_cast, assign, is_missing_value
from playmill.functions.fields import (
    DIGITS,
    has_format,
    is_missing,
    has_unclosed_quote,
    parse_field,
    quoted,
)
from playmill.operators import screening
from playmill.schemas import MALFORMED

NUMBER_TYPES = (LongType(), DoubleType())
INFERRED_TYPES = (*NUMBER_TYPES, BooleanType())

UNCLOSED_QUOTE_REASON = "a quote is never closed"

# A double represents every 15-digit integer exactly, and needs at most 17 significant digits to round-trip.
_WHOLE_DIGITS, _FRACTION_DIGITS = 15, 17


def cast_columns(
    df: DataFrame,
    schema: StructType,
    *,
    cut_fraction: bool = False,
    date_format: str | None = None,
) -> list[Column]:
    """Return one expression per schema field that casts the matching column to its type, or to null on failure."""
    convert = partial(assign, cut_fraction=cut_fraction, date_format=date_format)
    return [
        convert(
            quoted(field.name), df.schema[field.name].dataType, field.dataType
        ).alias(field.name)
        for field in schema
    ]


def convert_leniently(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast every record. Values that are missing, unparseable, fractional or too large for their type become null."""
    return records.select(cast_columns(records, schema))


def malformed_text(records: DataFrame) -> Column:
    """Return the raw text of malformed records, or null for well-formed records and rows not read from a file."""
    return (
        F.col(MALFORMED) if MALFORMED in records.columns else F.lit(None).cast("string")
    )


def validate_leniently(
    records: DataFrame,
    schema: StructType,
    *,
    carry: Sequence[Column | str] = (),
    date_format: str | None = None,
) -> DataFrame:
    """Screen records as ``convert_leniently`` types them, and count those with the wrong number of fields.

    Only a line whose quote is never closed is rejected, as there is no telling what record it was meant to be.
    """
    malformed = malformed_text(records)
    typed_columns = cast_columns(records, schema, date_format=date_format)
    columns = [*typed_columns, *carry, malformed.isNotNull().alias(screening.IS_RAGGED)]
    return screening.validate_rows(
        records,
        columns,
        reason=F.when(has_unclosed_quote(malformed), UNCLOSED_QUOTE_REASON),
        record=malformed,
    )


def _validate_fields(
    df: DataFrame,
    schema: StructType,
    *,
    required: Collection[str],
    checked: Collection[str],
    cut_fraction: bool,
    carry: Sequence[str] = (),
    date_format: str | None = None,
) -> DataFrame:
    typed = df.select(
        *cast_columns(df, schema, cut_fraction=cut_fraction, date_format=date_format),
        *carry,
        F.struct(
            *(quoted(name) for name in df.columns if name not in (MALFORMED, *carry))
        ).alias(screening.RECORD),
        malformed_text(df).alias(MALFORMED),
    )
    checks = {
        UNCLOSED_QUOTE_REASON: has_unclosed_quote(F.col(MALFORMED)),
        "wrong number of fields": F.isnotnull(MALFORMED),
    }
    for field in schema:
        name, expected_type = field.name, field.dataType.simpleString()
        if name in required:
            checks[f"{name} is missing or not a valid {expected_type}"] = F.isnull(
                quoted(name)
            )
        elif name in checked and not is_safe_cast(
            df.schema[name].dataType, field.dataType
        ):
            is_present = ~is_missing_value(
                f"{screening.RECORD}.{quoted(name)}",
                df.schema[name].dataType,
                field.dataType,
            )
            checks[f"{name} is not a valid {expected_type}"] = (
                F.isnull(quoted(name)) & is_present
            )
    return screening.validate_rows(
        typed,
        [*map(quoted, schema.names), *carry],
        reason=screening.first_failure_reason(checks),
        record=F.coalesce(MALFORMED, screening.as_json(screening.RECORD)),
    )


def convert_strictly(
    records: DataFrame,
    schema: StructType,
    *,
    lenient: Collection[str] = (),
    carry: Sequence[str] = (),
    date_format: str | None = None,
) -> DataFrame:
    """Cast and validate records against the schema.

    Integer fields are required, and fractional values in them are truncated toward zero. Other numeric and
    temporal fields may be missing but must parse if present. An unparseable value in a boolean or ``lenient``
    column becomes null and the record is kept. The ``carry`` columns are passed through unchanged.
    """
    strict_fields = [field for field in schema if field.name not in lenient]
    return _validate_fields(
        records,
        schema,
        required=[
            field.name
            for field in strict_fields
            if isinstance(field.dataType, IntegralType)
        ],
        checked=[
            field.name
            for field in strict_fields
            if not isinstance(field.dataType, BooleanType)
        ],
        cut_fraction=True,
        carry=carry,
        date_format=date_format,
    )


def convert_for_insert(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate rows against a target table's schema. Values may be missing but must cast to their type if present."""
    return _validate_fields(
        df, schema, required=(), checked=schema.names, cut_fraction=False
    )


def _is_castable(column: str, data_type: DataType, keep_digits: bool) -> Column:
    if isinstance(data_type, IntegralType):
        return (
            has_format(column, DIGITS) & F.col(column).try_cast(data_type).isNotNull()
        )
    is_parseable = parse_field(column, data_type).isNotNull()
    if keep_digits and isinstance(data_type, DoubleType):
        significant_digits = F.length(
            F.btrim(F.regexp_replace(column, "[eE].*|[^0-9]", ""), F.lit("0"))
        )
        return is_parseable & (
            significant_digits
            <= F.when(has_format(column, DIGITS), _WHOLE_DIGITS).otherwise(
                _FRACTION_DIGITS
            )
        )
    return is_parseable


def infer_schema(
    records: DataFrame,
    candidates: Sequence[DataType] = INFERRED_TYPES,
    *,
    keep_digits: bool = True,
) -> StructType:
    """Infer each column's type as the first candidate that fits all its non-missing values, falling back to string.

    All records are scanned, so the result doesn't depend on their order. Only plain digits are inferred as integers.
    With ``keep_digits``, numbers that exceed double precision, such as long ids, are not inferred as doubles.
    """
    names = [name for name in records.columns if name != MALFORMED]
    fields = records.select(
        F.posexplode(F.array(*map(quoted, names))).alias("index", "text")
    )
    type_checks = (
        fields.filter(~is_missing("text"))
        .groupBy("index")
        .agg(
            F.array(
                *(
                    F.bool_and(_is_castable("text", candidate, keep_digits))
                    for candidate in candidates
                )
            )
        )
    )
    inferred_types = {
        index: candidates[castable.index(True)]
        for index, castable in type_checks.take(len(names))
        if any(castable)
    }
    return StructType(
        [
            StructField(name, inferred_types.get(index, StringType()))
            for index, name in enumerate(names)
        ]
    )

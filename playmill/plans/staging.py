"""Load delivered files into the staging layer.

Each loader takes a file, directory or glob pattern, fails if it is missing or empty, and overwrites one staging
table. Rejected records are quarantined. With ``fail_on_reject``, any rejected record aborts the load instead: the
existing table is left unchanged and the error identifies the first rejected record. Lenient loaders only reject
lines that can't be parsed because of an unclosed quote. Dates are parsed as ISO unless ``date_format`` is given.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmill.errors import ColumnMismatchError, RejectedRecordError
from playmill.functions.fields import DIGITS, has_format, parse_integer, parse_time
from playmill.functions.json_objects import get_member, parse_string_list
from playmill.functions.text import is_add_on
from playmill.operators import screening
from playmill.operators.cleaning import screen_by_cleaning
from playmill.operators.conversion import (
    NUMBER_TYPES,
    convert_for_insert,
    convert_leniently,
    convert_strictly,
    infer_schema,
    malformed_text,
    validate_leniently,
)
from playmill.operators.dedupe import mark_duplicates_by_key
from playmill.operators.skew import lookup_join
from playmill.plans.per_game import game_ids
from playmill.schemas import DATED_GAMES, GAMES, MALFORMED, REVIEWS, STAGING, USERS
from playmill.session import run_concurrently
from playmill.sources.csv_files import LATIN_1, load_records, read_records
from playmill.sources.inputs import Input, check_input, validate_inputs
from playmill.sources.json_lines import (
    NOT_AN_OBJECT,
    profile_fields,
    read_lines,
    parse_and_validate_objects,
    with_members,
)
from playmill.sources.scratch import materialize
from playmill.sources.tables import LoadReport, Table
from playmill.sources.warehouse import Warehouse

# Takes the records to validate, followed by the names of any pass-through columns.
Validator = Callable[..., DataFrame]


def _first_rejection_error(source: Input, validated: DataFrame) -> RejectedRecordError:
    """Build the error for the first rejected record. Requires all input records, with a ``position`` column."""
    results = materialize(
        validated.select("position", screening.REASON, screening.RECORD)
    )
    rejected = F.when(
        F.isnotnull(screening.REASON),
        F.struct("position", screening.REASON, screening.RECORD),
    )
    position, reason, record = results.agg(F.min(rejected)).first()[0]
    upper_bound = F.struct(
        *(F.lit(value).alias(name) for name, value in position.asDict().items())
    )
    record_number = results.filter(
        F.col("position") <= upper_bound.cast(results.schema["position"].dataType)
    ).count()
    return RejectedRecordError(
        f"Record {record_number} of {source} is rejected, {reason}: {record}",
        record_number,
    )


def _load_csv(
    table: Table,
    source: Input,
    schema: StructType,
    validate: Validator,
    encoding: str,
    fail_on_reject: bool,
) -> LoadReport:
    def overwrite_table(records: DataFrame) -> LoadReport:
        return table.replace(validate(records), fail_on_reject=fail_on_reject)

    source = check_input(table.spark, source)
    try:
        return load_records(
            table.spark, source, schema.names, overwrite_table, encoding=encoding
        )
    except RejectedRecordError as error:
        ordered_records = read_records(
            table.spark, source, schema.names, encoding=encoding, in_order=True
        )
        raise _first_rejection_error(
            source, validate(ordered_records, "position")
        ) from error


def screen_games(
    records: DataFrame, *carry: str, date_format: str | None = None
) -> DataFrame:
    """Cast game records leniently and mark add-ons as excluded. Dates in ``date_format`` are normalized to ISO.

    If a malformed record has no identifiable title, its full text is checked for add-on markers instead.
    """
    if date_format:
        iso_date = parse_time("date_release", date_format).cast("string")
        records = records.withColumn(
            "date_release", F.coalesce(iso_date, "date_release")
        )
    title_or_raw_text = F.coalesce("title", malformed_text(records)).alias("named")
    return screening.mark_excluded(
        validate_leniently(records, GAMES, carry=[*carry, title_or_raw_text]),
        is_add_on("named"),
    ).drop("named")


def load_games(
    warehouse: Warehouse,
    source: Input,
    *,
    encoding: str = LATIN_1,
    date_format: str | None = None,
    clean: bool = False,
    fail_on_reject: bool = False,
) -> LoadReport:
    """Stage games, excluding add-ons. Invalid fields become null; with ``clean``, their records are dropped."""

    def clean_games(records: DataFrame) -> DataFrame:
        return screening.mark_excluded(
            screen_by_cleaning(records, DATED_GAMES, date_format), is_add_on("title")
        )

    validate = clean_games if clean else partial(screen_games, date_format=date_format)
    return _load_csv(
        warehouse.table(STAGING, "games"),
        source,
        GAMES,
        validate,
        encoding,
        fail_on_reject,
    )


def retained_game_ids(warehouse: Warehouse) -> DataFrame:
    """Return the staged game ids, used to restrict review loads to those games."""
    return game_ids(warehouse.table(STAGING, "games").read())


def load_games_strictly(
    warehouse: Warehouse,
    source: Input,
    *,
    encoding: str = LATIN_1,
    date_format: str | None = None,
    fail_on_reject: bool = False,
) -> LoadReport:
    """Stage all games, including add-ons, rejecting records with an invalid id, count, price or release date."""

    def validate(records: DataFrame, *carry: str) -> DataFrame:
        return convert_strictly(
            records, DATED_GAMES, carry=carry, date_format=date_format
        )

    return _load_csv(
        warehouse.table(STAGING, "games"),
        source,
        GAMES,
        validate,
        encoding,
        fail_on_reject,
    )


def screen_users(records: DataFrame, *carry: str) -> DataFrame:
    """Cast the three user columns to integers, rejecting records where any is missing or invalid."""
    return convert_strictly(records, USERS, carry=carry)


def load_users(
    warehouse: Warehouse,
    source: Input,
    *,
    encoding: str = LATIN_1,
    clean: bool = False,
    fail_on_reject: bool = False,
) -> LoadReport:
    """Stage users, validated by ``screen_users`` or, with ``clean``, by the cleaning rules."""
    validate = partial(screen_by_cleaning, schema=USERS) if clean else screen_users
    return _load_csv(
        warehouse.table(STAGING, "users"),
        source,
        USERS,
        validate,
        encoding,
        fail_on_reject,
    )


def load_users_inferred(
    warehouse: Warehouse,
    source: Input,
    *,
    encoding: str = LATIN_1,
    fail_on_reject: bool = False,
) -> LoadReport:
    """Stage every user record, inferring each column's type (integer, float or string) from all of its values."""
    infer = partial(infer_schema, candidates=NUMBER_TYPES, keep_digits=False)
    schema = load_records(warehouse.spark, source, None, infer, encoding=encoding)

    def validate(records: DataFrame, *carry: str) -> DataFrame:
        return validate_leniently(records, schema, carry=carry)

    return _load_csv(
        warehouse.table(STAGING, "users"),
        source,
        schema,
        validate,
        encoding,
        fail_on_reject,
    )


def validate_reviews(
    records: DataFrame, *carry: str, date_format: str | None = None
) -> DataFrame:
    """Cast review records, rejecting those with an invalid id, vote count or playtime. Invalid dates become null."""
    return convert_strictly(
        records, REVIEWS, lenient=["date"], carry=carry, date_format=date_format
    )


def _filter_by_game_ids(
    reviews: DataFrame, ids: DataFrame, records: DataFrame
) -> DataFrame:
    """Exclude reviews of games not in ``ids``. Skewed join keys are detected in ``records``, before any shuffle."""
    game_lookup = game_ids(ids).withColumn("is_listed", F.lit(True))
    joined = lookup_join(
        reviews,
        game_lookup,
        "app_id",
        "left",
        keys_from=convert_leniently(records, REVIEWS[:1]),
    )
    return screening.mark_excluded(joined, F.col("is_listed").isNull()).drop(
        "is_listed"
    )


def load_reviews(
    warehouse: Warehouse,
    source: Input,
    *,
    encoding: str = LATIN_1,
    date_format: str | None = None,
    clean: bool = False,
    of_games: DataFrame | None = None,
    fail_on_reject: bool = False,
) -> LoadReport:
    """Stage reviews, using ``validate_reviews`` by default. If given, ``of_games`` limits the load to its game ids."""

    def validate(records: DataFrame, *carry: str) -> DataFrame:
        if clean:
            reviews = screen_by_cleaning(records, REVIEWS, date_format)
        else:
            reviews = validate_reviews(records, *carry, date_format=date_format)
        return (
            reviews
            if of_games is None
            else _filter_by_game_ids(reviews, of_games, records)
        )

    return _load_csv(
        warehouse.table(STAGING, "recommendations"),
        source,
        REVIEWS,
        validate,
        encoding,
        fail_on_reject,
    )


def load_reviews_of_games(
    warehouse: Warehouse,
    source: Input,
    of_games: DataFrame | None = None,
    *,
    encoding: str = LATIN_1,
    date_format: str | None = None,
    fail_on_reject: bool = False,
) -> LoadReport:
    """Stage every review of the given games, defaulting to the staged games. Invalid fields become null."""
    ids = retained_game_ids(warehouse) if of_games is None else of_games

    def validate(records: DataFrame, *carry: str) -> DataFrame:
        return _filter_by_game_ids(
            validate_leniently(records, REVIEWS, carry=carry, date_format=date_format),
            ids,
            records,
        )

    return _load_csv(
        warehouse.table(STAGING, "recommendations"),
        source,
        REVIEWS,
        validate,
        encoding,
        fail_on_reject,
    )


def load_csv_delivery(
    warehouse: Warehouse,
    *,
    games: Input,
    users: Input,
    reviews: Input,
    encoding: str = LATIN_1,
    date_format: str | None = None,
    fail_on_reject: bool = False,
) -> dict[str, LoadReport]:
    """Validate the three CSV inputs, stage them concurrently and return a report per table.

    A load that aborts on a rejected record doesn't block the other two.
    """
    sources = validate_inputs(
        warehouse.spark, {"games": games, "users": users, "recommendations": reviews}
    )
    loaders = {
        "games": partial(load_games, date_format=date_format),
        "users": load_users,
        "recommendations": partial(load_reviews, date_format=date_format),
    }
    options = {"encoding": encoding, "fail_on_reject": fail_on_reject}
    load_tasks = {
        table: partial(loader, warehouse, sources[table], **options)
        for table, loader in loaders.items()
    }
    return run_concurrently(warehouse.spark, load_tasks)


def game_id_from_json(id_member: str) -> Column:
    """Parse an id from a JSON member column: a number (truncated toward zero), a boolean (1 or 0) or a digit string."""
    json_type = F.col(f"{id_member}.json_type")
    text_col = f"{id_member}.text"
    is_numeric = json_type.isin("integer", "float") | has_format(text_col, DIGITS)
    bool_as_int = (F.col(text_col) == "true").cast("bigint")
    return F.when(is_numeric, parse_integer(text_col, cut_fraction=True)).when(
        json_type == "boolean", bool_as_int
    )


def validate_tag_lists(lines: DataFrame) -> DataFrame:
    """Parse and validate ``app_id`` and ``tags`` from each JSON line, preserving its ``position``.

    Lines are rejected if they aren't JSON objects, or if the id is null, an array, an object or overflows 64 bits.
    Non-game records are marked as excluded: those missing either key, or with a non-digit string id.
    """
    members = F.col("members")
    id_member = F.col("id_member")
    tags_member = F.col("tags_member")
    parsed = (
        with_members(lines)
        .withColumns(
            {
                "id_member": get_member("members", "app_id"),
                "tags_member": get_member("members", "tags"),
            }
        )
        .withColumn("app_id", game_id_from_json("id_member"))
    )
    has_non_digit_id = (id_member["json_type"] == "string") & ~has_format(
        "id_member.text", DIGITS
    )
    is_skipped = id_member.isNull() | tags_member.isNull() | has_non_digit_id
    reason = screening.first_failure_reason(
        {
            NOT_AN_OBJECT: members.isNull(),
            "app_id is not a 64-bit integer": ~is_skipped & F.col("app_id").isNull(),
        }
    )
    columns = [
        "app_id",
        parse_string_list("tags_member").alias("tags"),
        "position",
        is_skipped.alias("is_skipped"),
    ]
    validated = screening.validate_rows(
        parsed, columns, reason=reason, record=F.col("line")
    )
    return screening.mark_excluded(validated, F.col("is_skipped")).drop("is_skipped")


def deduplicate_tag_lists(lines: DataFrame) -> DataFrame:
    """Validate tag lists and mark duplicates, keeping the first list per game even if it is empty."""
    return mark_duplicates_by_key(validate_tag_lists(lines), "app_id", "position")


def load_metadata(
    warehouse: Warehouse, source: Input, *, fail_on_reject: bool = False
) -> LoadReport:
    """Stage one tag list per game from JSON Lines input. Multiple files are ordered by file name."""
    lines = read_lines(warehouse.spark, source)
    try:
        return warehouse.table(STAGING, "metadata").replace(
            deduplicate_tag_lists(lines), fail_on_reject=fail_on_reject
        )
    except RejectedRecordError as error:
        raise _first_rejection_error(source, validate_tag_lists(lines)) from error


def append_csv(table: Table, source: Input, *, encoding: str = LATIN_1) -> LoadReport:
    """Append any CSV input with a header to a table. Keys aren't checked, so reloading an input duplicates its rows.

    Unnamed and duplicate columns get unique names. The first load infers types that preserve every value's digits.
    If a later load has a value that doesn't fit the schema, nothing is appended and ``RejectedRecordError`` is raised.
    """

    def append_records(records: DataFrame) -> LoadReport:
        schema = table.read().schema if table.exists() else infer_schema(records)
        if mismatched := {*schema.names, MALFORMED} ^ set(records.columns):
            raise ColumnMismatchError(
                f"The file and {table.layer}.{table.name} differ in {sorted(mismatched)}"
            )
        return table.append(convert_for_insert(records, schema), fail_on_reject=True)

    return load_records(table.spark, source, None, append_records, encoding=encoding)


def load_json_table(
    table: Table, source: Input, *, fail_on_reject: bool = False
) -> tuple[LoadReport, DataFrame]:
    """Overwrite a table with any JSON Lines input, keeping every field and inferring the schema.

    Return the load report and a profile with the ``record_count`` per ``field_name`` and ``json_type``.
    """
    lines = read_lines(table.spark, source)
    profile = materialize(profile_fields(lines))
    report = table.replace(
        parse_and_validate_objects(lines, profile), fail_on_reject=fail_on_reject
    )
    return report, profile.drop("needs_text", "shape")

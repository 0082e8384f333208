"""Read CSV files with headers into string columns, and export headerless CSV for bulk loaders.

Parsing rules are the same for any input size, in batch and streaming jobs. Outside quotes, LF, CRLF and CR each end
a record and whitespace-only lines are skipped. Inside quotes they are preserved. A line whose quote is never properly
closed is a single malformed record. Files are always split across tasks unless they are gzipped, UTF-16 or UTF-32.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Sequence
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

from playmill.errors import ColumnMismatchError, EmptyInputError
from playmill.functions.fields import field_count, has_unclosed_quote, quoted
from playmill.functions.temporal import timestamp_text
from playmill.operators.conversion import (
    INFERRED_TYPES,
    convert_leniently,
    infer_schema,
)
from playmill.operators.screening import RESERVED_COLUMNS, with_pushdown_barrier
from playmill.schemas import MALFORMED, text_columns
from playmill.sources import files
from playmill.sources.csv_lines import has_single_byte_line_endings, read_record_texts
from playmill.sources.inputs import ORIGIN, Input, check_input, with_position

Result = TypeVar("Result")

LATIN_1 = "ISO-8859-1"

# Unicode noncharacters as delimiter, quote and escape make Spark's CSV reader return whole lines. It still
# decodes them, skips blank lines, and validates and drops each file's header.
_WHOLE_LINE_OPTIONS = {
    "sep": "\uffff",
    "quote": "\ufffe",
    "escape": "\ufffe",
    "enforceSchema": "false",
}

# Quotes inside a field are escaped by doubling.
_DIALECT = {"escape": '"', "multiLine": "true"}

# The UTF-8 byte order mark (BOM), decoded as UTF-8 and as Latin-1.
_BYTE_ORDER_MARKS = ("\ufeff", "\xef\xbb\xbf")

# Number of leading lines to sample. If one has an unclosed quote, a load skips the single-scan fast path.
_FIRST_LINES = 2000
_OPEN_QUOTE_NOTICE = (
    "A line leaves a quote open, so the input is read again with its lines joined"
)


def column_names(header_fields: Sequence[str]) -> list[str]:
    """Return a case-insensitively unique column name for each header field.

    An empty field becomes ``Unnamed: i``, where ``i`` is its zero-based index. Duplicate or reserved names get the
    suffix ``.1``, ``.2`` and so on, skipping names that already appear in the header.
    """
    header_names = {header_field.lower() for header_field in header_fields}
    used_names = {MALFORMED, *RESERVED_COLUMNS}
    names = []
    for index, header_field in enumerate(header_fields):
        name = base_name = header_field or f"Unnamed: {index}"
        suffix = 0
        while name.lower() in used_names or (
            name != header_field and name.lower() in header_names
        ):
            suffix += 1
            name = f"{base_name}.{suffix}"
        used_names.add(name.lower())
        names.append(name)
    return names


class _CsvReader:
    """CSV reader with a line-by-line fast path and a multiline fallback. Results match if the fast path succeeds."""

    def __init__(
        self,
        spark: SparkSession,
        source: Input,
        columns: Sequence[str] | None,
        encoding: str,
    ) -> None:
        self._spark = spark
        self._source = check_input(spark, source)
        self._columns = columns
        self._encoding = encoding
        self._first_line = None
        self.shows_open_quote = True
        if has_single_byte_line_endings(encoding):
            sample = (
                self._scan("text", header=False)
                .select("text", has_unclosed_quote(F.col("text")))
                .take(_FIRST_LINES)
            )
            self.shows_open_quote = not sample or any(
                is_unclosed for _, is_unclosed in sample
            )
            self._first_line = sample[0][0] if sample and not sample[0][1] else None

    def line_by_line(self) -> DataFrame:
        """Read one record per line in a single scan, which fails at the first line with an unclosed quote."""
        text = F.when(
            has_unclosed_quote(F.col("text")), F.raise_error(_OPEN_QUOTE_NOTICE)
        ).otherwise(F.col("text"))
        return self._split(
            self._lines().withColumn("text", text), self._first_line, in_order=False
        )

    def with_joined_lines(self, in_order: bool) -> DataFrame:
        """Scan for unclosed quotes, then read the input, reassembling multiline records in the affected files."""
        if self._first_line is None:
            reassembled_df = read_record_texts(
                self._spark, self._source.paths, None, self._encoding
            )
            if (header_row := reassembled_df.filter("is_header").first()) is None:
                raise EmptyInputError(f"Input has only blank lines: {self._source}")
            return self._split(
                self._below_headers(reassembled_df, header_row["text"]),
                header_row["text"],
                in_order,
            )
        lines_df = self._lines()
        affected_files = (
            lines_df.filter(has_unclosed_quote(F.col("text")))
            .agg(F.collect_set("file_path"))
            .first()[0]
        )
        texts = with_position(lines_df.filter(~F.col("file_path").isin(affected_files)))
        if affected_files:
            reassembled_df = read_record_texts(
                self._spark, self._source.paths, affected_files, self._encoding
            )
            texts = texts.union(self._below_headers(reassembled_df, self._first_line))
        return self._split(texts, self._first_line, in_order)

    def _scan(self, name: str, *, header: bool) -> DataFrame:
        reader = self._spark.read.options(
            **_WHOLE_LINE_OPTIONS, header=header, encoding=self._encoding
        )
        return reader.schema(text_columns([name])).csv(list(self._source.paths))

    def _lines(self) -> DataFrame:
        return self._scan(self._first_line, header=True).select(
            F.col(quoted(self._first_line)).alias("text"), *ORIGIN
        )

    @staticmethod
    def _below_headers(records: DataFrame, header: str) -> DataFrame:
        error_message = F.concat(
            F.lit("CSV header does not conform to the schema in "), "position.file_path"
        )
        header_check = F.assert_true(
            F.lower("text") == F.lower(F.lit(header)), error_message
        ).isNotNull()
        return (
            with_pushdown_barrier(records)
            .filter(F.when(F.col("is_header"), header_check).otherwise(True))
            .drop("is_header")
        )

    def _split(self, texts: DataFrame, header: str, in_order: bool) -> DataFrame:
        for bom in _BYTE_ORDER_MARKS:
            header = header.removeprefix(bom)
        names = column_names(next(csv.reader([header])))
        if missing_columns := [
            name for name in self._columns or () if name not in names
        ]:
            raise ColumnMismatchError(
                f"{self._source} has no column {', '.join(missing_columns)}"
            )
        text = F.col("text")
        has_quotes = F.col("text").contains('"')
        num_fields = F.col("count")
        positional_schema = text_columns(
            f"_{index}" for index in range(len(names))
        ).toDDL()
        split_df = texts.withColumn("plain", F.when(~has_quotes, F.split(text, ",")))
        parsed_df = split_df.withColumns(
            {
                "quoted": F.when(
                    has_quotes, F.from_csv(text, positional_schema, _DIALECT)
                ),
                "count": F.when(has_quotes, field_count(text)).otherwise(
                    F.size("plain")
                ),
            }
        )

        def build_field_sql(name: str) -> str:
            index = names.index(name)
            value = f"coalesce(nullif(get(plain, {index}), ''), quoted._{index})"
            return f"IF({index} = 0 OR count <= {len(names)}, {value}, NULL) AS {quoted(name)}"

        malformed = F.when(~num_fields.eqNullSafe(len(names)), text).alias(MALFORMED)
        fields = [F.expr(build_field_sql(name)) for name in self._columns or names]
        return parsed_df.select(*fields, malformed, *(["position"] if in_order else []))


def read_records(
    spark: SparkSession,
    source: Input,
    columns: Sequence[str] | None = None,
    *,
    encoding: str = LATIN_1,
    in_order: bool = False,
) -> DataFrame:
    """Read each record as a row of raw string fields, plus ``MALFORMED`` and, if ``in_order`` is set, ``position``.

    ``columns`` are matched to the header by name, in any order. If omitted, all columns are read and named by
    ``column_names``. All files in an input must have the same header. A record with too few fields gets trailing
    nulls. For a record with too many fields or an unclosed quote, only the first field is populated.
    """
    return _CsvReader(spark, source, columns, encoding).with_joined_lines(in_order)


def load_records(
    spark: SparkSession,
    source: Input,
    columns: Sequence[str] | None,
    load: Callable[[DataFrame], Result],
    *,
    encoding: str = LATIN_1,
) -> Result:
    """Call ``load`` with the rows of ``read_records``, avoiding the extra scan if no line has an unclosed quote.

    An unclosed quote can fail the first call, after which ``load`` is retried, so it must have no side effects
    on failure.
    """
    reader = _CsvReader(spark, source, columns, encoding)
    if not reader.shows_open_quote:
        try:
            return load(reader.line_by_line())
        except (PySparkException, Py4JJavaError) as error:
            if f"USER_RAISED_EXCEPTION] {_OPEN_QUOTE_NOTICE}" not in str(error):
                raise
    return load(reader.with_joined_lines(in_order=False))


def read_inferred(
    spark: SparkSession,
    source: Input,
    *,
    encoding: str = LATIN_1,
    types: Sequence[DataType] = INFERRED_TYPES,
) -> DataFrame:
    """Read CSV with a header, inferring each column as the first of ``types`` that fits all its values, or string."""
    records = read_records(spark, source, encoding=encoding)
    return convert_leniently(records, infer_schema(records, types))


def export_csv(rows: DataFrame, folder: str) -> None:
    """Write headerless UTF-8 CSV files for a database bulk loader, overwriting any previous export.

    Nulls are written as empty, unquoted fields and timestamps are truncated to seconds. If the folder contains
    anything other than a previous export, it is left untouched and ``FileExistsError`` is raised.
    """
    spark = rows.sparkSession
    if files.exists(spark, folder) and not files.all_entries_match(
        spark, folder, "{part-*.csv,_SUCCESS,_temporary}"
    ):
        raise FileExistsError(f"{folder} holds files that are not an earlier export")
    timestamp_columns = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    formatted_df = rows.withColumns(
        {name: timestamp_text(quoted(name)) for name in timestamp_columns}
    )
    formatted_df.write.mode("overwrite").csv(
        folder,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )

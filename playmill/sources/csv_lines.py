"""Parallel reassembly of multiline CSV records, whose quoted fields contain line breaks.

A line with an unclosed quote starts a multiline record only if the next unpaired quote closes the field properly,
that is, before a comma or line ending. Otherwise the line is a single malformed record and parsing resumes on the
next line. Only lines with quotes are used to detect record boundaries, and only lines of multiline records are
shuffled for reassembly.
"""

from __future__ import annotations

import codecs
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmill.functions.fields import QUOTED_TEXT_PATTERN, has_unclosed_quote
from playmill.operators.screening import with_pushdown_barrier
from playmill.operators.sizing import fits_broadcast
from playmill.sources.inputs import ORIGIN
from playmill.sources.scratch import materialize

# Lines per chunk when searching for closing quotes. Chunks are processed in parallel.
STRETCH_LINES = 100_000

_SPLIT_KEYS = ["file_path", "file_block_start"]


def has_single_byte_line_endings(encoding: str) -> bool:
    """Return whether line endings can be found without decoding. This is false for UTF-16 and UTF-32."""
    return "\n".encode(encoding) == b"\n"


def _decode(content: Column, encoding: str) -> Column:
    if codecs.lookup(encoding).name == "utf-8":
        return F.make_valid_utf8(content.cast("string"))
    return F.decode(content.cast("binary"), encoding)


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"[^\x00-\x20]")


def _numbered_lines(
    spark: SparkSession,
    paths: Sequence[str],
    files: Sequence[str] | None,
    encoding: str,
) -> DataFrame:
    """Read each ``line`` (including its line ending) with its line ``number`` and its file's ``header_number``."""
    if has_single_byte_line_endings(encoding):
        raw_df = spark.read.text(list(paths), lineSep="\n")
        content = F.concat("value", F.lit("\n"))
    else:
        raw_df = spark.read.format("binaryFile").load(list(paths))
        content = F.col("content")
    raw_df = raw_df if files is None else raw_df.filter(F.col(ORIGIN[0]).isin(files))
    line = F.explode(
        F.regexp_extract_all(
            _decode(content, encoding), F.lit(r"[^\r\n]*+(?:\r\n?|\n)|[^\r\n]++"), 0
        )
    )
    lines_df = materialize(
        raw_df.select(*ORIGIN, line.alias("line")).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    # Coalesce small inputs to one partition, since shuffle overhead would dominate the runtime.
    lines_df = lines_df.coalesce(1) if fits_broadcast(lines_df) else lines_df

    first_nonblank_row = F.min(F.when(~_is_blank(F.col("line")), F.col("row")))
    splits_df = lines_df.groupBy(_SPLIT_KEYS).agg(
        F.count("*").alias("size"),
        F.max("row").alias("last"),
        first_nonblank_row.alias("text"),
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    offsets_df = splits_df.withColumn(
        "shift", F.sum("size").over(file_window) - F.col("last")
    ).select(
        *_SPLIT_KEYS,
        "shift",
        F.min(F.col("text") + F.col("shift")).over(file_window).alias("header_number"),
    )
    return lines_df.join(offsets_df, _SPLIT_KEYS).select(
        "file_path", "line", F.expr("row + shift AS number"), "header_number"
    )


def _multiline_start_candidates(lines_df: DataFrame) -> DataFrame:
    """Find lines with an unclosed quote whose record would end properly at a later line, ``last``.

    ``closes`` indicates whether the candidate line could itself end an earlier multiline record.
    """
    line = F.col("line")
    # If the line starts inside a quoted field: true ends the record, false makes it malformed, null continues it.
    closes_record = F.when(
        line.rlike(rf'\A{QUOTED_TEXT_PATTERN}"[^,\r\n]'), False
    ).when(~has_unclosed_quote(F.concat(F.lit('"'), line)), True)
    quote_lines_df = lines_df.filter(line.contains('"')).select(
        "file_path",
        "number",
        F.floor(F.col("number") / STRETCH_LINES).alias("stretch"),
        has_unclosed_quote(line).alias("opens"),
        closes_record.alias("closes"),
    )
    terminator = F.when(F.isnotnull("closes"), F.struct("number", "closes", "opens"))

    def find_next_terminator(*partition_columns: Column | str) -> Column:
        descending_window = Window.partitionBy("file_path", *partition_columns).orderBy(
            F.desc("number")
        )
        return F.last(terminator, ignorenulls=True).over(
            descending_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    # Only each chunk's first terminator and the unclosed lines after its last one are matched across chunks.
    is_first = terminator == F.min(terminator).over(
        Window.partitionBy("file_path", "stretch")
    )
    is_chunk_local = F.isnotnull("next") & ~F.col("is_first").eqNullSafe(True)
    return (
        with_pushdown_barrier(quote_lines_df)
        .withColumns({"next": find_next_terminator("stretch"), "is_first": is_first})
        .filter("opens OR is_first")
        .withColumn(
            "next",
            F.coalesce(
                "next", find_next_terminator(F.when(is_chunk_local, F.col("stretch")))
            ),
        )
        .filter("opens AND next.closes")
        .selectExpr(
            "file_path",
            "number",
            "closes",
            "next.number AS last",
            "next.opens AS last_opens",
        )
    )


def _multiline_record_spans(start_candidates_df: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of each multiline record.

    A record starts at the earliest line that ``last`` would close, unless that line ends the previous record. In a
    chain of such ambiguous spans, every other span is a record. Only these chains need a file-wide window.
    """
    candidate_spans_df = start_candidates_df.groupBy(
        "file_path", "last", "last_opens"
    ).agg(
        F.min(F.when(F.col("closes"), F.col("number"))).alias("doubtful"),
        F.min(F.when(~F.col("closes").eqNullSafe(True), F.col("number"))).alias("sure"),
    )
    in_chain = F.isnotnull("doubtful") | F.col("last_opens")
    chain_window = Window.partitionBy(
        "file_path", F.when(~in_chain, F.col("last"))
    ).orderBy("last")
    overlaps_previous = F.coalesce(
        F.lag("last").over(chain_window) == F.col("doubtful"), F.lit(False)
    )
    last_unambiguous_index = F.max(
        F.when(~F.col("follows") | F.isnotnull("sure"), F.col("place"))
    ).over(chain_window)
    starts_in_previous_record = F.col("follows") & F.lag("is_record").over(chain_window)
    return (
        candidate_spans_df.withColumns(
            {"follows": overlaps_previous, "place": F.row_number().over(chain_window)}
        )
        .withColumn("is_record", (F.col("place") - last_unambiguous_index) % 2 == 0)
        .withColumn(
            "first",
            F.when(starts_in_previous_record, F.col("sure")).otherwise(
                F.least("doubtful", "sure")
            ),
        )
        .filter("is_record")
        .select("file_path", "first", "last")
    )


def read_record_texts(
    spark: SparkSession,
    paths: Sequence[str],
    files: Sequence[str] | None,
    encoding: str,
) -> DataFrame:
    """Read each record's ``text``, ``position`` and ``is_header`` flag from ``files``, or all files if ``None``."""
    lines_df = _numbered_lines(spark, paths, files, encoding)
    span_lines_df = _multiline_record_spans(
        _multiline_start_candidates(lines_df)
    ).withColumn("number", F.explode(F.sequence("first", "last")))
    tagged_df = lines_df.join(
        materialize(span_lines_df.drop("last")), ["file_path", "number"], "left"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("number", "line")))
    multiline_groups = tagged_df.filter("first IS NOT NULL").groupBy(
        "file_path", "first", "header_number"
    )
    single_line_df = tagged_df.filter(F.isnull("first") & ~_is_blank(F.col("line")))
    records_df = single_line_df.select(
        "file_path", "number", "header_number", "line"
    ).union(multiline_groups.agg(F.concat_ws("", sorted_lines["line"])))
    block_start = F.lit(0).cast("bigint").alias("file_block_start")
    return records_df.select(
        F.rtrim("line", F.lit("\r\n")).alias("text"),
        F.struct("file_path", block_start, F.col("number").alias("row")).alias(
            "position"
        ),
        (F.col("number") == F.col("header_number")).alias("is_header"),
    )

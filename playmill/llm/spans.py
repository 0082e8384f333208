"""Column expressions for arrays of spans: structs with a zero-based ``start`` and an exclusive ``end``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmill.llm.tasks import bind


def total_span_length(spans: Column, start: str = "start", end: str = "end") -> Column:
    """Return the total length of non-overlapping spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span[end] - span[start],
    )


def replace_spans(content: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each byte span in binary ``content`` with ``replacement``. Spans must be sorted and non-overlapping."""

    def join_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(gaps, replacement).cast("binary")

    return F.when(F.size(spans) > 0, bind(content, join_gaps)).otherwise(content)

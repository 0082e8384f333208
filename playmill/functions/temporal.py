"""Calendar arithmetic on ``TIMESTAMP_NTZ`` columns.

``date_format`` and ``date_trunc`` convert these timestamps through the session time zone, which shifts
times that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_text(timestamp: str) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(F.col(timestamp).cast("string"), ".", 1)


def whole_seconds(timestamp: str) -> Column:
    """Truncate the timestamp to whole seconds."""
    timestamp_ntz = F.col(timestamp).cast("timestamp_ntz")
    return timestamp_ntz - F.make_dt_interval(
        secs=F.extract(F.lit("SECOND"), timestamp_ntz) % 1
    )


def calendar_day(moment: str) -> Column:
    """Return the date part of the timestamp."""
    return F.col(moment).cast("date")


def week_start(moment: str) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(calendar_day(moment), "week")


def month_start(moment: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(calendar_day(moment), "month")


def calendar_month_diff(end_column: str, start_column: str) -> Column:
    """Return the difference in calendar months, ignoring the day. Dates in the same month yield 0."""
    end = calendar_day(end_column)
    start = calendar_day(start_column)
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)

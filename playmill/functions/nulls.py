"""Predicates for filtering out nulls."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_null(*columns: str) -> Column:
    """Return whether all the columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, map(F.isnotnull, columns))

"""Labelled value ranges, and the store's price bands."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Band(NamedTuple):
    """A labelled range with inclusive bounds."""

    label: str
    low: float
    high: float


# The store's price bands. Free games, prices between two bands and prices above 300 have no band.
PRICE_BANDS = (
    Band("a", 1, 2),
    Band("b", 2, 3),
    Band("c", 3, 4),
    Band("d", 4, 6),
    Band("e", 6, 10),
    Band("f", 10, 15),
    Band("g", 15, 20),
    Band("h", 20, 25),
    Band("i", 25, 30),
    Band("j", 30, 35),
    Band("k", 35, 40),
    Band("l", 41, 45),
    Band("m", 46, 50),
    Band("n", 51, 55),
    Band("o", 56, 60),
    Band("p", 61, 65),
    Band("q", 66, 70),
    Band("r", 71, 75),
    Band("s", 76, 80),
    Band("t", 81, 85),
    Band("u", 86, 90),
    Band("v", 91, 95),
    Band("w", 96, 100),
    Band("x", 101, 105),
    Band("y", 106, 110),
    Band("z", 111, 300),
)


def band_label(column: str, bands: Sequence[Band]) -> Column:
    """Return the label of the first band that contains the column's value, or null if none does."""
    cases = (
        f"WHEN {column} >= double('{band.low}') AND {column} <= double('{band.high}') THEN {band.label!r}"
        for band in bands
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def price_band(price: str) -> Column:
    """Return the band label for a price column. A boundary shared by two bands belongs to the lower one."""
    return band_label(price, PRICE_BANDS)

"""String predicates for titles and review verdicts. Matching is case-insensitive for ASCII letters only."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that identify a listing as an add-on rather than a game.
ADD_ON_WORDS = ("DLC", "Soundtrack")


def contains_any(text: str, keywords: Iterable[str]) -> Column:
    """Return whether the text contains any keyword as a substring. Null input yields false."""
    return F.coalesce(
        F.col(text).rlike("(?i)" + "|".join(map(re.escape, keywords))), F.lit(False)
    )


def is_add_on(title: str) -> Column:
    """Return whether the title indicates downloadable content or a soundtrack."""
    return contains_any(title, ADD_ON_WORDS)


def equals_ignoring_case(text: str, word: str) -> Column:
    """Return whether the text equals ``word``, ignoring case. Null input yields null."""
    return (F.col(text) == word) | F.col(text).rlike(rf"(?i)\A{re.escape(word)}\z")

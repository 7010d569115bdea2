"""Words and small in-row helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE_RUN)).otherwise(F.array().cast("array<string>"))


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.size(split_words(text)).cast("long")


def chars_removed(text: Column, characters: str) -> Column:
    """How many of ``characters`` the text holds."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")

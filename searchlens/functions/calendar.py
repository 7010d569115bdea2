"""Calendar features of the search time, as native column expressions.

Search times carry no zone; every part is taken from the time as written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weeks of the weekly series are counted from this Sunday.
WEEK_ANCHOR = dt.date(2012, 11, 4)


def search_date(ts: Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(ts)


def date_from_text(text: Column, separator: str = "-") -> Column:
    """Date from timestamp text such as ``2013-2-7 10:00``; parts need no zero padding."""
    day_part = F.split_part(F.trim(text), F.lit(" "), F.lit(1))
    pieces = [F.split_part(day_part, F.lit(separator), F.lit(i)).cast("int") for i in (1, 2, 3)]
    return F.try_make_timestamp_ntz(*pieces, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def fractional_year(ts: Column) -> Column:
    """``year - 2013 + (30*month + day) / 365``: a coarse position in the year.

    Months count as 30 days, so 31 January and 1 February give the same value.
    """
    return (
        F.year(ts).cast("double")
        - 2013.0
        + (30.0 * F.month(ts) + F.dayofmonth(ts)) / 365.0
    )


def minute_of_day(ts: Column) -> Column:
    """``60*hour + minute``; seconds are ignored."""
    return (60 * F.hour(ts) + F.minute(ts)).cast("int")


def anchored_week(day: Column, anchor: dt.date = WEEK_ANCHOR, include_anchor: bool = False) -> Column:
    """Start of the 7-day bucket, counted from ``anchor``, that holds ``day``.

    With ``n`` the days from the anchor to ``day``, the week starts at
    ``anchor + 7*floor(n/7)`` days. Days before the anchor have no week (null).
    By default the anchor day itself has no week either, so the first week has
    six days; ``include_anchor=True`` gives it its full seven.
    """
    n = F.datediff(day, F.lit(anchor))
    has_week = n >= 0 if include_anchor else n > 0
    return F.when(has_week, F.date_sub(day, F.pmod(n, F.lit(7))))


def week_label(week: Column) -> Column:
    """Week as ``yyyy-MM-dd`` text, or ``-1`` where there is no week."""
    return F.coalesce(F.date_format(week, "yyyy-MM-dd"), F.lit("-1"))

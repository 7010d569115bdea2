"""Per-row price and party features, as native column expressions.

Several features exist in two forms. The *as written* form reproduces the
feature job exactly: missing values are replaced by -2 before anything else,
and in the median gaps the division binds before the subtraction. The
*corrected* form computes what the features are meant to be: relative gaps
over true nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchlens.schema import COMPETITOR_COLUMNS

MISSING = -2.0


def nz(x: Column) -> Column:
    """Divisor guard of the feature job: 100 where ``x`` is 0, else ``x``."""
    return F.when(x == 0, F.lit(100.0)).otherwise(x.cast("double"))


def expected_price_gap(price: Column, expected: Column, corrected: bool = False) -> Column:
    """``(p - e) / nz(e)``: shown price against the visitor's historical price.

    As written, a missing history counts as -2, giving ``(p + 2) / -2``;
    corrected, it gives null.
    """
    e = expected.cast("double")
    if not corrected:
        e = F.coalesce(e, F.lit(MISSING))
    return (price.cast("double") - e) / nz(e)


def median_gap(price: Column, median: Column, corrected: bool = False) -> Column:
    """Gap between the shown price and a group median.

    As written: ``p - m / nz(p)`` (the division binds first). Corrected:
    ``(p - m) / nz(p)``, the relative gap.
    """
    p = price.cast("double")
    m = median.cast("double")
    if corrected:
        return (p - m) / nz(p)
    return p - m / nz(p)


def country_gap(visitor_median: Column, hotel_country_median: Column) -> Column:
    """``(mV - mC) / mV``; null where ``mV`` is 0."""
    return F.try_divide(visitor_median - hotel_country_median, visitor_median)


def destination_gap(destination_median: Column, hotel_country_median: Column, corrected: bool = False) -> Column:
    """Destination against hotel-country median.

    As written ``mD - mC / mC``, which is ``mD - 1``; corrected
    ``(mD - mC) / mC``. Both are null where ``mC`` is 0.
    """
    if corrected:
        return F.try_divide(destination_median - hotel_country_median, hotel_country_median)
    return destination_median - F.try_divide(hotel_country_median, hotel_country_median)


def competitor_missing_count(corrected: bool = False, columns: list[str] | None = None) -> Column:
    """How many of the 24 competitor fields are missing.

    As written, a field counts when it is null or equals -2, because the job
    fills nulls with -2 first, so a real -2 counts too. Corrected, only nulls
    count.
    """
    cols = columns or COMPETITOR_COLUMNS
    values = F.array(*[F.col(c).cast("double") for c in cols])

    def is_missing(v: Column) -> Column:
        return v.isNull() if corrected else v.isNull() | (v == MISSING)

    return F.size(F.filter(values, is_missing)).cast("int")


def children_share(adults: Column, children: Column) -> Column:
    """Children over the whole party; -2 unless the party has someone in it."""
    total = adults + children
    return F.when(total > 0, children.cast("double") / total.cast("double")).otherwise(F.lit(MISSING))

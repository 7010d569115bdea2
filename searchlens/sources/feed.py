"""Parsing of landing-file lines into typed search-log rows.

Landing files are comma-separated without quoting, with the text ``NULL`` for
a missing value. Files may repeat their header mid-file, end lines with a
carriage return, hold empty, truncated or junk lines, or fields that are not
values of their column's type. Every line is classified in one projection of
built-in expressions (no Python), so parsing runs in generated code on the
executors and scales with the number of lines:

* ``empty``  - nothing left after trimming white space;
* ``header`` - the 54 column names joined by commas;
* ``valid``  - exactly 54 fields, each ``NULL`` or a value of its column's type;
* ``field_count`` / ``bad_value`` - rejected lines, kept for the quarantine
  together with the first offending column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchlens.schema import LOG_COLUMNS, LOG_TYPES

_SPACE = r"^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$"
_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

META_COLUMNS = ["file_name", "line_no", "received_at"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "received_at", "reason", "bad_column", "line"]


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space, carriage returns included."""
    return F.regexp_replace(text, _SPACE, "")


def parse_field(field: Column, data_type: T.DataType) -> Column:
    """Typed value of a trimmed field, or null when it is not a value of the type.

    Integers take no fraction or exponent and must fit the type; doubles must
    be finite decimals, optionally with an exponent; timestamps must be
    ``yyyy-MM-dd HH:mm:ss`` naming a real instant.
    """
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return F.when(field.rlike(_INTEGER), field.try_cast(data_type))
    if isinstance(data_type, T.DoubleType):
        value = field.try_cast(T.DoubleType())
        finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
        return F.when(field.rlike(_NUMBER) & finite, value)
    if isinstance(data_type, T.TimestampNTZType):
        part = [F.substring(field, start, length).cast("int") for start, length in
                ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
        stamp = F.try_make_timestamp_ntz(*part)
        return F.when(field.rlike(_TIMESTAMP) & (part[5] < 60), stamp)
    raise TypeError(f"no parser for {data_type}")


def classify_lines(lines: DataFrame, columns: list[str] = LOG_COLUMNS) -> DataFrame:
    """Classify and parse every landing-file line.

    Returns the input columns plus ``status`` (``empty``, ``header``,
    ``valid`` or ``rejected``), ``reason`` (``field_count`` or ``bad_value``
    for rejected lines), ``bad_column`` and the typed ``columns`` (null
    unless the line is valid).

    The work is staged in three projections (split, parse each field, classify
    the line) so that each parse is generated once and referenced by name,
    which keeps the generated code small. Write the result before filtering
    it by status: Catalyst pushes such a filter below the projections, where
    it would repeat every parse inside the predicate.
    """
    split = lines.select(
        "*", F.transform(F.split(strip_space(F.col("line")), ",", -1), strip_space).alias("_fields")
    ).withColumn("_text", strip_space(F.col("line")))
    fields = F.col("_fields")
    parsed = split.select(
        *lines.columns,
        "_text",
        F.size(fields).alias("_size"),
        *[
            expr
            for i, name in enumerate(columns)
            for expr in (
                (F.try_element_at(fields, F.lit(i + 1)) == F.lit("NULL")).alias(f"_null_{i}"),
                parse_field(F.try_element_at(fields, F.lit(i + 1)), LOG_TYPES[name]).alias(f"_value_{i}"),
            )
        ],
    )
    bad_column = F.coalesce(
        *[
            F.when(~(F.col(f"_null_{i}") | F.col(f"_value_{i}").isNotNull()), F.lit(name))
            for i, name in enumerate(columns)
        ]
    )
    checked = parsed.select("*", bad_column.alias("_bad"))
    field_count_ok = F.col("_size") == len(columns)
    status = (
        F.when(F.col("_text") == "", "empty")
        .when(F.col("_text") == ",".join(columns), "header")
        .when(field_count_ok & F.col("_bad").isNull(), "valid")
        .otherwise("rejected")
    )
    reason = F.when(status == "rejected", F.when(field_count_ok, "bad_value").otherwise("field_count"))
    return checked.select(
        *lines.columns,
        status.alias("status"),
        reason.alias("reason"),
        F.when(reason == "bad_value", F.col("_bad")).alias("bad_column"),
        *[
            F.when((status == "valid") & ~F.col(f"_null_{i}"), F.col(f"_value_{i}")).cast(LOG_TYPES[name]).alias(name)
            for i, name in enumerate(columns)
        ],
    )


def valid_rows(classified: DataFrame) -> DataFrame:
    """Typed rows of the valid data lines, with their file, line and arrival time."""
    return classified.where(F.col("status") == "valid").select(*LOG_COLUMNS, *META_COLUMNS)


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected lines with the reason and the first offending column."""
    return classified.where(F.col("status") == "rejected").select(*QUARANTINE_COLUMNS)

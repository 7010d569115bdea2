"""Row-level clean-up of the search log: repeated rows and missing values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchlens.schema import ROW_KEY


def dedupe_rows(df: DataFrame, key: list[str] | None = None, together: list[str] | None = None) -> DataFrame:
    """One row per key; rows that agree in ``together``, some columns of the key, end up in one partition.

    Rows that share the key are copies of each other in the search log, so the
    copy kept does not matter. Deduplicating on the key instead of all columns
    hashes two longs per row. Rows are shuffled before copies are looked for: a
    compressed file of wide rows is many times larger in memory, and a task that
    reads one would spill most of it to find few copies.
    """
    keys = key or ROW_KEY
    return df.repartition(*(together or keys)).dropDuplicates(keys)


def fill_missing(df: DataFrame, value: float = -2, columns: list[str] | None = None) -> DataFrame:
    """Replace nulls of numeric columns by a sentinel, keeping every column's type.

    Integer columns receive the value as an integer, floating columns as a
    double; other columns (timestamps, text) are left as they are.
    """
    names = set(columns) if columns is not None else None
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if names is not None and field.name not in names:
            out.append(c)
        elif isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            out.append(F.coalesce(c, F.lit(int(value)).cast(field.dataType)).alias(field.name))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            out.append(F.coalesce(c, F.lit(float(value)).cast(field.dataType)).alias(field.name))
        else:
            out.append(c)
    return df.select(*out)

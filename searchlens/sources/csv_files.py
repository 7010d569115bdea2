"""Reading comma-separated search-log files by position.

The files have no quoting and write ``NULL`` for a missing value. They are read
as lines and go through the landing-file parser, so headers may stand anywhere,
and a line with missing, extra or unreadable fields is set aside with the reason
instead of being cut, padded or blanked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchlens.schema import LOG_COLUMNS, LOG_TYPES, UNLABELED_COLUMNS
from searchlens.session import shared_folder
from searchlens.sources.feed import classify_lines


def read_log_csv(
    spark: SparkSession, path: str, labeled: bool = True, out: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Typed rows of log files, and the rejected lines as (file_name, reason, bad_column, line).

    Labeled files have 54 columns, unlabeled ones 50. The parsed lines are
    written to the new folder ``out`` and read back, so each is parsed once.
    """
    columns = LOG_COLUMNS if labeled else UNLABELED_COLUMNS
    out = out or shared_folder(spark, "log_files")
    lines = spark.read.text(path).select(F.col("value").alias("line"), F.input_file_name().alias("file_name"))
    classify_lines(lines, columns).write.partitionBy("status").parquet(out)
    parsed = spark.read.parquet(out)
    rejected = parsed.where("status = 'rejected'").select("file_name", "reason", "bad_column", "line")
    return parsed.where("status = 'valid'").select(*columns), rejected


def write_log_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write log rows as comma-separated text with ``NULL`` for missing values."""
    out = df.select(
        *[
            F.coalesce(
                F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss") if isinstance(LOG_TYPES.get(c), T.TimestampNTZType)
                else F.col(c).cast("string"),
                F.lit("NULL"),
            ).alias(c)
            for c in df.columns
        ]
    )
    out.write.mode("append").option("header", header).option("quote", "").csv(path)

"""Readers for the search-log tables stored as Parquet, and the writer of derived tables.

Each reader takes the folder that holds the tables and selects the documented
columns, so that column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.schema import LOG_COLUMNS, LOG_TYPES, UNLABELED_COLUMNS
from searchlens.session import shared_folder

MODEL_SCORE_COLUMNS = ["model_id", "srch_id", "prop_id", "score", "prediction", "label"]
FEED_LINE_COLUMNS = ["file_name", "line_no", "received_at", "line"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _typed(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(c).cast(LOG_TYPES[c]).alias(c) for c in columns])


def read_search_log(spark: SparkSession, folder: str) -> DataFrame:
    """The labeled search log: one row per hotel shown in one search (54 columns)."""
    return _typed(spark.read.parquet(table_path(folder, "search_log")), LOG_COLUMNS)


def read_pending_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Searches still to be scored: the log's columns without the outcome (50 columns)."""
    return _typed(spark.read.parquet(table_path(folder, "pending_searches")), UNLABELED_COLUMNS)


def read_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out scores appended by trained models."""
    return spark.read.parquet(table_path(folder, "model_scores")).select(*MODEL_SCORE_COLUMNS)


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the comma-separated landing files."""
    return spark.read.parquet(table_path(folder, "feed_lines")).select(*FEED_LINE_COLUMNS)


def write_table(spark: SparkSession, df: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (a fresh shared folder unless ``out``, which must not exist yet) and read it back."""
    path = out or shared_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)

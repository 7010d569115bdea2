"""Reading input tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.session import shared_folder
from searchlens.sources.tables import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def written(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """The same rows, written under ``spark.checkpoint.dir`` and read back.

    This cuts the lineage with files that outlive executors, and gives the
    planner the table's real size, by which it chooses between broadcasting
    and shuffling. Tables that hold whole texts take far less disk as ``zstd``.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)

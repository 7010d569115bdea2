"""The corpus pipeline: from raw documents to mixed and sharded training text.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the same columns; the last one adds where each document is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.llm import stages
from searchlens.llm.tables import read_table, written

STAGES = [
    ("quality rules", stages.keep_good),
    ("near duplicates", stages.keep_one_of_each_group),
    ("benchmark decontamination", stages.keep_clean),
    ("source mixing", stages.mix),
    ("sharding", stages.shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder, each written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

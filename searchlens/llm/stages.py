"""Stages of the corpus pipeline; each takes documents and returns those it keeps.

A stage packs every document into one column and hands its operator only the
fields that this needs, so further columns come through unchanged, whatever
their names.

Defined cases: documents with null or blank texts fail the quality rules;
repeated rows are one group of near duplicates; nulls in other columns make no
difference; an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm import contamination, mixing, quality, sharding, simhash
from searchlens.llm.jobs import MIX_SEED, MIX_WEIGHTS, SHARDS
from searchlens.llm.tables import read_table, written
from searchlens.llm.words import count_words


def _packed(docs: DataFrame, *fields: str) -> DataFrame:
    """The documents in one column, next to the fields that an operator reads."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), *fields)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge(_packed(docs, "text")).where("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_first(_packed(docs, "doc_id", "text")).select("document.*")


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    found = contamination.find_matches(_packed(docs, "text"), read_table(spark, folder, "benchmark"), keep=["document"])
    return found.where(~F.col("contaminated")).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, one row for each time."""
    draw = mixing.draw_order(MIX_SEED, F.col("doc_id"), F.col("text"))
    sized = written(docs.select("source", count_words(F.col("text")).alias("size"), draw.alias("draw")), "mix-sizes")
    mixed = mixing.repetitions(_packed(docs, "doc_id", "text", "source"), mixing.plan_mix(sized, MIX_WEIGHTS), draw)
    return mixed.select("document", F.explode(F.array_repeat(F.lit(0), F.col("repeats")))).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their ``shard`` and ``slot``, their position in it, in place of columns of these names."""
    placed = sharding.assign_shards(
        _packed(docs, "doc_id", "source", "n_chars"), "doc_id", [1.0] * SHARDS, spread=["source", "n_chars"]
    )
    others = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*[F.col("document")[c].alias(c) for c in others], "shard", "slot")

"""Corpus jobs over the tables of a folder: documents, benchmark, pages and conversations."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.llm import (
    chat,
    chunks,
    contamination,
    language,
    mixing,
    pages,
    prefixes,
    quality,
    retrieval,
    rtree,
    sharding,
    simhash,
    surrogates,
)
from searchlens.llm.tables import read_table, written
from searchlens.llm.words import count_words

MIX_WEIGHTS = (3, 1, 2)
MIX_SEED = 17
SHARDS = 8


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    judged = quality.judge(read_table(spark, folder, "documents"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *[r.measure for r in quality.RULES],
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken so that the sources reach their target weights."""
    docs = read_table(spark, folder, "documents")
    draw = mixing.draw_order(MIX_SEED, F.col("doc_id"), F.col("text"))
    sized = written(
        docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), draw.alias("draw")), "mix-sizes"
    )
    mixed = mixing.repetitions(sized, mixing.plan_mix(sized, MIX_WEIGHTS), F.col("draw"))
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("repeats")).alias("taken"),
        "source",
        "repeats",
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and the position in it of every document, and its shard after adding one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.assign_shards(sized, "doc_id", [1.0] * SHARDS, spread=["size", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from what the formatted text reads back as."""
    done = chat.format_chat(chat.canonical_turns(conversations))
    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        done.withColumn("read", chat.read_turns(F.col("formatted")))
        .withColumn("learned", chat.read_learned(F.col("formatted"), F.col("loss_runs")))
        .select(
            "conv_id",
            F.size("read").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"),
            F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "layout",
        )
    )


def find_contaminated(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = contamination.find_matches(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "matches",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    prints = written(simhash.add_fingerprints(read_table(spark, folder, "documents"), keep=["doc_id"]), "document-prints")
    return simhash.near_duplicates(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw a fifth of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.fit_languages(docs.where(~F.col("held_out") & F.col("doc_id").isNotNull()))
    return language.predict(docs.drop("lang"), model, keep=["doc_id", "held_out"])


def replace_personal_data(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """All documents with surrogates for personal data and secrets.

    Runs with the same key give the same surrogates; without a key, a new one
    is drawn, so that surrogates of different runs can't be matched.
    """
    docs = read_table(spark, folder, "documents")
    return surrogates.replace_entities(docs, key or secrets.token_bytes(32))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each long passage kept only where it stands first."""
    return chunks.remove_repeats(read_table(spark, folder, "documents"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_text(read_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the greatest inner product for every fiftieth one, found exactly among all."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = retrieval.top_products(rows, rows.where(F.col("id") % 50 == 0), k=5)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def mine_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector and its five best matches of the same label."""
    rows = embeddings.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    return rtree.hard_negatives(rows, rows.where(F.col("id") % 100 == 0))


def shared_beginnings(turns: DataFrame) -> DataFrame:
    """The tree of first turns that conversations share, and the words saved by storing each node once."""
    conversations = written(prefixes.sequences(turns), "turn-sequences")
    nodes = prefixes.prefix_tree(conversations).join(prefixes.member_digests(conversations), "ended", "left")
    return nodes.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("members_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

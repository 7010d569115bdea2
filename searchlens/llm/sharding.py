"""Assignment of records to weighted shards by rendezvous hashing.

Each record draws one score per shard from its key and goes to the highest.
A new shard can only win records for itself, so few records move. Records of a
shard are numbered without gaps, for writers that fill fixed positions.

Defined cases: null keys share one shard; null texts have the size of empty
ones; repeated rows lie side by side; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.llm.tables import written

#: Records of a shard are numbered in this many cells, so that no task sorts a whole shard.
CELLS = 4096


def pick_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins the key."""

    def score(weight: Column, shard: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 11)
        return F.struct((-weight / F.log((draw + 0.5) / 2.0**53)).alias("score"), shard.alias("shard"))

    return F.array_max(F.transform(F.array(*[F.lit(float(w)) for w in weights]), score))["shard"]


def assign_shards(
    docs: DataFrame, key: str, weights: Sequence[float], new_weight: float = 1.0, spread: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard``, ``slot`` (from 0 in each shard) and ``grown_shard`` (with one more shard).

    ``spread`` names further columns that tell records of equal keys apart;
    they order the slots and keep a frequent key from being numbered in one task.
    """
    columns = [key, *[c for c in spread if c != key]]
    placed = (
        docs.drop("shard", "slot", "grown_shard")
        .withColumn("shard", pick_shard(F.col(key), weights))
        .withColumn("grown_shard", pick_shard(F.col(key), [*weights, new_weight]))
        .withColumn("_cell", F.pmod(F.xxhash64(F.lit(0), *columns), F.lit(CELLS)).cast("int"))
    )
    earlier = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(
        placed.groupBy("shard", "_cell")
        .count()
        .select("shard", "_cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start")),
        "shard-starts",
    )
    in_cell = Window.partitionBy("shard", "_cell").orderBy(*columns)
    return (
        placed.withColumn("_row", F.row_number().over(in_cell) - 1)
        .join(starts, ["shard", "_cell"])
        .withColumn("slot", (F.col("_start") + F.col("_row")).cast("long"))
        .drop("_cell", "_row", "_start")
    )

"""Micro-batch outputs that are replayed without replacing anything.

A stream may run a micro-batch again after a stop. Instead of replacing the
batch's folder, every attempt writes to a folder of its own,
``<folder>/data/batch_id=N/attempt=<id>``, and then appends one row
``(batch_id, attempt, committed_at)`` to ``<folder>/commits``. Readers take,
for each batch, the attempt committed last; an attempt that never committed
is ignored. A replayed batch carries the same input, so every committed
attempt of a batch holds the same rows.

Results that every batch adds to are kept as snapshots. A snapshot is an
attempt of the last batch that it covers, so the next one is made from it and
the batches since then, however many came before.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT_SCHEMA = "batch_id long, attempt string, committed_at double"


def write_attempt(batch: DataFrame, folder: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one attempt of a micro-batch's output and record it as committed."""
    attempt = f"a{uuid.uuid4().hex}"
    writer = batch.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{folder}/data/batch_id={batch_id}/attempt={attempt}")
    commit = batch.sparkSession.createDataFrame([(int(batch_id), attempt, time.time())], _COMMIT_SCHEMA)
    commit.write.mode("append").parquet(f"{folder}/commits")


def _commits(spark: SparkSession, folder: str) -> DataFrame | None:
    """One row per recorded attempt; None before any."""
    try:
        return spark.read.schema(_COMMIT_SCHEMA).parquet(f"{folder}/commits")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def read_committed(spark: SparkSession, folder: str, after: int = -1) -> DataFrame | None:
    """Rows of the last committed attempt of every batch later than ``after``, with ``batch_id``; None before any commit."""
    commits = _commits(spark, folder)
    if commits is None:
        return None
    # One row per micro-batch run so far: small next to the data it selects.
    chosen = commits.groupBy("batch_id").agg(F.max_by("attempt", "committed_at").alias("attempt"))
    data = spark.read.parquet(f"{folder}/data").where(F.col("batch_id") > after)
    return data.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def last_batch(spark: SparkSession, folder: str) -> int:
    """The latest committed batch; -1 before any."""
    commits = _commits(spark, folder)
    last = None if commits is None else commits.agg(F.max("batch_id")).first()[0]
    return -1 if last is None else last


def latest_committed(spark: SparkSession, folder: str) -> DataFrame | None:
    """Rows of the most recent committed batch (for outputs written whole every batch)."""
    commits = _commits(spark, folder)
    last = None if commits is None else commits.orderBy(F.desc("batch_id"), F.desc("committed_at")).first()
    return None if last is None else spark.read.parquet(f"{folder}/data/batch_id={last.batch_id}/attempt={last.attempt}")


def next_snapshot(
    spark: SparkSession,
    batches: str,
    snapshots: str,
    start: DataFrame | None,
    apply: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> DataFrame | None:
    """The latest snapshot with the batches since then applied, recorded as the next snapshot.

    ``start`` stands for the snapshot before the first batch. Without new
    batches nothing is written.
    """
    covered, last = last_batch(spark, snapshots), last_batch(spark, batches)
    current = start if covered < 0 else latest_committed(spark, snapshots)
    if last <= covered:
        return current
    new = read_committed(spark, batches, after=covered).where(F.col("batch_id") <= last)
    write_attempt(apply(current, new), snapshots, last)
    return latest_committed(spark, snapshots)

"""Streaming aggregates over tables read as streams.

Exact repeats must count once even when they arrive far apart, so each stream
first drops duplicates by key with Structured Streaming's state store. That
state grows with the distinct keys, so the streams keep it in RocksDB (local
disk, snapshotted to the checkpoint) unless the session names another
provider; a restarted query keeps the provider its checkpoint recorded.
Aggregates with few groups (weeks, models) are written whole after every
micro-batch and read from the latest batch; the per-hotel price histogram,
which grows with the data, is written in update mode. Its current state is the
latest count of each (hotel, price), saved as a snapshot whenever it is asked
for, so earlier updates are not read again. Batch outputs go through
``sources.batches``, so a replayed batch adds an attempt and replaces nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchlens.functions.calendar import anchored_week, search_date
from searchlens.operators.evaluation import predicted_class
from searchlens.operators.medians import upper_median_from_counts
from searchlens.schema import ROW_KEY
from searchlens.sources.batches import latest_committed, next_snapshot, write_attempt

SCORE_KEY = ["model_id", "srch_id", "prop_id"]

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# Spark's in-memory default provider and its RocksDB provider.
MEMORY_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _keep_state_on_disk(spark: SparkSession) -> None:
    if spark.conf.get(STATE_PROVIDER, MEMORY_PROVIDER) == MEMORY_PROVIDER:
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)


def _stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(df: DataFrame, mode: str, state: str, write, available_now: bool) -> StreamingQuery:
    _keep_state_on_disk(df.sparkSession)
    writer = df.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", f"{state}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _record(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_attempt(batch, path, batch_id)

    return write


def _latest_batch(spark: SparkSession, path: str) -> DataFrame:
    table = latest_committed(spark, path)
    if table is None:
        raise RuntimeError(f"no micro-batch has been committed under {path}")
    return table


def start_weekly_mean_position(
    spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Stream weekly position sums and counts over distinct search-log rows."""
    rows = _stream(spark, source, max_files_per_trigger).dropDuplicates(ROW_KEY)
    weekly = rows.withColumn("week", anchored_week(search_date(F.col("date_time")))).groupBy("week").agg(
        F.sum(F.col("position").cast("double")).alias("position_sum"), F.count(F.lit(1)).alias("rows")
    )
    return _start(weekly, "complete", state, _record(f"{state}/weekly"), available_now)


def weekly_mean_position(spark: SparkSession, state: str) -> DataFrame:
    """Current weekly mean position, the no-week group included."""
    return _latest_batch(spark, f"{state}/weekly").select(
        "week", (F.col("position_sum") / F.col("rows")).alias("value")
    )


def start_hotel_price_histogram(
    spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Stream the count of distinct rows per (hotel, shown price); missing prices count as -2."""
    rows = _stream(spark, source, max_files_per_trigger).dropDuplicates(ROW_KEY)
    hist = rows.groupBy(
        F.col("prop_id"), F.coalesce(F.col("price_usd").cast("double"), F.lit(-2.0)).alias("value")
    ).agg(F.count(F.lit(1)).alias("weight"))
    return _start(hist, "update", state, _record(f"{state}/histogram"), available_now)


def hotel_price_medians(spark: SparkSession, state: str) -> DataFrame:
    """Current exact upper median and row count per hotel from the streamed histogram."""

    def apply(counts: DataFrame | None, updates: DataFrame) -> DataFrame:
        if counts is not None:
            updates = updates.unionByName(counts.withColumn("batch_id", F.lit(-1)))
        return updates.groupBy("prop_id", "value").agg(F.max_by("weight", "batch_id").alias("weight"))

    current = next_snapshot(spark, f"{state}/histogram", f"{state}/histogram_now", None, apply)
    if current is None:
        raise RuntimeError(f"no micro-batch has been committed under {state}/histogram")
    return upper_median_from_counts(current, ["prop_id"], "value", "weight").select("prop_id", "median", "n")


def start_error_counts(
    spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Stream per-model row and error counts over distinct scored rows."""
    scores = _stream(spark, source, max_files_per_trigger).dropDuplicates(SCORE_KEY)
    wrong = predicted_class(F.col("prediction")) != F.col("label").cast("int")
    counts = scores.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.when(wrong, 1).otherwise(0)).cast("long").alias("error_count")
    )
    return _start(counts, "complete", state, _record(f"{state}/errors"), available_now)


def error_counts(spark: SparkSession, state: str) -> DataFrame:
    """Current rows, errors and error percentage per model."""
    return _latest_batch(spark, f"{state}/errors").select(
        "model_id", "rows", "error_count", (100.0 * F.col("error_count") / F.col("rows")).alias("error_pct")
    )

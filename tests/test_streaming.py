"""Streams give the batch answer whatever the batching, order, restarts and re-deliveries."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from frames import assert_same_rows, duck
from searchlens.plans import streams
from searchlens.plans.ingest import upsert_feed_into_log
from searchlens.plans.sql import expected_sql
from searchlens.streaming.aggregates import ROCKSDB_PROVIDER


def _stage(spark, table, folder: str, parts: int, reverse: bool) -> list:
    """Split a table into ``parts`` files by a hash of its rows, newest received first when ``reverse``."""
    frames = []
    for i in range(parts):
        part = table.where(F.abs(F.hash(*table.columns)) % parts == i)
        frames.append(part)
    return frames[::-1] if reverse else frames


def test_hotel_medians_go_on_from_saved_counts(spark, small, scratch):
    log = spark.read.parquet(f"{small}/search_log.parquet")
    for i, part in enumerate(_stage(spark, log, scratch, 2, reverse=False)):
        part.write.parquet(f"{scratch}/log/part{i}")
        got = streams.stream_hotel_price_medians(spark, small, state=f"{scratch}/m", source=f"{scratch}/log/*").toPandas()
    assert_same_rows(got, duck(small).sql(expected_sql()["stream_hotel_price_medians"]).df())


def test_log_streams_count_late_repeats_once(spark, small, scratch):
    log = spark.read.parquet(f"{small}/search_log.parquet")
    landing = f"{scratch}/log"
    for i, part in enumerate(_stage(spark, log, landing, 3, reverse=False)):
        part.write.mode("overwrite").parquet(f"{landing}/part{i}")
    # the whole log again, much later
    log.write.mode("overwrite").parquet(f"{landing}/again")
    sql = expected_sql()
    got = streams.stream_weekly_mean_position(spark, small, state=f"{scratch}/w", source=f"{landing}/*").toPandas()
    assert_same_rows(got, duck(small).sql(sql["stream_weekly_mean_position"]).df())
    # the dedupe state, which grows with the distinct keys, was kept in RocksDB
    first_offsets = next(Path(scratch, "w").rglob("offsets/0"))
    assert ROCKSDB_PROVIDER in first_offsets.read_text()
    got = streams.stream_hotel_price_medians(spark, small, state=f"{scratch}/m", source=f"{landing}/*").toPandas()
    assert_same_rows(got, duck(small).sql(sql["stream_hotel_price_medians"]).df())


def test_streams_read_a_table_stored_as_a_folder(spark, small, scratch):
    for table in ("search_log", "feed_lines", "model_scores"):
        spark.read.parquet(f"{small}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for job in (streams.stream_weekly_mean_position, streams.stream_error_counts, streams.stream_weekly_bookings):
        assert_same_rows(job(spark, scratch).toPandas(), job(spark, small).toPandas())


def test_merge_runs_again_in_the_same_folder(spark, small, scratch):
    first = upsert_feed_into_log(spark, small, out=f"{scratch}/merged").toPandas()
    # A run that was stopped while it wrote: rows without a commit.
    spark.read.parquet(f"{small}/search_log.parquet").write.parquet(f"{scratch}/merged/log/data/batch_id=0/attempt=stopped")
    assert_same_rows(upsert_feed_into_log(spark, small, out=f"{scratch}/merged").toPandas(), first)

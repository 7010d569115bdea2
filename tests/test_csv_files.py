"""Log files written as text and read back by position."""

from __future__ import annotations

from pyspark.sql import functions as F

from frames import assert_same_rows
from searchlens.plans.log_tables import distinct_log
from searchlens.schema import UNLABELED_COLUMNS
from searchlens.sources.csv_files import read_log_csv, write_log_csv


def test_round_trip_keeps_nulls_and_drops_every_header(spark, small, scratch):
    log = distinct_log(spark, small)
    # two exports in one folder, each with its header: the concatenation has repeated headers
    first = F.abs(F.hash("srch_id", "prop_id")) % 2 == 0
    write_log_csv(log.where(first), f"{scratch}/files")
    write_log_csv(log.where(~first), f"{scratch}/files")
    back, rejected = read_log_csv(spark, f"{scratch}/files")
    assert rejected.isEmpty()
    assert_same_rows(back.toPandas(), log.toPandas())


def test_unlabeled_files_have_fifty_columns(spark, small, scratch):
    pending = spark.read.parquet(f"{small}/pending_searches.parquet").select(*UNLABELED_COLUMNS)
    write_log_csv(pending, f"{scratch}/pending")
    back, _ = read_log_csv(spark, f"{scratch}/pending", labeled=False)
    assert back.columns == UNLABELED_COLUMNS
    assert back.count() == pending.count()


def test_malformed_lines_are_set_aside_whole(spark, small, scratch):
    write_log_csv(distinct_log(spark, small).limit(1), f"{scratch}/one", header=False)
    good = spark.read.text(f"{scratch}/one").first().value
    fields = good.split(",")
    # Deliberately broken: too few fields, too many, a quoted comma, and text for a number.
    bad = [",".join(fields[:53]), good + ",1", ",".join(['"1,2"', *fields[1:]]), ",".join(["n/a", *fields[1:]])]
    spark.createDataFrame([(x,) for x in [good, *bad, ""]], "value string").write.text(f"{scratch}/mixed")
    rows, rejected = read_log_csv(spark, f"{scratch}/mixed")
    assert rows.count() == 1
    found = {r.line: (r.reason, r.bad_column) for r in rejected.collect()}
    assert found == dict(zip(bad, [("field_count", None)] * 3 + [("bad_value", "srch_id")], strict=True))

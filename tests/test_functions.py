"""Text rules, UTC dates, patterns and the write-once output store."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwork.functions.text import contains_pattern, cut, fits, utc_date
from shelfwork.sources.store import OutputStore


def test_contains_pattern():
    assert contains_pattern("ов") == "%ов%"
    assert contains_pattern("a\\%") == "%a\\%%"
    assert contains_pattern("\\a") == "%a%"
    assert contains_pattern("end\\") == "%end\\%"
    assert contains_pattern("") == "%%"


def test_varchar_rule_counts_code_points(spark):
    df = spark.createDataFrame(
        [("Ж" * 20,), ("Ж" * 21,), ("Ж" * 20 + "   ",), ("ё" * 10,), ("ё" * 11,), (None,)], "v string"
    )
    got = df.select(fits(F.col("v"), 20).alias("ok"), cut(F.col("v"), 20).alias("c")).collect()
    assert [r.ok for r in got] == [True, False, True, True, False, True]
    assert got[2].c == "Ж" * 20


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Vladivostok")
    try:
        df = spark.createDataFrame([(dt.datetime(2027, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(utc_date(F.col("t"))).first()[0] == dt.date(2027, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_store_reuses_committed_and_never_overwrites(spark, scratch):
    store = OutputStore(spark, f"{scratch}/out")
    first = store.write("step", spark.range(3))
    assert sorted(r.id for r in first.collect()) == [0, 1, 2]
    second = store.write("step", spark.range(10))
    assert second.count() == 3
    calls = []
    assert store.step("step", lambda: calls.append(1) or spark.range(5)).count() == 3
    assert calls == []


def test_round_trip_report_compares_multisets(spark):
    from library_fixture import library

    from shelfwork.sources.jdbc import round_trip_report

    lib = library(spark)
    same = round_trip_report(lib.borrowings.unionByName(lib.borrowings), lib.borrowings, "borrowings").first()
    assert (same.table, same.rows_written, same.rows_read, same.same) == ("borrowings", 6, 6, True)
    changed = lib.readers.withColumn("full_name", F.concat("full_name", F.lit(" ")))
    diff = round_trip_report(lib.readers, changed, "readers").first()
    assert diff.same is False

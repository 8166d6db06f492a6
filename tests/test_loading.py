"""Defaults, dense ids, bulk load with quarantine, and appending later batches."""

import datetime as dt

from conftest import canon, duck, scale_dir
from library_fixture import AUTHORS, BOOKS, BORROWINGS, GENRES, READERS, base_library, library
from pyspark.sql import functions as F

from shelfwork.functions.text import utc_date
from shelfwork.operators.relational import dense_ids
from shelfwork.plans import loading as L
from shelfwork.schema import BORROWINGS as LOANS
from shelfwork.schema import SPECS
from shelfwork.sources.tables import read_table


def test_apply_defaults_matches_reference_sql(spark):
    folder = scale_dir("sf0.001")
    reqs = read_table(spark, folder, "checkout_requests").dropDuplicates(["seq"])
    ours = L.apply_defaults(reqs, utc_date(F.col("requested_at"))).collect()
    assert canon(ours) == canon(duck(folder).sql(L.APPLY_DEFAULTS_SQL).fetchall())


def test_defaults_fill_only_omitted_columns(spark):
    given = spark.createDataFrame([(1, None, None), (2, 5, None)], "seq bigint, book_id bigint, returned boolean")
    out = L.fill_defaults(given, LOANS, F.lit(dt.date(2025, 1, 1)), skip=("borrowing_id",)).orderBy("seq").collect()
    assert out[0].returned is None and out[0].borrow_date == dt.date(2025, 1, 1) and out[0].return_date is None
    assert out[0].reader_id is None and out[1].book_id == 5


def test_assign_ids_dense_and_ordered(spark):
    folder = scale_dir("sf0.001")
    reqs = read_table(spark, folder, "reader_requests").dropDuplicates(["seq"]).select("seq")
    got = L.assign_ids(reqs, read_table(spark, folder, "readers"), "reader_id").collect()
    assert canon(got) == canon(duck(folder).sql(L.ASSIGN_IDS_SQL).fetchall())


def test_dense_ids_over_many_partitions(spark):
    seqs = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("seq")).distinct()
    got = dense_ids(seqs, "seq", 41, "rid", partitions=13).orderBy("seq").collect()
    assert [r.rid for r in got] == list(range(42, 42 + len(got)))
    assert [r.seq for r in got] == sorted(r.seq for r in got)


def test_bulk_load_quarantines_each_broken_rule(spark):
    raw = library(
        spark,
        authors=AUTHORS + [(30, None, None, None), (31, "Ж" * 100 + "  ", None, None)],
        genres=GENRES + [(13, "Сказка")],
        books=BOOKS + [(50, "x", 30, 2, None, None, "made-up-a"), (51, "y", 3, 13, None, None, None), (51, "z", 3, 2, None, None, None)],
        readers=READERS + [(12, "Копия", "lev@example.org", None, None)],
        borrowings=BORROWINGS + BORROWINGS[:1] + [(120, 50, 2, None, None, False), (121, 21, 12, None, None, True)],
    )
    kept, quarantine = L.bulk_load(raw)
    got = sorted(tuple(r) for r in quarantine.collect())
    assert got == sorted([
        ("authors", 30, "not_null", "name"),
        ("genres", 13, "unique", "name"),
        ("books", 50, "unique", "isbn"),
        ("books", 50, "foreign_key", "author_id"),
        ("books", 51, "unique", "book_id"),
        ("books", 51, "foreign_key", "genre_id"),
        ("readers", 12, "unique", "email"),
        ("borrowings", 120, "foreign_key", "book_id"),
        ("borrowings", 121, "foreign_key", "reader_id"),
    ])
    assert kept.borrowings.count() == 6
    assert {r.author_id: r.name for r in kept.authors.collect()}[31] == "Ж" * 100


def test_incremental_append_continues_ids_and_refers_to_earlier_rows(spark):
    lib = base_library(spark)
    later = spark.createDataFrame([a for a in AUTHORS[3:]], "pos bigint, name string, birth_year int, country string")
    authors, bad = L.incremental_append(lib, SPECS["authors"], later, F.lit(dt.date(2025, 1, 1)), "pos")
    assert {r.author_id: r.name for r in authors.collect()} == {9: "Ильдар Сафин", 10: "Нина Орлик"}
    assert bad.count() == 0
    # Loans arrive without ids and dates and refer to copies and readers of both parts.
    full = library(spark)
    batch = spark.createDataFrame([(1, 21, 2), (2, 42, 9), (3, 99, 2)], "seq bigint, book_id bigint, reader_id bigint")
    loans, bad = L.incremental_append(full, LOANS, batch, F.lit(dt.date(2025, 1, 1)), "seq")
    added = {r.borrowing_id: r for r in loans.collect()}
    assert sorted(added) == [112, 113]
    assert added[113].book_id == 42 and added[113].borrow_date == dt.date(2025, 1, 1) and added[113].returned is False
    assert [tuple(r) for r in bad.collect()] == [("borrowings", 114, "foreign_key", "book_id")]


def test_incremental_append_rejects_values_already_taken(spark):
    lib = library(spark)
    # Names and e-mail addresses below are made up for the test.
    batch = spark.createDataFrame(
        [(1, "Новый", "lev@example.org", None), (2, "Другой", "fresh@example.org", None), (3, "Третий", "fresh@example.org", None)],
        "seq bigint, full_name string, email string, phone string",
    )
    readers, bad = L.incremental_append(lib, SPECS["readers"], batch, F.lit(dt.date(2025, 1, 1)), "seq")
    assert sorted(tuple(r) for r in bad.collect()) == [("readers", 10, "unique", "email"), ("readers", 12, "unique", "email")]
    assert [r.reader_id for r in readers.collect()] == [11]

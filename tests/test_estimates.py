"""Estimates stay within their stated error of the exact answers."""

import math

from conftest import odd_dir, scale_dir
from pyspark.sql import functions as F

from shelfwork.plans import estimates as E
from shelfwork.sources.tables import read_library


def _nearest_rank(values, q):
    values = sorted(values)
    return values[max(0, math.ceil(q * len(values)) - 1)]


def test_distinct_borrowers_within_five_percent(spark):
    lib = read_library(spark, scale_dir("sf0.01"))
    est = {r.genre_id: r.borrowers for r in E.approx_distinct_borrowers(lib).collect()}
    exact = {
        r.genre_id: r.n
        for r in lib.borrowings.join(lib.books.select("book_id", "genre_id"), "book_id")
        .groupBy("genre_id")
        .agg(F.countDistinct("reader_id").alias("n"))
        .collect()
    }
    assert set(est) == {r.genre_id for r in lib.genres.collect()}
    for genre, value in est.items():
        truth = exact.get(genre, 0)
        assert (value == 0) if truth == 0 else abs(value - truth) <= 0.05 * truth


def test_loan_durations_within_rank_error(spark):
    lib = read_library(spark, odd_dir())
    got = {r.genre_id: r for r in E.approx_loan_durations(lib).collect()}
    closed = (
        lib.borrowings.dropDuplicates(["borrowing_id"])
        .where(F.col("returned") & (F.col("return_date") >= F.col("borrow_date")))
        .join(lib.books.where(F.col("genre_id").isNotNull()).select("book_id", "genre_id"), "book_id")
        .select("genre_id", F.datediff("return_date", "borrow_date").alias("d"))
        .collect()
    )
    by_genre = {}
    for r in closed:
        by_genre.setdefault(r.genre_id, []).append(r.d)
    assert set(got) == set(by_genre)
    for genre, days in by_genre.items():
        row = got[genre]
        assert row.loans == len(days)
        for q, value in ((0.5, row.median_days), (0.9, row.p90_days)):
            assert _nearest_rank(days, max(q - 0.01, 1e-9)) <= value <= _nearest_rank(days, min(q + 0.01, 1.0))


def test_top_books_are_the_most_borrowed(spark):
    lib = read_library(spark, odd_dir())
    got = {r.book_id: r.loans for r in E.approx_top_books(lib).collect()}
    exact = {
        r.book_id: r.n
        for r in lib.borrowings.dropDuplicates(["borrowing_id"]).where(F.col("book_id").isNotNull())
        .groupBy("book_id").agg(F.count("*").alias("n")).collect()
    }
    assert len(got) == min(100, len(exact))
    hundredth = sorted(exact.values(), reverse=True)[99]
    for book, n in exact.items():
        if n > hundredth * 1.02:
            assert book in got
    for book, value in got.items():
        assert abs(value - exact[book]) <= 0.01 * exact[book]

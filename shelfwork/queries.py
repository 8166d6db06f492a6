"""Every query of the library as a function of ``(spark, tables)``.

``tables`` is the folder holding the library tables and request logs as
``<name>.parquet``. Read-only reports return lazy DataFrames; jobs that change
tables are in :mod:`shelfwork.plans.jobs` and persist what they change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.operators import integrity as I
from shelfwork.plans import estimates as E
from shelfwork.plans import reports as R
from shelfwork.plans.loading import apply_defaults as _apply_defaults
from shelfwork.plans.loading import assign_ids as _assign_ids
from shelfwork.plans.spelling import misspelled_authors as _misspelled_authors
from shelfwork.functions.text import utc_date
from shelfwork.operators.relational import one_copy
from shelfwork.schema import CHECKOUT_REQUESTS, READER_REQUESTS
from shelfwork.sources.tables import read_library, read_table


def book_catalog(spark: SparkSession, tables: str) -> DataFrame:
    return R.book_catalog(read_library(spark, tables))


def reader_directory(spark: SparkSession, tables: str) -> DataFrame:
    return R.reader_directory(read_library(spark, tables))


def genre_book_counts(spark: SparkSession, tables: str) -> DataFrame:
    return R.genre_book_counts(read_library(spark, tables))


def author_book_counts(spark: SparkSession, tables: str) -> DataFrame:
    return R.author_book_counts(read_library(spark, tables))


def books_by_author(spark: SparkSession, tables: str, term: str = "ов") -> DataFrame:
    return R.books_by_author(read_library(spark, tables), term)


def books_by_genre(spark: SparkSession, tables: str, genre: str = "Научная фантастика") -> DataFrame:
    return R.books_by_genre(read_library(spark, tables), genre)


def open_loans(spark: SparkSession, tables: str) -> DataFrame:
    return R.open_loans(read_library(spark, tables))


def prolific_authors(spark: SparkSession, tables: str, more_than: int = 1) -> DataFrame:
    return R.prolific_authors(read_library(spark, tables), more_than)


def earliest_books(spark: SparkSession, tables: str) -> DataFrame:
    return R.earliest_books(read_library(spark, tables))


def author_ranking(spark: SparkSession, tables: str) -> DataFrame:
    return R.author_ranking(read_library(spark, tables))


def library_stats(spark: SparkSession, tables: str) -> DataFrame:
    return R.library_stats(read_library(spark, tables))


def books_by_title(spark: SparkSession, tables: str, term: str = "ветер") -> DataFrame:
    return R.books_by_title(read_library(spark, tables), term)


def genre_directory(spark: SparkSession, tables: str) -> DataFrame:
    return R.genre_directory(read_library(spark, tables))


def books_by_genre_id(spark: SparkSession, tables: str, genre_id: int = 3) -> DataFrame:
    return R.books_by_genre_id(read_library(spark, tables), genre_id)


def union_distinct(spark: SparkSession, tables: str, genre_a: int = 3, genre_b: int = 20) -> DataFrame:
    return R.union_distinct(read_library(spark, tables), genre_a, genre_b)


def listing_totals(spark: SparkSession, tables: str) -> DataFrame:
    return R.listing_totals(read_library(spark, tables))


def book_availability(spark: SparkSession, tables: str) -> DataFrame:
    return R.book_availability(read_library(spark, tables))


def check_single_open_loan(spark: SparkSession, tables: str) -> DataFrame:
    return R.check_single_open_loan(read_library(spark, tables))


def check_not_null(spark: SparkSession, tables: str) -> DataFrame:
    return I.check_not_null(read_library(spark, tables))


def check_length(spark: SparkSession, tables: str) -> DataFrame:
    return I.check_length(read_library(spark, tables))


def check_unique(spark: SparkSession, tables: str) -> DataFrame:
    return I.check_unique(read_library(spark, tables))


def check_foreign_keys(spark: SparkSession, tables: str) -> DataFrame:
    return I.check_foreign_keys(read_library(spark, tables))


def approx_distinct_borrowers(spark: SparkSession, tables: str) -> DataFrame:
    return E.approx_distinct_borrowers(read_library(spark, tables))


def approx_loan_durations(spark: SparkSession, tables: str) -> DataFrame:
    return E.approx_loan_durations(read_library(spark, tables))


def approx_top_books(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    return E.approx_top_books(read_library(spark, tables), k)


def apply_defaults(spark: SparkSession, tables: str) -> DataFrame:
    """Checkout requests as loan rows, omitted columns filled with their defaults."""
    reqs = one_copy(read_table(spark, tables, "checkout_requests"), CHECKOUT_REQUESTS)
    return _apply_defaults(reqs, utc_date(F.col("requested_at")))


def assign_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Dense reader ids for every distinct sign-up request, after the largest id."""
    reqs = one_copy(read_table(spark, tables, "reader_requests"), READER_REQUESTS).select("seq")
    return _assign_ids(reqs, read_table(spark, tables, "readers"), "reader_id").select("seq", "reader_id")


def overdue_loans(spark: SparkSession, tables: str, as_of: str = "2027-01-01", loan_days: int = 30) -> DataFrame:
    return R.overdue_loans(read_library(spark, tables), as_of, loan_days)


def reader_activity(spark: SparkSession, tables: str) -> DataFrame:
    return R.reader_activity(read_library(spark, tables))


def misspelled_authors(spark: SparkSession, tables: str, max_edits: int = 2) -> DataFrame:
    return _misspelled_authors(read_library(spark, tables), read_table(spark, tables, "book_requests"), max_edits)

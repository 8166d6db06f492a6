"""Mending the loan table: loans left open by mistake are closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.operators.relational import materialize
from shelfwork.plans.workflows import close_loans


def stale_loans(borrowings: DataFrame) -> DataFrame:
    """Open loans whose copy was lent again, with the day on which they must have ended.

    A copy is out on one loan at a time, so an open loan ended when the next loan of the same
    copy began (by borrow date, then id). Loans without a copy or a borrow date are left alone.
    The next loan is looked up within the month and else among the first loans of later months,
    so a copy with a great many loans isn't one task. There, rows repeated in full stand next to each other.
    """
    loans = borrowings.where(F.col("book_id").isNotNull() & F.col("borrow_date").isNotNull())
    loans = loans.select("borrowing_id", "book_id", "borrow_date", "returned", F.trunc("borrow_date", "month").alias("month"))
    loans = loans.repartition("book_id", "month")  # once, for the first loans of months and the next loans within them
    by_month = Window.partitionBy("book_id").orderBy("month")
    months = loans.groupBy("book_id", "month").agg(F.min("borrow_date").alias("_first"))
    months = months.select("book_id", "month", F.lead("_first").over(by_month).alias("_later"))
    in_month = Window.partitionBy("book_id", "month").orderBy("borrow_date", "borrowing_id")
    once = loans.withColumn("_before", F.lag("borrowing_id").over(in_month)).where(~F.col("_before").eqNullSafe(F.col("borrowing_id")))
    followed = once.withColumn("_next", F.lead("borrow_date").over(in_month)).where(~F.col("returned")).join(months, ["book_id", "month"])
    return followed.select("borrowing_id", "book_id", F.coalesce("_next", "_later").alias("return_date")).where("return_date is not null")


def close_stale_loans(borrowings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The loan table with its stale loans closed, and these loans."""
    stale = materialize(stale_loans(borrowings))
    return close_loans(borrowings, stale), stale


STALE_LOANS_SQL = """
WITH l AS (SELECT DISTINCT * FROM borrowings WHERE book_id IS NOT NULL AND borrow_date IS NOT NULL),
     n AS (SELECT *, lead(borrow_date) OVER (PARTITION BY book_id ORDER BY borrow_date, borrowing_id) AS next FROM l)
SELECT borrowing_id, book_id, next AS return_date FROM n WHERE returned = false AND next IS NOT NULL
"""

"""A history of closed loans, stored by month of return.

Each batch of returns adds one write-once output with the months that gained loans, whole.
A month is read from the latest batch that holds it, so all other months stay as they were
written, and a batch that is run again after a stop repeats nothing it committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.relational import one_copy, union_all
from shelfwork.plans.workflows import return_books
from shelfwork.schema import BORROWINGS
from shelfwork.sources.store import OutputStore
from shelfwork.sources.tables import Library


def _by_month(loans: DataFrame) -> DataFrame:
    return loans.withColumn("month", F.trunc("return_date", "month"))


def start_history(store: OutputStore, borrowings: DataFrame) -> None:
    """Divide a loan table into history (``returned`` is true) and current loans (all others)."""
    loans = one_copy(borrowings, BORROWINGS)
    closed = F.coalesce("returned", F.lit(False))
    store.write("history/0", _by_month(loans.where(closed)), folders="month")
    store.write("current/0", loans.where(~closed))


def history(store: OutputStore, last: int) -> DataFrame:
    """The closed loans after batch ``last``, with their ``month``."""
    schema = _by_month(store.read("current/0", BORROWINGS.schema)).schema
    batches = union_all([store.read(f"history/{k}", schema).withColumn("batch", F.lit(k)) for k in range(last + 1)])
    newest = batches.groupBy(F.col("month").alias("_month")).agg(F.max("batch").alias("_batch"))
    latest = batches["month"].eqNullSafe(newest["_month"]) & (batches["batch"] == newest["_batch"])
    return batches.join(newest, latest).drop("_month", "_batch", "batch")


def archive_returns(store: OutputStore, lib: Library, requests: DataFrame, batch: int) -> DataFrame:
    """Close the current loans that ``requests`` return, and move them to the history.

    Returns one row for each month of the history: ``month`` (null for loans without a day of
    return), ``loans`` and ``added``, the loans that this batch moved there.
    """
    current = store.read(f"current/{batch - 1}", BORROWINGS.schema)

    def closed_now() -> DataFrame:
        closures = return_books(lib.with_tables(borrowings=current), requests).closures.select("borrowing_id", "return_date")
        closed = current.drop("return_date", "returned").join(closures, "borrowing_id").withColumn("returned", F.lit(True))
        return _by_month(closed.select(BORROWINGS.columns))

    moved = store.step(f"moved/{batch}", closed_now)
    before = history(store, batch - 1)
    gaining = before.join(moved.select("month").distinct(), "month", "left_semi")
    store.write(f"history/{batch}", gaining.unionByName(moved), folders="month")
    store.write(f"current/{batch}", current.join(moved, "borrowing_id", "left_anti"))
    held = history(store, batch).groupBy("month").agg(F.count(F.lit(1)).alias("loans"))
    added = moved.groupBy(F.col("month").alias("_month")).agg(F.count(F.lit(1)).alias("added"))
    report = held.join(added, F.col("month") == F.col("_month"), "left")
    return report.select("month", "loans", F.coalesce("added", F.lit(0)).alias("added"))


ARCHIVE_SQL = """
WITH l AS (SELECT DISTINCT * FROM borrowings),
     r AS (SELECT borrowing_id, arg_min(requested_at, seq) AS asked FROM return_requests GROUP BY borrowing_id),
     h AS (SELECT date_trunc('month', return_date) AS month, 0 AS added FROM l WHERE returned
           UNION ALL SELECT date_trunc('month', CAST(asked AS DATE)), 1 FROM l JOIN r USING (borrowing_id) WHERE returned = false)
SELECT CAST(month AS DATE) AS month, count(*) AS loans, CAST(sum(added) AS BIGINT) AS added FROM h GROUP BY ALL
"""

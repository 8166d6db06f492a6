"""Circulation estimates: distinct borrowers, loan-length quantiles, most borrowed copies.

Each estimate aggregates the loan table by copy first, where the work is
combined map-side, and only then joins the much smaller per-copy result to the
catalog. Distinct borrowers use mergeable HLL sketches (built per copy, unioned
per genre), quantiles use Spark's streaming percentile sketch, and the top
copies are exact counts taken with a bounded top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.relational import one_copy
from shelfwork.schema import BORROWINGS
from shelfwork.sources.tables import Library

#: log2 of HLL buckets: relative standard error about 1.04 / sqrt(2**14), i.e. 0.8%.
HLL_LG_K = 14

#: Rank accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

APPROX_DISTINCT_BORROWERS_SQL = """
SELECT g.genre_id, CAST(count(DISTINCT l.reader_id) AS DOUBLE) AS borrowers
FROM genres g LEFT JOIN books b ON b.genre_id = g.genre_id LEFT JOIN borrowings l ON l.book_id = b.book_id
GROUP BY g.genre_id
"""


def approx_distinct_borrowers(lib: Library) -> DataFrame:
    """Estimated distinct readers who borrowed books of each genre (0 when none)."""
    per_copy = (
        lib.borrowings.where(F.col("book_id").isNotNull() & F.col("reader_id").isNotNull())
        .groupBy("book_id")
        .agg(F.hll_sketch_agg("reader_id", HLL_LG_K).alias("_sketch"))
    )
    per_genre = (
        per_copy.join(lib.books.where(F.col("genre_id").isNotNull()).select("book_id", "genre_id"), "book_id")
        .groupBy("genre_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias("_n"))
    )
    return lib.genres.select("genre_id").join(per_genre, "genre_id", "left").select(
        "genre_id", F.coalesce(F.col("_n"), F.lit(0)).cast("double").alias("borrowers")
    )


def approx_loan_durations(lib: Library) -> DataFrame:
    """Per genre: closed loans, and estimated median and 90th percentile days."""
    closed = one_copy(
        lib.borrowings.where(
            (F.col("returned") == F.lit(True))
            & F.col("borrow_date").isNotNull()
            & F.col("return_date").isNotNull()
            & (F.col("return_date") >= F.col("borrow_date"))
        ),
        BORROWINGS,
    ).select("book_id", F.datediff("return_date", "borrow_date").alias("days"))
    qs = F.percentile_approx("days", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        closed.join(lib.books.where(F.col("genre_id").isNotNull()).select("book_id", "genre_id"), "book_id")
        .groupBy("genre_id")
        .agg(F.count(F.lit(1)).alias("loans"), qs.alias("_q"))
        .select(
            "genre_id",
            "loans",
            F.col("_q")[0].cast("double").alias("median_days"),
            F.col("_q")[1].cast("double").alias("p90_days"),
        )
    )


def approx_top_books(lib: Library, k: int = 100) -> DataFrame:
    """The ``k`` most borrowed copies with their loan counts.

    Counts are exact (a partial aggregation per copy), and the top ``k`` is taken
    per partition before the final merge, so no task sees more than ``k`` rows of
    any other.
    """
    loans = one_copy(lib.borrowings.where(F.col("book_id").isNotNull()), BORROWINGS)
    return (
        loans.groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "book_id")
        .limit(k)
        .select("book_id", F.col("n").cast("double").alias("loans"))
    )

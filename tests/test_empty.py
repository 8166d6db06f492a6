"""Every plan on empty tables and empty request logs."""

from shelfwork.operators import deletes as D
from shelfwork.operators import integrity as I
from shelfwork.plans import estimates as E
from shelfwork.plans import loading as L
from shelfwork.plans import reports as R
from shelfwork.plans import traffic as T
from shelfwork.plans import workflows as W
from shelfwork.plans.interleaved import interleaved_desk_log
from shelfwork.sources.tables import empty_library, empty_table


def test_reports_on_empty_tables(spark):
    lib = empty_library(spark)
    for report in (R.book_catalog, R.open_loans, R.earliest_books, R.author_ranking, R.book_availability, R.reader_activity):
        assert report(lib).count() == 0
    stats = R.library_stats(lib).first()
    assert (stats.books, stats.borrowed, stats.avg_pages) == (0, 0, None)
    assert tuple(R.listing_totals(lib).first()) == (0, 0, 0)
    assert I.integrity_audit(lib).count() == 0
    assert E.approx_top_books(lib).count() == 0 and E.approx_distinct_borrowers(lib).count() == 0


def test_workflows_on_empty_logs(spark):
    lib = empty_library(spark)
    assert W.checkout_books(lib, empty_table(spark, "checkout_requests")).outcomes.count() == 0
    assert W.return_books(lib, empty_table(spark, "return_requests")).outcomes.count() == 0
    assert W.add_readers(lib, empty_table(spark, "reader_requests")).outcomes.count() == 0
    res = W.add_books(lib, empty_table(spark, "book_requests"))
    assert res.outcomes.count() == 0 and res.new_authors.count() == 0
    res = interleaved_desk_log(lib, empty_table(spark, "checkout_requests"), empty_table(spark, "return_requests"))
    assert res.outcomes.count() == 0 and res.borrowings.count() == 0
    kept, quarantine = L.bulk_load(lib)
    assert quarantine.count() == 0 and kept.books.count() == 0
    new, changes = D.purge(lib, [1], [1], [1], [1])
    assert changes.count() == 0
    logs = {name: empty_table(spark, name) for name in T.LOG_KINDS}
    assert T.desk_traffic_windows(logs).count() == 0


def test_first_ids_start_at_one(spark):
    from library_fixture import ts

    from shelfwork.schema import SPECS
    from shelfwork.sources.tables import Library

    lib = empty_library(spark)
    lib = Library(
        genres=lib.genres, authors=lib.authors,
        books=spark.createDataFrame([(5, "a", None, None, None, None, None)], SPECS["books"].schema),
        readers=spark.createDataFrame([(7, "r", None, None, None)], SPECS["readers"].schema),
        borrowings=lib.borrowings,
    )
    reqs = spark.createDataFrame([(1, ts(1), 5, 7)], SPECS["checkout_requests"].schema)
    assert W.checkout_books(lib, reqs).outcomes.first().borrowing_id == 1
    books = spark.createDataFrame([(1, ts(1), "t", "a", "g", 1, 1)], SPECS["book_requests"].schema)
    res = W.add_books(lib, books)
    assert res.new_authors.first().author_id == 1 and res.new_genres.first().genre_id == 1 and res.outcomes.first().book_id == 6

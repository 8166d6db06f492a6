"""Plan shape: built-in expressions only, filters and columns reach the scan."""

from conftest import scale_dir

from shelfwork.operators.integrity import row_violations
from shelfwork.operators.relational import distinct_rows, one_copy
from shelfwork.plans import reports as R
from shelfwork.plans import workflows as W
from shelfwork.plans.housekeeping import stale_loans
from shelfwork.plans.spelling import misspelled_authors
from shelfwork.schema import BORROWINGS, LIBRARY_TABLES
from shelfwork.sources.tables import read_library, read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_python_udf_and_prune_columns(spark):
    lib = read_library(spark, scale_dir("sf0.001"))
    for df in (R.book_catalog(lib), R.open_loans(lib), R.library_stats(lib), R.earliest_books(lib)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = _plan(R.books_by_genre_id(lib, 3))
    assert "PushedFilters: [IsNotNull(genre_id), EqualTo(genre_id,3)]" in plan
    assert "ReadSchema: struct<book_id:bigint,title:string,genre_id:bigint,year_published:int>" in plan


def test_open_loans_filter_is_pushed_to_the_scan(spark):
    lib = read_library(spark, scale_dir("sf0.001"))
    assert "PushedFilters: [IsNotNull(returned), Not(EqualTo(returned,true))]" in _plan(R.open_loans(lib))


def test_checkout_plan_has_no_python(spark):
    folder = scale_dir("sf0.001")
    plan = _plan(W.checked_checkouts(read_library(spark, folder), read_table(spark, folder, "checkout_requests")))
    assert "Python" not in plan


def test_rules_about_single_rows_take_one_scan(spark):
    lib = read_library(spark, scale_dir("sf0.001"))
    for spec in LIBRARY_TABLES:
        assert _plan(row_violations(lib.table(spec.name), spec)).count("FileScan") == 1


def test_copies_are_dropped_without_a_hash_table_of_all_loans(spark):
    lib = read_library(spark, scale_dir("sf0.001"))
    assert "HashAggregate" not in _plan(one_copy(lib.borrowings, BORROWINGS))


def test_rows_are_dealt_out_before_they_are_compared(spark):
    """A scan's task reads whole row groups, which may hold millions of loans, so it must not sort or group them."""
    loans = read_library(spark, scale_dir("sf0.001")).borrowings
    for df in (one_copy(loans, BORROWINGS), distinct_rows(loans), stale_loans(loans)):
        for above in _plan(df).split("FileScan")[:-1]:
            scanning = above.rsplit("Exchange", 1)[1]
            assert not any(step in scanning for step in ("Sort", "Aggregate", "Window"))


def test_remainders_of_names_are_not_broadcast(spark):
    folder = scale_dir("sf0.001")
    plan = _plan(misspelled_authors(read_library(spark, folder), read_table(spark, folder, "book_requests")))
    assert "SortMergeJoin [rest" in plan and "BroadcastHashJoin [rest" not in plan

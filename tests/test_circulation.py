"""Reading suggestions, lending by month, unmet demand and merged authors."""

import datetime as dt
from collections import defaultdict

import pyarrow as pa
import pytest
import sequential_model as M
from conftest import canon, duck, odd_dir, scale_dir
from library_fixture import library
from shelfwork.plans import jobs
from shelfwork.plans.housekeeping import STALE_LOANS_SQL, close_stale_loans
from shelfwork.plans.merging import MERGE_AUTHORS_SQL, merge_authors
from shelfwork.sources.tables import read_library, read_table


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", [scale_dir("sf0.001"), odd_dir()], ids=["sf0.001", "odd"])
def test_unmet_demand_equals_the_sequential_log(spark, folder, scratch):
    lib = read_library(spark, folder)
    books, asked = rows(lib.books), {r["seq"]: r for r in rows(read_table(spark, folder, "checkout_requests"))}
    log, _ = M.interleaved(
        books, rows(lib.readers), rows(lib.borrowings), list(asked.values()), rows(read_table(spark, folder, "return_requests"))
    )
    work = {b["book_id"]: (b["title"], b["author_id"]) for b in books}
    copies, lent, refused = defaultdict(int), defaultdict(int), defaultdict(list)
    for b in books:
        copies[work[b["book_id"]]] += 1
    for seq, (kind, status, _) in log.items():
        if kind == "checkout" and status == "ok":
            lent[work[asked[seq]["book_id"]]] += 1
        if kind == "checkout" and status == "already_on_loan":
            refused[work[asked[seq]["book_id"]]].append(asked[seq]["reader_id"])
    expected = [(*w, copies[w], lent[w], len(r), len(set(r))) for w, r in refused.items()]
    assert canon(jobs.unmet_demand_job(spark, folder, scratch).collect()) == canon(expected)


def test_merging_authors_keeps_namesakes_and_every_book(spark):
    authors = [
        (1, "Йозеф Ланг", 1900, "Австрия"),
        (2, " \u0438\u0306озеф  ланг ", 1900, "АВСТРИЯ"),  # the first letter is a base letter and a mark
        (3, "Йозеф Ланг", 1901, "Австрия"),
        (4, "Йозеф Ланг", None, "Австрия"),
        (5, "Пётр", 1950, "x"),
        (6, "Петр", 1950, "x"),
        (7, " ", 1950, "x"),
        (8, "", 1950, "x"),
        (9, "Йозеф Ланг", 1900, "Австрия"),
    ]
    books = [(1, "a", 2, 1, 1, 1, None), (2, "b", 2, 1, 1, 1, None), (3, "c", None, 1, 1, 1, None), (4, "d", 99, 1, 1, 1, None)]
    new, merged = merge_authors(library(spark, authors=authors, books=books))
    assert sorted(tuple(r) for r in merged.collect()) == [(2, 1, 2), (9, 1, 0)]
    assert sorted(r.author_id for r in new.authors.collect()) == [1, 3, 4, 5, 6, 7, 8]
    assert {r.book_id: r.author_id for r in new.books.collect()} == {1: 1, 2: 1, 3: None, 4: 99}
    assert merge_authors(new)[1].count() == 0


def test_merge_job_writes_both_tables(spark, scratch):
    folder = odd_dir()
    got = jobs.merge_authors_job(spark, folder, scratch).collect()
    assert got and canon(got) == canon(duck(folder).sql(MERGE_AUTHORS_SQL).fetchall())
    store = jobs.OutputStore(spark, scratch)
    gone = {r.author_id for r in got}
    assert not gone & {r.author_id for r in store.read("tables/authors").collect()}
    assert not gone & {r.author_id for r in store.read("tables/books").collect()}
    assert store.read("tables/books").count() == read_library(spark, folder).books.count()


@pytest.mark.parametrize("folder", [scale_dir("sf0.001"), odd_dir()], ids=["sf0.001", "odd"])
def test_stale_loans_are_closed_once(spark, folder, scratch):
    got = jobs.close_stale_loans_job(spark, folder, scratch).collect()
    assert got and canon(got) == canon(duck(folder).sql(STALE_LOANS_SQL).fetchall())
    table = jobs.OutputStore(spark, scratch).read("tables/borrowings")
    assert table.count() == read_library(spark, folder).borrowings.select("borrowing_id").distinct().count()
    assert close_stale_loans(table)[1].count() == 0

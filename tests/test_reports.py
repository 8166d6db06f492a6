"""Reports against their reference SQL in DuckDB, and hand-worked golden results."""

import pytest
from conftest import canon, duck, odd_dir, scale_dir
from library_fixture import library

from shelfwork.plans import reports as R
from shelfwork.sources.tables import read_library

CASES = [
    (R.book_catalog, R.BOOK_CATALOG_SQL),
    (R.reader_directory, R.READER_DIRECTORY_SQL),
    (R.genre_book_counts, R.GENRE_BOOK_COUNTS_SQL),
    (R.author_book_counts, R.AUTHOR_BOOK_COUNTS_SQL),
    (R.books_by_author, R.BOOKS_BY_AUTHOR_SQL),
    (R.books_by_genre, R.BOOKS_BY_GENRE_SQL),
    (R.open_loans, R.OPEN_LOANS_SQL),
    (R.prolific_authors, R.PROLIFIC_AUTHORS_SQL),
    (R.earliest_books, R.EARLIEST_BOOKS_SQL),
    (R.author_ranking, R.AUTHOR_RANKING_SQL),
    (R.library_stats, R.LIBRARY_STATS_SQL),
    (R.books_by_title, R.BOOKS_BY_TITLE_SQL),
    (R.genre_directory, R.GENRE_DIRECTORY_SQL),
    (R.books_by_genre_id, R.BOOKS_BY_GENRE_ID_SQL),
    (R.union_distinct, R.UNION_DISTINCT_SQL),
    (R.listing_totals, R.LISTING_TOTALS_SQL),
    (R.book_availability, R.BOOK_AVAILABILITY_SQL),
    (R.check_single_open_loan, R.CHECK_SINGLE_OPEN_LOAN_SQL),
    (R.overdue_loans, R.OVERDUE_LOANS_SQL),
    (R.reader_activity, R.READER_ACTIVITY_SQL),
]


@pytest.mark.parametrize("folder", [scale_dir("sf0.001"), odd_dir()], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, folder, report, sql):
    ours = report(read_library(spark, folder)).collect()
    assert canon(ours) == canon(duck(folder).sql(sql).fetchall())


def test_ordered_reports_come_back_in_order(spark):
    lib = read_library(spark, odd_dir())
    ids = [r.book_id for r in R.book_catalog(lib).collect()]
    assert ids == sorted(ids)
    years = [(r.year_published is None, r.year_published or 0, r.book_id) for r in R.books_by_author(lib).collect()]
    assert years == sorted(years)
    loans = [(r.borrow_date is None, str(r.borrow_date), r.borrowing_id) for r in R.open_loans(lib).collect()]
    assert loans == sorted(loans)
    counts = [-r.book_count for r in R.author_ranking(lib).collect()]
    assert counts == sorted(counts)


def test_golden_fixture(spark):
    lib = library(spark)
    # Book 40 has no author and book 41 no genre.
    assert [r.book_id for r in R.book_catalog(lib).collect()] == [21, 22, 30, 31, 32, 42]
    assert [r.book_count for r in R.genre_book_counts(lib).collect()] == [2, 3, 2, 0, 0]
    assert [r.book_count for r in R.author_book_counts(lib).collect()] == [2, 2, 1, 2, 0]
    assert [r.borrowing_id for r in R.open_loans(lib).collect()] == [102, 110, 111]
    # The namesakes count as one pair of name and country.
    assert [(r.name, r.book_count) for r in R.prolific_authors(lib).collect()] == [("Вера Лунина", 4), ("Ильдар Сафин", 2)]
    assert [r.book_id for r in R.earliest_books(lib).collect()] == [21, 22, 32, 41, 31, 42]
    assert [r.book_count for r in R.author_ranking(lib).collect()] == [4, 2, 1, 0]
    stats = R.library_stats(lib).first()
    assert (stats.books, stats.authors, stats.readers, stats.genres, stats.borrowed) == (8, 5, 4, 5, 3)
    assert str(stats.avg_pages) == "159.7"  # 1118 pages over the 7 books that have a count
    assert sorted(r.book_id for r in R.books_by_genre_id(lib, 5).collect()) == [21, 22, 32]


def test_mean_rounds_once_half_away_from_zero(spark):
    # 1000 pages over 20001 books is 0.04999..., which must round to 0.0, not 0.1.
    rows = [(i, f"t{i}", 1, 1, 2000, 0, None) for i in range(1, 20001)] + [(20001, "x", 1, 1, 2000, 1000, None)]
    lib = library(spark, books=rows)
    assert str(R.library_stats(lib).first().avg_pages) == "0.0"
    lib = library(spark, books=[(1, "a", 1, 1, 1, 1, None), (2, "b", 1, 1, 1, 2, None), (3, "c", 1, 1, 1, None, None)])
    assert str(R.library_stats(lib).first().avg_pages) == "1.5"
    assert R.library_stats(library(spark, books=[(1, "a", 1, 1, 1, None, None)])).first().avg_pages is None


def test_search_terms_are_values_not_sql(spark):
    rows = [
        (1, "Ветер", 3, 2, 1900, 10, None),
        (2, "ветер's end; DROP", 3, 2, 1901, 10, None),
        (3, "100% ветер", 3, 2, 1902, 10, None),
        (4, "a_b", 3, 2, 1903, 10, None),
        (5, "axb", 3, 2, 1904, 10, None),
        (6, None, 3, 2, 1905, 10, None),
        (7, "back\\slash", 3, 2, 1906, 10, None),
    ]
    lib = library(spark, books=rows)
    ids = lambda term: sorted(r.book_id for r in R.books_by_title(lib, term).collect())
    assert ids("ветер") == [2, 3]
    assert ids("'s end; DROP") == [2]
    assert ids("a_b") == [4, 5]
    assert ids("a\\_b") == [4]
    assert ids("100\\%") == [3]
    assert ids("") == [1, 2, 3, 4, 5, 7]
    assert ids("\\\\") == [7]
    assert ids("k\\s") == []
    assert ids("k\\\\s") == [7]
    # A closing backslash makes the wildcard after the term a plain percent sign.
    rows = [(1, "end%", 3, 2, 1900, 10, None), (2, "end\\x", 3, 2, 1900, 10, None)]
    assert [r.book_id for r in R.books_by_title(library(spark, books=rows), "end\\").collect()] == [1]


def test_author_search_ignores_case_including_yo(spark):
    authors = [(1, "Пётр ЁЛКИН", None, None), (2, "семён", None, None), (3, "Other", None, None)]
    books = [(1, "a", 1, 1, None, 1, None), (2, "b", 2, 1, 1950, 1, None), (3, "c", 3, 1, 1940, 1, None)]
    lib = library(spark, authors=authors, books=books)
    assert [r.book_id for r in R.books_by_author(lib, "ёлкин").collect()] == [1]
    assert [r.book_id for r in R.books_by_author(lib, "СЕМЁН").collect()] == [2]
    assert [r.book_id for r in R.books_by_author(lib, "").collect()] == [3, 2, 1]


def test_overdue_golden(spark):
    lib = library(spark)
    got = [(r.borrowing_id, r.days_overdue) for r in R.overdue_loans(lib, "2025-08-01", 30).collect()]
    # Loan 102 was due on 9 April and loan 110 on 15 July; loan 111 has no date.
    assert got == [(102, 114), (110, 17)]

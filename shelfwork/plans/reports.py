"""Catalog searches and circulation reports over the library tables.

Each report is a lazy DataFrame plan; nothing runs until the caller acts on it.
Counts are taken below joins (one row per key before joining), filters are
written against the scanned columns so they reach the Parquet reader, and the
optimizer is left to pick broadcast or sort-merge joins from table sizes.

Each report has a reference SQL text beside it (``*_SQL``), written for any SQL
engine holding the five tables under their names; the tests run it in DuckDB
and compare its rows with the report's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.text import contains_pattern
from shelfwork.operators.relational import child_counts, one_copy, single_row
from shelfwork.schema import BORROWINGS
from shelfwork.sources.tables import Library


def _author_names(lib: Library) -> DataFrame:
    return lib.authors.select("author_id", F.col("name").alias("author"))


def _genre_names(lib: Library) -> DataFrame:
    return lib.genres.select("genre_id", F.col("name").alias("genre"))


def open_loan_rows(lib: Library) -> DataFrame:
    """Distinct loans not yet returned (a null ``returned`` is not open)."""
    return one_copy(lib.borrowings.where(F.col("returned") == F.lit(False)), BORROWINGS)


BOOK_CATALOG_SQL = """
SELECT b.book_id, b.title, a.name AS author, g.name AS genre, b.year_published
FROM books b JOIN authors a ON a.author_id = b.author_id JOIN genres g ON g.genre_id = b.genre_id
ORDER BY b.book_id
"""


def book_catalog(lib: Library) -> DataFrame:
    """Every book with its author's and genre's names, by book id.

    Books whose author or genre is null or names no row drop out (inner joins).
    """
    return (
        lib.books.select("book_id", "title", "author_id", "genre_id", "year_published")
        .join(_author_names(lib), "author_id")
        .join(_genre_names(lib), "genre_id")
        .select("book_id", "title", "author", "genre", "year_published")
        .orderBy("book_id")
    )


READER_DIRECTORY_SQL = "SELECT reader_id, full_name, email, phone FROM readers ORDER BY reader_id"


def reader_directory(lib: Library) -> DataFrame:
    """All readers with their contact details exactly as stored, by id."""
    return lib.readers.select("reader_id", "full_name", "email", "phone").orderBy("reader_id")


GENRE_BOOK_COUNTS_SQL = """
SELECT g.genre_id, g.name, count(b.book_id) AS book_count
FROM genres g LEFT JOIN books b ON b.genre_id = g.genre_id
GROUP BY g.genre_id, g.name ORDER BY g.genre_id
"""


def genre_book_counts(lib: Library) -> DataFrame:
    """Books per genre, with 0 for genres that have none, by genre id."""
    counts = child_counts(lib.books, "genre_id", "book_count")
    return (
        lib.genres.join(counts, "genre_id", "left")
        .select("genre_id", "name", F.coalesce("book_count", F.lit(0)).alias("book_count"))
        .orderBy("genre_id")
    )


AUTHOR_BOOK_COUNTS_SQL = """
SELECT a.author_id, a.name, a.country, count(b.book_id) AS book_count
FROM authors a LEFT JOIN books b ON b.author_id = a.author_id
GROUP BY a.author_id, a.name, a.country ORDER BY a.author_id
"""


def author_book_counts(lib: Library) -> DataFrame:
    """Books per author id, namesakes kept apart, 0 for authors with none."""
    counts = child_counts(lib.books, "author_id", "book_count")
    return (
        lib.authors.join(counts, "author_id", "left")
        .select("author_id", "name", "country", F.coalesce("book_count", F.lit(0)).alias("book_count"))
        .orderBy("author_id")
    )


BOOKS_BY_AUTHOR_SQL = """
SELECT b.book_id, b.title, b.year_published
FROM books b JOIN authors a ON a.author_id = b.author_id
WHERE a.name ILIKE '%ов%' ESCAPE '\\'
ORDER BY b.year_published NULLS LAST, b.book_id
"""


def books_by_author(lib: Library, term: str = "ов") -> DataFrame:
    """Books whose author's name contains ``term``, ignoring case; oldest first.

    ``%`` and ``_`` in the term are wildcards and a backslash escapes them. The
    matching authors are found first and the books semi-joined to them, so a
    book appears once even when several namesakes match.
    """
    matching = lib.authors.where(F.ilike(F.col("name"), F.lit(contains_pattern(term)))).select("author_id")
    return (
        lib.books.join(matching, "author_id", "left_semi")
        .select("book_id", "title", "year_published")
        .orderBy(F.col("year_published").asc_nulls_last(), "book_id")
    )


BOOKS_BY_GENRE_SQL = """
SELECT b.book_id, b.title, a.name AS author, b.year_published
FROM books b JOIN genres g ON g.genre_id = b.genre_id JOIN authors a ON a.author_id = b.author_id
WHERE g.name = 'Научная фантастика'
ORDER BY b.title NULLS LAST, b.book_id
"""


def books_by_genre(lib: Library, genre: str = "Научная фантастика") -> DataFrame:
    """Books of the genre named exactly ``genre`` that have an author, by title.

    Titles sort in code point order (Spark compares strings by UTF-8 bytes, which
    orders code points the same way).
    """
    chosen = lib.genres.where(F.col("name") == F.lit(genre)).select("genre_id")
    return (
        lib.books.join(chosen, "genre_id", "left_semi")
        .join(_author_names(lib), "author_id")
        .select("book_id", "title", "author", "year_published")
        .orderBy(F.col("title").asc_nulls_last(), "book_id")
    )


OPEN_LOANS_SQL = """
SELECT l.borrowing_id, l.book_id, b.title, l.reader_id, r.full_name AS reader, l.borrow_date
FROM (SELECT DISTINCT * FROM borrowings WHERE returned = false) l
JOIN books b ON b.book_id = l.book_id JOIN readers r ON r.reader_id = l.reader_id
ORDER BY l.borrow_date NULLS LAST, l.borrowing_id
"""


def open_loans(lib: Library) -> DataFrame:
    """Loans not yet returned with book title and reader name, oldest first."""
    return (
        open_loan_rows(lib)
        .select("borrowing_id", "book_id", "reader_id", "borrow_date")
        .join(lib.books.select("book_id", "title"), "book_id")
        .join(lib.readers.select("reader_id", F.col("full_name").alias("reader")), "reader_id")
        .select("borrowing_id", "book_id", "title", "reader_id", "reader", "borrow_date")
        .orderBy(F.col("borrow_date").asc_nulls_last(), "borrowing_id")
    )


PROLIFIC_AUTHORS_SQL = """
SELECT a.name, a.country, count(*) AS book_count
FROM books b JOIN authors a ON a.author_id = b.author_id
GROUP BY a.name, a.country HAVING count(*) > 1
ORDER BY book_count DESC, a.name, a.country
"""


def _pair_counts(lib: Library, keep_empty: bool) -> DataFrame:
    counts = child_counts(lib.books, "author_id", "n")
    how = "left" if keep_empty else "inner"
    return (
        lib.authors.select("author_id", "name", "country")
        .join(counts, "author_id", how)
        .groupBy("name", "country")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("book_count"))
    )


def prolific_authors(lib: Library, more_than: int = 1) -> DataFrame:
    """(name, country) pairs with more than ``more_than`` books, largest first.

    Namesakes with the same country form one group; null countries group together.
    """
    return (
        _pair_counts(lib, keep_empty=False)
        .where(F.col("book_count") > F.lit(more_than))
        .orderBy(F.desc("book_count"), F.col("name").asc_nulls_last(), F.col("country").asc_nulls_last())
    )


EARLIEST_BOOKS_SQL = """
WITH placed AS (
  SELECT author_id, book_id, title, year_published, rank() OVER (PARTITION BY author_id ORDER BY year_published) AS place
  FROM books WHERE year_published IS NOT NULL
)
SELECT author_id, name, book_id, title, year_published
FROM placed JOIN authors USING (author_id) WHERE place = 1
ORDER BY year_published, author_id, book_id
"""


def earliest_books(lib: Library) -> DataFrame:
    """Each author's earliest books, all ties kept.

    The least year per author is an aggregate (combined map-side, so a prolific
    author is not one task) joined back on (author_id, year) rather than a window
    over each author's books.
    """
    dated = lib.books.where(F.col("year_published").isNotNull() & F.col("author_id").isNotNull())
    first = dated.groupBy("author_id").agg(F.min("year_published").alias("year_published"))
    return (
        dated.select("book_id", "title", "author_id", "year_published")
        .join(first, ["author_id", "year_published"])
        .join(lib.authors.select("author_id", "name"), "author_id")
        .select("author_id", "name", "book_id", "title", "year_published")
        .orderBy("year_published", "author_id", "book_id")
    )


AUTHOR_RANKING_SQL = """
SELECT a.name, a.country, count(b.book_id) AS book_count
FROM authors a LEFT JOIN books b ON b.author_id = a.author_id
GROUP BY a.name, a.country
ORDER BY book_count DESC, a.name, a.country
"""


def author_ranking(lib: Library) -> DataFrame:
    """All (name, country) pairs by their number of books, 0 kept, largest first."""
    return _pair_counts(lib, keep_empty=True).orderBy(
        F.desc("book_count"), F.col("name").asc_nulls_last(), F.col("country").asc_nulls_last()
    )


LIBRARY_STATS_SQL = """
SELECT (SELECT count(*) FROM books) AS books, (SELECT count(*) FROM authors) AS authors,
       (SELECT count(*) FROM readers) AS readers, (SELECT count(*) FROM genres) AS genres,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM borrowings WHERE returned = false)) AS borrowed,
       (SELECT CAST(sign(sum(pages)) * ((20 * abs(sum(pages)) + count(pages)) // (2 * count(pages)))
                    / 10.0 AS DECIMAL(10,1)) FROM books) AS avg_pages
"""


def exact_mean_1dp(total: str, n: str):
    """Mean ``total / n`` of two integer columns, rounded once to one decimal.

    Halves go away from zero. Integer division on the sum and count, so there is
    no intermediate rounding; null when ``n`` is 0.
    """
    tenths = f"sign({total}) * ((20 * abs({total}) + {n}) div (2 * {n}))"
    return F.expr(f"CASE WHEN {n} > 0 THEN CAST(CAST({tenths} AS DECIMAL(20,0)) / 10 AS DECIMAL(10,1)) END")


def library_stats(lib: Library) -> DataFrame:
    """One row: four table sizes, loans out now, and the exact mean page count."""
    pages = F.col("pages").cast("bigint")
    books = lib.books.agg(
        F.count(F.lit(1)).alias("books"),
        F.sum(pages).alias("_sum"),
        F.count(pages).alias("_n"),
    ).select("books", exact_mean_1dp("_sum", "_n").alias("avg_pages"))
    parts = [
        books,
        lib.authors.agg(F.count(F.lit(1)).alias("authors")),
        lib.readers.agg(F.count(F.lit(1)).alias("readers")),
        lib.genres.agg(F.count(F.lit(1)).alias("genres")),
        open_loan_rows(lib).agg(F.count(F.lit(1)).alias("borrowed")),
    ]
    return single_row(parts).select("books", "authors", "readers", "genres", "borrowed", "avg_pages")


BOOKS_BY_TITLE_SQL = """
SELECT b.book_id, b.title, a.name AS author, b.year_published
FROM books b JOIN authors a ON a.author_id = b.author_id
WHERE b.title LIKE '%ветер%' ESCAPE '\\'
"""


def books_by_title(lib: Library, term: str = "ветер") -> DataFrame:
    """Books whose title contains ``term`` with case significant, with authors.

    The term is a value, never SQL text: quotes and semicolons are plain text.
    """
    return (
        lib.books.where(F.col("title").like(contains_pattern(term)))
        .select("book_id", "title", "author_id", "year_published")
        .join(_author_names(lib), "author_id")
        .select("book_id", "title", "author", "year_published")
    )


GENRE_DIRECTORY_SQL = "SELECT genre_id, name FROM genres ORDER BY genre_id"


def genre_directory(lib: Library) -> DataFrame:
    """All genres by id, names as stored."""
    return lib.genres.select("genre_id", "name").orderBy("genre_id")


BOOKS_BY_GENRE_ID_SQL = "SELECT book_id, title, year_published FROM books WHERE genre_id = 3"


def books_by_genre_id(lib: Library, genre_id: int = 3) -> DataFrame:
    """Books with ``genre_id``, with or without an author; reads books only."""
    return lib.books.where(F.col("genre_id") == F.lit(int(genre_id))).select("book_id", "title", "year_published")


UNION_DISTINCT_SQL = """
SELECT title, year_published FROM books WHERE genre_id = 3
UNION
SELECT title, year_published FROM books WHERE genre_id = 20
"""


def union_distinct(lib: Library, genre_a: int = 3, genre_b: int = 20) -> DataFrame:
    """Distinct (title, year_published) pairs of books in either of two genres.

    One scan with both ids pushed to the reader, then one distinct: the same rows
    as a distinct union of the two selections, with half the reading.
    """
    ids = [int(genre_a), int(genre_b)]
    return lib.books.where(F.col("genre_id").isin(ids)).select("title", "year_published").distinct()


LISTING_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM ({BOOK_CATALOG_SQL.replace('ORDER BY b.book_id', '')})) AS catalog_rows,
       (SELECT count(*) FROM readers) AS readers,
       (SELECT count(*) FROM ({OPEN_LOANS_SQL.replace('ORDER BY l.borrow_date NULLS LAST, l.borrowing_id', '')}))
         AS open_loans
"""


def listing_totals(lib: Library) -> DataFrame:
    """Totals printed under the catalog, reader and open-loan listings."""
    parts = [
        book_catalog(lib).agg(F.count(F.lit(1)).alias("catalog_rows")),
        lib.readers.agg(F.count(F.lit(1)).alias("readers")),
        open_loans(lib).agg(F.count(F.lit(1)).alias("open_loans")),
    ]
    return single_row(parts).select("catalog_rows", "readers", "open_loans")


BOOK_AVAILABILITY_SQL = """
SELECT b.book_id, count(l.borrowing_id) AS open_loans, count(l.borrowing_id) = 0 AS available
FROM books b LEFT JOIN (SELECT DISTINCT * FROM borrowings WHERE returned = false) l ON l.book_id = b.book_id
GROUP BY b.book_id
"""


def book_availability(lib: Library) -> DataFrame:
    """For every copy: its number of open loans and whether it is on the shelf."""
    counts = child_counts(open_loan_rows(lib), "book_id", "open_loans")
    return (
        lib.books.select("book_id")
        .join(counts, "book_id", "left")
        .select("book_id", F.coalesce("open_loans", F.lit(0)).alias("open_loans"))
        .withColumn("available", F.col("open_loans") == 0)
    )


CHECK_SINGLE_OPEN_LOAN_SQL = """
SELECT book_id, count(*) AS open_loans
FROM (SELECT DISTINCT * FROM borrowings WHERE returned = false)
WHERE book_id IS NOT NULL GROUP BY book_id HAVING count(*) > 1
"""


def check_single_open_loan(lib: Library) -> DataFrame:
    """Books out on more than one open loan at once (the book need not exist)."""
    return child_counts(open_loan_rows(lib), "book_id", "open_loans").where(F.col("open_loans") > 1)


OVERDUE_LOANS_SQL = """
SELECT l.borrowing_id, l.book_id, b.title, l.reader_id, r.full_name AS reader, r.email, l.borrow_date,
       CAST(DATE '2027-01-01' - l.borrow_date - 30 AS INTEGER) AS days_overdue
FROM (SELECT DISTINCT * FROM borrowings WHERE returned = false) l
JOIN books b ON b.book_id = l.book_id JOIN readers r ON r.reader_id = l.reader_id
WHERE l.borrow_date < DATE '2027-01-01' - INTERVAL 30 DAY
ORDER BY days_overdue DESC, l.borrowing_id
"""


def overdue_loans(lib: Library, as_of: str = "2027-01-01", loan_days: int = 30) -> DataFrame:
    """Open loans kept longer than ``loan_days`` as of ``as_of``, for reminders.

    One row per open loan of an existing copy and reader whose borrow date is
    more than ``loan_days`` days before ``as_of``: who has it, how to reach them,
    and how many days past the loan period it is. Most overdue first. Loans with
    no borrow date cannot be judged and are left out.
    """
    day = F.lit(as_of).cast("date")
    late = F.datediff(day, F.col("borrow_date")) - F.lit(int(loan_days))
    return (
        open_loan_rows(lib)
        .where(F.col("borrow_date") < F.date_sub(day, int(loan_days)))
        .select("borrowing_id", "book_id", "reader_id", "borrow_date")
        .join(lib.books.select("book_id", "title"), "book_id")
        .join(lib.readers.select("reader_id", F.col("full_name").alias("reader"), "email"), "reader_id")
        .select("borrowing_id", "book_id", "title", "reader_id", "reader", "email", "borrow_date", late.alias("days_overdue"))
        .orderBy(F.desc("days_overdue"), "borrowing_id")
    )


READER_ACTIVITY_SQL = """
SELECT r.reader_id, r.full_name, count(l.borrowing_id) AS loans,
       count(l.borrowing_id) FILTER (WHERE l.returned = false) AS open_loans,
       min(l.borrow_date) AS first_borrowed, max(l.borrow_date) AS last_borrowed
FROM readers r LEFT JOIN (SELECT DISTINCT * FROM borrowings) l ON l.reader_id = r.reader_id
GROUP BY r.reader_id, r.full_name
"""


def reader_activity(lib: Library) -> DataFrame:
    """Per reader: loans taken, loans still out, first and last borrow date.

    Loans are aggregated per reader before the join, so a reader holding a large
    share of all loans (a reading-room card) is combined map-side; readers with no
    loans show 0 and null dates.
    """
    per_reader = (
        one_copy(lib.borrowings, BORROWINGS)
        .where(F.col("reader_id").isNotNull())
        .groupBy("reader_id")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count(F.when(F.col("returned") == F.lit(False), F.lit(1))).alias("open_loans"),
            F.min("borrow_date").alias("first_borrowed"),
            F.max("borrow_date").alias("last_borrowed"),
        )
    )
    return lib.readers.select("reader_id", "full_name").join(per_reader, "reader_id", "left").select(
        "reader_id",
        "full_name",
        F.coalesce("loans", F.lit(0)).alias("loans"),
        F.coalesce("open_loans", F.lit(0)).alias("open_loans"),
        "first_borrowed",
        "last_borrowed",
    )

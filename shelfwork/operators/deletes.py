"""Deletes with the referential actions of the library's schema.

Removing a parent removes or detaches its children as the schema declares:
an author takes its books and their loans with it, a book its loans, a reader
its loans, and a removed genre leaves its books with no genre. A delete returns
the new tables and one change row per affected row ``(table, row_id, action)``.

Ids to remove are a caller's list, so they are pushed to the scans as ``IN``
filters; the parent rows they select are bounded by the list's length, which
is what makes broadcasting them safe. Children selected through a parent (the
books of an author) are not bounded, so those joins are left to the optimizer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.relational import union_all
from shelfwork.sources.tables import Library


def _ids(values: Iterable[int]) -> list[int]:
    return sorted({int(v) for v in values})


def _changes(df: DataFrame, table: str, key: str, action: str) -> DataFrame:
    return df.select(F.lit(table).alias("table"), F.col(key).cast("bigint").alias("row_id"), F.lit(action).alias("action"))


def _chosen(df: DataFrame, key: str, ids: list[int]) -> DataFrame:
    """Rows of ``df`` whose ``key`` is listed: at most ``len(ids)`` distinct keys."""
    return df.where(F.col(key).isin(ids)) if ids else df.limit(0)


def delete_loans(lib: Library, book_ids: Iterable[int]) -> tuple[Library, DataFrame]:
    """Remove every loan of the given books, open or closed; the books stay."""
    ids = _ids(book_ids)
    gone = _chosen(lib.borrowings, "book_id", ids)
    kept = lib.borrowings.where(~F.col("book_id").isin(ids) | F.col("book_id").isNull()) if ids else lib.borrowings
    return lib.with_tables(borrowings=kept), _changes(gone, "borrowings", "borrowing_id", "deleted").distinct()


def purge(
    lib: Library,
    author_ids: Iterable[int] = (),
    genre_ids: Iterable[int] = (),
    book_ids: Iterable[int] = (),
    reader_ids: Iterable[int] = (),
) -> tuple[Library, DataFrame]:
    """Remove the named rows of each table with every referential action.

    Removed: the named authors, genres, books and readers that exist; books of
    a removed author; loans of a removed book or reader. A kept book whose genre
    is removed gets a null genre_id. Null keys never match. A row affected
    twice is listed once, ``deleted`` winning over ``set_null``.
    """
    a_ids, g_ids, b_ids, r_ids = _ids(author_ids), _ids(genre_ids), _ids(book_ids), _ids(reader_ids)

    gone_authors = _chosen(lib.authors, "author_id", a_ids).select("author_id").distinct()
    gone_genres = _chosen(lib.genres, "genre_id", g_ids).select("genre_id").distinct()
    gone_readers = _chosen(lib.readers, "reader_id", r_ids).select("reader_id").distinct()

    by_author = lib.books.join(F.broadcast(gone_authors), "author_id", "left_semi").select("book_id")
    gone_books = union_all([_chosen(lib.books, "book_id", b_ids).select("book_id"), by_author]).distinct()

    loans = lib.borrowings
    gone_loans = union_all(
        [
            loans.join(gone_books, "book_id", "left_semi").select("borrowing_id"),
            loans.join(F.broadcast(gone_readers), "reader_id", "left_semi").select("borrowing_id"),
        ]
    ).distinct()

    kept_books = lib.books.join(gone_books, "book_id", "left_anti")
    cleared = kept_books.join(F.broadcast(gone_genres), "genre_id", "left_semi").select("book_id")
    new_books = kept_books.join(
        F.broadcast(gone_genres.withColumn("_gone", F.lit(True))), "genre_id", "left"
    ).select(
        *[
            (F.when(F.col("_gone"), F.lit(None).cast("bigint")).otherwise(F.col("genre_id")).alias("genre_id") if c == "genre_id" else F.col(c))
            for c in lib.books.columns
        ]
    )

    changed = {}
    if a_ids:
        changed["authors"] = lib.authors.join(F.broadcast(gone_authors), "author_id", "left_anti")
    if g_ids:
        changed["genres"] = lib.genres.join(F.broadcast(gone_genres), "genre_id", "left_anti")
    if a_ids or b_ids or g_ids:
        changed["books"] = new_books
    if r_ids:
        changed["readers"] = lib.readers.join(F.broadcast(gone_readers), "reader_id", "left_anti")
    if a_ids or b_ids or r_ids:
        # Null keys name no removed row, so their loans stay.
        kept = loans.join(gone_books, "book_id", "left_anti").join(F.broadcast(gone_readers), "reader_id", "left_anti")
        changed["borrowings"] = kept.select(loans.columns)
    new = lib.with_tables(**changed)
    changes = union_all(
        [
            _changes(gone_authors, "authors", "author_id", "deleted"),
            _changes(gone_genres, "genres", "genre_id", "deleted"),
            _changes(gone_books, "books", "book_id", "deleted"),
            _changes(gone_readers, "readers", "reader_id", "deleted"),
            _changes(gone_loans, "borrowings", "borrowing_id", "deleted"),
            _changes(cleared, "books", "book_id", "set_null"),
        ]
    ).distinct()
    return new, changes


def delete_authors(lib: Library, author_ids: Iterable[int]) -> tuple[Library, DataFrame]:
    """Remove authors with their books and those books' loans."""
    return purge(lib, author_ids=author_ids)


def delete_genres(lib: Library, genre_ids: Iterable[int]) -> tuple[Library, DataFrame]:
    """Remove genres; their books stay with a null genre."""
    return purge(lib, genre_ids=genre_ids)


def delete_books(lib: Library, book_ids: Iterable[int]) -> tuple[Library, DataFrame]:
    """Remove books with all their loans."""
    return purge(lib, book_ids=book_ids)


def delete_readers(lib: Library, reader_ids: Iterable[int]) -> tuple[Library, DataFrame]:
    """Remove readers with all their loans, which frees any book they held."""
    return purge(lib, reader_ids=reader_ids)


DELETE_LOANS_SQL = """
SELECT DISTINCT 'borrowings' AS "table", borrowing_id AS row_id, 'deleted' AS action
FROM borrowings WHERE book_id IN (1, 2, 3)
"""


def _purge_sql(authors: str, genres: str, books: str, readers: str) -> str:
    """Reference SQL of :func:`purge` for literal id lists (``NULL`` for none)."""
    return f"""
WITH ga AS (SELECT DISTINCT author_id FROM authors WHERE author_id IN ({authors})),
     gg AS (SELECT DISTINCT genre_id FROM genres WHERE genre_id IN ({genres})),
     gr AS (SELECT DISTINCT reader_id FROM readers WHERE reader_id IN ({readers})),
     gb AS (SELECT DISTINCT book_id FROM books WHERE book_id IN ({books}) OR author_id IN (SELECT author_id FROM ga)),
     gl AS (SELECT DISTINCT borrowing_id FROM borrowings
            WHERE book_id IN (SELECT book_id FROM gb) OR reader_id IN (SELECT reader_id FROM gr)),
     sn AS (SELECT DISTINCT book_id FROM books
            WHERE genre_id IN (SELECT genre_id FROM gg) AND book_id NOT IN (SELECT book_id FROM gb))
SELECT 'authors' AS "table", author_id AS row_id, 'deleted' AS action FROM ga
UNION ALL SELECT 'genres', genre_id, 'deleted' FROM gg
UNION ALL SELECT 'books', book_id, 'deleted' FROM gb
UNION ALL SELECT 'readers', reader_id, 'deleted' FROM gr
UNION ALL SELECT 'borrowings', borrowing_id, 'deleted' FROM gl
UNION ALL SELECT 'books', book_id, 'set_null' FROM sn
"""


DELETE_AUTHORS_SQL = _purge_sql("1, 2", "NULL", "NULL", "NULL")
DELETE_GENRES_SQL = _purge_sql("NULL", "1", "NULL", "NULL")
DELETE_BOOKS_SQL = _purge_sql("NULL", "NULL", "1, 2", "NULL")
DELETE_READERS_SQL = _purge_sql("NULL", "NULL", "NULL", "1, 2")
CASCADE_DELETE_SQL = _purge_sql("3", "2", "10", "2")

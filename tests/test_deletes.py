"""Deletes and referential actions."""

import pytest
from conftest import canon, duck, odd_dir
from library_fixture import library

from shelfwork.operators import deletes as D
from shelfwork.operators.integrity import check_foreign_keys
from shelfwork.sources.tables import read_library

CASES = [
    (lambda lib: D.delete_loans(lib, [1, 2, 3]), D.DELETE_LOANS_SQL),
    (lambda lib: D.delete_authors(lib, [1, 2]), D.DELETE_AUTHORS_SQL),
    (lambda lib: D.delete_genres(lib, [1]), D.DELETE_GENRES_SQL),
    (lambda lib: D.delete_books(lib, [1, 2]), D.DELETE_BOOKS_SQL),
    (lambda lib: D.delete_readers(lib, [1, 2]), D.DELETE_READERS_SQL),
    (lambda lib: D.purge(lib, [3], [2], [10], [2]), D.CASCADE_DELETE_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=["loans", "authors", "genres", "books", "readers", "cascade"])
def test_changes_match_reference_sql(spark, run, sql):
    folder = odd_dir()
    lib = read_library(spark, folder)
    new, changes = run(lib)
    assert canon(changes.collect()) == canon(duck(folder).sql(sql).fetchall())
    before = {tuple(r) for r in check_foreign_keys(lib).collect()}
    after = {tuple(r) for r in check_foreign_keys(new).collect()}
    assert after <= before


def test_golden_deletes(spark):
    lib = library(spark)
    new, _ = D.delete_loans(lib, [32])
    assert sorted(r.borrowing_id for r in new.borrowings.collect()) == [101, 102, 105, 111]
    assert new.books.count() == 8
    new, changes = D.delete_authors(lib, [9])
    assert sorted((r.table, r.row_id) for r in changes.collect()) == [("authors", 9), ("books", 32), ("books", 41), ("borrowings", 106), ("borrowings", 110)]
    new, changes = D.delete_genres(lib, [5])
    assert sorted(r.book_id for r in new.books.collect() if r.genre_id is None) == [21, 22, 32, 41]
    assert new.books.count() == 8
    new, _ = D.delete_books(lib, [31])
    assert 105 not in {r.borrowing_id for r in new.borrowings.collect()}
    new, changes = D.delete_readers(lib, [5])
    assert sorted(r.row_id for r in changes.collect() if r.table == "borrowings") == [102, 105]


def test_null_keys_survive_and_deleted_wins(spark):
    books = [(1, "a", 3, 2, 1, 1, None), (2, "b", None, 2, 1, 1, None), (3, "c", 4, None, 1, 1, None)]
    loans = [(1, None, 2, None, None, False), (2, 1, None, None, None, False), (3, 2, 5, None, None, True), (4, None, None, None, None, True)]
    lib = library(spark, books=books, borrowings=loans)
    new, changes = D.purge(lib, author_ids=[3], genre_ids=[2], reader_ids=[2])
    got = sorted((r.table, r.row_id, r.action) for r in changes.collect())
    assert got == [
        ("authors", 3, "deleted"), ("books", 1, "deleted"), ("books", 2, "set_null"),
        ("borrowings", 1, "deleted"), ("borrowings", 2, "deleted"), ("genres", 2, "deleted"), ("readers", 2, "deleted"),
    ]
    assert sorted(r.book_id for r in new.books.collect()) == [2, 3]
    assert sorted(r.borrowing_id for r in new.borrowings.collect()) == [3, 4]

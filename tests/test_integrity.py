"""Integrity checks: reference SQL on stored tables, and planted violations."""

import pytest
from conftest import canon, duck, odd_dir, scale_dir
from library_fixture import library

from shelfwork.operators import integrity as I
from shelfwork.sources.tables import read_library

CASES = [
    (I.check_not_null, I.CHECK_NOT_NULL_SQL),
    (I.check_length, I.CHECK_LENGTH_SQL),
    (I.check_unique, I.CHECK_UNIQUE_SQL),
    (I.check_foreign_keys, I.CHECK_FOREIGN_KEYS_SQL),
    (I.integrity_audit, I.INTEGRITY_AUDIT_SQL),
]


@pytest.mark.parametrize("check,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_checks_match_reference_sql(spark, check, sql):
    folder = odd_dir()
    assert canon(check(read_library(spark, folder)).collect()) == canon(duck(folder).sql(sql).fetchall())


def test_clean_fixture_has_no_violations(spark):
    assert I.integrity_audit(library(spark)).count() == 0


def test_planted_violations_are_found(spark):
    long_name = "Ж" * 101
    cut_only = "Ж" * 100 + "   "
    decomposed = "ё" * 51  # 102 code points although it shows as 51 letters
    lib = library(
        spark,
        authors=[(1, long_name, None, None), (2, cut_only, None, None), (3, None, None, None), (4, "", None, "x" * 51)],
        genres=[(1, "Драма"), (2, "Драма"), (3, "Драма "), (4, decomposed)],
        books=[
            (1, "t", 1, 1, None, None, "dup"),
            (2, "t", 9, 1, None, None, "dup"),
            (3, None, None, 77, None, None, None),
            (4, "t", None, None, None, None, None),
        ],
        readers=[(1, "a", "", None, None), (2, "b", "", None, None), (3, "c", "E@x", None, None), (4, "d", "e@x", None, None)],
        borrowings=[
            (1, 1, 1, None, None, False),
            (1, 1, 1, None, None, False),
            (2, 1, 2, None, None, False),
            (3, 99, 9, None, None, None),
            (4, 4, 1, None, None, True),
            (4, 4, 1, None, None, False),
        ],
    )
    got = set(tuple(r) for r in I.integrity_audit(lib).collect())
    expected = {
        ("authors", "length", "name", 1),
        ("authors", "not_null", "name", 3),
        ("authors", "length", "country", 4),
        ("genres", "unique", "name", 1),
        ("genres", "unique", "name", 2),
        ("genres", "length", "name", 4),
        ("books", "unique", "isbn", 1),
        ("books", "unique", "isbn", 2),
        ("books", "foreign_key", "author_id", 2),
        ("books", "foreign_key", "genre_id", 3),
        ("books", "not_null", "title", 3),
        ("readers", "unique", "email", 1),
        ("readers", "unique", "email", 2),
        ("borrowings", "foreign_key", "book_id", 3),
        ("borrowings", "foreign_key", "reader_id", 3),
        ("borrowings", "unique", "borrowing_id", 4),
        ("borrowings", "single_open_loan", "book_id", 1),
        ("borrowings", "single_open_loan", "book_id", 2),
    }
    assert got == expected

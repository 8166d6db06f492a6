"""Desk workflows against the one-request-at-a-time model and hand-worked cases."""

import datetime as dt

import pytest
import sequential_model as M
from conftest import odd_dir, scale_dir
from library_fixture import library, ts

from shelfwork.plans import workflows as W
from shelfwork.schema import SPECS
from shelfwork.sources.tables import read_library, read_table

FOLDERS = [scale_dir("sf0.001"), odd_dir()]


def rows(df):
    return [r.asDict() for r in df.collect()]


def requests(spark, name, data):
    return spark.createDataFrame(data, SPECS[name].schema)


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.001", "odd"])
def test_checkout_equals_sequential(spark, folder):
    lib, reqs = read_library(spark, folder), read_table(spark, folder, "checkout_requests")
    res = W.checkout_books(lib, reqs)
    expected, new = M.checkouts(rows(lib.books), rows(lib.readers), rows(lib.borrowings), rows(reqs))
    assert {r.seq: (r.status, r.borrowing_id) for r in res.outcomes.collect()} == expected
    assert sorted(tuple(r) for r in res.new_loans.collect()) == sorted(new)


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.001", "odd"])
def test_return_equals_sequential(spark, folder):
    lib, reqs = read_library(spark, folder), read_table(spark, folder, "return_requests")
    res = W.return_books(lib, reqs)
    expected, table = M.returns(rows(lib.borrowings), rows(reqs))
    assert {r.seq: r.status for r in res.outcomes.collect()} == expected
    assert sorted(tuple(r) for r in res.borrowings.collect()) == sorted(tuple(v.values()) for v in table.values())


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.001", "odd"])
def test_signups_equal_sequential(spark, folder):
    lib, reqs = read_library(spark, folder), read_table(spark, folder, "reader_requests")
    res = W.add_readers(lib, reqs)
    expected, new = M.signups(rows(lib.readers), rows(reqs))
    assert {r.seq: (r.status, r.reader_id) for r in res.outcomes.collect()} == expected
    assert sorted(tuple(r) for r in res.new_readers.collect()) == sorted(new)


@pytest.mark.parametrize("folder", FOLDERS, ids=["sf0.001", "odd"])
def test_intake_equals_sequential(spark, folder):
    lib, reqs = read_library(spark, folder), read_table(spark, folder, "book_requests")
    res = W.add_books(lib, reqs)
    expected, authors, genres, books = M.intake(rows(lib.authors), rows(lib.genres), rows(lib.books), rows(reqs))
    assert {r.seq: (r.status, r.book_id) for r in res.outcomes.collect()} == expected
    assert sorted(tuple(r) for r in res.new_authors.collect()) == sorted(authors)
    assert sorted(tuple(r) for r in res.new_genres.collect()) == sorted(genres)
    assert sorted(tuple(r) for r in res.new_books.collect()) == sorted(books)


def test_checkout_golden(spark):
    lib = library(spark)
    reqs = requests(spark, "checkout_requests", [
        (1, ts(1), 99, 99), (2, ts(1), 21, 99), (3, ts(1), 22, 2), (4, ts(2), 21, 5), (5, ts(2), 21, 6),
    ])
    res = W.checkout_books(lib, reqs)
    got = {r.seq: (r.status, r.borrowing_id) for r in res.outcomes.collect()}
    assert got == {
        1: ("book_not_found", None), 2: ("reader_not_found", None), 3: ("already_on_loan", None),
        4: ("ok", 112), 5: ("already_on_loan", None),
    }
    assert [tuple(r) for r in res.new_loans.collect()] == [(112, 21, 5, dt.date(2027, 1, 2), None, False)]


def test_bad_reader_does_not_take_the_copy(spark):
    lib = library(spark)
    reqs = requests(spark, "checkout_requests", [(1, ts(1), 21, None), (2, ts(1), 21, -1), (3, ts(1), None, 2), (4, ts(1), 21, 2)])
    got = {r.seq: r.status for r in W.checkout_books(lib, reqs).outcomes.collect()}
    assert got == {1: "reader_not_found", 2: "reader_not_found", 3: "book_not_found", 4: "ok"}


def test_null_returned_is_neither_open_nor_returnable(spark):
    loans = [(1, 21, 2, dt.date(2024, 1, 1), None, None), (2, 30, 2, None, None, False)]
    lib = library(spark, borrowings=loans)
    co = requests(spark, "checkout_requests", [(1, ts(1), 21, 5)])
    assert W.checkout_books(lib, co).outcomes.first().status == "ok"
    rt = requests(spark, "return_requests", [(1, ts(1), 1), (2, ts(1), 2), (3, ts(2), 2), (4, ts(2), None)])
    res = W.return_books(lib, rt)
    assert {r.seq: r.status for r in res.outcomes.collect()} == {1: "no_op", 2: "ok", 3: "no_op", 4: "no_op"}
    table = {r.borrowing_id: r for r in res.borrowings.collect()}
    assert table[1].returned is None and table[2].returned is True and table[2].return_date == dt.date(2027, 1, 1)
    assert table[2].borrow_date is None


def test_return_golden(spark):
    lib = library(spark)
    rt = requests(spark, "return_requests", [(1, ts(1), 102), (2, ts(1), 102), (3, ts(1), 101), (4, ts(1), 99)])
    assert [r.status for r in W.return_books(lib, rt).outcomes.orderBy("seq").collect()] == ["ok", "no_op", "no_op", "no_op"]


def test_signup_rules(spark):
    # Names, e-mails and phones below are made up for the test.
    lib = library(spark)
    reqs = requests(spark, "reader_requests", [
        (1, ts(1), "A", "lev@example.org", None),
        (2, ts(1), "B", "LEV@example.org", None),
        (3, ts(1), None, "new@example.org", None),
        (4, ts(1), "C", "new@example.org", "1" * 21),
        (5, ts(1), "D", "new@example.org", "1" * 20 + "  "),
        (6, ts(2), "E", "new@example.org", None),
        (7, ts(2), "F", "", None),
        (8, ts(2), "G", "", None),
        (9, ts(2), "H", None, None),
        (10, ts(2), "I", None, None),
        (11, ts(2), "Ж" * 101, None, None),
    ])
    res = W.add_readers(lib, reqs)
    got = {r.seq: (r.status, r.reader_id) for r in res.outcomes.collect()}
    assert got == {
        1: ("duplicate_email", None), 2: ("ok", 10), 3: ("invalid", None), 4: ("invalid", None),
        5: ("ok", 11), 6: ("duplicate_email", None), 7: ("ok", 12), 8: ("duplicate_email", None),
        9: ("ok", 13), 10: ("ok", 14), 11: ("invalid", None),
    }
    stored = {r.reader_id: r for r in res.new_readers.collect()}
    assert stored[11].phone == "1" * 20 and stored[10].registration_date == dt.date(2027, 1, 1)


def test_intake_creates_names_only_for_ok_requests(spark):
    lib = library(spark)
    reqs = requests(spark, "book_requests", [
        (1, ts(1), "x" * 201, "Автор только здесь", "Сказка", 2000, 10),
        (2, ts(1), "Новая", "Ильдар Сафин", "Новый жанр", 2001, 11),
        (3, ts(1), "", "новый автор", "сказка", None, None),
        (4, ts(2), "Ещё", "новый автор", "Новый жанр", 2002, 12),
        (5, ts(2), "Пусто", None, "Сказка", 2003, 13),
    ])
    res = W.add_books(lib, reqs)
    got = {r.seq: (r.status, r.book_id) for r in res.outcomes.collect()}
    assert got == {1: ("invalid", None), 2: ("ok", 43), 3: ("ok", 44), 4: ("ok", 45), 5: ("invalid", None)}
    assert [tuple(r) for r in res.new_authors.collect()] == [(16, "новый автор", None, "Неизвестно")]
    assert sorted(tuple(r) for r in res.new_genres.collect()) == [(13, "Новый жанр"), (14, "сказка")]
    books = {r.book_id: r for r in res.new_books.collect()}
    assert (books[43].author_id, books[43].genre_id) == (9, 13)
    assert (books[45].author_id, books[45].genre_id, books[45].isbn) == (16, 13, None)


def test_resolve_lowest_id_among_namesakes(spark):
    authors = [(5, "Тёзка", None, None), (3, "Тёзка", None, None), (7, "Другой", None, None)]
    lib = library(spark, authors=authors)
    reqs = requests(spark, "book_requests", [
        (10, ts(1), "a", "Тёзка", "g", 1, 1), (11, ts(1), "b", "тёзка", "g", 1, 1),
        (9, ts(1), "c", "Новый", "g", 1, 1), (12, ts(1), "d", None, "g", 1, 1),
    ])
    got = {r.name: (r.author_id, r.created) for r in W.resolve_authors(lib, reqs).mapping.collect()}
    assert got == {"Тёзка": (3, False), "Новый": (8, True), "тёзка": (9, True)}


def test_resolve_genres_uses_the_plain_length(spark):
    lib = library(spark)
    reqs = requests(spark, "book_requests", [
        (5, ts(1), "a", "n", "Очерк", 1, 1), (6, ts(1), "b", "n", "очерк", 1, 1), (7, ts(1), "c", "n", "Ж" * 50, 1, 1),
        (8, ts(1), "d", "n", "Ж" * 50 + " ", 1, 1), (9, ts(1), "e", "n", None, 1, 1),
    ])
    got = {r.name: (r.genre_id, r.created) for r in W.resolve_genres(lib, reqs).mapping.collect()}
    assert got == {"Очерк": (6, False), "очерк": (13, True), "Ж" * 50: (14, True)}

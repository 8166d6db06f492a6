"""Randomised merged logs against the one-request-at-a-time model.

Small catalogs with few copies and readers make every kind of collision
common: copies asked for repeatedly, returns of loans opened earlier in the
same log (their ids are guessed from the largest stored id), repeated and
unknown returns, two open loans on one copy, and null or unknown ids.
"""

import datetime as dt

import sequential_model as M
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from library_fixture import ts

from shelfwork.plans.interleaved import interleaved_desk_log
from shelfwork.plans.workflows import checkout_books, return_books
from shelfwork.schema import SPECS
from shelfwork.sources.tables import Library

ids = st.one_of(st.none(), st.integers(min_value=1, max_value=6))


@st.composite
def desk_logs(draw):
    loans = []
    for i in range(1, draw(st.integers(0, 5)) + 1):
        returned = draw(st.sampled_from([True, False, False, None]))
        loans.append((i, draw(ids), draw(ids), dt.date(2026, 1, i), None, returned))
    events = draw(st.lists(st.tuples(st.booleans(), ids, ids, st.integers(0, 14)), min_size=1, max_size=18))
    checkouts, returns = [], []
    for seq, (is_checkout, book, reader, loan) in enumerate(events, start=1):
        when = ts(1 + seq % 7, 8 + seq % 10)
        if is_checkout:
            checkouts.append((seq, when, book, reader))
        else:
            returns.append((seq, when, None if loan == 0 else loan))
    return loans, checkouts, returns


def _library(spark, loans):
    books = [(i, f"t{i}", None, None, None, None, None) for i in range(1, 5)]
    readers = [(i, f"r{i}", None, None, None) for i in range(1, 5)]
    frame = lambda name, rows: spark.createDataFrame(rows, SPECS[name].schema)
    return Library(
        genres=frame("genres", []), authors=frame("authors", []), books=frame("books", books),
        readers=frame("readers", readers), borrowings=frame("borrowings", loans),
    )


def _rows(df):
    return [r.asDict() for r in df.collect()]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(desk_logs())
def test_random_merged_logs_equal_sequential(spark, log):
    loans, checkouts, returns = log
    lib = _library(spark, loans)
    co = spark.createDataFrame(checkouts, SPECS["checkout_requests"].schema)
    rt = spark.createDataFrame(returns, SPECS["return_requests"].schema)
    res = interleaved_desk_log(lib, co, rt)
    expected, table = M.interleaved(_rows(lib.books), _rows(lib.readers), _rows(lib.borrowings), _rows(co), _rows(rt))
    assert {r.seq: (r.kind, r.status, r.borrowing_id) for r in res.outcomes.collect()} == expected
    assert sorted(tuple(r) for r in res.borrowings.collect()) == sorted(tuple(v.values()) for v in table.values())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(desk_logs())
def test_random_single_kind_batches_equal_sequential(spark, log):
    loans, checkouts, returns = log
    lib = _library(spark, loans)
    co = spark.createDataFrame(checkouts, SPECS["checkout_requests"].schema)
    rt = spark.createDataFrame(returns, SPECS["return_requests"].schema)
    expected, _ = M.checkouts(_rows(lib.books), _rows(lib.readers), _rows(lib.borrowings), _rows(co))
    assert {r.seq: (r.status, r.borrowing_id) for r in checkout_books(lib, co).outcomes.collect()} == expected
    expected, _ = M.returns(_rows(lib.borrowings), _rows(rt))
    assert {r.seq: r.status for r in return_books(lib, rt).outcomes.collect()} == expected


# Made-up names and e-mail addresses; a few sit at or just over the length limits.
NAMES = st.sampled_from([None, "", "Анна", "анна", "Анна ", "Ж" * 100, "Ж" * 101, "Ж" * 100 + "  "])
EMAILS = st.sampled_from([None, "", "a@x", "A@x", "a@x ", "b@x", "e" * 101, "e" * 100 + " "])
GENRES = st.sampled_from([None, "Роман", "роман", "Драма ", "Новый", "G" * 51, "G" * 50 + " "])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(NAMES, EMAILS), min_size=1, max_size=12))
def test_random_signups_equal_sequential(spark, requests):
    from shelfwork.plans.workflows import add_readers

    lib = _library(spark, [])
    lib = lib.with_tables(readers=spark.createDataFrame([(3, "r", "a@x", None, None), (9, "s", "", None, None)], SPECS["readers"].schema))
    rows = [(seq, ts(1 + seq % 5), name, email, None) for seq, (name, email) in enumerate(requests, start=1)]
    reqs = spark.createDataFrame(rows, SPECS["reader_requests"].schema)
    res = add_readers(lib, reqs)
    expected, new = M.signups(_rows(lib.readers), _rows(reqs))
    assert {r.seq: (r.status, r.reader_id) for r in res.outcomes.collect()} == expected
    assert sorted(tuple(r) for r in res.new_readers.collect()) == sorted(new)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(NAMES, NAMES, GENRES), min_size=1, max_size=12))
def test_random_intake_equals_sequential(spark, requests):
    from shelfwork.plans.workflows import add_books

    lib = _library(spark, [])
    lib = lib.with_tables(
        authors=spark.createDataFrame([(4, "Анна", None, None), (2, "Анна", None, None)], SPECS["authors"].schema),
        genres=spark.createDataFrame([(1, "Роман"), (5, "Драма")], SPECS["genres"].schema),
    )
    rows = [(seq, ts(1), title, author, genre, 2000, 10) for seq, (title, author, genre) in enumerate(requests, start=1)]
    reqs = spark.createDataFrame(rows, SPECS["book_requests"].schema)
    res = add_books(lib, reqs)
    expected, authors, genres, books = M.intake(_rows(lib.authors), _rows(lib.genres), _rows(lib.books), _rows(reqs))
    assert {r.seq: (r.status, r.book_id) for r in res.outcomes.collect()} == expected
    assert sorted(tuple(r) for r in res.new_authors.collect()) == sorted(authors)
    assert sorted(tuple(r) for r in res.new_genres.collect()) == sorted(genres)
    assert sorted(tuple(r) for r in res.new_books.collect()) == sorted(books)


@st.composite
def raw_tables(draw):
    small = st.integers(1, 4)
    maybe = lambda s: st.one_of(st.none(), s)
    text = st.sampled_from([None, "", "x", "y", "Ж" * 51, "Ж" * 50 + " "])
    return {
        "genres": draw(st.lists(st.tuples(maybe(small), text), max_size=5)),
        "authors": draw(st.lists(st.tuples(maybe(small), text, st.none(), text), max_size=5)),
        "books": draw(st.lists(st.tuples(maybe(small), text, maybe(small), maybe(small), st.none(), st.none(), text), max_size=6)),
        "readers": draw(st.lists(st.tuples(maybe(small), text, text, st.none(), st.none()), max_size=5)),
        "borrowings": draw(st.lists(st.tuples(maybe(small), maybe(small), maybe(small), st.none(), st.none(), st.none()), max_size=6)),
    }


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw_tables())
def test_random_bulk_load_matches_reference_sql(spark, tables):
    import tempfile

    from conftest import canon, duck

    from shelfwork.plans.loading import BULK_LOAD_SQL, bulk_load
    from shelfwork.sources.tables import read_library, table_path

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SPECS[name].schema).coalesce(1).write.parquet(table_path(folder, name))
    for name in ("checkout_requests", "return_requests", "book_requests", "reader_requests"):
        spark.createDataFrame([], SPECS[name].schema).write.parquet(table_path(folder, name))
    _, quarantine = bulk_load(read_library(spark, folder))
    assert canon(quarantine.collect()) == canon(duck(folder).sql(BULK_LOAD_SQL).fetchall())

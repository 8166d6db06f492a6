"""Jobs end to end: the tables and outcomes that they write, read back."""

from collections import Counter

import pytest
import sequential_model as M
from conftest import canon, duck, odd_dir

from shelfwork.operators.integrity import INTEGRITY_AUDIT_SQL
from shelfwork.plans import jobs
from shelfwork.sources.store import OutputStore
from shelfwork.sources.tables import read_library, read_table

FOLDER = odd_dir()


def rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.fixture(scope="module")
def lib(spark):
    return {name: rows(getattr(read_library(spark, FOLDER), name)) for name in ("authors", "genres", "books", "readers", "borrowings")}


def log(spark, name):
    return rows(read_table(spark, FOLDER, name))


def written(spark, out, name):
    return Counter(map(tuple, OutputStore(spark, out).read(f"tables/{name}").collect()))


def with_new(old, new):
    return Counter([tuple(r.values()) for r in old] + [tuple(r) for r in new])


def test_returns(spark, scratch, lib):
    outcomes, table = M.returns(lib["borrowings"], log(spark, "return_requests"))
    assert {r.seq: r.status for r in jobs.return_books_job(spark, FOLDER, scratch).collect()} == outcomes
    assert written(spark, scratch, "borrowings") == with_new(table.values(), [])


def test_checkouts(spark, scratch, lib):
    outcomes, new = M.checkouts(lib["books"], lib["readers"], lib["borrowings"], log(spark, "checkout_requests"))
    assert {r.seq: (r.status, r.borrowing_id) for r in jobs.checkout_books_job(spark, FOLDER, scratch).collect()} == outcomes
    assert written(spark, scratch, "borrowings") == with_new(lib["borrowings"], new)


def test_sign_ups(spark, scratch, lib):
    outcomes, new = M.signups(lib["readers"], log(spark, "reader_requests"))
    assert {r.seq: (r.status, r.reader_id) for r in jobs.add_readers_job(spark, FOLDER, scratch).collect()} == outcomes
    assert written(spark, scratch, "readers") == with_new(lib["readers"], new)


def test_new_books(spark, scratch, lib):
    outcomes, *new = M.intake(lib["authors"], lib["genres"], lib["books"], log(spark, "book_requests"))
    assert {r.seq: (r.status, r.book_id) for r in jobs.add_books_job(spark, FOLDER, scratch).collect()} == outcomes
    for name, added in zip(("authors", "genres", "books"), new):
        assert written(spark, scratch, name) == with_new(lib[name], added)


@pytest.mark.parametrize("job,table,column,limit", [
    (jobs.resolve_authors_job, "authors", "author_name", 100),
    (jobs.resolve_genres_job, "genres", "genre_name", 50),
], ids=["authors", "genres"])
def test_names_offered(spark, scratch, lib, job, table, column, limit):
    key = "author_id" if table == "authors" else "genre_id"
    held, want = {}, {}
    for r in sorted(lib[table], key=lambda r: r[key]):
        held.setdefault(r["name"], r[key])
    fresh = max(held.values())
    fresh = max(fresh, *(r[key] for r in lib[table]))
    for q in sorted(log(spark, "book_requests"), key=lambda q: q["seq"]):
        name = q[column]
        if name is None or len(name) > limit or name in want:
            continue
        if name not in held:
            fresh += 1
        want[name] = (held.get(name, fresh), name not in held)
    assert {r["name"]: (r[key], r.created) for r in job(spark, FOLDER, scratch).collect()} == want
    ids = Counter((r[0], r[1]) for r in OutputStore(spark, scratch).read(f"tables/{table}").select(key, "name").collect())
    assert ids == Counter([(r[key], r["name"]) for r in lib[table]] + [(i, n) for n, (i, created) in want.items() if created])


def test_appended_loans(spark, scratch, lib):
    books, readers = ({r[k] for r in lib[t]} | {None} for t, k in (("books", "book_id"), ("readers", "reader_id")))
    requests = {q["seq"]: q for q in log(spark, "checkout_requests")}
    first = max(r["borrowing_id"] for r in lib["borrowings"]) + 1
    want = [
        (i, q["book_id"], q["reader_id"], M._utc_day(q["requested_at"]), None, False)
        for i, (_, q) in enumerate(sorted(requests.items()), first) if q["book_id"] in books and q["reader_id"] in readers
    ]
    assert sorted(map(tuple, jobs.incremental_append_job(spark, FOLDER, scratch).collect())) == want
    assert written(spark, scratch, "borrowings") == with_new(lib["borrowings"], want)


def test_audit(spark, scratch):
    found = jobs.integrity_audit_job(spark, FOLDER, scratch).collect()
    assert canon(found) == canon(duck(FOLDER).sql(INTEGRITY_AUDIT_SQL).fetchall())


@pytest.mark.parametrize("job", [
    jobs.delete_loans_job, jobs.delete_authors_job, jobs.delete_genres_job, jobs.delete_books_job, jobs.delete_readers_job, jobs.cascade_delete_job,
], ids=lambda j: j.__name__)
def test_deletes_write_what_is_left(spark, scratch, lib, job):
    changes = job(spark, FOLDER, scratch).collect()
    assert changes
    store = OutputStore(spark, scratch)
    for name in {r.table for r in changes}:
        key = next(iter(lib[name][0]))
        gone = {r.row_id for r in changes if r.table == name and r.action == "deleted"}
        cleared = {r.row_id for r in changes if r.table == name and r.action != "deleted"}
        left = {tuple((None if c == "genre_id" and name == "books" and r[key] in cleared else v) for c, v in r.items()) for r in lib[name] if r[key] not in gone}
        assert set(map(tuple, store.read(f"tables/{name}").collect())) == left

"""Persisted jobs: chained desk batches, resumed reruns and write-once outputs."""

import sequential_model as M
from conftest import scale_dir

from shelfwork.plans import jobs
from shelfwork.sources.store import OutputStore
from shelfwork.sources.tables import read_library, read_table

FOLDER = scale_dir("sf0.001")


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_desk_day_run_equals_chained_sequential_batches(spark, scratch):
    got = {r.seq: (r.kind, r.status, r.new_id) for r in jobs.desk_day_run(spark, FOLDER, out=scratch).collect()}
    lib = read_library(spark, FOLDER)
    log = lambda name: rows(read_table(spark, FOLDER, name))
    returned, table = M.returns(rows(lib.borrowings), log("return_requests"))
    loans = list(table.values())
    checked, new_loans = M.checkouts(rows(lib.books), rows(lib.readers), loans, log("checkout_requests"))
    signed, new_readers = M.signups(rows(lib.readers), log("reader_requests"))
    booked, *_ = M.intake(rows(lib.authors), rows(lib.genres), rows(lib.books), log("book_requests"))
    expected = {s: ("return", v, None) for s, v in returned.items()}
    expected.update({s: ("checkout", *v) for s, v in checked.items()})
    expected.update({s: ("reader", *v) for s, v in signed.items()})
    expected.update({s: ("book", *v) for s, v in booked.items()})
    assert got == expected
    first_new = min(v[1] for v in checked.values() if v[0] == "ok")
    assert first_new == max(l["borrowing_id"] for l in loans) + 1


def test_rerun_reuses_committed_steps(spark, scratch):
    first = sorted(tuple(r) for r in jobs.checkout_books_job(spark, FOLDER, out=scratch).collect())
    store = OutputStore(spark, scratch)
    before = store.committed_path("tables/borrowings")
    again = sorted(tuple(r) for r in jobs.checkout_books_job(spark, FOLDER, out=scratch).collect())
    assert first == again and store.committed_path("tables/borrowings") == before


def test_resume_after_partial_desk_run(spark, scratch):
    full = sorted(tuple(r) for r in jobs.desk_day_run(spark, FOLDER, out=f"{scratch}/a").collect())
    # A run stopped after its first two batches: copy only their committed outputs.
    store_a = OutputStore(spark, f"{scratch}/a")
    store_b = OutputStore(spark, f"{scratch}/b")
    for name in ("batch0/tables/borrowings", "batch0/outcomes", "batch1/new_loans", "batch1/tables/borrowings", "batch1/outcomes"):
        store_b.write(name, store_a.read(name))
    resumed = sorted(tuple(r) for r in jobs.desk_day_run(spark, FOLDER, out=f"{scratch}/b").collect())
    assert resumed == full


def test_table_sink_refuses_existing_folder(spark, scratch):
    out = f"{scratch}/catalog"
    assert jobs.table_sink(spark, FOLDER, out).count() > 0
    try:
        jobs.table_sink(spark, FOLDER, out)
        raised = False
    except Exception:
        raised = True
    assert raised


def test_table_scan_counts_every_row(spark):
    from conftest import canon, duck, odd_dir

    folder = odd_dir()
    assert canon(jobs.table_scan(spark, folder).collect()) == canon(duck(folder).sql(jobs.TABLE_SCAN_SQL).fetchall())


def test_bulk_load_matches_reference_sql(spark, scratch):
    from conftest import canon, duck, odd_dir

    from shelfwork.plans.loading import BULK_LOAD_SQL

    folder = odd_dir()
    got = jobs.bulk_load_job(spark, folder, out=scratch).collect()
    assert canon(got) == canon(duck(folder).sql(BULK_LOAD_SQL).fetchall())


def test_desk_day_run_matches_reference_sql(spark, scratch):
    from conftest import canon, duck, odd_dir

    folder = odd_dir()
    got = jobs.desk_day_run(spark, folder, out=scratch).collect()
    assert canon(got) == canon(duck(folder).sql(jobs.DESK_DAY_RUN_SQL).fetchall())

"""The history of closed loans by month of return."""

import pytest
from conftest import canon, duck, odd_dir, scale_dir

from shelfwork.plans import archive, jobs
from shelfwork.sources.store import OutputStore
from shelfwork.sources.tables import read_library, read_table


@pytest.mark.parametrize("folder", [scale_dir("sf0.001"), odd_dir()], ids=["sf0.001", "odd"])
def test_returned_loans_move_to_their_month_once(spark, folder, scratch):
    got = jobs.archive_loans_job(spark, folder, scratch).collect()
    assert canon(got) == canon(duck(folder).sql(archive.ARCHIVE_SQL).fetchall())
    store = OutputStore(spark, scratch)
    ids = lambda df: [r.borrowing_id for r in df.select("borrowing_id").collect()]
    closed, current = ids(archive.history(store, 1)), ids(store.read("current/1"))
    assert sorted(closed + current) == sorted(set(ids(read_library(spark, folder).borrowings)))
    written = {r.month for r in store.read("history/1").select("month").distinct().collect()}
    assert written == {r.month for r in got if r.added}  # the other months are left as they were

    again = jobs.archive_loans_job(spark, folder, scratch, batch=2).collect()
    assert sum(r.added for r in again) == 0
    assert {r.month: r.loans for r in again} == {r.month: r.loans for r in got}


@pytest.mark.parametrize("step", ["history/1", "current/1"])
def test_a_stopped_run_goes_on_where_it_was(spark, scratch, step, monkeypatch):
    folder, write = scale_dir("sf0.001"), OutputStore.write

    def stopping(self, name, *rest, **options):
        if name == step:
            raise InterruptedError(name)
        return write(self, name, *rest, **options)

    monkeypatch.setattr(OutputStore, "write", stopping)
    with pytest.raises(InterruptedError):
        jobs.archive_loans_job(spark, folder, scratch)
    monkeypatch.undo()
    got = jobs.archive_loans_job(spark, folder, scratch).collect()
    assert canon(got) == canon(duck(folder).sql(archive.ARCHIVE_SQL).fetchall())


def test_a_month_is_read_from_the_last_batch_that_holds_it(spark, scratch):
    folder = scale_dir("sf0.001")
    lib, requests = read_library(spark, folder), read_table(spark, folder, "return_requests")
    store = OutputStore(spark, scratch)
    archive.start_history(store, lib.borrowings)
    parts = [requests.where("borrowing_id % 2 = 0"), requests.where("borrowing_id % 2 = 1")]
    added = [sum(r.added for r in archive.archive_returns(store, lib, p, k + 1).collect()) for k, p in enumerate(parts)]
    assert all(added)
    history = archive.history(store, 2)
    assert history.count() == history.select("borrowing_id").distinct().count() == archive.history(store, 0).count() + sum(added)

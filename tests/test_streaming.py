"""Streaming desk jobs equal their batch jobs, across stops, restarts and redeliveries."""

from pathlib import Path

import pytest
from conftest import scale_dir
from pyspark.sql import functions as F

from shelfwork.plans import traffic as T
from shelfwork.plans import workflows as W
from shelfwork.plans.interleaved import interleaved_desk_log
from shelfwork.plans.reports import open_loans
from shelfwork.schema import SPECS
from shelfwork.sources.tables import read_library, read_table
from shelfwork.streaming import desk as S

FOLDER = scale_dir("sf0.001")


def _arrive(df, folder, start, stop, parts=3):
    """Write slices start..stop-1 of ``df`` cut by seq, each as one arriving file.

    Each later slice also carries a second delivery of some requests of the
    slice before it, so duplicates cross micro-batches.
    """
    bounds = df.agg(F.percentile_approx("seq", [i / parts for i in range(1, parts)], 1000)).first()[0]
    edges = [None, *bounds, None]
    for i in range(start, stop):
        lo, hi = edges[i], edges[i + 1]
        cut = df.where((F.col("seq") >= lo) if lo is not None else F.lit(True)).where((F.col("seq") < hi) if hi is not None else F.lit(True))
        if i > 0:
            prev_lo = edges[i - 1]
            prev = df.where((F.col("seq") >= prev_lo) if prev_lo is not None else F.lit(True)).where(F.col("seq") < lo)
            cut = cut.unionByName(prev.where(F.col("seq") % 5 == 0))
        cut.coalesce(1).write.parquet(f"{folder}/part-{i}")


def _run_in_two_goes(df, scratch, run):
    source = f"{scratch}/in"
    _arrive(df, source, 0, 1)
    run(f"{source}/part-*", f"{scratch}/job")
    _arrive(df, source, 1, 3)
    return run(f"{source}/part-*", f"{scratch}/job")


@pytest.mark.parametrize("log,stream,batch,key", [
    ("checkout_requests", S.checkout_stream, lambda lib, r: W.checkout_books(lib, r).outcomes, "borrowing_id"),
    ("return_requests", S.return_stream, lambda lib, r: W.return_books(lib, r).outcomes, None),
    ("reader_requests", S.signup_stream, lambda lib, r: W.add_readers(lib, r).outcomes, "reader_id"),
    ("book_requests", S.book_intake_stream, lambda lib, r: W.add_books(lib, r).outcomes, "book_id"),
], ids=["checkout", "return", "signup", "intake"])
def test_stream_equals_batch(spark, scratch, log, stream, batch, key):
    reqs = read_table(spark, FOLDER, log)
    got = _run_in_two_goes(reqs, scratch, lambda src, out: stream(spark, FOLDER, src, out))
    expected = batch(read_library(spark, FOLDER), reqs)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_rerun_after_finish_changes_nothing(spark, scratch):
    reqs = read_table(spark, FOLDER, "checkout_requests")
    source = f"{scratch}/in"
    _arrive(reqs, source, 0, 3)
    first = sorted(tuple(r) for r in S.checkout_stream(spark, FOLDER, f"{source}/part-*", f"{scratch}/job").collect())
    again = sorted(tuple(r) for r in S.checkout_stream(spark, FOLDER, f"{source}/part-*", f"{scratch}/job").collect())
    assert first == again
    job = S.CheckoutStream(spark, FOLDER, f"{scratch}/job")
    loans = job.table("borrowings")
    assert loans.groupBy("borrowing_id").count().where("count > 1").join(
        read_table(spark, FOLDER, "borrowings").select("borrowing_id").distinct(), "borrowing_id", "left_anti"
    ).count() == 0


def test_open_loans_live_equals_merged_batch(spark, scratch):
    co = read_table(spark, FOLDER, "checkout_requests")
    rt = read_table(spark, FOLDER, "return_requests")
    merged = co.select(F.lit("checkout").alias("kind"), "seq", "requested_at", "book_id", "reader_id", F.lit(None).cast("bigint").alias("borrowing_id")).unionByName(
        rt.select(F.lit("return").alias("kind"), "seq", "requested_at", F.lit(None).cast("bigint").alias("book_id"), F.lit(None).cast("bigint").alias("reader_id"), "borrowing_id")
    )
    got = _run_in_two_goes(merged, scratch, lambda src, out: S.open_loans_live(spark, FOLDER, src, out))
    lib = read_library(spark, FOLDER)
    res = interleaved_desk_log(lib, co, rt)
    expected = open_loans(lib.with_tables(borrowings=res.borrowings))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_traffic_stream_equals_batch(spark, scratch):
    logs = {name: read_table(spark, FOLDER, name) for name in T.LOG_KINDS}
    merged = None
    for name, df in logs.items():
        part = df.select(F.lit(T.LOG_KINDS[name]).alias("kind"), "seq", "requested_at")
        merged = part if merged is None else merged.unionByName(part)
    got = _run_in_two_goes(merged, scratch, lambda src, out: S.desk_traffic_windows(spark, FOLDER, src, out))
    expected = T.desk_traffic_windows(logs)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_many_batches_and_a_stop_within_a_commit(spark, scratch, monkeypatch):
    reqs = read_table(spark, FOLDER, "checkout_requests")
    _arrive(reqs, f"{scratch}/in", 0, 6, parts=6)
    write = S.OutputStore.write

    def stop_once(store, name, df):
        if name == f"{S._folder(3)}/totals":
            monkeypatch.setattr(S.OutputStore, "write", write)
            raise RuntimeError("stopped")
        return write(store, name, df)

    monkeypatch.setattr(S.OutputStore, "write", stop_once)
    with pytest.raises(Exception, match="stopped"):
        S.checkout_stream(spark, FOLDER, f"{scratch}/in/part-*", f"{scratch}/job")
    got = S.checkout_stream(spark, FOLDER, f"{scratch}/in/part-*", f"{scratch}/job")
    expected = W.checkout_books(read_library(spark, FOLDER), reqs)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.outcomes.collect())
    added = S.CheckoutStream(spark, FOLDER, f"{scratch}/job").added("new_borrowings", SPECS["borrowings"].schema)
    assert sorted(map(str, added.collect())) == sorted(map(str, expected.new_loans.collect()))


@pytest.mark.parametrize("log,stream", [("checkout_requests", S.checkout_stream), ("return_requests", S.return_stream)])
def test_requests_keep_no_state_of_their_own(spark, scratch, log, stream):
    _arrive(read_table(spark, FOLDER, log), f"{scratch}/in", 0, 1)
    assert stream(spark, FOLDER, f"{scratch}/in/part-*", f"{scratch}/job").count() > 0
    assert not any(Path(scratch, "job/checkpoint").glob("state/*"))


def test_requests_out_of_order_are_refused(spark, scratch):
    reqs = read_table(spark, FOLDER, "return_requests")
    middle = reqs.agg(F.percentile_approx("seq", 0.5)).first()[0]
    reqs.where(F.col("seq") > middle).coalesce(1).write.parquet(f"{scratch}/in/part-0")
    S.return_stream(spark, FOLDER, f"{scratch}/in/part-*", f"{scratch}/job")
    reqs.where(F.col("seq") <= middle).coalesce(1).write.parquet(f"{scratch}/in/part-1")
    with pytest.raises(Exception, match="seq order"):
        S.return_stream(spark, FOLDER, f"{scratch}/in/part-*", f"{scratch}/job")

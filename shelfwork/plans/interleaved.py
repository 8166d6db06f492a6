"""Checkouts and returns handled together in one seq order.

When both logs are merged, a return can free a copy for a later checkout, and a
return can name a loan that a checkout earlier in the same log opened. The
result must equal handling the merged log one request at a time.

This is a set computation instead of a loop over requests, because two things hold:

* A copy is free from some moment on (the start, or when its last open loan is closed), and
  the first valid checkout after it is ok, whatever happens elsewhere. So ok checkouts are
  only ever added: one per copy at first, and one more each time a return of a new loan is
  known to free its copy.

* New loans are numbered in the order of their checkouts. An added checkout shifts the
  numbers behind it, and with them the loans that later returns name, but nothing before it.

Each round numbers the ok checkouts that aren't settled yet, looks up the loans that returns
name, and finds the checkouts that these returns would make ok. All before the earliest such
checkout is final: the numbers given there, and the returns of those loans. The next round
starts from that point, so settled work is never done again. Every round but the last settles
one return at least, and usually a great many.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.text import utc_date
from shelfwork.operators.relational import dense_ids, flag_in, materialize, max_key, one_copy, union_all
from shelfwork.plans.workflows import close_loans, open_loans_of
from shelfwork.schema import BORROWINGS, CHECKOUT_REQUESTS, RETURN_REQUESTS
from shelfwork.sources.tables import Library, conform

#: Requests for one copy are dealt to so many tasks.
COPY_PARTS = 16
#: Results of so many rounds are stored as one.
MERGE_ROUNDS = 16


@dataclass(frozen=True)
class InterleavedResult:
    outcomes: DataFrame  # kind, seq, status, borrowing_id
    opened: DataFrame  # loans opened by ok checkouts (borrowings rows, still open)
    closes: DataFrame  # borrowing_id, return_date of every loan closed by the log
    borrowings: DataFrame  # the loan table after the whole log
    rounds: int  # times that unsettled checkouts were numbered


def _new_loans(valid: DataFrame, first: DataFrame, returns: DataFrame, last_id: int) -> tuple[DataFrame, DataFrame, int]:
    """Loans opened by the log, those of them that it closes, and the rounds needed.

    ``valid`` (seq, book_id) are checkouts of a known copy by a known reader, ``first`` those
    of them that are ok without any return of a new loan, at most one per copy. ``returns``
    (seq, requested_at, borrowing_id) name loans above ``last_id``. The results have columns
    (borrowing_id, seq, book_id) and (borrowing_id, close_seq, close_at).
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1)))
    asked = valid.select(F.col("seq").alias("next_seq"), F.col("book_id").alias("_copy"), F.pmod("seq", F.lit(COPY_PARTS)).cast("int").alias("_part"))
    opened, closed, waiting, rounds = [], [], first, 0
    while True:
        rounds += 1
        numbered = dense_ids(waiting, "seq", last_id, "borrowing_id")
        ends = (
            returns.select("borrowing_id", F.col("seq").alias("close_seq"), "requested_at")
            .join(numbered, "borrowing_id")
            .where(F.col("close_seq") > F.col("seq"))
            .groupBy("borrowing_id", "seq", "book_id")
            .agg(F.min(F.struct("close_seq", "requested_at")).alias("end"))
            .select("borrowing_id", "seq", "book_id", "end.close_seq", F.col("end.requested_at").alias("close_at"), parts.alias("part"))
        )
        frees = (F.col("_copy") == F.col("book_id")) & (F.col("_part") == F.col("part")) & (F.col("next_seq") > F.col("close_seq"))
        ends = materialize(
            ends.join(asked, frees, "left")
            .groupBy("borrowing_id", "seq", "book_id", "close_seq", "close_at")
            .agg(F.min("next_seq").alias("next_seq"))
        )
        horizon = ends.agg(F.min("next_seq")).first()[0]
        if horizon is None:
            return union_all([*opened, numbered]), union_all([*closed, ends]).select("borrowing_id", "close_seq", "close_at"), rounds
        settled, sure = numbered.where(F.col("seq") < horizon), ends.where(F.col("seq") < horizon)
        opened.append(settled)
        closed.append(sure)
        last_id = settled.agg(F.max("borrowing_id")).first()[0]
        added = sure.where(F.col("next_seq").isNotNull()).select(F.col("next_seq").alias("seq"), "book_id")
        waiting = numbered.where(F.col("seq") >= horizon).select("seq", "book_id").unionByName(added)
        if rounds % MERGE_ROUNDS == 0:  # keeps the plan of the result short
            opened, closed = [materialize(union_all(opened))], [materialize(union_all(closed))]


def interleaved_desk_log(
    lib: Library,
    checkout_requests: DataFrame,
    return_requests: DataFrame,
    start_after: int | None = None,
) -> InterleavedResult:
    """Apply checkout and return requests together in ascending seq order.

    New loans are numbered after ``start_after`` (default: the largest loan id
    of ``lib``); a caller whose table holds only the open loans passes the
    largest id ever given.
    """
    loans = one_copy(lib.borrowings, BORROWINGS)
    first_new = max_key(loans, "borrowing_id") if start_after is None else start_after

    # Checkouts: validity never changes during the log.
    co = one_copy(checkout_requests, CHECKOUT_REQUESTS).select("seq", "requested_at", "book_id", "reader_id")
    co = flag_in(co, lib.books.select("book_id"), "book_id", "_book")
    co = materialize(flag_in(co, lib.readers.select("reader_id"), "reader_id", "_reader"))
    valid = materialize(co.where(F.col("_book") & F.col("_reader")).select("seq", "book_id"))

    # Returns of loans that existed before the log: the first one closes an open loan.
    rt = materialize(one_copy(return_requests, RETURN_REQUESTS).select("seq", "requested_at", "borrowing_id"))
    open_now = open_loans_of(loans).select("borrowing_id", "book_id")
    old_closes = materialize(
        rt.join(open_now.select("borrowing_id"), "borrowing_id", "left_semi")
        .groupBy("borrowing_id")
        .agg(F.min(F.struct("seq", "requested_at")).alias("_c"))
        .select("borrowing_id", F.col("_c.seq").alias("seq"), utc_date(F.col("_c.requested_at")).alias("return_date"))
    )

    # When each copy is first free: after its last open loan closes; never if one stays open.
    held = open_now.where(F.col("book_id").isNotNull()).join(old_closes.select("borrowing_id", F.col("seq").alias("_closed_at")), "borrowing_id", "left")
    blocked = held.groupBy("book_id").agg(
        F.max("_closed_at").alias("_last"), F.max(F.col("_closed_at").isNull().cast("int")).alias("_never")
    )
    free = valid.join(blocked, "book_id", "left").where(F.col("_last").isNull() & F.col("_never").isNull() | (F.col("_never") == 0) & (F.col("seq") > F.col("_last")))
    first = free.groupBy("book_id").agg(F.min("seq").alias("seq"))

    # Returns that name ids above every existing loan may close loans opened in the log.
    new_refs = materialize(rt.where(F.col("borrowing_id") > F.lit(first_new)))
    numbered, closes_by_id, rounds = _new_loans(valid, first, new_refs, first_new)
    numbered = numbered.select("seq", "borrowing_id")

    # Outcomes of checkouts.
    co_out = co.join(numbered, "seq", "left").select(
        F.lit("checkout").alias("kind"),
        "seq",
        F.when(~F.col("_book"), F.lit("book_not_found"))
        .when(~F.col("_reader"), F.lit("reader_not_found"))
        .when(F.col("borrowing_id").isNull(), F.lit("already_on_loan"))
        .otherwise(F.lit("ok"))
        .alias("status"),
        "borrowing_id",
    )
    # Outcomes of returns: ok when the request is the one that closed its loan.
    closed = old_closes.select("seq", "borrowing_id").unionByName(closes_by_id.select(F.col("close_seq").alias("seq"), "borrowing_id"))
    rt_out = rt.select("seq").join(closed, "seq", "left").select(
        F.lit("return").alias("kind"),
        "seq",
        F.when(F.col("borrowing_id").isNotNull(), F.lit("ok")).otherwise(F.lit("no_op")).alias("status"),
        "borrowing_id",
    )

    opened = numbered.join(co.select("seq", "requested_at", "book_id", "reader_id"), "seq").select(
        "borrowing_id",
        "book_id",
        "reader_id",
        utc_date(F.col("requested_at")).alias("borrow_date"),
        F.lit(None).cast("date").alias("return_date"),
        F.lit(False).alias("returned"),
    )
    all_closes = old_closes.select("borrowing_id", "return_date").unionByName(
        closes_by_id.select("borrowing_id", utc_date(F.col("close_at")).alias("return_date"))
    )
    opened = conform(opened, BORROWINGS)
    table = close_loans(loans.unionByName(opened), all_closes)
    return InterleavedResult(co_out.unionByName(rt_out), opened, all_closes, table, rounds)

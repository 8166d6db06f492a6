"""The merged checkout-and-return log against the one-request-at-a-time model."""

import datetime as dt

import pytest
import sequential_model as M
from conftest import odd_dir, scale_dir
from library_fixture import library, ts

from shelfwork.plans.interleaved import interleaved_desk_log
from shelfwork.schema import SPECS
from shelfwork.sources.tables import read_library, read_table


def rows(df):
    return [r.asDict() for r in df.collect()]


def check(lib, co, rt):
    res = interleaved_desk_log(lib, co, rt)
    expected, table = M.interleaved(rows(lib.books), rows(lib.readers), rows(lib.borrowings), rows(co), rows(rt))
    assert {r.seq: (r.kind, r.status, r.borrowing_id) for r in res.outcomes.collect()} == expected
    assert sorted(tuple(r) for r in res.borrowings.collect()) == sorted(tuple(v.values()) for v in table.values())
    return res


@pytest.mark.parametrize("folder", [scale_dir("sf0.001"), odd_dir()], ids=["sf0.001", "odd"])
def test_stored_logs_equal_sequential(spark, folder):
    lib = read_library(spark, folder)
    check(lib, read_table(spark, folder, "checkout_requests"), read_table(spark, folder, "return_requests"))


def test_returns_of_loans_opened_in_the_log_shift_later_ids(spark):
    lib = library(spark)
    co = spark.createDataFrame(
        [
            (1, ts(1), 21, 2),   # ok -> loan 112
            (3, ts(1), 21, 5),   # copy out -> already_on_loan
            (4, ts(1), 30, 5),   # ok -> loan 113
            (6, ts(2), 21, 6),   # copy 21 freed by seq 5 -> loan 114
            (8, ts(2), 22, 2),   # copy 22 freed by seq 7 -> loan 115
            (10, ts(3), 21, 9),  # copy 21 freed again by seq 9 -> loan 116
            (12, ts(3), 30, 2),  # copy 30 still out (loan 113 returned only at 14)
        ],
        SPECS["checkout_requests"].schema,
    )
    rt = spark.createDataFrame(
        [
            (2, ts(1), 113),   # names a loan not opened yet -> no_op
            (5, ts(1), 112),   # closes loan 112 (opened at seq 1)
            (7, ts(2), 102),   # closes existing loan 102 (copy 22)
            (9, ts(2), 114),   # closes loan 114
            (11, ts(3), 112),  # loan 112 already closed -> no_op
            (13, ts(3), 116),  # closes loan 116
            (14, ts(4), 113),  # closes loan 113
            (15, ts(4), 999),  # unknown -> no_op
        ],
        SPECS["return_requests"].schema,
    )
    res = check(lib, co, rt)
    assert res.rounds >= 2


def test_copies_with_two_open_loans_wait_for_both(spark):
    loans = [(1, 21, 2, dt.date(2024, 1, 1), None, False), (2, 21, 5, dt.date(2024, 1, 2), None, False)]
    lib = library(spark, borrowings=loans)
    co = spark.createDataFrame([(2, ts(1), 21, 6), (4, ts(1), 21, 6)], SPECS["checkout_requests"].schema)
    rt = spark.createDataFrame([(1, ts(1), 1), (3, ts(1), 2)], SPECS["return_requests"].schema)
    res = check(lib, co, rt)
    assert {r.seq: r.status for r in res.outcomes.collect()} == {1: "ok", 2: "already_on_loan", 3: "ok", 4: "ok"}


@pytest.mark.parametrize("returns", [8, 20])
def test_rounds_follow_the_returns_that_shift_ids(spark, returns):
    """One copy borrowed and returned in turn, while every return names the loan just opened."""
    lib = library(spark)
    co = [(4 * k + 1, ts(1), 21, 2) for k in range(returns + 1)] + [(4 * k + 3, ts(1), 22 + k, 5) for k in range(8)]
    rt = [(4 * k + 2, ts(2), 112 + k) for k in range(returns)]
    res = check(lib, spark.createDataFrame(co, SPECS["checkout_requests"].schema), spark.createDataFrame(rt, SPECS["return_requests"].schema))
    assert res.rounds <= returns + 1

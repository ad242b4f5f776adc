"""The month-end trend of hand-worked loans, made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from parbook.plans.portfolio import portfolio_trend_month_end
from parbook.schemas import LANDED_SCHEMAS


def _table(spark, name, rows):
    width = len(LANDED_SCHEMAS[name])
    return spark.createDataFrame([(*r, *[None] * (width - len(r))) for r in rows], LANDED_SCHEMAS[name])


def _trend(spark):
    return portfolio_trend_month_end(
        _table(spark, "borrowers", [("B1", "Lagos", "", "", "")]),
        # L1 is there twice, so its report row is too.
        _table(spark, "loans", [("B1", "L1"), ("B1", "L1"), ("B1", "L2")]),
        # L2 has a plan without dates, so nothing of it is ever due.
        _table(spark, "payment_schedules", [("L1", "S1", "2022-01-10", 100.0), ("L1", "S2", "2022-02-28", 100.0), ("L2", "S3", None, 7.0), ("L9", "S4", "2022-01-01", 1.0)]),
        _table(spark, "loan_payments", [("L1", "P1", "1/15/2022", 60.0), ("L2", "P2", "1/5/2022", 7.0)]),
        dt.date(2022, 1, 1),
        dt.date(2022, 3, 1),
    )


def test_figures_of_each_month_end(spark):
    # The first instalment was paid 5 days late, which counts for both report rows.
    rows = sorted(tuple(r) for r in _trend(spark).collect())
    money = Decimal
    assert rows == [
        (dt.date(2022, 1, 31), 0, money(80), money(200), money(120), 10),
        # Due on the month end itself: the loan is past due, but the instalment is not yet counted.
        (dt.date(2022, 2, 28), 2, money(80), money(200), money(120), 10),
        (dt.date(2022, 3, 31), 2, None, money(400), money(120), 10),
    ]


def test_ledger_is_shuffled_by_day_and_by_loan_only(spark):
    plan = _trend(spark)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") == 0
    assert plan.count("hashpartitioning(loan_id") <= 4

"""Hand-worked loans: periods in arrears, moves between buckets, and the forecast's sight of later payments."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parbook.plans import arrears, jobs
from parbook.schemas import LOAN_PAYMENTS_SCHEMA, PAYMENT_SCHEDULES_SCHEMA
from tests.conftest import tables

TODAY = dt.date(2022, 6, 30)


def _book(spark, schedules, payments):
    """Loans made up for the test, as (loan, ISO due date, amount) and (loan, month/day/year, amount)."""
    due = [(loan, f"s{i}", day, amount) for i, (loan, day, amount) in enumerate(schedules)]
    paid = [(loan, f"p{i}", day, amount) for i, (loan, day, amount) in enumerate(payments)]
    return spark.createDataFrame(due, PAYMENT_SCHEDULES_SCHEMA), spark.createDataFrame(paid, LOAN_PAYMENTS_SCHEMA)


def _periods(spark, schedules, payments):
    found = arrears.arrears_periods(*_book(spark, schedules, payments), TODAY)
    return sorted((r.loan_id, str(r.first_day), r.days, float(r.peak_owed), float(r.last_owed), r.open) for r in found.collect())


def test_prepayment_and_a_debt_that_opens_again(spark):
    found = _periods(
        spark,
        [("A", "2022-02-10", 100.0), ("A", "2022-03-10", 100.0), ("A", "2022-04-10", 100.0), ("A", "2022-07-10", 100.0)],
        # Five days late with 50 too much, the rest of March's in time, April's ahead; then all of it taken back.
        [("A", "2/15/2022", 150.0), ("A", "3/10/2022", 50.0), ("A", "3/20/2022", 100.0), ("A", "6/1/2022", -100.0)],
    )
    assert found == [("A", "2022-02-10", 5, 100.0, 100.0, False), ("A", "2022-06-01", 29, 100.0, 100.0, True)]


def test_periods_of_odd_rows(spark):
    found = _periods(
        spark,
        # Repeated rows count twice; a null amount counts 0; undated and future instalments owe nothing yet.
        [("B", "2022-06-01", 10.0), ("B", "2022-06-01", 10.0), ("B", "2022-06-05", None), ("C", None, 5.0), (None, "2022-01-01", 9.0), ("D", "2022-06-30", 7.0)],
        # C has a plan without dates and a reversed payment; E has no plan at all.
        [("B", "6/3/2022", 15.0), ("C", "6/29/2022", -1.0), ("E", "6/1/2022", -9.0), ("B", None, 100.0)],
    )
    assert found == [("B", "2022-06-01", 29, 20.0, 5.0, True), ("C", "2022-06-29", 1, 1.0, 1.0, True)]


def test_moves_between_buckets(spark):
    schedules, payments = _book(
        spark,
        [("A", "2022-01-10", 100.0), ("A", "2022-02-10", 100.0), ("A", "2022-03-10", 100.0), ("B", "2022-01-31", 10.0), ("C", "2022-01-01", 5.0)],
        [("A", "2/1/2022", 100.0), ("A", "3/31/2022", 200.0), ("C", "1/1/2022", 5.0)],
    )
    rows = arrears.arrears_roll_rates(schedules, payments, dt.date(2022, 1, 31), dt.date(2022, 3, 31)).collect()
    found = sorted((str(r.month_end), r.from_bucket, r.to_bucket, r.loans, r.amount_owed) for r in rows)
    assert found == [
        # A owes January's for 21 days, then February's for 18; B's first instalment is not before January's end; C is finished.
        ("2022-01-31", "1-30", "1-30", 1, Decimal("100.00")),
        ("2022-02-28", "1-30", "31-60", 2, Decimal("110.00")),
        # What A paid on 31 March counts from the day after, and finishes it.
        ("2022-03-31", "31-60", "61-90", 1, Decimal("10.00")),
        ("2022-03-31", "31-60", "current", 1, Decimal("200.00")),
    ]


def test_days_of_a_loan_are_sorted_once(spark):
    """One sort by day and one by amount; each more would hold all rows of a task again."""
    days = arrears.balance_days(*_book(spark, [("A", "2022-01-10", 100.0)], [("A", "2/1/2022", 100.0)]))
    plan = arrears.loan_states(days, [TODAY])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 2


def test_a_larger_book_makes_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(arrears, "ROWS_PER_TASK", 10)
    loans = [f"L{i}" for i in range(40)]
    book = _book(spark, [(loan, "2022-01-10", 100.0) for loan in loans], [(loan, "2/1/2022", 100.0) for loan in loans])
    days = arrears.balance_days(*book)
    assert days.rdd.getNumPartitions() == 8
    parts = days.select("loan_id", F.spark_partition_id().alias("part")).groupBy("loan_id").agg(F.count_distinct("part").alias("parts"))
    assert [r.parts for r in parts.collect()] == [1] * 40


def _failing(spark, data, day):
    b = jobs.LoanBook.read(spark, tables(data))
    states = arrears.loan_states(arrears.balance_days(b.payment_schedules, b.loan_payments), [day])
    return {r.loan_id for r in states.where("days_behind > 30").collect()}


def test_forecast_ranks_loans_and_hits_the_average(spark):
    rows = jobs.arrears_forecast(spark, tables("sf0.1")).collect()
    failing = _failing(spark, "sf0.1", jobs.FORECAST_DAY)
    bad = [r.risk for r in rows if r.loan_id in failing]
    good = [r.risk for r in rows if r.loan_id not in failing]
    assert len(rows) > 200 and all(0 <= r.risk <= 1 and r.days_behind <= 30 for r in rows)
    ranked = sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(bad) * len(good))
    assert ranked >= 0.75
    assert abs(sum(bad + good) / len(rows) - len(bad) / len(rows)) < 0.1


@pytest.mark.parametrize("change", ["drop", "double"])
def test_forecast_does_not_see_later_payments(spark, change):
    b = jobs.LoanBook.read(spark, tables("sf0.01"))
    today = jobs.REPORT_AS_OF.date()
    later = F.coalesce(F.try_to_date("date_paid", "M/d/yyyy") >= F.lit(today), F.lit(False))
    if change == "drop":
        changed = b.loan_payments.where(~later)
    else:
        changed = b.loan_payments.withColumn("amount_paid", F.when(later, F.col("amount_paid") * 2).otherwise(F.col("amount_paid")))
    rows = [
        sorted(map(tuple, arrears.arrears_forecast(b.payment_schedules, payments, today, jobs.FORECAST_DAY).collect()))
        for payments in (b.loan_payments, changed)
    ]
    assert rows[0] == rows[1] and rows[0]


def test_forecast_of_an_empty_book(spark):
    assert arrears.arrears_forecast(*_book(spark, [], []), TODAY, dt.date(2022, 12, 31)).collect() == []

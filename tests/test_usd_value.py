"""Loans valued in dollars: ties, rates of 0 and days without a rate. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from parbook.plans.usd_value import loans_in_usd
from parbook.schemas import LOAN_PAYMENTS_SCHEMA, LOANS_SCHEMA, RATES_SCHEMA

UTC = dt.timezone.utc


def _rate(day: int, hour: int, rate: float | None, currency: str = "NGN"):
    return (dt.datetime(2022, 6, day, hour, tzinfo=UTC), "USD", rate, None, currency)


def test_each_day_has_its_last_valid_rate(spark):
    rates = spark.createDataFrame(
        [
            _rate(10, 1, 300.0), _rate(10, 23, 400.0), _rate(10, 23, 500.0),  # the greatest of the last
            _rate(12, 1, 0.0), _rate(12, 2, None), _rate(12, 3, 7.0, "GHS"), _rate(12, 4, 9.0, "NGN "),  # none is valid
            _rate(13, 12, 1000.0), (None, "USD", 1.0, None, "NGN"),
        ],
        RATES_SCHEMA,
    )
    loans = [("A", "2022-06-10", 1000.0), ("A", "2022-06-09", 1000.0), ("B", "6/30/2099", 500.0), ("C", "TBD", 5.0), (None, "2022-06-11", None)]
    payments = [
        ("A", "6/9/2022", 50.0), ("A", "6/12/2022", 100.0), ("A", "6/13/2022", 100.0), ("A", "6/20/2022", 100.0),
        ("A", "6/21/2022", 100.0), ("A", "6/13/2022", None), ("A", None, 3.0), (None, "6/13/2022", 9.0), ("C", "6/13/2022", 1000.0),
    ]
    found = loans_in_usd(
        spark.createDataFrame([(None, loan, day, None, None, amount, None, None, None) for loan, day, amount in loans], LOANS_SCHEMA),
        spark.createDataFrame([(loan, "p", day, amount) for loan, day, amount in payments], LOAN_PAYMENTS_SCHEMA),
        rates,
        dt.date(2022, 6, 21),
        "NGN",
    )
    rows = {(r.loan_id, str(r.date_of_release)): tuple(r)[2:] for r in found.collect()}
    assert rows == {
        ("A", "2022-06-10"): (2.0, 100 / 500 + 100 / 1000 + 100 / 1000, 300 / 500, 1),
        ("A", "2022-06-09"): (None, 100 / 500 + 100 / 1000 + 100 / 1000, None, 1),
        ("B", "2099-06-30"): (0.5, None, None, 0),
        ("C", "None"): (None, 1.0, None, 0),
        (None, "2022-06-11"): (None, None, None, 0),
    }


def test_without_any_rate_nothing_is_priced(spark):
    loans = spark.createDataFrame([(None, "A", "2022-06-10", None, None, 1.0, None, None, None)], LOANS_SCHEMA)
    payments = spark.createDataFrame([("A", "p", "6/9/2022", 1.0)], LOAN_PAYMENTS_SCHEMA)
    found = loans_in_usd(loans, payments, spark.createDataFrame([], RATES_SCHEMA), dt.date(2022, 6, 21), "NGN")
    assert [tuple(r)[2:] for r in found.collect()] == [(None, None, None, 1)]

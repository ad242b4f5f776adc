"""Jobs whose output has no exact statement, checked against brute force or a round trip."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from parbook.operators import ledger
from parbook.plans import jobs
from parbook.sources.tables import LoanBook
from tests.conftest import tables
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_approx_quantiles_are_within_one_percent_of_rank(spark, data):
    report = jobs.loan_report(spark, tables(data)).collect()
    by_state = defaultdict(list)
    for r in report:
        if r["current_days_past_due"] is not None:
            by_state[r["state"]].append(r["current_days_past_due"])
    got = {r["state"]: r for r in jobs.approx_dpd_quantiles_by_state(spark, tables(data)).collect()}
    assert set(got) == set(by_state)
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        assert got[state]["loans"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[state][col]]
            assert ranks and min(abs(rank - target) for rank in ranks) <= slack, (state, col)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_approx_distinct_paying_loans_within_five_percent(spark, data):
    rows = ledger.payment_rows(LoanBook.read(spark, tables(data)).loan_payments).where("date_paid IS NOT NULL").collect()
    exact_loans, exact_rows = defaultdict(set), defaultdict(int)
    for r in rows:
        month = r["date_paid"].replace(day=1)
        exact_rows[month] += 1
        if r["loan_id"] is not None:
            exact_loans[month].add(r["loan_id"])
    got = {r["month"]: r for r in jobs.approx_distinct_paying_loans_by_month(spark, tables(data)).collect()}
    assert set(got) == set(exact_rows)
    for month, count in exact_rows.items():
        assert got[month]["payments"] == count
        exact = len(exact_loans[month])
        assert abs(got[month]["paying_loans"] - exact) <= 0.05 * exact, month


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_sequences_through_the_hot_day_path_equal_reference_sql(spark, data):
    book = LoanBook.read(spark, tables(data))
    assert_matches_sql(
        ledger.instalment_sequence(book.payment_schedules), ledger.INSTALMENT_SEQUENCE_SQL, tables(data)
    )
    assert_matches_sql(ledger.payment_sequence(book.loan_payments), ledger.PAYMENT_SEQUENCE_SQL, tables(data))

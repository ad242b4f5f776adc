"""Growth of finished loans: hand-worked ones, made up for the test, and all loans by bisection."""

from __future__ import annotations

import datetime as dt

import pytest

from parbook.operators.ledger import PAYMENT_ROWS_SQL, SCHEDULE_ROWS_SQL
from parbook.plans import jobs
from parbook.plans.yields import loan_yields
from parbook.schemas import LOAN_PAYMENTS_SCHEMA, LOANS_SCHEMA, PAYMENT_SCHEDULES_SCHEMA
from tests.conftest import tables
from tests.oracle import duck

TODAY = dt.date(2024, 6, 30)


def _loan(loan_id, release="2022-01-01", amount=1000.0, down=None):
    return (None, loan_id, release, None, None, amount, down, None, None)


def test_hand_worked_loans(spark):
    loans = [
        _loan("year"), _loan("year", amount=1200.0, down=200.0), _loan("unpaid"), _loan("running"), _loan("undated"), _loan("free", amount=0.0),
        _loan("early"), _loan("reversed"), _loan("unreleased", release="TBD"), _loan("cancelled"), _loan(None),
    ]
    due = [(r, "s", "2023-01-01", 1250.0) for r in dict.fromkeys(r[1] for r in loans) if r != "undated"]
    due += [("running", "s2", "2024-06-30", 1.0), ("undated", "s", None, 5.0), ("year", "s3", None, 9.0), ("unpaid", "s4", "2023-05-05", None)]
    paid = [
        # Two years, so 1,440 is a growth of 1.2; the payment of the reporting day is left out.
        ("year", "p1", "1/1/2024", 1000.0), ("year", "p2", "1/1/2024", 440.0), ("year", "p3", "6/30/2024", 77.0),
        ("early", "p", "1/1/2022", 5.0), ("reversed", "p", "3/1/2022", -5.0),
        ("cancelled", "p1", "1/1/2021", 5.0), ("cancelled", "p2", "1/1/2021", -5.0), ("cancelled", "p3", "1/1/2023", 900.0),
    ]
    found = loan_yields(
        spark.createDataFrame(loans, LOANS_SCHEMA), spark.createDataFrame(due, PAYMENT_SCHEDULES_SCHEMA),
        spark.createDataFrame(paid, LOAN_PAYMENTS_SCHEMA), TODAY,
    ).collect()
    rounded = sorted((r.loan_id, r.outlay, *(None if g is None else round(g, 9) for g in r[3:])) for r in found)
    assert rounded == [
        ("cancelled", 1000.0, 1.25, 0.9), ("early", 1000.0, 1.25, None), ("free", 0.0, None, None), ("reversed", 1000.0, 1.25, None),
        ("unpaid", 1000.0, 1.25, 0.0), ("unreleased", 1000.0, None, None), ("year", 1000.0, 1.25, 1.2), ("year", 1000.0, 1.25, 1.2),
    ]


def _bisect(outlay, flows):
    low, high = -2000.0, 2000.0  # of the logarithm to base 2
    for _ in range(200):
        middle = (low + high) / 2
        try:
            worth = sum(amount * 2 ** (-middle * days / 365) for days, amount in flows)
        except OverflowError:
            worth = float("inf")
        low, high = (middle, high) if worth > outlay else (low, middle)
    return low


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_every_growth_equals_bisection(spark, data):
    con = duck(tables(data))
    flows = {True: {}, False: {}}
    sql = f"""WITH {SCHEDULE_ROWS_SQL}, {PAYMENT_ROWS_SQL}
        SELECT true, loan_id, scheduled_date AS day, sum(scheduled_amount)::DOUBLE FROM sched GROUP BY ALL
        UNION ALL SELECT false, loan_id, date_paid, sum(amount_paid)::DOUBLE FROM pay WHERE date_paid < DATE '{TODAY}' GROUP BY ALL"""
    for promised, loan_id, day, amount in con.execute(sql).fetchall():
        if loan_id is not None and day is not None:
            flows[promised].setdefault(loan_id, []).append((day, amount or 0))
    finished = {k for k, v in flows[True].items() if max(v)[0] < TODAY}
    rows = jobs.loan_yields(spark, tables(data)).collect()
    assert len(rows) == sum(loan_id in finished for (loan_id,) in con.execute("SELECT loan_id FROM loans").fetchall())
    solved = 0
    for row in rows:
        for promised, growth in ((True, row.promised_growth), (False, row.earned_growth)):
            left = [(day, amount) for day, amount in flows[promised].get(row.loan_id, []) if amount]
            if row.date_of_release is None or row.outlay is None or row.outlay <= 0 or any(a < 0 or d <= row.date_of_release for d, a in left):
                assert growth is None
            elif not left:
                assert growth == 0
            else:
                solved += 1
                expected = _bisect(row.outlay, [((d - row.date_of_release).days, a) for d, a in left])
                assert growth == pytest.approx(2.0**expected if expected < 1023 else float("inf"), rel=1e-9)
    assert solved > 0

"""Instalment numbering and running totals equal a brute-force reading of their definition.

Ledgers are generated at random (made up for the test), with NULL and repeated
loans, unreadable dates, repeated rows and NULL amounts, and read through several
partitionings: the result must not depend on how the input is split. Sorted slices are
kept as small as they come, so that even these few rows are numbered in several tasks.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from parbook.operators import ledger


@pytest.fixture(autouse=True, scope="module")
def small_slices(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


DATES = ["2022-01-10", "2022-01-10 00:00:00", "2022-02-10T00:00:00", "2022-02-10", "2022-03-01",
         "2023-02-30", "6/1/2023", "", None]
AMOUNTS = [None, 100.0, 100.004, 99.995, 0.0, -5.5, 12.345, 1000.0]

row = st.tuples(
    st.sampled_from(["A", "B", "b", "A ", None]),
    st.sampled_from(["S1", "S2", "S3", None]),
    st.sampled_from(DATES),
    st.sampled_from(AMOUNTS),
)


def _iso(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}([ T].*)?", text):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def _money(x):
    return None if x is None else Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def brute_force(rows):
    parsed = [(loan, sid, _iso(d), _money(a)) for loan, sid, d, a in rows]
    out = []
    for loan in {r[0] for r in parsed}:
        group = [r for r in parsed if r[0] == loan]
        order = sorted(
            group,
            key=lambda r: (r[2] is not None, r[2] or dt.date.min, r[1] is not None, r[1] or "",
                           r[3] is not None, r[3] or 0),
        )
        n = len(order)
        for i, (l, sid, day, amount) in enumerate(order, start=1):
            # Undated rows come first: they total among themselves and count for every dated row.
            if day is None:
                peers = [r[3] for r in group if r[2] is None and r[3] is not None]
            else:
                peers = [r[3] for r in group if (r[2] is None or r[2] <= day) and r[3] is not None]
            total = sum(peers) if peers else None
            out.append((l, sid, day, amount, i, n - i + 1, total))
    return Counter(out)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=30), parts=st.integers(1, 5))
def test_instalment_sequence_matches_definition(spark, rows, parts):
    df = spark.createDataFrame(
        rows, "loan_id string, schedule_id string, expected_payment_date string, expected_payment_amount double"
    ).repartition(parts)
    got = Counter(tuple(r) for r in ledger.instalment_sequence(df).collect())
    assert got == brute_force(rows)


def test_many_copies_of_one_row_are_numbered_one_by_one(spark):
    # One payment row repeated 5,000 times beside two other rows, made up for the test.
    copies = 5000
    rows = [("L1", "P1", "3/1/2022", 10.0)] * copies + [("L1", "P0", "3/1/2022", 1.0), ("L1", "P2", "2/1/2022", 5.0)]
    df = spark.createDataFrame(rows, "loan_id string, payment_id string, date_paid string, amount_paid double")
    out = ledger.payment_sequence(df, with_previous_date=True).collect()
    assert sorted(r["payment_num"] for r in out) == list(range(1, copies + 3))
    assert all(r["payment_num"] + r["row_num"] == copies + 3 for r in out)
    first = [r for r in out if r["payment_num"] == 1][0]
    assert (first["payment_id"], first["running_total_paid"], first["prev_payment_date"]) == ("P2", Decimal("5.00"), None)
    march = {r["running_total_paid"] for r in out if r["payment_id"] != "P2"}
    assert march == {Decimal(5 + 1 + 10 * copies).quantize(Decimal("0.01"))}
    assert [r["payment_id"] for r in out if r["payment_num"] == 2] == ["P0"]
    assert all(r["prev_payment_date"] == dt.date(2022, 3, 1) for r in out if r["payment_num"] > 2)


PAY_DATES = ["1/5/2022", "01/05/2022", "2/1/2022", "2/30/2022", "2022-02-01", "", None]
pay_row = st.tuples(
    st.sampled_from(["A", "B", None]),
    st.sampled_from(["P1", "P2", None]),
    st.sampled_from(PAY_DATES),
    st.sampled_from([None, 10.0, 10.005, -3.0]),
)


def _us(text):
    if text is None or not re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4}", text):
        return None
    m, d, y = (int(x) for x in text.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(pay_row, min_size=1, max_size=25))
def test_previous_payment_date_is_the_date_of_the_row_before(spark, rows):
    df = spark.createDataFrame(rows, "loan_id string, payment_id string, date_paid string, amount_paid double")
    out = ledger.payment_sequence(df, with_previous_date=True).collect()
    dates = {}
    for r in out:
        dates[(r["loan_id"], r["payment_num"])] = r["date_paid"]
    assert len(dates) == len(out)
    for r in out:
        expected = None if r["payment_num"] == 1 else dates[(r["loan_id"], r["payment_num"] - 1)]
        assert r["prev_payment_date"] == expected
    assert Counter(r["date_paid"] for r in out) == Counter(_us(t) for _, _, t, _ in rows)

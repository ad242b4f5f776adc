"""A hand-derived loan book that reaches every PAR-day rule and every NULL case.

All rows are made up for the test. The reporting moment is 2022-06-15 12:00 UTC.
Every loan belongs to B1 except L6, whose borrower B9 is unknown. Schedule dates
are ISO text and payment dates month/day/year text, as they land.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from parbook.operators import risk
from parbook.plans import portfolio

AS_OF = dt.datetime(2022, 6, 15, 12, 0, tzinfo=dt.timezone.utc)

# loan -> (instalments "MM-DD:amount", payments "MM-DD:amount"), dates in 2022.
BOOK = {
    "L1": ("02-10:100 03-10:100 04-10:100", "02-15:100 03-10:100 04-13:100"),
    "L2": ("02-10:100 03-10:100 04-10:100", "02-10:100 03-10:100 03-10:100"),
    "L3": ("04-10:5000 05-10:10000", ""),
    "L4": ("04-10:5000 05-10:10000", "04-08:2000 05-20:3000"),
    "L5": ("05-15:100 06-15:100 07-15:100", "05-15:100 06-15:100"),
    "L6": ("", "03-01:50"),
    "L7": ("03-10:100", "03-10:60 03-20:40"),
    "L8": ("03-10:100 04-10:100", "03-10:100"),
    "L9": ("07-01:100", "06-01:100"),
    "L10": ("02-10:100.004 03-10:100.004", "04-01:100 04-01:100"),
    "L11": ("03-10:100 04-10:100 05-10:100", "03-10:100 04-05:100 07-01:100"),
}

# loan -> last_due, last_repayment, dpd, expected, paid, amount_at_risk, par_days,
#         PAR days per due instalment.
EXPECTED = {
    "L1": ("04-10", "04-13", 0.0, 300, 300, 0, 8, [5, 0, 3]),
    "L2": ("04-10", "03-10", 66.5, 300, 300, 0, 0, [0, 0, 0]),
    "L3": ("05-10", None, 0.0, 15000, None, None, None, [None, None]),
    "L4": ("05-10", "05-20", 0.0, 15000, 5000, 10000, -2, [-2, None]),
    "L5": ("07-15", "06-15", -29.5, 100, 100, 0, 0, [0]),
    "L6": (None, None, None, None, None, None, None, []),
    "L7": ("03-10", "03-20", 0.0, 100, 100, 40, 0, [0]),
    "L8": ("04-10", "03-10", 66.5, 200, 100, None, 0, [0, None]),
    "L9": ("07-01", "06-01", -15.5, None, None, None, None, []),
    "L10": ("03-10", "04-01", 0.0, 200, 200, 0, 50, [50, 0]),
    "L11": ("05-10", "07-01", 0.0, 300, 200, 0, 52, [0, None, 52]),
}


def _day(mmdd: str | None) -> dt.date | None:
    return None if mmdd is None else dt.date(2022, int(mmdd[:2]), int(mmdd[3:]))


def _money(v) -> Decimal | None:
    return None if v is None else Decimal(v).quantize(Decimal("0.01"))


@pytest.fixture(scope="module")
def book(spark):
    schedules, payments = [], []
    for loan, (inst, pays) in BOOK.items():
        for entry in inst.split():
            day, amount = entry.split(":")
            schedules.append((loan, f"S{len(schedules) + 1:03d}", f"2022-{day}", float(amount)))
        for entry in pays.split():
            day, amount = entry.split(":")
            month, dom = int(day[:2]), int(day[3:])
            payments.append((loan, f"P{len(payments) + 1:03d}", f"{month}/{dom}/2022", float(amount)))
    borrowers = spark.createDataFrame(
        [("B1", "Lagos", "Ikeja", "00123", "a")],
        "borrower_id string, state string, city string, zip_code string, borrower_credit_score string",
    )
    loans = spark.createDataFrame(
        [("B9" if loan == "L6" else "B1", loan, "2022-01-10", 12.0, 1.5, 1000.0, 100.0, 83.333, "2023-01-10")
         for loan in BOOK],
        "borrower_id string, loan_id string, date_of_release string, term double, interest_rate double, "
        "loan_amount double, down_payment double, payment_frequency double, maturity_date string",
    )
    s = spark.createDataFrame(
        schedules, "loan_id string, schedule_id string, expected_payment_date string, expected_payment_amount double"
    )
    p = spark.createDataFrame(payments, "loan_id string, payment_id string, date_paid string, amount_paid double")
    return borrowers, loans, s, p


def test_report_matches_hand_derived_values(book):
    borrowers, loans, schedules, payments = book
    report = risk.loan_report(borrowers, loans, schedules, payments, AS_OF)
    assert report.columns == risk.REPORT_COLUMNS
    rows = {r["loan_id"]: r for r in report.collect()}
    assert set(rows) == set(BOOK)
    for loan, (due, paid_on, dpd, expected, paid, at_risk, par, _) in EXPECTED.items():
        r = rows[loan]
        got = (
            r["last_due_date"],
            r["last_repayment_date"],
            r["current_days_past_due"],
            r["total_amount_expected"],
            r["total_amount_paid"],
            r["amount_at_risk"],
            r["par_days"],
        )
        want = (_day(due), _day(paid_on), dpd, _money(expected), _money(paid), _money(at_risk), par)
        assert got == want, loan


def test_report_loan_attributes(book):
    borrowers, loans, schedules, payments = book
    rows = {r["loan_id"]: r for r in risk.loan_report(borrowers, loans, schedules, payments, AS_OF).collect()}
    l1 = rows["L1"]
    assert (l1["state"], l1["city"], l1["zip_code"], l1["borrower_credit_score"]) == ("Lagos", "Ikeja", "00123", "a")
    assert l1["payment_frequency"] == 83.33
    assert l1["date_of_release"] == dt.date(2022, 1, 10) and l1["maturity_date"] == dt.date(2023, 1, 10)
    l6 = rows["L6"]
    assert (l6["borrower_id"], l6["state"], l6["borrower_credit_score"]) == ("B9", None, None)


def test_par_days_per_due_instalment(book):
    _, _, schedules, payments = book
    per = {}
    for r in risk.instalment_risk(schedules, payments, AS_OF).orderBy("loan_id", "schedule_num").collect():
        per.setdefault(r["loan_id"], []).append(r["par_days"])
    for loan, expected in EXPECTED.items():
        assert per.get(loan, []) == expected[7], loan


def test_split_payment_is_not_paired_by_amount(book):
    _, _, schedules, payments = book
    rows = risk.instalment_risk(schedules, payments, AS_OF).where("loan_id = 'L7'").collect()
    assert len(rows) == 1
    assert rows[0]["payment_id"] is not None and rows[0]["amount_risk"] == Decimal("40.00")


def test_rows_dated_on_the_reporting_day_are_not_due_or_paid(book):
    _, _, schedules, payments = book
    rows = risk.instalment_risk(schedules, payments, AS_OF).where("loan_id = 'L5'").collect()
    assert [r["scheduled_date"] for r in rows] == [dt.date(2022, 5, 15)]


def test_repeated_loan_and_borrower_rows_multiply_report_rows(spark, book):
    borrowers, loans, schedules, payments = book
    twice = borrowers.unionByName(borrowers)
    report = risk.loan_report(twice, loans.unionByName(loans.where("loan_id = 'L1'")), schedules, payments, AS_OF)
    counts = {r["loan_id"]: r["count"] for r in report.groupBy("loan_id").count().collect()}
    assert counts["L1"] == 4 and counts["L2"] == 2 and counts["L6"] == 1


def test_collections_by_weekday(book):
    # Due dates fall on Tuesday 10 May, on Thursdays 10 February and March, on Sundays 10 April and 15 May.
    _, _, schedules, payments = book
    rows = portfolio.collections_by_weekday(risk.instalment_risk(schedules, payments, AS_OF)).collect()
    assert sorted(map(tuple, rows)) == [(2, 3, 0, 0, 0.0), (4, 9, 7, 0, 7 / 9), (7, 7, 2, 1, 2 / 7)]


def test_par30_by_state(spark):
    report = spark.createDataFrame(
        [
            ("a", "L1", 1000.005, 40.5, Decimal(200)),
            ("a", "L2", 500.0, 30.0, Decimal(99)),  # not over 30 days
            ("a", "L3", 50.0, None, None),  # paid more than lent
            ("b", "L4", None, 31.0, None),
            (None, None, 10.0, 0.0, None),
        ],
        "state string, loan_id string, loan_amount double, current_days_past_due double, amount_at_risk decimal(18,2)",
    )
    paid = spark.createDataFrame([("L1", Decimal("100.01")), ("L3", Decimal(60))], "loan_id string, total_amount_paid decimal(18,2)")
    rows = {r["state"]: tuple(r)[1:] for r in portfolio.par30_by_state(report, paid).collect()}
    assert rows == {
        "a": (1, 0, Decimal(200), Decimal(1400), 200 / 1400),
        "b": (1, 1, None, None, None),
        None: (0, 0, Decimal(0), Decimal(10), 0.0),
    }

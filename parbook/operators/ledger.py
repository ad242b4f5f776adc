"""The loan ledger: instalments due and payments received, read, numbered and totalled.

Schedules and payments share only ``loan_id``; nothing links a payment to an
instalment. The report pairs them by ordinal instead (``parbook.operators.risk``),
so both sides are numbered here in a fixed order:

* instalments by due date (NULL first), then schedule_id, then amount;
* payments by payment date (NULL first), then payment_id, then amount.

Amounts are rounded to cents per row before any sum (``round_money``), and
"before today" cut-offs are strict: rows dated on the reporting day are excluded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parbook.functions.dates import as_of_day, before_as_of, iso_date, month_start, us_date
from parbook.functions.money import MONEY, MONEY_TOTAL, round_money
from parbook.operators.sequence import number_within_key, per_day


def schedule_rows(schedules: DataFrame) -> DataFrame:
    """Typed instalments: loan_id, schedule_id, scheduled_date, scheduled_amount."""
    return schedules.select(
        "loan_id",
        "schedule_id",
        iso_date("expected_payment_date").alias("scheduled_date"),
        round_money("expected_payment_amount").alias("scheduled_amount"),
    )


def payment_rows(payments: DataFrame) -> DataFrame:
    """Typed payments: loan_id, payment_id, date_paid (month/day/year), amount_paid."""
    return payments.select(
        "loan_id",
        "payment_id",
        us_date("date_paid").alias("date_paid"),
        round_money("amount_paid").alias("amount_paid"),
    )


def instalment_sequence(
    schedules: DataFrame,
    with_undated_count: bool = False,
    with_next_date: bool = False,
) -> DataFrame:
    """Every schedule row with schedule_num, row_num and running_total_expected.

    One row per input row, repeats included; NULL loan_ids form one group. With
    ``with_undated_count`` the result also carries ``undated_instalments``: how many
    of the loan's instalments have no readable due date (they are numbered first).
    With ``with_next_date`` it carries ``next_scheduled_date``: the due date of the
    instalment numbered just after (NULL for the last one).
    """
    rows = schedule_rows(schedules)
    numbered = number_within_key(
        rows,
        key="loan_id",
        day="scheduled_date",
        amount="scheduled_amount",
        tie_break=["schedule_id", "scheduled_amount"],
        num_col="schedule_num",
        rev_col="row_num",
        total_col="running_total_expected",
        null_day_rows_col="undated_instalments" if with_undated_count else None,
        next_day_col="next_scheduled_date" if with_next_date else None,
    )
    cols = ["loan_id", "schedule_id", "scheduled_date", "scheduled_amount", "schedule_num", "row_num", "running_total_expected"]
    if with_undated_count:
        cols.append("undated_instalments")
    if with_next_date:
        cols.append("next_scheduled_date")
    return numbered.select(*cols)


def payment_sequence(payments: DataFrame, with_previous_date: bool = False) -> DataFrame:
    """Every payment row with payment_num, row_num and running_total_paid.

    Future-dated payments are included. With ``with_previous_date`` the result also
    carries ``prev_payment_date``: the date_paid of the payment numbered just before.
    """
    rows = payment_rows(payments)
    numbered = number_within_key(
        rows,
        key="loan_id",
        day="date_paid",
        amount="amount_paid",
        tie_break=["payment_id", "amount_paid"],
        num_col="payment_num",
        rev_col="row_num",
        total_col="running_total_paid",
        prev_day_col="prev_payment_date" if with_previous_date else None,
    )
    cols = ["loan_id", "payment_id", "date_paid", "amount_paid", "payment_num", "row_num", "running_total_paid"]
    if with_previous_date:
        cols.append("prev_payment_date")
    return numbered.select(*cols)


def schedule_days(schedules: DataFrame) -> DataFrame:
    """Per loan and due date: instalment count and rounded amount due (NULL keys kept)."""
    return per_day(schedule_rows(schedules), "loan_id", "scheduled_date", "scheduled_amount")


def payment_days(payments: DataFrame) -> DataFrame:
    """Per loan and payment date: payment count and rounded amount paid (NULL keys kept)."""
    return per_day(payment_rows(payments), "loan_id", "date_paid", "amount_paid")


def schedule_summary(schedules: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per non-NULL loan_id of the schedule: last due date, amount due before today, due flag.

    Built on the (loan, day) totals that the instalment numbering also uses, so in a
    plan holding both the schedule is scanned and shuffled once.
    """
    days = schedule_days(schedules).where(F.col("loan_id").isNotNull())
    due = before_as_of("scheduled_date", as_of)
    return days.groupBy("loan_id").agg(
        F.max("scheduled_date").alias("last_due_date"),
        F.sum(F.when(due, F.col("scheduled_amount"))).cast(MONEY).alias("total_amount_expected"),
        F.max(F.coalesce(due, F.lit(False))).alias("has_due"),
    )


def payment_summary(payments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per non-NULL loan_id of the payments: last payment date and amount paid before today."""
    days = payment_days(payments).where(F.col("loan_id").isNotNull())
    before = before_as_of("date_paid", as_of)
    return days.groupBy("loan_id").agg(
        F.max("date_paid").alias("last_repayment_date"),
        F.sum(F.when(before, F.col("amount_paid"))).cast(MONEY).alias("total_amount_paid"),
        F.max(F.coalesce(before, F.lit(False))).alias("has_paid_before"),
    )


def loan_amounts(schedules: DataFrame, payments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per loan with something due before today: total expected and total paid before today."""
    expected = schedule_summary(schedules, as_of).where("has_due")
    paid = payment_summary(payments, as_of).select("loan_id", "total_amount_paid")
    return expected.join(paid, "loan_id", "left").select(
        "loan_id", "total_amount_expected", "total_amount_paid"
    )


def total_amount_paid(payments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per loan with a payment dated before today, the rounded total paid; unknown loans included."""
    return (
        payment_summary(payments, as_of)
        .where("has_paid_before")
        .select("loan_id", "total_amount_paid")
    )


def future_dated_payments(payments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Payments dated on or after the reporting day, which the report's totals leave out."""
    today = as_of_day(as_of)
    return payments.select(
        "loan_id", "payment_id", us_date("date_paid").alias("date_paid"), "amount_paid"
    ).where(F.col("date_paid") >= F.lit(today))


def monthly_collections(schedules: DataFrame, payments: DataFrame) -> DataFrame:
    """Per calendar month, the rounded amount falling due and the rounded amount paid.

    Covers the whole book with no cut-off; rows with unreadable dates are left out.
    Both sides are reduced to one row per month before the (tiny) outer join.
    """
    due = (
        schedule_rows(schedules)
        .where(F.col("scheduled_date").isNotNull())
        .groupBy(month_start("scheduled_date").alias("month"))
        .agg(F.sum("scheduled_amount").cast(MONEY_TOTAL).alias("amount_due"))
    )
    paid = (
        payment_rows(payments)
        .where(F.col("date_paid").isNotNull())
        .groupBy(month_start("date_paid").alias("month"))
        .agg(F.sum("amount_paid").cast(MONEY_TOTAL).alias("amount_paid"))
    )
    return due.join(paid, "month", "full_outer").select("month", "amount_due", "amount_paid")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the queries above return, used by tests.
# Tables are registered as views under their own names; {today} is a DATE literal.

SCHEDULE_ROWS_SQL = r"""
sched AS (
    SELECT loan_id, schedule_id,
        CASE WHEN regexp_matches(expected_payment_date, '^\d{4}-\d{2}-\d{2}([ T]\d\d:\d\d(:\d\d([.]\d+)?)?( ?(Z|[+-]\d\d:?\d\d))?)?$')
             THEN try_cast(substr(expected_payment_date, 1, 10) AS DATE) END AS scheduled_date,
        CAST(round(CAST(expected_payment_amount AS DECIMAL(38,6)), 2) AS DECIMAL(18,2)) AS scheduled_amount
    FROM payment_schedules
)"""

PAYMENT_ROWS_SQL = r"""
pay AS (
    SELECT loan_id, payment_id,
        CASE WHEN regexp_matches(date_paid, '^\d{1,2}/\d{1,2}/\d{4}$')
             THEN CAST(try_strptime(date_paid, '%m/%d/%Y') AS DATE) END AS date_paid,
        CAST(round(CAST(amount_paid AS DECIMAL(38,6)), 2) AS DECIMAL(18,2)) AS amount_paid
    FROM loan_payments
)"""

INSTALMENT_SEQUENCE_CTE = r"""
inst AS (
    SELECT loan_id, schedule_id, scheduled_date, scheduled_amount,
        CAST(row_number() OVER (PARTITION BY loan_id ORDER BY scheduled_date ASC NULLS FIRST,
            schedule_id ASC NULLS FIRST, scheduled_amount ASC NULLS FIRST) AS INTEGER) AS schedule_num,
        CAST(count(*) OVER (PARTITION BY loan_id) AS INTEGER) AS n_in_loan,
        CAST(sum(scheduled_amount) OVER (PARTITION BY loan_id ORDER BY scheduled_date ASC NULLS FIRST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_total_expected
    FROM sched
)"""

PAYMENT_SEQUENCE_CTE = r"""
pseq AS (
    SELECT loan_id, payment_id, date_paid, amount_paid,
        CAST(row_number() OVER (PARTITION BY loan_id ORDER BY date_paid ASC NULLS FIRST,
            payment_id ASC NULLS FIRST, amount_paid ASC NULLS FIRST) AS INTEGER) AS payment_num,
        CAST(count(*) OVER (PARTITION BY loan_id) AS INTEGER) AS n_in_loan,
        CAST(sum(amount_paid) OVER (PARTITION BY loan_id ORDER BY date_paid ASC NULLS FIRST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_total_paid
    FROM pay
)"""

INSTALMENT_SEQUENCE_SQL = (
    "WITH" + SCHEDULE_ROWS_SQL + "," + INSTALMENT_SEQUENCE_CTE + """
SELECT loan_id, schedule_id, scheduled_date, scheduled_amount, schedule_num,
    CAST(n_in_loan - schedule_num + 1 AS INTEGER) AS row_num, running_total_expected
FROM inst"""
)

PAYMENT_SEQUENCE_SQL = (
    "WITH" + PAYMENT_ROWS_SQL + "," + PAYMENT_SEQUENCE_CTE + """
SELECT loan_id, payment_id, date_paid, amount_paid, payment_num,
    CAST(n_in_loan - payment_num + 1 AS INTEGER) AS row_num, running_total_paid
FROM pseq"""
)

LOAN_AMOUNTS_SQL = (
    "WITH" + SCHEDULE_ROWS_SQL + "," + PAYMENT_ROWS_SQL + """,
expected AS (
    SELECT loan_id, CAST(sum(scheduled_amount) AS DECIMAL(18,2)) AS total_amount_expected
    FROM sched WHERE scheduled_date < DATE '{today}' AND loan_id IS NOT NULL GROUP BY loan_id
),
paid AS (
    SELECT loan_id, CAST(sum(amount_paid) AS DECIMAL(18,2)) AS total_amount_paid
    FROM pay WHERE date_paid < DATE '{today}' AND loan_id IS NOT NULL GROUP BY loan_id
)
SELECT e.loan_id, e.total_amount_expected, p.total_amount_paid
FROM expected e LEFT JOIN paid p ON p.loan_id = e.loan_id"""
)

TOTAL_AMOUNT_PAID_SQL = (
    "WITH" + PAYMENT_ROWS_SQL + """
SELECT loan_id, CAST(sum(amount_paid) AS DECIMAL(18,2)) AS total_amount_paid
FROM pay WHERE date_paid < DATE '{today}' AND loan_id IS NOT NULL GROUP BY loan_id"""
)

FUTURE_DATED_PAYMENTS_SQL = r"""
SELECT loan_id, payment_id,
    CAST(try_strptime(date_paid, '%m/%d/%Y') AS DATE) AS date_paid, amount_paid
FROM loan_payments
WHERE regexp_matches(date_paid, '^\d{1,2}/\d{1,2}/\d{4}$')
  AND CAST(try_strptime(date_paid, '%m/%d/%Y') AS DATE) >= DATE '{today}'"""

MONTHLY_COLLECTIONS_SQL = (
    "WITH" + SCHEDULE_ROWS_SQL + "," + PAYMENT_ROWS_SQL + """,
due AS (
    SELECT date_trunc('month', scheduled_date)::DATE AS month,
        CAST(sum(scheduled_amount) AS DECIMAL(24,2)) AS amount_due
    FROM sched WHERE scheduled_date IS NOT NULL GROUP BY 1
),
paid AS (
    SELECT date_trunc('month', date_paid)::DATE AS month,
        CAST(sum(amount_paid) AS DECIMAL(24,2)) AS amount_paid
    FROM pay WHERE date_paid IS NOT NULL GROUP BY 1
)
SELECT coalesce(d.month, p.month) AS month, d.amount_due, p.amount_paid
FROM due d FULL OUTER JOIN paid p ON p.month = d.month"""
)

"""Loan risk metrics: pairing instalments with payments, PAR days, amount at risk, days past due.

Definitions, as the report uses them:

* An instalment is *due* when its due date is strictly before the reporting day.
* The n-th instalment of a loan pairs with the n-th payment of the same loan, by
  ordinal only - never by amount or date. Payments beyond the due count are ignored.
* ``amount_risk`` of a due instalment is the running total expected minus the
  running total paid at that ordinal; it is NULL when the instalment is unpaired.
* ``par_days`` of a due instalment follows four rules, first match wins, where
  "covered" means running total paid >= running total expected:
    1. no previous paired payment date -> days from due date to payment (may be < 0);
    2. paid on the due date and covered -> 0;
    3. paid after the due date, not on the previous payment's date, covered -> days late;
    4. paid on the previous payment's date (a lump sum) and covered -> 0;
  anything else is NULL.
* Days past due: when the last payment precedes the loan's last due date, the
  fractional days from that due date to the reporting moment; otherwise 0.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parbook.functions.dates import as_of_instant, before_as_of, days_between, days_since, iso_date, loan_date, us_date
from parbook.functions.money import MONEY
from parbook.operators import ledger
from parbook.sources.tables import run_sql

REPORT_COLUMNS = [
    "loan_id",
    "borrower_id",
    "borrower_credit_score",
    "date_of_release",
    "term",
    "loan_amount",
    "down_payment",
    "state",
    "city",
    "zip_code",
    "payment_frequency",
    "maturity_date",
    "last_due_date",
    "last_repayment_date",
    "current_days_past_due",
    "total_amount_expected",
    "total_amount_paid",
    "amount_at_risk",
    "par_days",
]


def pair_instalments(
    instalments: DataFrame, payments: DataFrame, as_of: dt.datetime | None
) -> DataFrame:
    """Due instalments beside the payment of the same ordinal, with amount_risk and par_days.

    ``instalments`` comes from ``instalment_sequence(..., with_undated_count=True)``
    and ``payments`` from ``payment_sequence(..., with_previous_date=True)``. The
    join key is (loan_id, ordinal), so a loan with many rows spreads over many tasks.

    The previous paired payment date of a paired instalment n is the date of payment
    n-1, provided instalment n-1 is itself due - which holds exactly when it has a
    due date, since undated instalments are numbered first.

    Pairing, running totals and PAR days do not depend on the reporting moment;
    only the due cut-off does. With ``as_of=None`` every dated instalment is kept,
    which lets one pairing serve many reporting moments. Extra instalment columns
    (such as ``next_scheduled_date``) are carried through.
    """
    dated = F.col("scheduled_date").isNotNull()
    if as_of is not None:
        dated = before_as_of("scheduled_date", as_of)
    due = instalments.where(dated).withColumn("_ordinal", F.col("schedule_num"))
    extra = [c for c in instalments.columns if c not in _INSTALMENT_COLUMNS]
    paid = payments.select(
        "loan_id",
        F.col("payment_num").alias("_ordinal"),
        "payment_id",
        "payment_num",
        "date_paid",
        "running_total_paid",
        "prev_payment_date",
    )
    paired = due.join(paid, on=["loan_id", "_ordinal"], how="left")

    prev_is_due = F.col("schedule_num") > F.col("undated_instalments") + 1
    prev_date_paid = F.when(F.col("payment_num").isNotNull() & prev_is_due, F.col("prev_payment_date"))
    paired = paired.withColumn("prev_date_paid", prev_date_paid)

    paid_on, due_on, prev = F.col("date_paid"), F.col("scheduled_date"), F.col("prev_date_paid")
    covered = F.col("running_total_paid") >= F.col("running_total_expected")
    days_late = days_between(paid_on, due_on)
    par_days = (
        F.when(prev.isNull(), days_late)
        .when((paid_on == due_on) & covered, F.lit(0))
        .when((paid_on > due_on) & (paid_on != prev) & covered, days_late)
        .when((paid_on == prev) & covered, F.lit(0))
    )
    return paired.select(
        "loan_id",
        "schedule_id",
        "schedule_num",
        "scheduled_date",
        "running_total_expected",
        "payment_id",
        "payment_num",
        "date_paid",
        "running_total_paid",
        "prev_date_paid",
        (F.col("running_total_expected") - F.col("running_total_paid")).cast(MONEY).alias("amount_risk"),
        par_days.cast("int").alias("par_days"),
        *extra,
    )


_INSTALMENT_COLUMNS = {
    "loan_id", "schedule_id", "scheduled_date", "schedule_num", "row_num", "running_total_expected",
    "undated_instalments",
}

RISK_COLUMNS = [
    "loan_id", "schedule_id", "schedule_num", "scheduled_date", "running_total_expected", "payment_id",
    "payment_num", "date_paid", "running_total_paid", "prev_date_paid", "amount_risk", "par_days",
]


def instalment_risk(schedules: DataFrame, payments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per due instalment, NULL loan_id included, paired by ordinal with a payment."""
    return pair_instalments(
        ledger.instalment_sequence(schedules, with_undated_count=True),
        ledger.payment_sequence(payments, with_previous_date=True),
        as_of,
    ).select(*RISK_COLUMNS)


def risk_summary(risk_rows: DataFrame) -> DataFrame:
    """Per loan: summed PAR days and the amount at risk at the last due instalment.

    ``max_by`` keeps the last instalment's value even when it is NULL, and it is a
    partial aggregate, so a loan with many instalments never gathers in one task.
    """
    return (
        risk_rows.where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.sum("par_days").cast("bigint").alias("par_days"),
            F.max_by("amount_risk", "schedule_num").alias("amount_at_risk"),
        )
    )


def par_days_per_loan(schedules: DataFrame, payments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per loan with a due instalment, the sum of its PAR days (NULL when none is known)."""
    return risk_summary(instalment_risk(schedules, payments, as_of)).select("loan_id", "par_days")


def amount_at_risk_per_loan(schedules: DataFrame, payments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per loan with a due instalment, amount_risk at its last due instalment, NULL kept."""
    return risk_summary(instalment_risk(schedules, payments, as_of)).select("loan_id", "amount_at_risk")


def _days_past_due(last_due: str, last_paid: str, as_of: dt.datetime):
    late = F.col(last_paid) < F.col(last_due)
    return F.when(late, days_since(last_due, as_of)).otherwise(F.lit(0.0))


def days_past_due(schedules: DataFrame, payments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per loan of the schedule: last due date, last repayment date, current days past due."""
    due = ledger.schedule_summary(schedules, as_of).select("loan_id", "last_due_date")
    paid = ledger.payment_summary(payments, as_of).select("loan_id", "last_repayment_date")
    return due.join(paid, "loan_id", "left").select(
        "loan_id",
        "last_due_date",
        "last_repayment_date",
        _days_past_due("last_due_date", "last_repayment_date", as_of).alias("current_days_past_due"),
    )


def loans_with_borrowers(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Every loan with its borrower's score, state, city and zip; unknown borrowers kept.

    Keys match exactly (case and spaces count). A repeated borrower_id multiplies
    the loan's rows, as the unenforced key allows. A borrower owning many loans is
    a skewed join key; adaptive execution splits that partition or broadcasts the
    borrower side when its measured size allows.
    """
    return loans.join(
        borrowers.select("borrower_id", "borrower_credit_score", "state", "city", "zip_code"),
        "borrower_id",
        "left",
    ).select(
        "borrower_id",
        "loan_id",
        "date_of_release",
        "term",
        "interest_rate",
        "loan_amount",
        "down_payment",
        "payment_frequency",
        "maturity_date",
        "borrower_credit_score",
        "state",
        "city",
        "zip_code",
    )


def _statement(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def paired_days(schedules: DataFrame, payments: DataFrame) -> DataFrame:
    """Per loan and day, the typed instalments and payments paired by number, by ``paired_days.sql``.

    Serves reports of any moment.
    """
    return run_sql(schedules.sparkSession, _statement("paired_days.sql"), {"payment_schedules": schedules, "loan_payments": payments})


def stored_loan_report(book: dict[str, DataFrame], as_of: dt.datetime, pairs: DataFrame | None = None) -> DataFrame:
    """The 19-column report over the typed tables of a loaded book, by the statement in ``loan_report.sql``.

    ``pairs`` are the book's ``paired_days``; several reports on one book may share them.
    """
    if pairs is None:
        pairs = paired_days(book["payment_schedules"], book["loan_payments"])
    instant = as_of_instant(as_of)
    days = (instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(days=1)
    tables = {"borrowers": book["borrowers"], "loans": book["loans"], "paired_days": pairs}
    return run_sql(book["loans"].sparkSession, _statement("loan_report.sql"), tables, today=instant.date(), days=days)


def loan_report(
    borrowers: DataFrame,
    loans: DataFrame,
    schedules: DataFrame,
    payments: DataFrame,
    as_of: dt.datetime,
) -> DataFrame:
    """The 19-column per-loan risk report as of a moment, one row per loan-borrower match.

    Takes the tables as landed, with dates as text. Each table is read once.
    """
    book = {
        "borrowers": borrowers,
        "loans": loans.withColumns({c: loan_date(c) for c in ("date_of_release", "maturity_date")}),
        "payment_schedules": schedules.withColumn("expected_payment_date", iso_date("expected_payment_date")),
        "loan_payments": payments.withColumn("date_paid", us_date("date_paid")),
    }
    return stored_loan_report(book, as_of)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the queries above return, used by tests.
# {today} is the reporting day; {as_of_days} is the reporting moment in days since
# 1970-01-01 UTC (for example 19904.5 for 2024-06-30 12:00 UTC).

INSTALMENT_RISK_CTE = r"""
due AS (SELECT * FROM inst WHERE scheduled_date < DATE '{today}'),
joined AS (
    SELECT d.loan_id, d.schedule_id, d.schedule_num, d.scheduled_date, d.running_total_expected,
        p.payment_id, p.payment_num, p.date_paid, p.running_total_paid
    FROM due d LEFT JOIN pseq p ON p.loan_id = d.loan_id AND p.payment_num = d.schedule_num
),
lagged AS (
    SELECT *, CASE WHEN payment_num IS NOT NULL
        THEN lag(date_paid) OVER (PARTITION BY loan_id ORDER BY schedule_num) END AS prev_date_paid
    FROM joined
),
risk AS (
    SELECT loan_id, schedule_id, schedule_num, scheduled_date, running_total_expected,
        payment_id, payment_num, date_paid, running_total_paid, prev_date_paid,
        CAST(running_total_expected - running_total_paid AS DECIMAL(18,2)) AS amount_risk,
        CAST(CASE
            WHEN prev_date_paid IS NULL THEN date_paid - scheduled_date
            WHEN date_paid = scheduled_date AND running_total_paid >= running_total_expected THEN 0
            WHEN date_paid > scheduled_date AND date_paid <> prev_date_paid
                 AND running_total_paid >= running_total_expected THEN date_paid - scheduled_date
            WHEN date_paid = prev_date_paid AND running_total_paid >= running_total_expected THEN 0
        END AS INTEGER) AS par_days
    FROM lagged
)"""

LEDGER_CTES = (
    ledger.SCHEDULE_ROWS_SQL
    + ","
    + ledger.PAYMENT_ROWS_SQL
    + ","
    + ledger.INSTALMENT_SEQUENCE_CTE
    + ","
    + ledger.PAYMENT_SEQUENCE_CTE
    + ","
    + INSTALMENT_RISK_CTE
)

INSTALMENT_RISK_SQL = "WITH" + LEDGER_CTES + "\nSELECT * FROM risk"

PER_LOAN_RISK_CTE = r"""
par AS (
    SELECT loan_id, CAST(sum(par_days) AS BIGINT) AS par_days
    FROM risk WHERE loan_id IS NOT NULL GROUP BY loan_id
),
last_risk AS (
    SELECT loan_id, amount_risk AS amount_at_risk FROM (
        SELECT loan_id, amount_risk,
            row_number() OVER (PARTITION BY loan_id ORDER BY schedule_num DESC) AS rn
        FROM risk WHERE loan_id IS NOT NULL) WHERE rn = 1
)"""

PAR_DAYS_PER_LOAN_SQL = "WITH" + LEDGER_CTES + "," + PER_LOAN_RISK_CTE + "\nSELECT * FROM par"

AMOUNT_AT_RISK_PER_LOAN_SQL = "WITH" + LEDGER_CTES + "," + PER_LOAN_RISK_CTE + "\nSELECT * FROM last_risk"

DAYS_PAST_DUE_CTE = r"""
last_due AS (
    SELECT loan_id, max(scheduled_date) AS last_due_date FROM sched
    WHERE loan_id IS NOT NULL GROUP BY loan_id
),
last_paid AS (
    SELECT loan_id, max(date_paid) AS last_repayment_date FROM pay
    WHERE loan_id IS NOT NULL GROUP BY loan_id
),
dpd AS (
    SELECT d.loan_id, d.last_due_date, p.last_repayment_date,
        CASE WHEN p.last_repayment_date < d.last_due_date
             THEN {as_of_days} - CAST(d.last_due_date - DATE '1970-01-01' AS DOUBLE)
             ELSE 0.0 END AS current_days_past_due
    FROM last_due d LEFT JOIN last_paid p ON p.loan_id = d.loan_id
)"""

DAYS_PAST_DUE_SQL = (
    "WITH" + ledger.SCHEDULE_ROWS_SQL + "," + ledger.PAYMENT_ROWS_SQL + "," + DAYS_PAST_DUE_CTE
    + "\nSELECT * FROM dpd"
)

LOANS_WITH_BORROWERS_SQL = """
SELECT l.borrower_id, l.loan_id, l.date_of_release, l.term, l.interest_rate, l.loan_amount,
    l.down_payment, l.payment_frequency, l.maturity_date,
    b.borrower_credit_score, b.state, b.city, b.zip_code
FROM loans l LEFT JOIN borrowers b ON b.borrower_id = l.borrower_id"""

LOAN_DATE_SQL = r"""coalesce(
    CASE WHEN regexp_matches({c}, '^\d{4}-\d{2}-\d{2}([ T]\d\d:\d\d(:\d\d([.]\d+)?)?( ?(Z|[+-]\d\d:?\d\d))?)?$') THEN try_cast(substr({c}, 1, 10) AS DATE) END,
    CASE WHEN regexp_matches({c}, '^\d{1,2}/\d{1,2}/\d{4}$') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END)"""

REPORT_CTE = (
    r"""
amounts AS (
    SELECT loan_id, CAST(sum(scheduled_amount) AS DECIMAL(18,2)) AS total_amount_expected
    FROM sched WHERE scheduled_date < DATE '{today}' AND loan_id IS NOT NULL GROUP BY loan_id
),
paid_total AS (
    SELECT loan_id, CAST(sum(amount_paid) AS DECIMAL(18,2)) AS total_amount_paid
    FROM pay WHERE date_paid < DATE '{today}' AND loan_id IS NOT NULL GROUP BY loan_id
),
report AS (
    SELECT l.loan_id, l.borrower_id, b.borrower_credit_score,
        """
    + LOAN_DATE_SQL.replace("{c}", "l.date_of_release")
    + r""" AS date_of_release,
        l.term, l.loan_amount, l.down_payment, b.state, b.city, b.zip_code,
        round(l.payment_frequency, 2) AS payment_frequency,
        """
    + LOAN_DATE_SQL.replace("{c}", "l.maturity_date")
    + r""" AS maturity_date,
        dpd.last_due_date, dpd.last_repayment_date, dpd.current_days_past_due,
        a.total_amount_expected, CASE WHEN a.loan_id IS NOT NULL THEN pt.total_amount_paid END AS total_amount_paid,
        lr.amount_at_risk, par.par_days
    FROM loans l
    LEFT JOIN borrowers b ON b.borrower_id = l.borrower_id
    LEFT JOIN dpd ON dpd.loan_id = l.loan_id
    LEFT JOIN amounts a ON a.loan_id = l.loan_id
    LEFT JOIN paid_total pt ON pt.loan_id = l.loan_id
    LEFT JOIN par ON par.loan_id = l.loan_id
    LEFT JOIN last_risk lr ON lr.loan_id = l.loan_id
)"""
)

REPORT_CTES = LEDGER_CTES + "," + PER_LOAN_RISK_CTE + "," + DAYS_PAST_DUE_CTE + "," + REPORT_CTE

LOAN_REPORT_SQL = "WITH" + REPORT_CTES + "\nSELECT * FROM report"

"""Portfolio views built on the per-loan risk report.

Every view aggregates report rows (repeats included, as the report keeps them)
with map-side partial aggregation, so a state or borrower holding a large share
of loans costs one partial row per task, never one oversized task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parbook.functions.dates import iso_date, us_date
from parbook.functions.money import MONEY_TOTAL, round_money
from parbook.functions.text import credit_score
from parbook.operators import ledger, risk

def _past_due() -> Column:
    return F.col("current_days_past_due") > 0


def _money_sum(column: str) -> Column:
    return F.sum(column).cast(MONEY_TOTAL).alias(column)


def portfolio_by_state(report: DataFrame) -> DataFrame:
    """Per borrower state as stored ('' and NULL are their own groups): size, money, arrears."""
    return report.groupBy("state").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("loan_amount").alias("loan_amount"),
        _money_sum("total_amount_expected"),
        _money_sum("total_amount_paid"),
        _money_sum("amount_at_risk"),
        F.count(F.when(_past_due(), True)).alias("loans_past_due"),
    )


def dpd_bucket(days: Column) -> Column:
    """Days-past-due ageing bucket: current, 1-30, 31-60, 61-90, 91-180, >180."""
    return (
        F.when(days.isNull() | (days <= 0), "current")
        .when(days <= 30, "1-30")
        .when(days <= 60, "31-60")
        .when(days <= 90, "61-90")
        .when(days <= 180, "91-180")
        .otherwise(">180")
    )


def par_aging_buckets(report: DataFrame) -> DataFrame:
    """Loans and amount at risk per state and days-past-due bucket."""
    return report.groupBy("state", dpd_bucket(F.col("current_days_past_due")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("loans"), _money_sum("amount_at_risk")
    )


def borrower_exposure(report: DataFrame) -> DataFrame:
    """Per borrower_id written on the loans: loans, amount lent, at risk, worst DPD, PAR days."""
    return (
        report.where(F.col("borrower_id").isNotNull())
        .groupBy("borrower_id")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum("loan_amount").alias("loan_amount"),
            _money_sum("amount_at_risk"),
            F.max("current_days_past_due").alias("max_days_past_due"),
            F.sum("par_days").cast("bigint").alias("par_days"),
        )
    )


def top_borrowers_at_risk(exposure: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` borrowers with the largest amount at risk, ties by borrower_id.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n merged once, so only
    ``n`` rows per partition ever move; the ranking window then sees ``n`` rows.
    """
    order = [F.col("amount_at_risk").desc(), F.col("borrower_id").asc()]
    top = exposure.where(F.col("amount_at_risk").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "borrower_id",
        "loans",
        "amount_at_risk",
        "max_days_past_due",
    )


def score_band(score: Column) -> Column:
    """Credit-score band of a lenient score: unknown, <500, 500-599, 600-699, 700+."""
    return (
        F.when(score.isNull(), "unknown")
        .when(score < 500, "<500")
        .when(score < 600, "500-599")
        .when(score < 700, "600-699")
        .otherwise("700+")
    )


def credit_score_band_risk(report: DataFrame) -> DataFrame:
    """Loans past due, amount at risk and PAR days per credit-score band."""
    band = score_band(credit_score("borrower_credit_score")).alias("band")
    return report.groupBy(band).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count(F.when(_past_due(), True)).alias("loans_past_due"),
        _money_sum("amount_at_risk"),
        F.sum("par_days").cast("bigint").alias("par_days"),
    )


def vintage_collections(report: DataFrame) -> DataFrame:
    """Per release month (the loan's cohort): loans, amount lent, expected, paid, at risk, past due.

    Loans whose release date cannot be read form the NULL cohort. Comparing cohorts
    shows whether newer lending is collected better or worse than older lending.
    """
    return report.groupBy(F.trunc("date_of_release", "month").alias("release_month")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("loan_amount").alias("loan_amount"),
        _money_sum("total_amount_expected"),
        _money_sum("total_amount_paid"),
        _money_sum("amount_at_risk"),
        F.count(F.when(_past_due(), True)).alias("loans_past_due"),
    )


def par30_by_state(report: DataFrame, total_paid: DataFrame) -> DataFrame:
    """Per state, the amount at risk of loans over 30 days past due as a share of the amount outstanding.

    Outstanding is the loan amount less all that ``total_paid`` has for the loan, at least 0;
    loans without an amount are skipped. ``late_loans_unknown`` counts late loans whose amount
    at risk is not known. The share is NULL where a part of it is unknown or nothing is outstanding.
    """
    late = F.col("current_days_past_due") > 30
    paid = total_paid.select("loan_id", F.col("total_amount_paid").alias("paid"))
    owed = round_money("loan_amount") - F.coalesce("paid", F.lit(0))
    return (
        report.join(paid, "loan_id", "left")
        .groupBy("state")
        .agg(
            F.count(F.when(late, True)).alias("late_loans"),
            F.count(F.when(late & F.col("amount_at_risk").isNull(), True)).alias("late_loans_unknown"),
            F.sum(F.when(late, F.col("amount_at_risk"))).alias("at_risk"),
            F.sum(F.when(owed > 0, owed).when(owed <= 0, 0)).cast(MONEY_TOTAL).alias("amount_outstanding"),
        )
        .withColumn("amount_at_risk", F.when(F.col("late_loans") == 0, 0).otherwise(F.col("at_risk")).cast(MONEY_TOTAL))
        .select(
            "state",
            "late_loans",
            "late_loans_unknown",
            "amount_at_risk",
            "amount_outstanding",
            F.try_divide(F.col("amount_at_risk").cast("double"), F.col("amount_outstanding").cast("double")).alias("par30"),
        )
    )


def collections_by_weekday(risk_rows: DataFrame) -> DataFrame:
    """Per weekday of the due date (1 is Monday), the instalments due and the share paid on time.

    On time means 0 PAR days. Instalments paid ahead count as early, not as on time.
    """
    return (
        risk_rows.groupBy((F.weekday("scheduled_date") + 1).alias("weekday"))
        .agg(
            F.count(F.lit(1)).alias("instalments"),
            F.count(F.when(F.col("par_days") == 0, True)).alias("on_time"),
            F.count(F.when(F.col("par_days") < 0, True)).alias("early"),
        )
        .withColumn("on_time_share", F.col("on_time") / F.col("instalments"))
    )


def approx_dpd_quantiles_by_state(report: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days past due per state, exact counts.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, with rank
    error at most ``n / accuracy``.
    """
    q = F.percentile_approx("current_days_past_due", [0.5, 0.9], accuracy)
    return (
        report.where(F.col("current_days_past_due").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("loans"), q.alias("_q"))
        .select("state", "loans", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_distinct_paying_loans_by_month(payments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month, exact payment count and HyperLogLog++ count of distinct paying loans."""
    rows = ledger.payment_rows(payments).where(F.col("date_paid").isNotNull())
    return rows.groupBy(F.trunc("date_paid", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.approx_count_distinct("loan_id", rsd).alias("paying_loans"),
    )


# ---------------------------------------------------------------------------
# Month-end trend.
#
# Pairing, running totals, PAR days, last due date and last repayment date do not
# depend on the reporting moment; only the "due before today" cut-off does. So a
# single pairing serves every month end: each day's instalments or payments contribute
# to a contiguous range of month indexes, and the per-month totals are running sums
# of +value/-value changes over a month axis of a few dozen rows. The month axis is
# the only thing iterated; data is scanned once.


def _month_index(day: Column, first_month: dt.date) -> Column:
    """Index of the calendar month holding ``day``, 0 for ``first_month``."""
    return (F.year(day) - first_month.year) * 12 + (F.month(day) - first_month.month)


def _first_end_after(day: Column, first_month: dt.date) -> Column:
    """Index of the first month end strictly after ``day``."""
    return _month_index(day, first_month) + F.when(day == F.last_day(day), 1).otherwise(0)


def portfolio_trend_month_end(
    borrowers: DataFrame,
    loans: DataFrame,
    schedules: DataFrame,
    payments: DataFrame,
    first_month: dt.date = dt.date(2021, 1, 1),
    last_month: dt.date = dt.date(2025, 6, 1),
) -> DataFrame:
    """Portfolio arrears as the report stood at 12:00 UTC on each month end.

    One row per month from ``first_month`` to ``last_month``: loans past due,
    amount at risk, totals expected and paid, and PAR days summed over report rows.

    The ledger is paired once for all months. The pairs of a loan lie together, so they are
    weighted and summed by month where they are, without another shuffle.
    """
    months = (last_month.year - first_month.year) * 12 + last_month.month - first_month.month + 1
    spark = loans.sparkSession

    # Report rows per loan_id: the loans-borrowers join can repeat a loan.
    weight = (
        risk.loans_with_borrowers(loans, borrowers)
        .where(F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(F.count(F.lit(1)).alias("report_rows"))
    )
    is_due, day = F.col("side") == "due", F.col("day")
    in_loan = Window.partitionBy("loan_id")
    pairs = (
        risk.paired_days(
            schedules.withColumn("expected_payment_date", iso_date("expected_payment_date")),
            payments.withColumn("date_paid", us_date("date_paid")),
        )
        .withColumns(
            {
                "first_due": F.min(F.when(is_due, day)).over(in_loan),
                "last_due": F.max(F.when(is_due, day)).over(in_loan),
                "last_paid": F.max(F.when(~is_due, day)).over(in_loan),
            }
        )
        .join(weight, "loan_id")
    )

    def start(day: Column) -> Column:
        return _first_end_after(day, first_month)

    def change(metric: str, applies: Column, month: Column, value: Column, sign: int = 1) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            # What began before the first month counts from there.
            F.when(applies, F.greatest(month, F.lit(0))).alias("month"),
            (value.cast("decimal(28,2)") * F.col("report_rows") * sign).alias("value"),
            (value.isNotNull().cast("int") * F.col("report_rows") * sign).alias("known"),
        )

    next_due, at_risk, dated = F.col("next_due_day"), F.col("at_risk"), day.isNotNull()
    changes = F.array(
        # The amount at risk after a due day holds until the next one.
        change("amount_at_risk", is_due & dated, start(day), at_risk),
        change("amount_at_risk", is_due & dated & next_due.isNotNull(), start(next_due), at_risk, -1),
        change("total_amount_expected", is_due & dated, start(day), F.col("amount")),
        change("par_days", F.col("due_day").isNotNull(), start(F.col("due_day")), F.col("par_days")),
        # A payment counts once it is before the day and the loan has something due.
        change(
            "total_amount_paid",
            ~is_due & dated & F.col("first_due").isNotNull(),
            F.greatest(start(day), start(F.col("first_due"))),
            F.col("amount"),
        ),
        # Past due at a month end: last repayment before the last due date, and that due
        # date on or before the month end (the fraction of days is then at least 0.5).
        change(
            "loans_past_due",
            is_due & (day == F.col("last_due")) & (F.col("last_paid") < F.col("last_due")),
            _month_index(day, first_month),
            F.lit(1),
        ),
    )
    deltas = (
        pairs.select(F.inline(changes))
        .where(F.col("month") < months)
        .groupBy("metric", "month")
        .agg(F.sum("value").alias("value"), F.sum("known").alias("known"))
    )

    metrics = ["loans_past_due", "amount_at_risk", "total_amount_expected", "total_amount_paid", "par_days"]
    grid = spark.range(months).select(
        F.col("id").cast("int").alias("month"),
        F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"),
    )
    running = Window.partitionBy("metric").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = grid.join(deltas, ["metric", "month"], "left").select(
        "metric",
        "month",
        F.sum("value").over(running).alias("value"),
        F.sum("known").over(running).alias("known"),
    )
    value = F.when(F.col("known") > 0, F.col("value"))
    wide = totals.groupBy("month").agg(*[F.max(F.when(F.col("metric") == m, value)).alias(m) for m in metrics])
    return wide.select(
        F.last_day(F.add_months(F.lit(first_month), F.col("month"))).alias("month_end"),
        F.coalesce(F.col("loans_past_due"), F.lit(0)).cast("bigint").alias("loans_past_due"),
        F.col("amount_at_risk").cast(MONEY_TOTAL).alias("amount_at_risk"),
        F.col("total_amount_expected").cast(MONEY_TOTAL).alias("total_amount_expected"),
        F.col("total_amount_paid").cast(MONEY_TOTAL).alias("total_amount_paid"),
        F.col("par_days").cast("bigint").alias("par_days"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the queries above return, used by tests.

_REPORT = "WITH" + risk.REPORT_CTES

PORTFOLIO_BY_STATE_SQL = _REPORT + """
SELECT state, count(*) AS loans, sum(loan_amount) AS loan_amount,
    CAST(sum(total_amount_expected) AS DECIMAL(24,2)) AS total_amount_expected,
    CAST(sum(total_amount_paid) AS DECIMAL(24,2)) AS total_amount_paid,
    CAST(sum(amount_at_risk) AS DECIMAL(24,2)) AS amount_at_risk,
    count(*) FILTER (WHERE current_days_past_due > 0) AS loans_past_due
FROM report GROUP BY state"""

PAR_AGING_BUCKETS_SQL = _REPORT + """
SELECT state,
    CASE WHEN current_days_past_due IS NULL OR current_days_past_due <= 0 THEN 'current'
         WHEN current_days_past_due <= 30 THEN '1-30'
         WHEN current_days_past_due <= 60 THEN '31-60'
         WHEN current_days_past_due <= 90 THEN '61-90'
         WHEN current_days_past_due <= 180 THEN '91-180'
         ELSE '>180' END AS bucket,
    count(*) AS loans, CAST(sum(amount_at_risk) AS DECIMAL(24,2)) AS amount_at_risk
FROM report GROUP BY 1, 2"""

BORROWER_EXPOSURE_CTE = """,
exposure AS (
    SELECT borrower_id, count(*) AS loans, sum(loan_amount) AS loan_amount,
        CAST(sum(amount_at_risk) AS DECIMAL(24,2)) AS amount_at_risk,
        max(current_days_past_due) AS max_days_past_due, CAST(sum(par_days) AS BIGINT) AS par_days
    FROM report WHERE borrower_id IS NOT NULL GROUP BY borrower_id
)"""

BORROWER_EXPOSURE_SQL = _REPORT + BORROWER_EXPOSURE_CTE + "\nSELECT * FROM exposure"

TOP_BORROWERS_AT_RISK_SQL = _REPORT + BORROWER_EXPOSURE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY amount_at_risk DESC, borrower_id ASC) AS INTEGER) AS rank,
    borrower_id, loans, amount_at_risk, max_days_past_due
FROM exposure WHERE amount_at_risk IS NOT NULL
ORDER BY amount_at_risk DESC, borrower_id ASC LIMIT 100"""

VINTAGE_COLLECTIONS_SQL = _REPORT + """
SELECT CAST(date_trunc('month', date_of_release) AS DATE) AS release_month, count(*) AS loans,
    sum(loan_amount) AS loan_amount,
    CAST(sum(total_amount_expected) AS DECIMAL(24,2)) AS total_amount_expected,
    CAST(sum(total_amount_paid) AS DECIMAL(24,2)) AS total_amount_paid,
    CAST(sum(amount_at_risk) AS DECIMAL(24,2)) AS amount_at_risk,
    count(*) FILTER (WHERE current_days_past_due > 0) AS loans_past_due
FROM report GROUP BY 1"""

PAR30_BY_STATE_SQL = _REPORT + """,
paid AS (
    SELECT loan_id, sum(amount_paid) AS paid FROM pay WHERE date_paid < DATE '{today}' GROUP BY loan_id
),
owed AS (
    SELECT report.*, coalesce(current_days_past_due > 30, false) AS late,
        CASE WHEN loan_amount IS NOT NULL
            THEN greatest(CAST(round(loan_amount, 2) AS DECIMAL(18,2)) - coalesce(paid, 0), 0) END AS outstanding
    FROM report LEFT JOIN paid USING (loan_id)
),
states AS (
    SELECT state, count(*) FILTER (WHERE late) AS late_loans,
        count(*) FILTER (WHERE late AND amount_at_risk IS NULL) AS late_loans_unknown,
        CAST(CASE WHEN count(*) FILTER (WHERE late) = 0 THEN 0
            ELSE sum(amount_at_risk) FILTER (WHERE late) END AS DECIMAL(24,2)) AS amount_at_risk,
        CAST(sum(outstanding) AS DECIMAL(24,2)) AS amount_outstanding
    FROM owed GROUP BY state
)
SELECT *, CAST(amount_at_risk AS DOUBLE) / nullif(CAST(amount_outstanding AS DOUBLE), 0) AS par30 FROM states"""

COLLECTIONS_BY_WEEKDAY_SQL = "WITH" + risk.LEDGER_CTES + """
SELECT CAST(isodow(scheduled_date) AS INTEGER) AS weekday, count(*) AS instalments,
    count(*) FILTER (WHERE par_days = 0) AS on_time, count(*) FILTER (WHERE par_days < 0) AS early,
    count(*) FILTER (WHERE par_days = 0) / count(*) AS on_time_share
FROM risk GROUP BY 1"""

CREDIT_SCORE_BAND_RISK_SQL = _REPORT + r""",
scored AS (
    SELECT *, CASE WHEN regexp_matches(regexp_replace(borrower_credit_score, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
        THEN try_cast(regexp_replace(borrower_credit_score, '^\s+|\s+$', '', 'g') AS BIGINT) END AS score
    FROM report
)
SELECT CASE WHEN score IS NULL THEN 'unknown' WHEN score < 500 THEN '<500'
            WHEN score < 600 THEN '500-599' WHEN score < 700 THEN '600-699' ELSE '700+' END AS band,
    count(*) AS loans, count(*) FILTER (WHERE current_days_past_due > 0) AS loans_past_due,
    CAST(sum(amount_at_risk) AS DECIMAL(24,2)) AS amount_at_risk, CAST(sum(par_days) AS BIGINT) AS par_days
FROM scored GROUP BY 1"""

# Every month end's report, computed the plain way: instalments due before each
# month end are paired again per month, days past due use that month end at noon,
# and each loan's figures count once per report row of the loan.
PORTFOLIO_TREND_MONTH_END_SQL = (
    "WITH"
    + ledger.SCHEDULE_ROWS_SQL
    + ","
    + ledger.PAYMENT_ROWS_SQL
    + ","
    + ledger.INSTALMENT_SEQUENCE_CTE
    + ","
    + ledger.PAYMENT_SEQUENCE_CTE
    + r""",
months AS (
    SELECT CAST(last_day(m) AS DATE) AS month_end
    FROM generate_series(DATE '2021-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) t(m)
),
due AS (SELECT m.month_end, i.* FROM months m JOIN inst i ON i.scheduled_date < m.month_end),
joined AS (
    SELECT d.month_end, d.loan_id, d.schedule_num, d.scheduled_date, d.running_total_expected,
        p.payment_num, p.date_paid, p.running_total_paid
    FROM due d LEFT JOIN pseq p ON p.loan_id = d.loan_id AND p.payment_num = d.schedule_num
),
lagged AS (
    SELECT *, CASE WHEN payment_num IS NOT NULL THEN lag(date_paid)
        OVER (PARTITION BY month_end, loan_id ORDER BY schedule_num) END AS prev_date_paid
    FROM joined
),
risk AS (
    SELECT month_end, loan_id, schedule_num,
        running_total_expected - running_total_paid AS amount_risk,
        CASE
            WHEN prev_date_paid IS NULL THEN date_paid - scheduled_date
            WHEN date_paid = scheduled_date AND running_total_paid >= running_total_expected THEN 0
            WHEN date_paid > scheduled_date AND date_paid <> prev_date_paid
                 AND running_total_paid >= running_total_expected THEN date_paid - scheduled_date
            WHEN date_paid = prev_date_paid AND running_total_paid >= running_total_expected THEN 0
        END AS par_days
    FROM lagged WHERE loan_id IS NOT NULL
),
per_loan_risk AS (
    SELECT month_end, loan_id, sum(par_days) AS par_days,
        max(schedule_num) AS last_num
    FROM risk GROUP BY 1, 2
),
last_risk AS (
    SELECT r.month_end, r.loan_id, r.amount_risk AS amount_at_risk
    FROM risk r JOIN per_loan_risk p ON p.month_end = r.month_end AND p.loan_id = r.loan_id
        AND r.schedule_num = p.last_num
),
expected AS (
    SELECT m.month_end, s.loan_id, sum(s.scheduled_amount) AS total_amount_expected
    FROM months m JOIN sched s ON s.scheduled_date < m.month_end
    WHERE s.loan_id IS NOT NULL GROUP BY 1, 2
),
paid AS (
    SELECT m.month_end, p.loan_id, sum(p.amount_paid) AS total_amount_paid
    FROM months m JOIN pay p ON p.date_paid < m.month_end
    WHERE p.loan_id IS NOT NULL GROUP BY 1, 2
),
last_dates AS (
    SELECT s.loan_id, s.last_due_date, p.last_repayment_date FROM
        (SELECT loan_id, max(scheduled_date) AS last_due_date FROM sched
         WHERE loan_id IS NOT NULL GROUP BY 1) s
        JOIN (SELECT loan_id, max(date_paid) AS last_repayment_date FROM pay
         WHERE loan_id IS NOT NULL GROUP BY 1) p ON p.loan_id = s.loan_id
),
weights AS (
    SELECT l.loan_id, count(*) AS report_rows
    FROM loans l LEFT JOIN borrowers b ON b.borrower_id = l.borrower_id
    WHERE l.loan_id IS NOT NULL GROUP BY l.loan_id
),
past_due AS (
    SELECT m.month_end, sum(w.report_rows) AS loans_past_due
    FROM last_dates ld
    JOIN weights w ON w.loan_id = ld.loan_id
    JOIN months m ON ld.last_repayment_date < ld.last_due_date
        AND (epoch(m.month_end) / 86400.0 + 0.5) - CAST(ld.last_due_date - DATE '1970-01-01' AS DOUBLE) > 0
    GROUP BY 1
),
at_risk AS (
    SELECT lr.month_end, sum(lr.amount_at_risk * w.report_rows) AS amount_at_risk
    FROM last_risk lr JOIN weights w ON w.loan_id = lr.loan_id GROUP BY 1
),
par AS (
    SELECT pr.month_end, sum(pr.par_days * w.report_rows) AS par_days
    FROM per_loan_risk pr JOIN weights w ON w.loan_id = pr.loan_id GROUP BY 1
),
expected_total AS (
    SELECT e.month_end, sum(e.total_amount_expected * w.report_rows) AS total_amount_expected
    FROM expected e JOIN weights w ON w.loan_id = e.loan_id GROUP BY 1
),
paid_total AS (
    SELECT pd.month_end, sum(pd.total_amount_paid * w.report_rows) AS total_amount_paid
    FROM paid pd
    JOIN expected e ON e.month_end = pd.month_end AND e.loan_id = pd.loan_id
    JOIN weights w ON w.loan_id = pd.loan_id GROUP BY 1
)
SELECT m.month_end, CAST(coalesce(pdue.loans_past_due, 0) AS BIGINT) AS loans_past_due,
    CAST(ar.amount_at_risk AS DECIMAL(24,2)) AS amount_at_risk,
    CAST(et.total_amount_expected AS DECIMAL(24,2)) AS total_amount_expected,
    CAST(pt.total_amount_paid AS DECIMAL(24,2)) AS total_amount_paid,
    CAST(par.par_days AS BIGINT) AS par_days
FROM months m
LEFT JOIN past_due pdue ON pdue.month_end = m.month_end
LEFT JOIN at_risk ar ON ar.month_end = m.month_end
LEFT JOIN par ON par.month_end = m.month_end
LEFT JOIN expected_total et ON et.month_end = m.month_end
LEFT JOIN paid_total pt ON pt.month_end = m.month_end"""
)

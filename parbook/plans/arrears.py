"""What loans owe over time: periods in arrears, days behind, and moves between arrears buckets.

A loan owes its instalments so far less its payments so far, by date, not by ordinal as in
the report. Payments made ahead therefore count towards later instalments, and a reversed
payment opens the debt again.

Every function starts from ``balance_days``: one row per loan and day on which an
instalment or a payment falls. However many payments a loan has, it has at most one such
row per calendar day, so windows over a loan stay small and no loan makes a hot task.
The loans are dealt to as many tasks as the book needs, so that a larger book makes more
tasks and not larger ones.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from parbook.functions.dates import us_date
from parbook.functions.money import MONEY, MONEY_TOTAL
from parbook.operators.ledger import PAYMENT_ROWS_SQL, SCHEDULE_ROWS_SQL, payment_rows, schedule_rows
from parbook.plans.portfolio import dpd_bucket
from parbook.session import shared_dir

# Instalments and payments per task. A task sorts a row for each of them and for each moment
# at which its loans are looked at, which may be many more.
ROWS_PER_TASK = 100_000


def _by_day() -> WindowSpec:
    return Window.partitionBy("loan_id").orderBy("day")


def _whole() -> WindowSpec:
    """All days of a loan, in the order of ``_by_day`` so that one sort serves both."""
    return _by_day().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def balance_days(schedules: DataFrame, payments: DataFrame) -> DataFrame:
    """Per loan of the schedule and day with an instalment or payment: ``due``, ``paid``, ``instalments``.

    ``due`` and ``paid`` are the day's rounded amounts; a NULL amount counts 0. Rows without
    a loan_id or a readable date are left out, and so are payments of loans that have no
    schedule row at all. Repeated rows count each time. All days of a loan are in one
    partition. The rows of both tables are counted first, to know how many partitions to make.
    """
    tasks = math.ceil((schedules.count() + payments.count()) / ROWS_PER_TASK)
    due = schedule_rows(schedules).select(
        "loan_id", F.col("scheduled_date").alias("day"), F.col("scheduled_amount").alias("due"), _zero().alias("paid"), F.lit(1).alias("instalments")
    )
    paid = payment_rows(payments).select(
        "loan_id", F.col("date_paid").alias("day"), _zero().alias("due"), F.col("amount_paid").alias("paid"), F.lit(0).alias("instalments")
    )
    days = (
        due.union(paid.where("day IS NOT NULL"))
        .where("loan_id IS NOT NULL")
        .groupBy("loan_id", "day")
        .agg(
            F.coalesce(F.sum("due"), _zero()).alias("due"),
            F.coalesce(F.sum("paid"), _zero()).alias("paid"),
            F.sum("instalments").alias("instalments"),
        )
        .repartition(max(tasks, 1), "loan_id")
    )
    # Undated instalments stay until here because they too make a loan one of the schedule's.
    scheduled = F.sum("instalments").over(_whole())
    return days.withColumn("_scheduled", scheduled).where("_scheduled > 0 AND day IS NOT NULL").drop("_scheduled")


def arrears_periods(schedules: DataFrame, payments: DataFrame, today: dt.date) -> DataFrame:
    """Every longest unbroken run of days before ``today`` on which a loan owed something.

    What is due or paid on a day counts from that day on: due on 10 February and paid in
    full on 15 February gives a period of 5 days. ``open`` is true for a period that still
    ran on the day before ``today``.
    """
    owed = F.sum(F.col("due") - F.col("paid")).over(_by_day())
    known = (
        balance_days(schedules, payments)
        .where(F.col("day") < F.lit(today))
        .select("loan_id", "day", owed.cast(MONEY).alias("owed"), F.coalesce(F.lead("day").over(_by_day()), F.lit(today)).alias("until"))
    )
    starts = (F.col("owed") > 0) & (F.coalesce(F.lag("owed").over(_by_day()), _zero()) <= 0)
    return (
        known.withColumn("starts", starts.cast("int"))
        .withColumn("period", F.sum("starts").over(_by_day()))
        .where("owed > 0")
        .groupBy("loan_id", "period")
        .agg(
            F.min("day").alias("first_day"),
            F.datediff(F.max("until"), F.min("day")).alias("days"),
            F.max("owed").alias("peak_owed"),
            F.max_by("owed", "day").alias("last_owed"),
            (F.max("until") == F.lit(today)).alias("open"),
        )
        .drop("period")
    )


def loan_states(days: DataFrame, moments: Sequence[dt.date]) -> DataFrame:
    """How each loan of ``balance_days`` stood on each of ``moments``, counting what is dated before.

    One row per loan and moment after the loan's first day: ``owed``, ``days_behind``, the
    numbers of ``instalments`` before the moment and ``to_come`` on or after it, and the
    totals ``due`` and ``paid`` before it.

    ``days_behind`` counts from the first instalment that the payments did not cover: the
    earliest date up to which instalments total more than was paid. Both totals are merged
    in one order of amounts: behind each total paid, the next greater total due names that
    date. All moments are found in the same pass.
    """
    dates = F.array(*[F.lit(moment) for moment in sorted(moments)])
    running = days.select(
        "loan_id",
        "day",
        F.sum("due").over(_by_day()).cast(MONEY).alias("due"),
        F.sum("paid").over(_by_day()).cast(MONEY).alias("paid"),
        F.sum("instalments").over(_by_day()).alias("instalments"),
        F.sum("instalments").over(_whole()).alias("all_instalments"),
        F.lead("day").over(_by_day()).alias("next_day"),
        F.col("instalments").alias("_here"),
    )
    # Amounts may be negative, so only a new greatest total can be the first above any total paid.
    most = F.max(F.when(F.col("instalments") > 0, F.col("due"))).over(_by_day().rowsBetween(Window.unboundedPreceding, -1))
    running = running.withColumn("step", (F.col("_here") > 0) & (most.isNull() | (F.col("due") > most)))
    between = F.filter(dates, lambda d: (d > F.col("day")) & (F.col("next_day").isNull() | (d <= F.col("next_day"))))
    no_date = F.lit(None).cast("date")
    points = running.select(
        "loan_id", "day", "due", "paid", "instalments", "all_instalments",
        F.explode(F.concat(F.when(F.col("step"), F.array(no_date)).otherwise(F.array().cast("array<date>")), between)).alias("moment"),
    )
    is_moment = F.col("moment").isNotNull()
    points = points.withColumn("_total", F.when(is_moment, F.col("paid")).otherwise(F.col("due")))
    # A total due that equals the total paid is covered, so it comes first.
    upwards = Window.partitionBy("loan_id").orderBy("_total", is_moment).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    uncovered = F.first(F.when(~is_moment, F.col("day")), ignorenulls=True).over(upwards)
    return (
        points.withColumn("_uncovered", uncovered)
        .where(is_moment)
        .select(
            "loan_id",
            "moment",
            (F.col("due") - F.col("paid")).cast(MONEY).alias("owed"),
            F.greatest(F.coalesce(F.datediff("moment", "_uncovered"), F.lit(0)), F.lit(0)).alias("days_behind"),
            "instalments",
            (F.col("all_instalments") - F.col("instalments")).alias("to_come"),
            "due",
            "paid",
        )
    )


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every month end from ``first`` to ``last``, both included if they are month ends."""
    day, found = first.replace(day=1), []
    while True:
        following = (day + dt.timedelta(days=31)).replace(day=1)
        end = following - dt.timedelta(days=1)
        if end > last:
            return found
        if end >= first:
            found.append(end)
        day = following


def arrears_roll_rates(schedules: DataFrame, payments: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Loans by arrears bucket at each month end from ``first`` to ``last`` and at the next one.

    A loan counts from its first instalment until it has paid off its last one. ``amount_owed``
    is the total owed at the earlier month end; loans paid ahead count 0.
    """
    after = month_ends(last + dt.timedelta(days=1), last + dt.timedelta(days=62))[0]
    states = loan_states(balance_days(schedules, payments), month_ends(first, after))
    later = F.lead("days_behind").over(Window.partitionBy("loan_id").orderBy("moment"))
    return (
        states.withColumn("_later", later)
        .where((F.col("moment") < F.lit(after)) & (F.col("instalments") > 0) & ((F.col("days_behind") > 0) | (F.col("to_come") > 0)))
        .groupBy(
            F.col("moment").alias("month_end"),
            dpd_bucket(F.col("days_behind")).alias("from_bucket"),
            dpd_bucket(F.col("_later")).alias("to_bucket"),
        )
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum(F.greatest("owed", _zero())).cast(MONEY_TOTAL).alias("amount_owed"),
        )
    )


# A loan counts as failing when it is more than this many days behind.
FAILING_DAYS = 30
# Training looks back over this many moments, this many days apart.
TRAINED_MOMENTS, MOMENT_STEP = 12, 30
# Observed shares of small groups are drawn towards the share of all loans as if so many more had been seen.
PRIOR_LOANS = 20


def _risk_group() -> Column:
    """Days behind, instalments paid ahead or owed, and whether the plan runs beyond the outcome day."""
    ahead = F.try_divide(F.col("paid") - F.col("due"), F.col("due") / F.col("instalments"))
    return F.concat_ws(
        "/",
        F.when(F.col("days_behind") == 0, "0").when(F.col("days_behind") <= FAILING_DAYS // 2, "some").otherwise("many"),
        F.when(ahead < -0.75, "owes").when(ahead < 0, "owes part").when(ahead > 0, "ahead").otherwise("level"),
        F.when(F.col("to_come_then") > 0, "runs on").otherwise("ends"),
    )


def arrears_forecast(schedules: DataFrame, payments: DataFrame, today: dt.date, outcome_day: dt.date) -> DataFrame:
    """For each running loan at most 30 days behind, the estimated chance to be further behind on ``outcome_day``.

    Running loans have an instalment before ``today`` and another on or after it. The book's own
    history gives the estimate: for moments of the past year whose outcome is known by
    ``today``, loans are grouped by how they stood, and the share of each group that was more
    than 30 days behind as many days later is that group's risk. The groups are few and their
    counts are whole numbers, so the same book always gives the same risks. Payments dated
    ``today`` or later are left out first.
    """
    horizon = (outcome_day - today).days
    starts = [today, *(today - dt.timedelta(days=horizon + MOMENT_STEP * k) for k in range(TRAINED_MOMENTS))]
    ends = [start + dt.timedelta(days=horizon) for start in starts]
    known = payments.where(us_date("date_paid") < F.lit(today))
    states = loan_states(balance_days(schedules, known), sorted({*starts, *ends}))

    # Each state opens the forecast of its own moment and closes the one that began a horizon before.
    shared_dir(schedules.sparkSession)
    opens, state = F.col("begins"), ["days_behind", "instalments", "to_come", "due", "paid"]
    forecasts = (
        states.select("loan_id", *state, F.inline(F.array(
            F.struct(F.col("moment").alias("start"), F.lit(True).alias("begins")),
            F.struct(F.date_sub("moment", horizon).alias("start"), F.lit(False).alias("begins")),
        )))
        .where(F.col("start").isin(starts))
        .groupBy("loan_id", "start")
        .agg(
            *[F.max(F.when(opens, F.col(c))).alias(c) for c in state],
            F.max(F.when(~opens, F.col("days_behind"))).alias("days_behind_then"),
            F.max(F.when(~opens, F.col("to_come"))).alias("to_come_then"),
        )
        .where((F.col("instalments") > 0) & (F.col("to_come") > 0) & (F.col("days_behind") <= FAILING_DAYS))
        .select("loan_id", "start", "days_behind", "days_behind_then", _risk_group().alias("risk_group"))
        .checkpoint()
    )
    seen = (
        forecasts.where(F.col("start") < F.lit(today))
        .groupBy("risk_group")
        .agg(F.count(F.lit(1)).alias("loans"), F.count(F.when(F.col("days_behind_then") > FAILING_DAYS, 1)).alias("failed"))
        .collect()
    )
    # With nothing seen yet, the risk is one half.
    overall = (sum(g.failed for g in seen) + 1) / (sum(g.loans for g in seen) + 2)
    risk = F.lit(overall)
    for group in sorted(seen):
        share = (group.failed + PRIOR_LOANS * overall) / (group.loans + PRIOR_LOANS)
        risk = F.when(F.col("risk_group") == group.risk_group, F.lit(share)).otherwise(risk)
    return forecasts.where(F.col("start") == F.lit(today)).select("loan_id", "days_behind", risk.alias("risk"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the queries above return, used by tests. It looks at
# every loan day by day, or at every loan and month end, where the code above merges totals.

ARREARS_PERIODS_SQL = (
    "WITH" + SCHEDULE_ROWS_SQL + "," + PAYMENT_ROWS_SQL + """,
moves AS (
    SELECT loan_id, scheduled_date AS day, coalesce(scheduled_amount, 0) AS amount FROM sched WHERE scheduled_date IS NOT NULL
    UNION ALL
    SELECT loan_id, date_paid, -coalesce(amount_paid, 0) FROM pay WHERE date_paid IS NOT NULL
),
moved AS (
    SELECT loan_id, day, sum(amount) AS amount FROM moves
    WHERE loan_id IN (SELECT loan_id FROM payment_schedules WHERE loan_id IS NOT NULL) GROUP BY 1, 2
),
calendar AS (
    SELECT loan_id, CAST(unnest(generate_series(min(day), DATE '{today}' - 1, INTERVAL 1 DAY)) AS DATE) AS day
    FROM moved GROUP BY loan_id
),
daily AS (
    SELECT c.loan_id, c.day, sum(coalesce(m.amount, 0)) OVER (PARTITION BY c.loan_id ORDER BY c.day) AS owed
    FROM calendar c LEFT JOIN moved m ON m.loan_id = c.loan_id AND m.day = c.day
),
in_arrears AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY loan_id ORDER BY day) AS INTEGER) AS period FROM daily WHERE owed > 0
)
SELECT loan_id, min(day) AS first_day, CAST(count(*) AS INTEGER) AS days,
    CAST(max(owed) AS DECIMAL(18,2)) AS peak_owed, CAST(arg_max(owed, day) AS DECIMAL(18,2)) AS last_owed,
    max(day) = DATE '{today}' - 1 AS open
FROM in_arrears GROUP BY loan_id, period"""
)

ARREARS_ROLL_RATES_SQL = (
    "WITH" + SCHEDULE_ROWS_SQL + "," + PAYMENT_ROWS_SQL + """,
month_ends AS (
    SELECT CAST(last_day(m) AS DATE) AS day FROM generate_series(DATE '{first}', DATE '{last}' + INTERVAL 1 MONTH, INTERVAL 1 MONTH) t(m)
),
dues AS (
    SELECT loan_id, scheduled_date AS day, coalesce(scheduled_amount, 0) AS amount,
        sum(coalesce(scheduled_amount, 0)) OVER (PARTITION BY loan_id ORDER BY scheduled_date) AS total
    FROM sched WHERE scheduled_date IS NOT NULL AND loan_id IS NOT NULL
),
plans AS (SELECT loan_id, min(day) AS first_due, max(day) AS last_due FROM dues GROUP BY loan_id),
paid AS (
    SELECT p.loan_id, m.day, last_due,
        (SELECT coalesce(sum(amount_paid), 0) FROM pay WHERE pay.loan_id = p.loan_id AND date_paid < m.day) AS paid
    FROM plans p JOIN month_ends m ON p.first_due < m.day
),
states AS (
    SELECT p.loan_id, p.day, any_value(last_due) AS last_due, coalesce(sum(d.amount), 0) - any_value(paid) AS owed,
        coalesce(p.day - min(d.day) FILTER (WHERE d.total > paid), 0) AS behind
    FROM paid p LEFT JOIN dues d ON d.loan_id = p.loan_id AND d.day < p.day GROUP BY p.loan_id, p.day
),
bucketed AS (
    SELECT *, CASE WHEN behind <= 0 THEN 'current' WHEN behind <= 30 THEN '1-30' WHEN behind <= 60 THEN '31-60'
        WHEN behind <= 90 THEN '61-90' WHEN behind <= 180 THEN '91-180' ELSE '>180' END AS bucket
    FROM states
)
SELECT f.day AS month_end, f.bucket AS from_bucket, t.bucket AS to_bucket, count(*) AS loans,
    CAST(sum(greatest(f.owed, 0)) AS DECIMAL(24,2)) AS amount_owed
FROM bucketed f JOIN bucketed t ON t.loan_id = f.loan_id AND t.day = last_day(f.day + 1)
WHERE f.behind > 0 OR f.last_due >= f.day GROUP BY 1, 2, 3"""
)

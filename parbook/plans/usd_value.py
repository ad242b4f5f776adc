"""Loans and their repayments in US dollars, at the rates of their days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parbook.functions.dates import loan_date, utc_date
from parbook.operators.ledger import PAYMENT_ROWS_SQL, payment_rows
from parbook.operators.rates import REFRESH_CTE
from parbook.session import shared_dir


def daily_rates(rates: DataFrame, currency: str) -> DataFrame:
    """``day, usd_rate`` for every UTC day from the first rate of ``currency`` to the last.

    A day has the last rate up to its end; among equal timestamps, the greatest. A rate
    that isn't above 0 never counts.
    """
    known = (
        rates.where((F.col("currency_to") == currency) & (F.col("USD_to_currency_rate") > 0) & F.col("timestamp").isNotNull())
        .groupBy(utc_date("timestamp").alias("day"))
        .agg(F.max(F.struct("timestamp", F.col("USD_to_currency_rate").alias("usd_rate")))["usd_rate"].alias("usd_rate"))
    )
    # The window sees one row per calendar day.
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), F.col("day"))
    return known.withColumn("until", until).select(F.explode(F.sequence("day", "until")).alias("day"), "usd_rate")


def loans_in_usd(loans: DataFrame, payments: DataFrame, rates: DataFrame, today: dt.date, currency: str) -> DataFrame:
    """Each loan and what was repaid before ``today`` in dollars, all amounts being in ``currency``.

    ``paid_usd`` values each payment at the rate of its own day, ``paid_usd_at_release`` at that
    of the release date: the difference is what the currency's movement cost. Payments of days
    before the first rate are counted in ``unpriced_payments`` and left out of both sums.
    """
    shared_dir(loans.sparkSession)
    calendar = daily_rates(rates, currency).checkpoint()
    last_day = calendar.agg(F.max("day")).first()[0]

    def priced(rows: DataFrame, day: str, rate: str) -> DataFrame:
        # The last rate holds for all later days. There is one row per calendar day to broadcast.
        rates_of = F.broadcast(calendar.select(F.col("day").alias("_day"), F.col("usd_rate").alias(rate)))
        priced_as = F.when(F.col(day) > F.lit(last_day), F.lit(last_day)).otherwise(F.col(day))
        return rows.join(rates_of, priced_as == F.col("_day"), "left").drop("_day")

    paid = payment_rows(payments).where((F.col("date_paid") < F.lit(today)) & F.col("amount_paid").isNotNull() & F.col("loan_id").isNotNull())
    amount, rate = F.col("amount_paid").cast("double"), F.col("day_rate")
    totals = (
        priced(paid, "date_paid", "day_rate")
        .groupBy("loan_id")
        .agg(
            F.sum(amount / rate).alias("paid_usd"),
            F.sum(F.when(rate.isNotNull(), F.col("amount_paid"))).cast("double").alias("priced"),
            F.count(F.when(rate.isNull(), 1)).alias("unpriced_payments"),
        )
    )
    released = loans.select("loan_id", loan_date("date_of_release").alias("date_of_release"), "loan_amount")
    return (
        priced(released, "date_of_release", "release_rate")
        .join(totals, "loan_id", "left")
        .select(
            "loan_id",
            "date_of_release",
            (F.col("loan_amount") / F.col("release_rate")).alias("lent_usd"),
            "paid_usd",
            (F.col("priced") / F.col("release_rate")).alias("paid_usd_at_release"),
            F.coalesce("unpriced_payments", F.lit(0)).alias("unpriced_payments"),
        )
    )


# Reference SQL (DuckDB) stating the result, used by tests: each day looks its rate up by itself.
LOANS_IN_USD_SQL = (
    "WITH" + REFRESH_CTE + "," + PAYMENT_ROWS_SQL + r""",
released AS (
    SELECT loan_id, loan_amount, coalesce(
        CASE WHEN regexp_matches(date_of_release, '^\d{4}-\d{2}-\d{2}([ T]\d\d:\d\d(:\d\d([.]\d+)?)?( ?(Z|[+-]\d\d:?\d\d))?)?$')
             THEN try_cast(substr(date_of_release, 1, 10) AS DATE) END,
        CASE WHEN regexp_matches(date_of_release, '^\d{1,2}/\d{1,2}/\d{4}$')
             THEN CAST(try_strptime(date_of_release, '%m/%d/%Y') AS DATE) END) AS day
    FROM loans
),
days AS (SELECT DISTINCT day FROM (SELECT day FROM released UNION ALL SELECT date_paid FROM pay)),
priced AS (
    SELECT d.day, (
        SELECT USD_to_currency_rate FROM refreshed
        WHERE currency_to = '{currency}' AND USD_to_currency_rate > 0 AND timezone('UTC', "timestamp") < d.day + INTERVAL 1 DAY
        ORDER BY "timestamp" DESC, USD_to_currency_rate DESC LIMIT 1) AS rate
    FROM days d
),
repaid AS (
    SELECT p.loan_id, r.rate, p.amount_paid FROM pay p LEFT JOIN priced r ON r.day = p.date_paid
    WHERE p.date_paid < DATE '{today}' AND p.amount_paid IS NOT NULL
)
SELECT l.loan_id, l.day AS date_of_release, l.loan_amount / r.rate AS lent_usd,
    (SELECT sum(amount_paid / rate) FROM repaid p WHERE p.loan_id = l.loan_id) AS paid_usd,
    (SELECT sum(amount_paid) FROM repaid p WHERE p.loan_id = l.loan_id AND rate IS NOT NULL) / r.rate AS paid_usd_at_release,
    (SELECT count(*) FROM repaid p WHERE p.loan_id = l.loan_id AND rate IS NULL) AS unpriced_payments
FROM released l LEFT JOIN priced r ON r.day = l.day"""
)

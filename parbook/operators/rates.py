"""USD exchange rates: landed API responses shaped into the rates table, and rate views.

A landed response (one row per fetch) holds ``fetched_at``, ``landed_at`` and a
list ``to`` of quotes ``(quotecurrency, mid, inverse)``: ``mid`` is local units
per USD and ``inverse`` USD per local unit. The rates table has five columns:
timestamp, currency_from (always USD), USD_to_currency_rate,
currency_to_USD_rate, currency_to.

Refresh semantics: a *candidate snapshot* is the set of distinct rows shaped
from responses sharing one ``fetched_at``. For each UTC day that has a
candidate, the candidate with the greatest ``fetched_at`` replaces every stored
row of that day; other days, and rows without a timestamp, stay as they are.
The order in which responses land does not matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parbook.functions.dates import utc_date

# The currencies requested against USD: Nigeria, Ghana, Kenya, Uganda, Morocco,
# Ivory Coast (West African CFA franc) and Egypt.
CURRENCY_CODES = ("NGN", "GHS", "KES", "UGX", "MAD", "XOF", "EGP")
BASE_CURRENCY = "USD"

RATE_COLUMNS = [
    "timestamp",
    "currency_from",
    "USD_to_currency_rate",
    "currency_to_USD_rate",
    "currency_to",
]

# Two directions of one quote are consistent when their product is 1 within this.
QUOTE_TOLERANCE = 1e-6


def flatten_rate_quotes(payloads: DataFrame) -> DataFrame:
    """One row per quote of each landed response; a NULL or empty list gives no row."""
    quotes = payloads.select("fetched_at", "landed_at", F.explode("to").alias("q"))
    return quotes.select(
        "fetched_at",
        "landed_at",
        F.col("q.quotecurrency").alias("currency_to"),
        F.col("q.mid").alias("USD_to_currency_rate"),
        F.col("q.inverse").alias("currency_to_USD_rate"),
    )


def stamp_rates(quotes: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Shape flattened quotes into the five rates columns, stamped with their fetch time."""
    return quotes.select(
        F.col("fetched_at").alias("timestamp"),
        F.lit(base).alias("currency_from"),
        "USD_to_currency_rate",
        "currency_to_USD_rate",
        "currency_to",
    )


def filter_currencies(quotes: DataFrame, codes: tuple[str, ...] = CURRENCY_CODES) -> DataFrame:
    """Quotes of the requested codes only, compared exactly ('ngn' and 'KES ' are dropped)."""
    return quotes.where(F.col("currency_to").isin(*codes))


def rate_snapshot(payloads: DataFrame, codes: tuple[str, ...] = CURRENCY_CODES) -> DataFrame:
    """Rates-table rows for the requested codes only, stamped with their fetch time."""
    return stamp_rates(filter_currencies(flatten_rate_quotes(payloads), codes))


def candidate_rows(payloads: DataFrame, codes: tuple[str, ...] = CURRENCY_CODES) -> DataFrame:
    """Distinct snapshot rows; a repeated or re-landed response counts once."""
    return rate_snapshot(payloads, codes).distinct()


def day_winners(candidates: DataFrame) -> DataFrame:
    """Per UTC day with a candidate, the greatest fetch time: one row per calendar day."""
    return candidates.groupBy(utc_date("timestamp").alias("rate_date")).agg(
        F.max("timestamp").alias("winner")
    )


def winning_rows(candidates: DataFrame, winners: DataFrame) -> DataFrame:
    """Candidate rows of each day's winning snapshot, with their ``rate_date``.

    ``winners`` has one row per calendar day, so its size is bounded by the length
    of the calendar covered, not by the volume of responses: it is broadcast.
    """
    return candidates.join(
        F.broadcast(winners),
        (utc_date(candidates["timestamp"]) == winners["rate_date"])
        & (candidates["timestamp"] == winners["winner"]),
        "inner",
    ).select(*RATE_COLUMNS, "rate_date")


def refresh_rates(
    stored: DataFrame, payloads: DataFrame, codes: tuple[str, ...] = CURRENCY_CODES
) -> DataFrame:
    """The rates table after applying every landed response: each day keeps its latest snapshot."""
    candidates = candidate_rows(payloads, codes)
    winners = day_winners(candidates)
    kept = stored.join(
        F.broadcast(winners.select("rate_date")),
        utc_date(stored["timestamp"]) == F.col("rate_date"),
        "left_anti",
    )
    return kept.select(*RATE_COLUMNS).unionByName(winning_rows(candidates, winners).select(*RATE_COLUMNS))


def replace_rates_literal(
    stored: DataFrame, payloads: DataFrame, codes: tuple[str, ...] = CURRENCY_CODES
) -> DataFrame:
    """The table holding only the newest snapshot of all; the stored table when there is none.

    This is the whole-table replacement of a single-snapshot store: history is lost.
    """
    candidates = candidate_rows(payloads, codes)
    latest = candidates.agg(F.max("timestamp").alias("latest")).where(F.col("latest").isNotNull())
    newest = candidates.join(F.broadcast(latest), F.col("timestamp") == F.col("latest"), "inner")
    untouched = stored.withColumn("_any", F.lit(True)).join(
        F.broadcast(latest.select(F.lit(True).alias("_any"))), "_any", "left_anti"
    )
    return untouched.select(*RATE_COLUMNS).unionByName(newest.select(*RATE_COLUMNS))


def delete_rates_day(rates: DataFrame, day: dt.date) -> DataFrame:
    """Every row except those stamped on UTC ``day``; rows without a timestamp stay."""
    rate_day = utc_date("timestamp")
    return rates.where(rate_day.isNull() | (rate_day != F.lit(day)))


def latest_rate_per_currency(rates: DataFrame) -> DataFrame:
    """Per currency, the row with its most recent timestamp."""
    latest = F.max_by(
        F.struct("currency_from", "USD_to_currency_rate", "currency_to_USD_rate"), "timestamp"
    )
    return (
        rates.where(F.col("timestamp").isNotNull() & F.col("currency_to").isNotNull())
        .groupBy("currency_to")
        .agg(F.max("timestamp").alias("timestamp"), latest.alias("r"))
        .select("timestamp", "r.currency_from", "r.USD_to_currency_rate", "r.currency_to_USD_rate", "currency_to")
    )


def daily_rate_change(rates: DataFrame) -> DataFrame:
    """Per currency and UTC day: the day's last rate, the previous day's rate and the change.

    The window runs over one row per currency and day, bounded by the calendar.
    """
    days = (
        rates.where(F.col("timestamp").isNotNull())
        .groupBy("currency_to", utc_date("timestamp").alias("rate_date"))
        .agg(F.max_by("USD_to_currency_rate", "timestamp").alias("day_rate"))
    )
    w = Window.partitionBy("currency_to").orderBy("rate_date")
    prev_rate = F.lag("day_rate").over(w)
    out = days.select(
        "currency_to",
        "rate_date",
        "day_rate",
        F.lag("rate_date").over(w).alias("prev_date"),
        prev_rate.alias("prev_rate"),
    )
    change = F.when(F.col("prev_rate") != 0, F.col("day_rate") / F.col("prev_rate") - 1)
    return out.withColumn("change", change)


def monthly_average_rates(rates: DataFrame) -> DataFrame:
    """Per currency and UTC month: average, lowest and highest rate, and days covered."""
    day = utc_date("timestamp")
    return (
        rates.where(F.col("timestamp").isNotNull())
        .groupBy("currency_to", F.trunc(day, "month").alias("month"))
        .agg(
            F.avg("USD_to_currency_rate").alias("avg_rate"),
            F.min("USD_to_currency_rate").alias("min_rate"),
            F.max("USD_to_currency_rate").alias("max_rate"),
            F.count_distinct(day).alias("days"),
        )
    )


def calendar(spark_df: DataFrame, first: dt.date, last: dt.date, codes: tuple[str, ...]) -> DataFrame:
    """Every (rate_date, currency_to) from ``first`` to ``last``: the expected coverage grid."""
    return (
        spark_df.sparkSession.range(1)
        .select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("rate_date"))
        .select("rate_date", F.explode(F.array(*[F.lit(c) for c in codes])).alias("currency_to"))
    )


def missing_rate_days(
    rates: DataFrame,
    first: dt.date = dt.date(2021, 1, 1),
    last: dt.date = dt.date(2025, 6, 30),
    codes: tuple[str, ...] = CURRENCY_CODES,
) -> DataFrame:
    """Days in [first, last] on which a requested currency has no rate."""
    present = (
        rates.where(F.col("timestamp").isNotNull())
        .select(utc_date("timestamp").alias("rate_date"), "currency_to")
        .distinct()
    )
    return calendar(rates, first, last, codes).join(present, ["rate_date", "currency_to"], "left_anti")


def _inconsistent(usd_to: Column, to_usd: Column) -> Column:
    return usd_to.isNull() | to_usd.isNull() | (F.abs(usd_to * to_usd - 1) > QUOTE_TOLERANCE)


def inconsistent_quotes(payloads: DataFrame) -> DataFrame:
    """Quotes whose two directions are missing or multiply to more than 1e-6 away from 1."""
    quotes = flatten_rate_quotes(payloads)
    return quotes.where(
        _inconsistent(F.col("USD_to_currency_rate"), F.col("currency_to_USD_rate"))
    ).select("fetched_at", "currency_to", "USD_to_currency_rate", "currency_to_USD_rate")


def late_landed_payloads(payloads: DataFrame) -> DataFrame:
    """Responses that landed after a newer response of the same UTC day had landed.

    Responses are first reduced to distinct (fetched_at, landed_at) pairs with
    their number of copies, so repeated landings never crowd one task. Per day,
    pairs are ordered newest fetch first, and the frame "strictly newer fetches"
    gives the earliest landing among them. Each late pair is then expanded back
    into its copies, since every landed row is listed.
    """
    pairs = payloads.groupBy("fetched_at", "landed_at").agg(F.count(F.lit(1)).alias("_copies"))
    newer_first = (
        Window.partitionBy(utc_date("fetched_at"))
        .orderBy(F.unix_micros("fetched_at").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    earliest_newer = F.min("landed_at").over(newer_first)
    late = pairs.select("fetched_at", "landed_at", "_copies", earliest_newer.alias("_newer_landed")).where(
        F.col("_newer_landed") < F.col("landed_at")
    )
    return late.select("fetched_at", "landed_at", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")).select(
        "fetched_at", "landed_at"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the queries above return, used by tests.
# Timestamps are compared as instants; UTC days come from timezone('UTC', ts).

_CODES_SQL = ", ".join(f"'{c}'" for c in CURRENCY_CODES)

FLATTEN_CTE = """
quotes AS (
    SELECT fetched_at, landed_at, q.quotecurrency AS currency_to,
        q.mid AS USD_to_currency_rate, q.inverse AS currency_to_USD_rate
    FROM (SELECT fetched_at, landed_at, unnest("to") AS q FROM rate_payloads)
)"""

FLATTEN_RATE_QUOTES_SQL = "WITH" + FLATTEN_CTE + "\nSELECT * FROM quotes"

SNAPSHOT_CTE = (
    FLATTEN_CTE
    + """,
snapshot AS (
    SELECT fetched_at AS "timestamp", 'USD' AS currency_from, USD_to_currency_rate,
        currency_to_USD_rate, currency_to
    FROM quotes WHERE currency_to IN ("""
    + _CODES_SQL
    + """)
)"""
)

RATE_SNAPSHOT_SQL = "WITH" + SNAPSHOT_CTE + "\nSELECT * FROM snapshot"

REFRESH_CTE = (
    SNAPSHOT_CTE
    + """,
cand AS (SELECT DISTINCT * FROM snapshot),
winners AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS rate_date, max("timestamp") AS winner
    FROM cand GROUP BY 1
),
refreshed AS (
    SELECT * FROM rates r
    WHERE r."timestamp" IS NULL
       OR CAST(timezone('UTC', r."timestamp") AS DATE) NOT IN (SELECT rate_date FROM winners)
    UNION ALL
    SELECT c.* FROM cand c JOIN winners w
      ON w.rate_date = CAST(timezone('UTC', c."timestamp") AS DATE) AND c."timestamp" = w.winner
)"""
)

REFRESH_RATES_BATCH_SQL = "WITH" + REFRESH_CTE + "\nSELECT * FROM refreshed"

REPLACE_RATES_LITERAL_SQL = (
    "WITH"
    + SNAPSHOT_CTE
    + """,
cand AS (SELECT DISTINCT * FROM snapshot)
SELECT * FROM cand WHERE "timestamp" = (SELECT max("timestamp") FROM cand)
UNION ALL
SELECT * FROM rates WHERE NOT EXISTS (SELECT 1 FROM cand)"""
)

DELETE_RATES_DAY_SQL = """
SELECT * FROM rates
WHERE "timestamp" IS NULL OR CAST(timezone('UTC', "timestamp") AS DATE) <> DATE '{day}'"""

LATEST_RATE_PER_CURRENCY_SQL = (
    "WITH"
    + REFRESH_CTE
    + """
SELECT max("timestamp") AS "timestamp",
    arg_max(currency_from, "timestamp") AS currency_from,
    arg_max(USD_to_currency_rate, "timestamp") AS USD_to_currency_rate,
    arg_max(currency_to_USD_rate, "timestamp") AS currency_to_USD_rate,
    currency_to
FROM refreshed WHERE "timestamp" IS NOT NULL AND currency_to IS NOT NULL GROUP BY currency_to"""
)

DAILY_RATE_CHANGE_SQL = (
    "WITH"
    + REFRESH_CTE
    + """,
days AS (
    SELECT currency_to, CAST(timezone('UTC', "timestamp") AS DATE) AS rate_date,
        arg_max(USD_to_currency_rate, "timestamp") AS day_rate
    FROM refreshed WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
),
lagged AS (
    SELECT currency_to, rate_date, day_rate,
        lag(rate_date) OVER (PARTITION BY currency_to ORDER BY rate_date) AS prev_date,
        lag(day_rate) OVER (PARTITION BY currency_to ORDER BY rate_date) AS prev_rate
    FROM days
)
SELECT *, CASE WHEN prev_rate <> 0 THEN day_rate / prev_rate - 1 END AS change FROM lagged"""
)

MONTHLY_AVERAGE_RATES_SQL = (
    "WITH"
    + REFRESH_CTE
    + """
SELECT currency_to, CAST(date_trunc('month', CAST(timezone('UTC', "timestamp") AS DATE)) AS DATE) AS month,
    avg(USD_to_currency_rate) AS avg_rate, min(USD_to_currency_rate) AS min_rate,
    max(USD_to_currency_rate) AS max_rate,
    count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) AS days
FROM refreshed WHERE "timestamp" IS NOT NULL GROUP BY 1, 2"""
)

MISSING_RATE_DAYS_SQL = (
    "WITH"
    + REFRESH_CTE
    + """,
grid AS (
    SELECT CAST(d AS DATE) AS rate_date, c AS currency_to
    FROM generate_series(DATE '2021-01-01', DATE '2025-06-30', INTERVAL 1 DAY) t(d),
         (SELECT unnest(["""
    + _CODES_SQL
    + """]) AS c) codes
)
SELECT g.rate_date, g.currency_to FROM grid g
WHERE NOT EXISTS (
    SELECT 1 FROM refreshed r
    WHERE r.currency_to = g.currency_to AND CAST(timezone('UTC', r."timestamp") AS DATE) = g.rate_date)"""
)

INCONSISTENT_QUOTES_SQL = (
    "WITH"
    + FLATTEN_CTE
    + """
SELECT fetched_at, currency_to, USD_to_currency_rate, currency_to_USD_rate FROM quotes
WHERE USD_to_currency_rate IS NULL OR currency_to_USD_rate IS NULL
   OR abs(USD_to_currency_rate * currency_to_USD_rate - 1) > 1e-6"""
)

LATE_LANDED_PAYLOADS_SQL = """
SELECT p.fetched_at, p.landed_at FROM rate_payloads p
WHERE EXISTS (
    SELECT 1 FROM rate_payloads o
    WHERE CAST(timezone('UTC', o.fetched_at) AS DATE) = CAST(timezone('UTC', p.fetched_at) AS DATE)
      AND o.fetched_at > p.fetched_at AND o.landed_at < p.landed_at)"""

"""What finished loans promised to earn in a year, and what their payments earned.

Growth is what one unit of money becomes in a year: the rate at which all amounts that came
back, discounted to the day of release, are worth what was paid out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from parbook.functions.dates import loan_date
from parbook.operators.ledger import payment_rows, schedule_rows
from parbook.session import ship_package

DAYS_PER_YEAR = 365
STEPS = 200


def solve_growth(outlay: np.ndarray, days: list[np.ndarray], amounts: list[np.ndarray]) -> np.ndarray:
    """For each loan the g with outlay = sum(amount / g ** (days / 365)); all values are above 0.

    Newton's method on the logarithm of both sides, for all loans at once. In log(g) that
    difference is convex and falling, so the steps can't overshoot more than once.
    """
    lengths = np.array([len(d) for d in days])
    starts = np.cumsum(lengths) - lengths
    years = np.concatenate(days) / DAYS_PER_YEAR
    logs = np.log(np.concatenate(amounts))
    aim, rate = np.log(outlay), np.zeros(len(outlay))
    for _ in range(STEPS):
        terms = logs - np.repeat(rate, lengths) * years
        top = np.maximum.reduceat(terms, starts)
        shares = np.exp(terms - np.repeat(top, lengths))
        total = np.add.reduceat(shares, starts)
        step = (top + np.log(total) - aim) * total / np.add.reduceat(shares * years, starts)
        rate += step
        if np.all(np.abs(step) <= 1e-14 * np.maximum(1, np.abs(rate))):
            break
    with np.errstate(over="ignore"):
        return np.exp(rate)


@F.pandas_udf(DoubleType())
def _growth(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for outlay, days, amounts in batches:
        found, known = pd.Series(None, outlay.index, dtype="Float64"), outlay.notna()
        if known.any():
            found[known] = solve_growth(outlay[known].to_numpy(float), list(days[known]), list(amounts[known]))
        yield found


def _flows(rows: DataFrame, day: str, amount: str) -> DataFrame:
    """The dated rows of known loans as ``loan_id, day, amount``."""
    return rows.where(F.col("loan_id").isNotNull() & F.col(day).isNotNull()).select(
        "loan_id", F.col(day).alias("day"), F.col(amount).alias("amount")
    )


def loan_yields(loans: DataFrame, schedules: DataFrame, payments: DataFrame, today: dt.date) -> DataFrame:
    """Yearly growth that the instalments of each finished loan promised and that its payments earned.

    A loan is finished when all its dated instalments, at least one, lie before ``today``;
    payments count up to then. Repeated rows of ``loans`` each give a row. A growth is NULL
    without a release date or an outlay above 0, or where a day's flows are negative or not
    after the release; it is 0 where nothing came back. Flows are summed by day first, so what
    is gathered per loan is at most one entry for each day of its life.
    """
    ship_package(loans.sparkSession)
    due = _flows(schedule_rows(schedules), "scheduled_date", "scheduled_amount")
    paid = _flows(payment_rows(payments), "date_paid", "amount_paid").where(F.col("day") < F.lit(today))
    flow = F.struct("day", F.col("sum").cast("double").alias("amount"))
    flows = (
        due.withColumn("promised", F.lit(True))
        .unionByName(paid.withColumn("promised", F.lit(False)))
        .groupBy("loan_id", "promised", "day")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("sum"))
        .groupBy("loan_id")
        .agg(
            F.max(F.when(F.col("promised"), F.col("day"))).alias("last_due"),
            F.collect_list(F.when(F.col("promised") & (F.col("sum") != 0), flow)).alias("promised"),
            F.collect_list(F.when(~F.col("promised") & (F.col("sum") != 0), flow)).alias("earned"),
        )
        .where(F.col("last_due") < F.lit(today))
    )
    outlay = F.col("loan_amount") - F.coalesce("down_payment", F.lit(0.0))
    finished = loans.select("loan_id", loan_date("date_of_release").alias("date_of_release"), outlay.alias("outlay")).join(flows, "loan_id")

    def growth(side: str) -> Column:
        release = F.col("date_of_release")
        sound = (
            release.isNotNull()
            & (F.col("outlay") > 0)
            & ~F.exists(side, lambda f: (f["amount"] < 0) | (f["day"] <= release))
        )
        solvable = F.when(sound & (F.size(side) > 0), F.col("outlay"))
        days = F.transform(side, lambda f: F.datediff(f["day"], release).cast("double"))
        return F.when(sound & (F.size(side) == 0), 0.0).otherwise(_growth(solvable, days, F.col(f"{side}.amount")))

    return finished.select(
        "loan_id", "date_of_release", "outlay", growth("promised").alias("promised_growth"), growth("earned").alias("earned_growth")
    )

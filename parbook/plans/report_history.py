"""The loan report, run again and again, and how long each loan's figures held.

Each run adds itself to a history that is kept between runs. What a run changes is small: it
ends the series of loans whose figures are new and starts others. So every run publishes a
version (``parbook.sources.versions``) with two tables: ``open``, the series that hold now, one
per loan, and ``ended``, those that this run ended. The whole history is the last version's open
series and the ended ones of all versions; none of them may be deleted.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parbook.functions.dates import as_of_instant
from parbook.functions.money import MONEY
from parbook.operators.risk import LOAN_REPORT_SQL, paired_days, stored_loan_report
from parbook.operators.sqltext import render
from parbook.plans.ingest import read_stored_table, write_loan_book
from parbook.schemas import TYPED_SCHEMAS
from parbook.session import new_work_dir
from parbook.sources.tables import LOAN_TABLES, ensure_table
from parbook.sources.versions import current_version, new_version, publish, published_versions

FIGURES = ["past_due", "total_amount_expected", "total_amount_paid", "amount_at_risk", "par_days"]
HISTORY_SCHEMA = (
    StructType()
    .add("loan_id", "string")
    .add("first_run", "date")
    .add("last_run", "date")
    .add("past_due", "boolean")
    .add("total_amount_expected", MONEY)
    .add("total_amount_paid", MONEY)
    .add("amount_at_risk", MONEY)
    .add("par_days", "long")
)
RUNS_SCHEMA = StructType().add("run", "date")


def ensure_loan_book(spark: SparkSession, store: str) -> None:
    """Create the four typed tables of ``store``, empty, unless a load has made them before."""
    if current_version(spark, store) is None:
        version = new_version(store)
        for name in LOAN_TABLES:
            ensure_table(spark, os.path.join(version, name), TYPED_SCHEMAS[name])
        publish(spark, store, version)


def report_figures(report: DataFrame) -> DataFrame:
    """One row per loan_id of a report with the figures whose history is kept."""
    past_due = (F.col("current_days_past_due") > 0).alias("past_due")
    return report.where("loan_id IS NOT NULL").select("loan_id", past_due, *FIGURES[1:]).distinct()


def add_run(spark: SparkSession, store: str, figures: DataFrame, run: dt.date) -> None:
    """Add the figures of one run to the history in ``store``; a run not after the last one is known already.

    A loan that the run lacks ends its series. A run that fails leaves the history as it was.
    """
    last, version = current_version(spark, store), new_version(store)
    if last is None:
        before = spark.createDataFrame([], HISTORY_SCHEMA)
    else:
        if run <= spark.read.schema(RUNS_SCHEMA).parquet(os.path.join(last, "run")).first()["run"]:
            return
        before = spark.read.schema(HISTORY_SCHEMA).parquet(os.path.join(last, "open"))

    def same(old: str, new: str):
        held = F.col(f"{old}.loan_id") == F.col(f"{new}.loan_id")
        for name in FIGURES:
            held &= F.col(f"{old}.{name}").eqNullSafe(F.col(f"{new}.{name}"))
        return held

    now = figures.alias("now").join(before.alias("old"), same("old", "now"), "left")
    now.select(
        "now.loan_id",
        F.coalesce("old.first_run", F.lit(run)).alias("first_run"),
        F.lit(run).alias("last_run"),
        *[f"now.{name}" for name in FIGURES],
    ).write.parquet(os.path.join(version, "open"))
    held = spark.read.schema(HISTORY_SCHEMA).parquet(os.path.join(version, "open")).where(F.col("first_run") < F.lit(run))
    before.join(held, ["loan_id", "first_run"], "left_anti").select(HISTORY_SCHEMA.names).write.parquet(os.path.join(version, "ended"))
    spark.createDataFrame([(run,)], RUNS_SCHEMA).write.parquet(os.path.join(version, "run"))
    publish(spark, store, version)


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """One row per loan and longest unbroken series of runs with equal figures."""
    versions = published_versions(spark, store)
    paths = [os.path.join(v, "ended") for v in versions] + [os.path.join(v, "open") for v in versions[-1:]]
    return spark.read.schema(HISTORY_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], HISTORY_SCHEMA)


def loan_report_history(
    spark: SparkSession, landed: dict[str, DataFrame], book_store: str, history_store: str, moments: Sequence[dt.datetime]
) -> DataFrame:
    """Load the book, unreadable dates as NULL, report on it at each moment, and return the history of the figures."""
    ensure_loan_book(spark, book_store)
    write_loan_book(spark, landed, book_store)
    book = {name: read_stored_table(spark, book_store, name) for name in LOAN_TABLES}
    # Pairing the ledger is most of a report's work and the same at every moment.
    path = os.path.join(new_work_dir(spark, "paired-days"), "pairs")
    pairs = paired_days(book["payment_schedules"], book["loan_payments"]).drop("next_due_day")
    pairs.write.parquet(path)
    pairs = spark.read.schema(pairs.schema).parquet(path)
    for moment in sorted(map(as_of_instant, moments)):
        add_run(spark, history_store, report_figures(stored_loan_report(book, moment, pairs)), moment.date())
    return read_history(spark, history_store)


# The report's weekly moments: Sundays at noon UTC.
WEEKLY_RUNS = tuple(dt.datetime(2024, 6, day, 12, tzinfo=dt.timezone.utc) for day in (9, 16, 23, 30))

# Reference SQL (DuckDB) stating the history of these runs, used by tests: all reports, then islands of equal figures.
LOAN_REPORT_HISTORY_SQL = (
    "WITH runs AS ("
    + " UNION ALL ".join(
        f"SELECT DISTINCT {n} AS n, DATE '{moment.date()}' AS run, loan_id, current_days_past_due > 0 AS past_due, "
        f"{', '.join(FIGURES[1:])} FROM ({render(LOAN_REPORT_SQL, moment)}) WHERE loan_id IS NOT NULL"
        for n, moment in enumerate(WEEKLY_RUNS)
    )
    + f"""),
numbered AS (SELECT *, n - row_number() OVER (PARTITION BY loan_id, {', '.join(FIGURES)} ORDER BY n) AS island FROM runs)
SELECT loan_id, min(run) AS first_run, max(run) AS last_run, {', '.join(FIGURES)}
FROM numbered GROUP BY loan_id, island, {', '.join(FIGURES)}"""
)

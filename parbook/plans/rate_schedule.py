"""The rate refresh as a scheduled job over one kept table.

Each run reads the responses that landed since the run before, brings the table up to date
and adds itself to the record of runs. Table and record lie in one store and change together
(``parbook.sources.versions``): a run that fails leaves both as they were, and the next run
takes up the same responses.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from parbook.functions.dates import as_of_instant
from parbook.operators.rates import CURRENCY_CODES, RATE_COLUMNS, candidate_rows, day_winners
from parbook.plans.rate_store import TABLE_SCHEMA, replacement_rows, table_rows
from parbook.session import shared_dir
from parbook.sources.rate_payloads import scan_rate_payloads
from parbook.sources.versions import current_version, new_version, publish

RUNS_SCHEMA = StructType(
    [
        StructField("run_at", TimestampType()),
        StructField("responses_read", LongType()),
        StructField("days_changed", LongType()),
        StructField("rates_rows", LongType()),
    ]
)


def _read(spark: SparkSession, version: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(os.path.join(version, name))


def stored_rates(spark: SparkSession, store: str) -> DataFrame:
    """The rates table after the last run."""
    return _read(spark, current_version(spark, store), "rates", TABLE_SCHEMA).select(*RATE_COLUMNS)


def stored_runs(spark: SparkSession, store: str) -> DataFrame:
    """One row per run: its moment, responses read, days changed, and rows in the table after it."""
    return _read(spark, current_version(spark, store), "runs", RUNS_SCHEMA)


def landed_between(spark: SparkSession, landing: str, after: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """JSON responses that landed after one run, up to and including the moment of the next.

    When the files lie in folders ``landed_month=2022-12`` by UTC month, only the months in
    question are read.
    """
    responses = scan_rate_payloads(spark, landing)
    new = F.col("landed_at") <= F.lit(until)
    if after is not None:
        new &= F.col("landed_at") > F.lit(after)
    if "landed_month" in responses.columns:
        new &= F.col("landed_month") <= until.strftime("%Y-%m")
        if after is not None:
            new &= F.col("landed_month") >= after.strftime("%Y-%m")
    return responses.where(new).select("fetched_at", "landed_at", "to")


def refreshed_rows(table: DataFrame, responses: DataFrame, codes: tuple[str, ...] = CURRENCY_CODES) -> DataFrame:
    """The rows of ``table`` after ``responses``: days with a newer snapshot take its rows, others stay."""
    candidates = candidate_rows(responses, codes)
    applied = table.groupBy("rate_date").agg(F.max("applied").alias("applied"))
    # One row per calendar day.
    todo = F.broadcast(day_winners(candidates).join(applied, "rate_date", "left").where("applied IS NULL OR winner >= applied"))
    kept = table.join(todo.select("rate_date"), "rate_date", "left_anti").select(*TABLE_SCHEMA.fieldNames())
    return kept.unionByName(replacement_rows(candidates, table, todo))


def changed_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """The ``rate_date`` of days whose rows, repeats counted, are not the same in both tables."""
    columns = ["rate_date", *RATE_COLUMNS]
    both = before.select(*columns, F.lit(-1).alias("n")).unionByName(after.select(*columns, F.lit(1).alias("n")))
    return both.groupBy(*columns).agg(F.sum("n").alias("n")).where("n <> 0 AND rate_date IS NOT NULL").select("rate_date").distinct()


def run_refresh(
    spark: SparkSession,
    landing: str,
    store: str,
    run_at: dt.datetime,
    stored: DataFrame | None = None,
    codes: tuple[str, ...] = CURRENCY_CODES,
) -> None:
    """One scheduled run at ``run_at``; a moment at or before that of the last run does nothing.

    The first run creates the table, from the rates rows ``stored`` if they are given.
    """
    shared_dir(spark)
    run_at = as_of_instant(run_at)
    last, before = current_version(spark, store), None
    if last is None:
        runs = spark.createDataFrame([], RUNS_SCHEMA)
        table = table_rows(stored) if stored is not None else spark.createDataFrame([], TABLE_SCHEMA)
    else:
        runs, table = _read(spark, last, "runs", RUNS_SCHEMA), _read(spark, last, "rates", TABLE_SCHEMA)
        before = runs.agg(F.max(F.unix_micros("run_at"))).first()[0]
        before = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=before)
        if run_at <= before:
            return
    responses = landed_between(spark, landing, before, run_at).checkpoint()
    version = new_version(store)
    refreshed_rows(table, responses, codes).write.parquet(os.path.join(version, "rates"))
    after = _read(spark, version, "rates", TABLE_SCHEMA)
    figures = (responses.count(), changed_days(table, after).count(), after.count())
    runs.unionByName(spark.createDataFrame([(run_at, *figures)], RUNS_SCHEMA)).coalesce(1).write.parquet(os.path.join(version, "runs"))
    publish(spark, store, version)


def scheduled_rate_refresh(
    spark: SparkSession,
    landing: str,
    store: str,
    moments: Sequence[dt.datetime],
    stored: DataFrame | None = None,
    codes: tuple[str, ...] = CURRENCY_CODES,
) -> DataFrame:
    """Run the refresh at each of ``moments`` in turn and return the record of all runs in ``store``."""
    for moment in sorted(moments):
        run_refresh(spark, landing, store, moment, stored, codes)
    return stored_runs(spark, store)

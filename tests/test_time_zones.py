"""Results do not depend on the session time zone: UTC days come from epoch time."""

from __future__ import annotations

import pytest

from parbook.operators import rates, risk
from parbook.operators.sqltext import render
from parbook.plans import jobs
from tests.conftest import tables
from tests.oracle import assert_matches_sql

CASES = {
    "loan_report": (jobs.loan_report, render(risk.LOAN_REPORT_SQL, jobs.REPORT_AS_OF)),
    "days_past_due": (jobs.days_past_due, render(risk.DAYS_PAST_DUE_SQL, jobs.REPORT_AS_OF)),
    "missing_rate_days": (jobs.missing_rate_days, rates.MISSING_RATE_DAYS_SQL),
    "monthly_average_rates": (jobs.monthly_average_rates, rates.MONTHLY_AVERAGE_RATES_SQL),
}


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Tokyo"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_same_result_in_any_session_zone(spark, zone, name):
    job, sql = CASES[name]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_matches_sql(job(spark, tables("sf0.001")), sql, tables("sf0.001"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)

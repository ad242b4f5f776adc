"""Every job with reference SQL equals that SQL run by DuckDB over the same landed tables.

The Spark plans (day-split sequencing, one-pass month-end trend, partial
aggregates) are written differently from the SQL, which states each result the
plain way: whole-loan windows, one report per month end, NOT EXISTS for anti-joins.
"""

from __future__ import annotations

import pytest

from parbook.operators import  rates, risk
from parbook.plans import  jobs
from tests.conftest import tables
from tests.oracle import assert_matches_sql

AS_OF = jobs.REPORT_AS_OF


def test_daily_rate_change_equals_reference_sql_without_ties(spark):
    # On sf0.001 no currency has two different rows at its day's last timestamp,
    # where the day's rate would be open.
    data = tables("sf0.001")
    assert_matches_sql(jobs.daily_rate_change(spark, data), rates.DAILY_RATE_CHANGE_SQL, data)

"""Table helpers: create-if-absent, replace, and SQL over loaded tables."""

from __future__ import annotations

import datetime as dt
import os

from parbook.schemas import RATES_SCHEMA
from parbook.sources.tables import ensure_table, replace_table, run_sql


def test_ensure_table_creates_once_and_leaves_existing_rows(spark, workdir):
    path = os.path.join(workdir, "rates")
    assert ensure_table(spark, path, RATES_SCHEMA).count() == 0
    rows = spark.createDataFrame([(dt.datetime(2022, 1, 1), "USD", 2.0, 0.5, "NGN")], RATES_SCHEMA)
    replace_table(rows, path)
    assert ensure_table(spark, path, RATES_SCHEMA).count() == 1


def test_run_sql_binds_parameters(spark):
    # Payment rows made up for the test.
    payments = spark.createDataFrame([("L1", 100.0), ("L1", 50.0), ("L2", 7.0)], "loan_id string, amount_paid double")
    sql = """
        WITH paid AS (SELECT loan_id, sum(amount_paid) AS total FROM {loan_payments} GROUP BY loan_id)
        SELECT loan_id, total FROM paid WHERE total > :floor
    """
    out = run_sql(spark, sql, {"loan_payments": payments}, floor=10)
    assert [tuple(r) for r in out.collect()] == [("L1", 150.0)]
    assert not spark.catalog.listTables()

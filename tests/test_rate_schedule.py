"""Scheduled refreshes over one kept table, with responses made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from parbook.operators.rates import refresh_rates
from parbook.plans import rate_schedule, rate_store
from parbook.schemas import RATES_SCHEMA
from parbook.sources.rate_payloads import PAYLOAD_SCHEMA
from parbook.sources.tables import read_table
from tests.conftest import tables
from tests.test_rate_refresh import STEPS, _at, _land, _payload_rows, _table

STORED = [(_at(14, 1), "USD", 390.0, None, "NGN"), (_at(15, 0), "USD", 1.0, None, "NGN"), (None, "USD", 2.0, None, "GHS")]


def _landed(workdir, steps):
    for index, step in enumerate(steps):
        _land(os.path.join(workdir, "landing"), index, step)
    return os.path.join(workdir, "landing")


def test_every_run_equals_the_batch_refresh_of_what_has_landed(spark, workdir):
    landing, store = _landed(workdir, STEPS), os.path.join(workdir, "store")
    stored = spark.createDataFrame(STORED, RATES_SCHEMA)
    payloads = spark.createDataFrame(_payload_rows(STEPS), PAYLOAD_SCHEMA)
    for moment in (_at(14, 23), _at(15, 2), _at(15, 23), _at(16, 3), _at(17, 1)):
        rate_schedule.run_refresh(spark, landing, store, moment, stored)
        want = refresh_rates(stored, payloads.where(F.col("landed_at") <= F.lit(moment)))
        got = rate_schedule.stored_rates(spark, store)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    runs = [tuple(r)[1:] for r in rate_schedule.stored_runs(spark, store).orderBy("run_at").collect()]
    # The late response of 15 June, 12:00 is read, but replaces nothing; the last run reads nothing.
    assert runs == [(1, 1, 4), (1, 1, 5), (2, 1, 4), (2, 0, 4), (0, 0, 4)]


def test_a_failed_run_changes_nothing_and_the_next_takes_up_the_same_responses(spark, workdir, monkeypatch):
    landing, store = _landed(workdir, STEPS), os.path.join(workdir, "store")
    rate_schedule.run_refresh(spark, landing, store, _at(14, 23), spark.createDataFrame(STORED, RATES_SCHEMA))
    before = _table(rate_schedule.stored_rates(spark, store).where("timestamp IS NOT NULL"))

    def failing(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(rate_schedule, "changed_days", failing)
        with pytest.raises(OSError):
            rate_schedule.run_refresh(spark, landing, store, _at(15, 23))
    assert _table(rate_schedule.stored_rates(spark, store).where("timestamp IS NOT NULL")) == before
    # The same run again, then once more: the second time it is already done.
    for _ in range(2):
        rate_schedule.run_refresh(spark, landing, store, _at(15, 23))
    assert [r.responses_read for r in rate_schedule.stored_runs(spark, store).orderBy("run_at").collect()] == [1, 3]


def test_a_layout_that_was_stopped_leaves_no_table(spark, workdir, monkeypatch):
    path = os.path.join(workdir, "rates")
    stored = read_table(spark, tables("sf0.001"), "rates")

    def half(df, target):
        df.limit(3).write.partitionBy("rate_date").parquet(target)
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(rate_store, "_write_days", half)
        with pytest.raises(OSError):
            rate_store.create_rates_table(stored, path)
    assert not rate_store.path_exists(spark, path)
    rate_store.create_rates_table(stored, path)
    assert rate_store.read_rates_table(spark, path).count() == stored.count()

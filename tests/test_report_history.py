"""The history of figures: series that end, return and vanish, in runs made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from parbook.operators.risk import paired_days
from parbook.plans import report_history
from parbook.plans.report_history import HISTORY_SCHEMA, add_run, read_history

DAYS = [dt.date(2024, 1, day) for day in (7, 14, 21, 28)]


def _series(spark, store):
    return sorted((r.loan_id, r.first_run.day, r.last_run.day, r.par_days) for r in read_history(spark, store).collect())


def _run(spark, store, day, par_days):
    rows = [(loan, None, None, None, None, None, None, days) for loan, days in par_days.items()]
    add_run(spark, store, spark.createDataFrame(rows, HISTORY_SCHEMA).drop("first_run", "last_run"), day)


def test_series_end_return_and_vanish(spark, workdir, monkeypatch):
    assert read_history(spark, workdir).count() == 0
    _run(spark, workdir, DAYS[0], {"back": 1, "same": None, "gone": 3})
    _run(spark, workdir, DAYS[1], {"back": 2, "same": None, "gone": 3})
    before = _series(spark, workdir)
    # A run that stops before it is published changes nothing, and an old run is known already.
    with monkeypatch.context() as patch:
        patch.setattr(report_history, "publish", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            _run(spark, workdir, DAYS[2], {"back": 9})
    _run(spark, workdir, DAYS[1], {"back": 9})
    _run(spark, workdir, DAYS[0], {"back": 9})
    assert _series(spark, workdir) == before
    _run(spark, workdir, DAYS[2], {"back": 1, "same": None})
    _run(spark, workdir, DAYS[3], {"back": 1, "same": None, "new": 5})
    assert sorted(_series(spark, workdir), key=str) == sorted(
        [("back", 7, 7, 1), ("back", 14, 14, 2), ("back", 21, 28, 1), ("gone", 7, 14, 3), ("new", 28, 28, 5), ("same", 7, 28, None)], key=str
    )

"""Physical plans of the main jobs: JVM-only, no cartesian products, no single-task shuffles."""

from __future__ import annotations

import pytest

from parbook.operators import risk
from parbook.plans import jobs
from parbook.sources.tables import LoanBook
from tests.conftest import tables

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _report(spark, tables_dir):
    book = LoanBook.read(spark, tables_dir)
    return risk.loan_report(book.borrowers, book.loans, book.payment_schedules, book.loan_payments, jobs.REPORT_AS_OF)


@pytest.mark.parametrize(
    "job",
    [
        _report,
        jobs.instalment_risk,
        jobs.portfolio_trend_month_end,
        jobs.borrower_exposure,
        jobs.duplicate_keys,
        jobs.late_landed_payloads,
        jobs.missing_rate_days,
    ],
)
def test_plan_has_no_python_or_cartesian_steps(spark, job):
    plan = _plan(job(spark, tables("sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.total_amount_paid(spark, tables("sf0.001")))
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and all("payment_id" not in line for line in read)


def test_no_window_runs_over_single_rows_of_a_loan(spark):
    # Windows see one row per loan, day and slice of the sorted table; rows are numbered by their place.
    plan = _plan(jobs.payment_sequence(spark, tables("sf0.001")))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_place" not in w for w in windows)
    assert "row_number()" not in plan


def test_numbering_does_not_read_the_table_again(spark):
    plan = _plan(jobs.payment_sequence(spark, tables("sf0.001")))
    assert "FileScan" not in plan

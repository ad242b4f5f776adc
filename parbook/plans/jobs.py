"""Runnable jobs over a folder of landed tables, one per report, check or upkeep task.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<table>.parquet`` per landed table, and returns a DataFrame. Loan jobs report as
of ``REPORT_AS_OF`` unless another moment is passed. Jobs that write (rate-table
upkeep, exports) write into a fresh folder under the session's shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from parbook.operators import ledger, quality, rates, risk, source_links
from parbook.plans import allocation, arrears, clean_book, deliveries, export, portfolio, rate_store, report_history, usd_value, yields
from parbook.session import configure, new_work_dir, shared_dir
from parbook.sources.tables import LOAN_TABLES, LoanBook, read_table
from parbook.streaming import rates_stream

# The book's reporting moment: noon UTC on 2024-06-30, the close of its last
# reported half-year. "Today" is that moment's UTC date.
REPORT_AS_OF = dt.datetime(2024, 6, 30, 12, 0, tzinfo=dt.timezone.utc)
# The UTC day removed by the day-deletion job.
RATES_DAY_TO_DELETE = dt.date(2021, 3, 30)
# The day whose arrears the forecast estimates, half a year after the report.
FORECAST_DAY = dt.date(2024, 12, 31)
# The currency in which loans are kept.
LOAN_CURRENCY = "NGN"
# First and last month end from which moves between arrears buckets are counted.
ROLL_RATE_MONTHS = (dt.date(2021, 1, 31), dt.date(2025, 5, 31))


def _book(spark: SparkSession, tables_dir: str) -> LoanBook:
    configure(spark)
    return LoanBook.read(spark, tables_dir)


def _tables(spark: SparkSession, tables_dir: str, names=LOAN_TABLES) -> dict[str, DataFrame]:
    configure(spark)
    return {name: read_table(spark, tables_dir, name) for name in names}


def _report(spark: SparkSession, tables_dir: str, as_of: dt.datetime) -> DataFrame:
    b = _book(spark, tables_dir)
    return risk.loan_report(b.borrowers, b.loans, b.payment_schedules, b.loan_payments, as_of)


# --- ledger -----------------------------------------------------------------


def instalment_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.instalment_sequence(_book(spark, tables_dir).payment_schedules)


def payment_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.payment_sequence(_book(spark, tables_dir).loan_payments)


def loan_amounts(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    b = _book(spark, tables_dir)
    return ledger.loan_amounts(b.payment_schedules, b.loan_payments, as_of)


def total_amount_paid(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return ledger.total_amount_paid(_book(spark, tables_dir).loan_payments, as_of)


def future_dated_payments(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return ledger.future_dated_payments(_book(spark, tables_dir).loan_payments, as_of)


def monthly_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _book(spark, tables_dir)
    return ledger.monthly_collections(b.payment_schedules, b.loan_payments)


# --- risk -------------------------------------------------------------------


def instalment_risk(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    b = _book(spark, tables_dir)
    return risk.instalment_risk(b.payment_schedules, b.loan_payments, as_of)


def par_days_per_loan(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    b = _book(spark, tables_dir)
    return risk.par_days_per_loan(b.payment_schedules, b.loan_payments, as_of)


def amount_at_risk_per_loan(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    b = _book(spark, tables_dir)
    return risk.amount_at_risk_per_loan(b.payment_schedules, b.loan_payments, as_of)


def days_past_due(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    b = _book(spark, tables_dir)
    return risk.days_past_due(b.payment_schedules, b.loan_payments, as_of)


def loans_with_borrowers(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _book(spark, tables_dir)
    return risk.loans_with_borrowers(b.loans, b.borrowers)


def loan_report(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """The per-loan risk report, written as CSV with a header row and read back: the flagship job."""
    out = os.path.join(new_work_dir(spark, "report"), "loan_report")
    return export.write_loan_report(_report(spark, tables_dir, as_of), out)


def loan_report_history(
    spark: SparkSession, tables_dir: str, moments: Sequence[dt.datetime] = report_history.WEEKLY_RUNS
) -> DataFrame:
    """Load the book into a new store and keep the history of its weekly reports in another."""
    root = new_work_dir(spark, "report-history")
    stores = os.path.join(root, "book"), os.path.join(root, "history")
    return report_history.loan_report_history(spark, _tables(spark, tables_dir), *stores, moments)


# --- portfolio views --------------------------------------------------------


def portfolio_by_state(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return portfolio.portfolio_by_state(_report(spark, tables_dir, as_of))


def par_aging_buckets(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return portfolio.par_aging_buckets(_report(spark, tables_dir, as_of))


def borrower_exposure(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return portfolio.borrower_exposure(_report(spark, tables_dir, as_of))


def top_borrowers_at_risk(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return portfolio.top_borrowers_at_risk(portfolio.borrower_exposure(_report(spark, tables_dir, as_of)))


def vintage_collections(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return portfolio.vintage_collections(_report(spark, tables_dir, as_of))


def par30_by_state(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return portfolio.par30_by_state(_report(spark, tables_dir, as_of), total_amount_paid(spark, tables_dir, as_of))


def collections_by_weekday(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return portfolio.collections_by_weekday(instalment_risk(spark, tables_dir, as_of))


def credit_score_band_risk(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return portfolio.credit_score_band_risk(_report(spark, tables_dir, as_of))


def approx_dpd_quantiles_by_state(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF
) -> DataFrame:
    return portfolio.approx_dpd_quantiles_by_state(_report(spark, tables_dir, as_of))


def approx_distinct_paying_loans_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.approx_distinct_paying_loans_by_month(_book(spark, tables_dir).loan_payments)


def portfolio_trend_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _book(spark, tables_dir)
    return portfolio.portfolio_trend_month_end(b.borrowers, b.loans, b.payment_schedules, b.loan_payments)


# --- arrears over time ------------------------------------------------------


def arrears_periods(spark: SparkSession, tables_dir: str, today: dt.date = REPORT_AS_OF.date()) -> DataFrame:
    b = _book(spark, tables_dir)
    return arrears.arrears_periods(b.payment_schedules, b.loan_payments, today)


def payment_allocation(spark: SparkSession, tables_dir: str, today: dt.date = REPORT_AS_OF.date()) -> DataFrame:
    b = _book(spark, tables_dir)
    return allocation.payment_allocation(b.payment_schedules, b.loan_payments, today)


def arrears_roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _book(spark, tables_dir)
    return arrears.arrears_roll_rates(b.payment_schedules, b.loan_payments, *ROLL_RATE_MONTHS)


def arrears_forecast(
    spark: SparkSession, tables_dir: str, today: dt.date = REPORT_AS_OF.date(), outcome_day: dt.date = FORECAST_DAY
) -> DataFrame:
    b = _book(spark, tables_dir)
    return arrears.arrears_forecast(b.payment_schedules, b.loan_payments, today, outcome_day)


# --- quality ----------------------------------------------------------------


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(_tables(spark, tables_dir))


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_rows(_tables(spark, tables_dir))


def repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = (*LOAN_TABLES, "rate_payloads", "rates")
    return quality.repeated_rows(_tables(spark, tables_dir, names))


def validate_loan_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.validate_loan_book(_tables(spark, tables_dir))


def invalid_due_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_due_dates(_book(spark, tables_dir).payment_schedules)


def invalid_payment_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_payment_dates(_book(spark, tables_dir).loan_payments)


def invalid_loan_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_loan_dates(_book(spark, tables_dir).loans)


def loans_without_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = _book(spark, tables_dir)
    return quality.loans_without_schedule(b.loans, b.payment_schedules)


def missed_instalments(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    b = _book(spark, tables_dir)
    return quality.missed_instalments(risk.instalment_risk(b.payment_schedules, b.loan_payments, as_of))


def unpaired_payments(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    b = _book(spark, tables_dir)
    return quality.unpaired_payments(b.payment_schedules, b.loan_payments, as_of)


# --- sources ----------------------------------------------------------------


def source_file_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_links.source_file_ids(read_table(spark, tables_dir, "source_files"))


def unsupported_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_links.unsupported_sources(read_table(spark, tables_dir, "source_files"))


# --- exchange rates ---------------------------------------------------------


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "rate_payloads")


def _refreshed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.refresh_rates(read_table(spark, tables_dir, "rates"), _payloads(spark, tables_dir))


def flatten_rate_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.flatten_rate_quotes(_payloads(spark, tables_dir))


def rate_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rate_snapshot(_payloads(spark, tables_dir))


def inconsistent_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.inconsistent_quotes(_payloads(spark, tables_dir))


def late_landed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.late_landed_payloads(_payloads(spark, tables_dir))


def latest_rate_per_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.latest_rate_per_currency(_refreshed(spark, tables_dir))


def daily_rate_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.daily_rate_change(_refreshed(spark, tables_dir))


def monthly_average_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.monthly_average_rates(_refreshed(spark, tables_dir))


def missing_rate_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.missing_rate_days(_refreshed(spark, tables_dir))


def refresh_rates_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the stored rates into a day-partitioned table and apply every landed response."""
    table = os.path.join(new_work_dir(spark, "rates"), "rates")
    rate_store.create_rates_table(read_table(spark, tables_dir, "rates"), table)
    return rate_store.refresh_rates_table(spark, _payloads(spark, tables_dir), table)


def replace_rates_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = os.path.join(new_work_dir(spark, "rates-literal"), "rates")
    return rate_store.replace_rates_table(
        spark, read_table(spark, tables_dir, "rates"), _payloads(spark, tables_dir), out
    )


def refresh_rates_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the landed responses into a copy of the stored rates table until all are consumed.

    The table and the stream's checkpoint are kept in ``work_dir``. A later run with the same
    folder takes up only what has landed since; without one, each run starts over in a new folder.
    """
    work = work_dir or new_work_dir(spark, "rates-stream")
    configure(spark)
    return rates_stream.refresh_rates_stream(
        spark,
        # The pattern finds the table whether it is one file or a folder of part files.
        landing=os.path.join(tables_dir, "rate_payloads.parquet*"),
        table_path=os.path.join(work, "rates"),
        checkpoint=os.path.join(work, "checkpoint"),
        stored=read_table(spark, tables_dir, "rates"),
        fmt="parquet",
    )


def delete_rates_day(spark: SparkSession, tables_dir: str, day: dt.date = RATES_DAY_TO_DELETE) -> DataFrame:
    table = os.path.join(new_work_dir(spark, "rates-delete"), "rates")
    rate_store.create_rates_table(read_table(spark, tables_dir, "rates"), table)
    return rate_store.drop_rates_day(spark, table, day)


# --- exports ----------------------------------------------------------------


def export_loan_report(spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    out = os.path.join(new_work_dir(spark, "report-csv"), "loan_report")
    return export.export_loan_report(_report(spark, tables_dir, as_of), out)


def export_report_workbooks(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = REPORT_AS_OF
) -> DataFrame:
    out = os.path.join(new_work_dir(spark, "report-xlsx"), "loan_report")
    shared_dir(spark)
    return export.export_report_workbooks(_report(spark, tables_dir, as_of), out)



def loans_in_usd(
    spark: SparkSession, tables_dir: str, today: dt.date = REPORT_AS_OF.date(), currency: str = LOAN_CURRENCY
) -> DataFrame:
    b = _book(spark, tables_dir)
    return usd_value.loans_in_usd(b.loans, b.loan_payments, _refreshed(spark, tables_dir), today, currency)


def loan_yields(spark: SparkSession, tables_dir: str, today: dt.date = REPORT_AS_OF.date()) -> DataFrame:
    b = _book(spark, tables_dir)
    return yields.loan_yields(b.loans, b.payment_schedules, b.loan_payments, today)


# --- loading ----------------------------------------------------------------


def clean_loan_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the part of the book that keeps its keys into a new store; returns the rows set aside."""
    return clean_book.clean_loan_book(spark, _tables(spark, tables_dir), new_work_dir(spark, "clean-book"))


def load_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landed deliveries into a new store; returns each file's result."""
    configure(spark)
    return deliveries.load_deliveries(spark, read_table(spark, tables_dir, "landed_files"), new_work_dir(spark, "deliveries"))

"""Data-quality checks on the landed loan book.

The loan tables declare primary and foreign keys that nothing enforces when they
are loaded, and several date columns arrive as free text. These checks report
violations without changing or dropping any row, so the report can still run on
the book as landed and the owners of the sources can fix them.

Every check is an aggregation with map-side combine or an anti-join against a
de-duplicated key list, so a key repeated many times costs one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parbook.functions.dates import as_of_day, iso_date, loan_date, us_date, unreadable
from parbook.operators import ledger, risk

# Declared primary keys: table -> key column.
PRIMARY_KEYS = {
    "borrowers": "borrower_id",
    "loans": "loan_id",
    "payment_schedules": "schedule_id",
    "loan_payments": "payment_id",
}

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("loans", "borrower_id", "borrowers", "borrower_id"),
    ("payment_schedules", "loan_id", "loans", "loan_id"),
    ("loan_payments", "loan_id", "loans", "loan_id"),
]


def duplicate_key_values(df: DataFrame, key: str) -> DataFrame:
    """Key values carried by more than one row, with row count and distinct whole rows.

    Rows are first grouped whole (NULLs compare equal), then per key, so exact
    repeats collapse in the partial aggregate before anything is shuffled.
    """
    whole = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        whole.groupBy(key)
        .agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("occurrences") > 1)
    )


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per loan table and key value occurring more than once: occurrences, distinct rows."""
    parts = [
        duplicate_key_values(tables[name], key).select(
            F.lit(name).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            "occurrences",
            "distinct_rows",
        )
        for name, key in PRIMARY_KEYS.items()
    ]
    return _union(parts)


def orphan_key_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child key values equal to no parent key, with the number of child rows."""
    counted = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.where(F.col(parent_column).isNotNull()).select(F.col(parent_column).alias(column)).distinct()
    return counted.join(parents, column, "left_anti")


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per child table, column and key value with no parent row: the child rows carrying it."""
    parts = [
        orphan_key_values(tables[child], column, tables[parent], parent_column).select(
            F.lit(child).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("key_value"),
            "rows",
        )
        for child, column, parent, parent_column in FOREIGN_KEYS
    ]
    return _union(parts)


def repeated_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: row count and number of distinct whole rows (NULL equals NULL)."""
    parts = [
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .select(
            F.lit(name).alias("table_name"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.col("distinct_rows").cast("bigint"),
        )
        for name, df in tables.items()
    ]
    return _union(parts)


def validate_loan_book(tables: dict[str, DataFrame]) -> DataFrame:
    """Seven checks, always seven rows: duplicate primary keys and orphan foreign keys.

    ``violating_rows`` counts every row carrying a duplicated key (all copies) or an
    orphan foreign key; zero when clean.
    """
    parts = []
    for name, key in PRIMARY_KEYS.items():
        # Only the key is read: how far the rows of a key differ does not matter here.
        counted = tables[name].where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
        parts.append(
            counted.where("occurrences > 1").agg(F.sum("occurrences").alias("n")).select(
                F.lit("duplicate_key").alias("check"),
                F.lit(name).alias("table_name"),
                F.lit(key).alias("column_name"),
                F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("violating_rows"),
            )
        )
    for child, column, parent, parent_column in FOREIGN_KEYS:
        orphans = orphan_key_values(tables[child], column, tables[parent], parent_column)
        parts.append(
            orphans.agg(F.sum("rows").alias("n")).select(
                F.lit("orphan").alias("check"),
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("violating_rows"),
            )
        )
    return _union(parts)


def invalid_due_dates(schedules: DataFrame) -> DataFrame:
    """Schedule rows whose due-date text is present but not an ISO date: never counted as due."""
    text = F.col("expected_payment_date")
    return schedules.where(unreadable(text, iso_date(text))).select(
        "loan_id", "schedule_id", "expected_payment_date", "expected_payment_amount"
    )


def invalid_payment_dates(payments: DataFrame) -> DataFrame:
    """Payments whose date text a strict month/day/year load would reject."""
    text = F.col("date_paid")
    return payments.where(unreadable(text, us_date(text))).select(
        "loan_id", "payment_id", "date_paid", "amount_paid"
    )


def invalid_loan_dates(loans: DataFrame) -> DataFrame:
    """Loans whose release or maturity date text cannot be read as a date."""
    release, maturity = F.col("date_of_release"), F.col("maturity_date")
    bad = unreadable(release, loan_date(release)) | unreadable(maturity, loan_date(maturity))
    return loans.where(bad).select("loan_id", "borrower_id", "date_of_release", "maturity_date")


def loans_without_schedule(loans: DataFrame, schedules: DataFrame) -> DataFrame:
    """Distinct loan_ids with no instalment at all (exact text match)."""
    scheduled = schedules.where(F.col("loan_id").isNotNull()).select("loan_id").distinct()
    return (
        loans.where(F.col("loan_id").isNotNull())
        .select("loan_id")
        .distinct()
        .join(scheduled, "loan_id", "left_anti")
    )


def missed_instalments(risk_rows: DataFrame) -> DataFrame:
    """Due instalments with no paired payment, repeats included."""
    return risk_rows.where(F.col("payment_num").isNull()).select(
        "loan_id", "schedule_id", "schedule_num", "scheduled_date", "running_total_expected"
    )


def unpaired_payments(schedules: DataFrame, payments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Payments whose ordinal meets no due instalment of their loan, so the report ignores them.

    That is a payment beyond the due count, or one whose ordinal falls on an
    instalment not yet due or without a due date.
    """
    today = as_of_day(as_of)
    due = (
        ledger.instalment_sequence(schedules)
        .where(F.col("scheduled_date") < F.lit(today))
        .select("loan_id", F.col("schedule_num").alias("payment_num"))
    )
    return (
        ledger.payment_sequence(payments)
        .where(F.col("loan_id").isNotNull())
        .join(due, ["loan_id", "payment_num"], "left_anti")
        .select("loan_id", "payment_id", "payment_num", "date_paid", "amount_paid")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the checks above return, used by tests.

_DUP = """
SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, sum(n) AS occurrences, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM {t} WHERE {k} IS NOT NULL GROUP BY ALL) GROUP BY {k} HAVING sum(n) > 1"""

DUPLICATE_KEYS_SQL = "\nUNION ALL".join(
    _DUP.replace("{t}", t).replace("{k}", k) for t, k in PRIMARY_KEYS.items()
)

_ORPHAN = """
SELECT '{c}' AS table_name, '{cc}' AS column_name, CAST({cc} AS VARCHAR) AS key_value, count(*) AS rows
FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)
GROUP BY {cc}"""

ORPHAN_ROWS_SQL = "\nUNION ALL".join(
    _ORPHAN.replace("{cc}", cc).replace("{c}", c).replace("{pc}", pc).replace("{p}", p)
    for c, cc, p, pc in FOREIGN_KEYS
)

REPEATED_ROWS_SQL = "\nUNION ALL".join(
    f"\nSELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows"
    for t in ["borrowers", "loans", "payment_schedules", "loan_payments", "rate_payloads", "rates"]
)

VALIDATE_LOAN_BOOK_SQL = "\nUNION ALL".join(
    [
        f"""
SELECT 'duplicate_key' AS "check", '{t}' AS table_name, '{k}' AS column_name,
    CAST(count(*) AS BIGINT) AS violating_rows
FROM {t} WHERE {k} IN (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)"""
        for t, k in PRIMARY_KEYS.items()
    ]
    + [
        f"""
SELECT 'orphan' AS "check", '{c}' AS table_name, '{cc}' AS column_name,
    CAST(count(*) AS BIGINT) AS violating_rows
FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)"""
        for c, cc, p, pc in FOREIGN_KEYS
    ]
)

_ISO = r"regexp_matches({c}, '^\d{4}-\d{2}-\d{2}([ T]\d\d:\d\d(:\d\d([.]\d+)?)?( ?(Z|[+-]\d\d:?\d\d))?)?$') AND try_cast(substr({c}, 1, 10) AS DATE) IS NOT NULL"
_US = r"regexp_matches({c}, '^\d{1,2}/\d{1,2}/\d{4}$') AND try_strptime({c}, '%m/%d/%Y') IS NOT NULL"

INVALID_DUE_DATES_SQL = (
    "\nSELECT loan_id, schedule_id, expected_payment_date, expected_payment_amount FROM payment_schedules"
    "\nWHERE expected_payment_date IS NOT NULL AND expected_payment_date <> ''"
    "\n  AND NOT (" + _ISO.replace("{c}", "expected_payment_date") + ")"
)

INVALID_PAYMENT_DATES_SQL = (
    "\nSELECT loan_id, payment_id, date_paid, amount_paid FROM loan_payments"
    "\nWHERE date_paid IS NOT NULL AND date_paid <> ''"
    "\n  AND NOT (" + _US.replace("{c}", "date_paid") + ")"
)


def _bad_loan_date(c: str) -> str:
    return (
        f"({c} IS NOT NULL AND {c} <> '' AND NOT (("
        + _ISO.replace("{c}", c)
        + ") OR ("
        + _US.replace("{c}", c)
        + ")))"
    )


INVALID_LOAN_DATES_SQL = (
    "\nSELECT loan_id, borrower_id, date_of_release, maturity_date FROM loans WHERE "
    + _bad_loan_date("date_of_release")
    + " OR "
    + _bad_loan_date("maturity_date")
)

LOANS_WITHOUT_SCHEDULE_SQL = """
SELECT DISTINCT loan_id FROM loans
WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM payment_schedules WHERE loan_id IS NOT NULL)"""

MISSED_INSTALMENTS_SQL = "WITH" + risk.LEDGER_CTES + """
SELECT loan_id, schedule_id, schedule_num, scheduled_date, running_total_expected
FROM risk WHERE payment_num IS NULL"""

UNPAIRED_PAYMENTS_SQL = "WITH" + risk.LEDGER_CTES + """
SELECT p.loan_id, p.payment_id, p.payment_num, p.date_paid, p.amount_paid
FROM pseq p
WHERE p.loan_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM risk r WHERE r.loan_id = p.loan_id AND r.schedule_num = p.payment_num)"""

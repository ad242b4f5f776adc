"""A loan book that keeps its declared keys, and the rows that had to be set aside for it.

Borrowers come first, then loans, then instalments and payments, so that a row set aside
takes along whatever depends on it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parbook.operators.quality import FOREIGN_KEYS, PRIMARY_KEYS
from parbook.session import shared_dir
from parbook.sources.tables import LOAN_TABLES
from parbook.sources.versions import new_version, publish

# Name of the stored table of rows that were set aside.
SET_ASIDE = "set_aside"


def check_keys(rows: DataFrame, key: str, parent_key: str | None = None, parents: DataFrame | None = None) -> DataFrame:
    """The distinct rows with ``reason``: why a row breaks the keys, or NULL when it may stay.

    The first that applies: ``null_key``; ``conflicting_key`` when different rows carry one
    key (none of them stays); ``orphan`` when ``parent_key`` is not NULL and not among the
    kept ``parents``, one row each with that column. Rows are equal when all columns are,
    NULL like NULL. Keys compare exactly.
    """
    distinct = rows.distinct()
    conflicts = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(F.col(key).alias("_key"), F.lit(True).alias("_conflict"))
    # NULL keys meet too, so both sides need the same distinct rows and Spark shuffles these once.
    checked = distinct.join(conflicts, F.col(key).eqNullSafe(F.col("_key")), "left")
    orphan = F.lit(False)
    if parents is not None:
        checked = checked.join(parents.select(parent_key, F.lit(True).alias("_parent")), parent_key, "left")
        orphan = F.col(parent_key).isNotNull() & F.col("_parent").isNull()
    reason = F.when(F.col(key).isNull(), "null_key").when(F.col("_conflict"), "conflicting_key").when(orphan, "orphan")
    return checked.select(*rows.columns, reason.alias("reason"))


def clean_loan_book(spark: SparkSession, book: dict[str, DataFrame], store: str) -> DataFrame:
    """Write the rows of ``book`` that keep the declared keys as four tables, and the others with their reason.

    All tables of ``store``, the one of rows set aside included, are replaced together.
    Returns the rows set aside: ``table_name, key_value, parent_value, reason``.
    """
    shared_dir(spark)
    version = new_version(store)
    parents = {child: (column, parent) for child, column, parent, _ in FOREIGN_KEYS}
    kept: dict[str, DataFrame] = {}
    aside = []
    for name in LOAN_TABLES:
        key = PRIMARY_KEYS[name]
        parent_key, parent = parents.get(name, (None, None))
        checked = check_keys(book[name], key, parent_key, kept.get(parent)).checkpoint()
        checked.where("reason IS NULL").drop("reason").write.parquet(os.path.join(version, name))
        kept[name] = spark.read.schema(book[name].schema).parquet(os.path.join(version, name))
        aside.append(
            checked.where("reason IS NOT NULL").select(
                F.lit(name).alias("table_name"),
                F.col(key).alias("key_value"),
                (F.col(parent_key) if parent_key else F.lit(None).cast("string")).alias("parent_value"),
                "reason",
                F.to_json(F.struct(*book[name].columns), {"ignoreNullFields": "false"}).alias("row"),
            )
        )
    found = aside[0]
    for rows in aside[1:]:
        found = found.union(rows)
    path = os.path.join(version, SET_ASIDE)
    found.write.parquet(path)
    publish(spark, store, version)
    return spark.read.schema(found.schema).parquet(path).drop("row")


# Reference SQL (DuckDB) stating which rows are set aside, used by tests.
CLEAN_LOAN_BOOK_SQL = """
WITH b AS (SELECT *, count(*) OVER (PARTITION BY borrower_id) AS n FROM (SELECT DISTINCT * FROM borrowers)),
l AS (SELECT *, count(*) OVER (PARTITION BY loan_id) AS n FROM (SELECT DISTINCT * FROM loans)),
s AS (SELECT *, count(*) OVER (PARTITION BY schedule_id) AS n FROM (SELECT DISTINCT * FROM payment_schedules)),
p AS (SELECT *, count(*) OVER (PARTITION BY payment_id) AS n FROM (SELECT DISTINCT * FROM loan_payments)),
kept_borrowers AS (SELECT borrower_id FROM b WHERE borrower_id IS NOT NULL AND n = 1),
kept_loans AS (
    SELECT loan_id FROM l WHERE loan_id IS NOT NULL AND n = 1
        AND (borrower_id IS NULL OR borrower_id IN (SELECT borrower_id FROM kept_borrowers))
),
judged AS (
    SELECT 'borrowers' AS table_name, borrower_id AS key_value, NULL AS parent_value, n, false AS orphan FROM b
    UNION ALL SELECT 'loans', loan_id, borrower_id, n,
        borrower_id IS NOT NULL AND borrower_id NOT IN (SELECT borrower_id FROM kept_borrowers) FROM l
    UNION ALL SELECT 'payment_schedules', schedule_id, loan_id, n,
        loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM kept_loans) FROM s
    UNION ALL SELECT 'loan_payments', payment_id, loan_id, n,
        loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM kept_loans) FROM p
)
SELECT table_name, key_value, parent_value,
    CASE WHEN key_value IS NULL THEN 'null_key' WHEN n > 1 THEN 'conflicting_key' ELSE 'orphan' END AS reason
FROM judged WHERE key_value IS NULL OR n > 1 OR orphan"""

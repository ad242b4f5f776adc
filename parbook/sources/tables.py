"""Table access by name under one folder of Parquet tables.

A folder holds one ``<name>.parquet`` per table. Reading through here keeps every
job's column pruning and filter pushdown intact: nothing is cached or collected.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parbook.schemas import LANDED_SCHEMAS

LOAN_TABLES = ("borrowers", "loans", "payment_schedules", "loan_payments")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``, with ``schema`` when it is known.

    A known schema saves reading file footers to discover it.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class LoanBook:
    """The four loan-book tables as landed."""

    borrowers: DataFrame
    loans: DataFrame
    payment_schedules: DataFrame
    loan_payments: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "LoanBook":
        return cls(*(read_table(spark, tables_dir, name, LANDED_SCHEMAS[name]) for name in LOAN_TABLES))


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, created empty with ``schema`` when absent.

    An existing table is left exactly as it is.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        spark.createDataFrame([], schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the rows and schema of the Parquet table at ``path`` with ``df`` (no index column)."""
    df.write.mode("overwrite").parquet(path)


def run_sql(spark: SparkSession, sql: str, tables: dict[str, DataFrame], **params: object) -> DataFrame:
    """Run one Spark SQL statement (CTEs included) that names ``tables`` in braces: ``FROM {loans}``.

    ``params`` are bound as named parameters (``:today``), never pasted into the text. The
    session's own tables and views stay as they are.
    """
    return spark.sql(sql, args=params or None, **tables)

"""Exporting the loan report: one file set per borrower state.

States are grouped exactly as stored - case and trailing spaces count, and ''
and NULL (unknown borrower) are groups of their own. Spark writes both '' and
NULL partition values to its default partition, so the folder key carries a
prefix: ``state_key=s_<state>`` for a stored state, the default partition for
NULL. The state column itself stays in the files, so every file set holds all
report columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from parbook.operators import risk
from parbook.sources.landed import read_csv_export, write_csv
from parbook.sources.workbooks import write_workbooks

KEY = "state_key"


def state_key(state: Column) -> Column:
    """Folder key of a state value: NULL stays NULL, anything else gets the prefix 's_'."""
    return F.when(state.isNotNull(), F.concat(F.lit("s_"), state))


def state_of_key(key: Column) -> Column:
    return F.when(key.isNotNull(), F.expr(f"substring({KEY}, 3)"))


def export_loan_report(report: DataFrame, out_dir: str) -> DataFrame:
    """Write the report as CSV with a header row, one folder per state; returns rows per state.

    Rows are range-partitioned by (state, loan_id, row id) before the write, so
    each task writes one contiguous slice: a large state - or many copies of one
    loan row - is split across several tasks and files instead of landing in one.
    The counts are read back from the files.
    """
    keyed = report.withColumn(KEY, state_key(F.col("state"))).withColumn("_row", F.monotonically_increasing_id())
    write_csv(keyed.repartitionByRange(KEY, "loan_id", "_row").drop("_row"), out_dir, partition_by=[KEY])
    exported = read_report_export(report.sparkSession, out_dir, report.schema)
    return exported.groupBy(KEY).agg(F.count(F.lit(1)).alias("rows_written")).select(
        state_of_key(F.col(KEY)).alias("state"), "rows_written"
    )


def read_report_export(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """Read an export back with the report's schema plus ``state_key``; '' and NULL kept apart."""
    return read_csv_export(spark, out_dir, StructType([*schema.fields, StructField(KEY, StringType())]))


def write_loan_report(report: DataFrame, out_dir: str) -> DataFrame:
    """Write the whole report as CSV with a header row and no index column; return its rows.

    The report is computed once into Parquet files beside the CSV, from which both the CSV
    and the returned rows come, so text with line breaks comes back unchanged.
    """
    rows = f"{out_dir.rstrip('/')}_rows"
    report.write.mode("overwrite").parquet(rows)
    stored = report.sparkSession.read.schema(report.schema).parquet(rows)
    write_csv(stored, out_dir)
    return stored


def export_report_workbooks(report: DataFrame, out_dir: str, rows_per_file: int = 200_000) -> DataFrame:
    """Write the report as workbooks, a folder per state; returns one row per workbook.

    The report is checkpointed first (it is read twice: to size each state's parts
    and to write them). Each workbook holds at most ``rows_per_file`` rows, well
    under a sheet's limit, and each is written by one executor task.
    """
    folder = F.when(F.col("state").isNull(), F.lit(f"{KEY}=__null__")).otherwise(
        F.concat(F.lit(f"{KEY}=s_"), F.url_encode(F.col("state")))
    )
    staged = report.withColumn("_folder", folder).checkpoint(eager=True)
    written = write_workbooks(staged, out_dir, group_key="_folder", rows_per_file=rows_per_file)
    state = F.when(F.col("group_key") == f"{KEY}=__null__", F.lit(None).cast("string")).otherwise(
        F.url_decode(F.expr(f"substring(group_key, {len(KEY) + 4})"))
    )
    return written.select(state.alias("state"), "part", "path", "rows_written").checkpoint(eager=True)


# Reference SQL (DuckDB): rows per exported state, as the report groups them.
EXPORT_LOAN_REPORT_SQL = (
    "WITH" + risk.REPORT_CTES + "\nSELECT state, count(*) AS rows_written FROM report GROUP BY state"
)

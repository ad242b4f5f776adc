"""Loading deliveries: files sent together, which enter the loan book wholly or not at all."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from parbook.functions.dates import unreadable, us_date
from parbook.plans.ingest import typed_table
from parbook.schemas import LANDED_SCHEMAS
from parbook.session import shared_dir
from parbook.sources.csv_text import csv_records
from parbook.sources.tables import LOAN_TABLES
from parbook.sources.versions import new_version, publish

# Numbers as files carry them: 12, -12 or 12.50.
NUMBER_PATTERN = r"^-?\d+([.]\d+)?\z"
# Name of the stored table of refused files.
REFUSED = "refused_files"


def _misread(schema: StructType) -> Column:
    """True for a record with a cell that its column cannot take; empty cells always can be."""
    faults = [F.lit(False)]
    for at, field in enumerate(schema.fields):
        cell = F.get("cells", F.lit(at))
        if isinstance(field.dataType, DoubleType):
            faults.append((cell != "") & ~cell.rlike(NUMBER_PATTERN))
        elif field.name == "date_paid":
            faults.append(unreadable(cell, us_date(cell)))
    return F.array_contains(F.array(*faults), True)


def _by_table(make) -> Column:
    """``make`` of each table's schema, for the rows of that table."""
    chosen = F.lit(None)
    for name in LOAN_TABLES:
        chosen = F.when(F.col("table_name") == name, make(LANDED_SCHEMAS[name])).otherwise(chosen)
    return chosen


def judge_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """``file_id, delivery, table_name, result, rows_loaded`` of each file.

    ``result`` is the first that applies: ``empty``; ``bad_quotes``; ``wrong_width`` when any
    record has more or fewer cells than the table has columns; ``bad_value`` when a cell is no
    number or payment date where one belongs; ``held`` when another file of the delivery is
    faulty; ``loaded``. Files for a table that the loan book doesn't have are ``wrong_width``.
    """
    named = records.join(files.select("file_id", "table_name"), "file_id")
    fits = F.coalesce(F.size("cells") == _by_table(lambda schema: F.lit(len(schema))), F.lit(False))
    checked = named.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.max(F.col("cells").isNull()).alias("bad_quotes"),
        F.max(~fits).alias("wrong_width"),
        F.max((F.col("record") > 0) & _by_table(_misread)).alias("bad_value"),
    )
    fault = F.when(F.col("records").isNull(), "empty")
    for name in ("bad_quotes", "wrong_width", "bad_value"):
        fault = fault.when(F.col(name), name)
    judged = files.select("file_id", "delivery", "table_name").join(checked, "file_id", "left").withColumn("fault", fault)
    faulty = judged.where("fault IS NOT NULL").select("delivery", F.lit("held").alias("held")).distinct()
    result = F.coalesce("fault", "held", F.lit("loaded"))
    return (
        judged.join(faulty, "delivery", "left")
        .withColumn("result", result)
        .select(
            "file_id", "delivery", "table_name", "result",
            F.when(F.col("result") == "loaded", F.col("records") - 1).otherwise(0).cast("bigint").alias("rows_loaded"),
        )
    )


def load_deliveries(spark: SparkSession, files: DataFrame, store: str) -> DataFrame:
    """Load landed files into the four typed tables of ``store`` and say what became of each file.

    ``files`` has ``file_id, delivery, table_name, content``, with a CSV file's whole text as
    content. Cells bind to the table's columns by position. The text of refused files is
    stored too, with the reason. All tables are replaced together at the end, so a run that
    fails leaves the store as it was.
    """
    shared_dir(spark)
    records = csv_records(files).checkpoint()
    judged = judge_files(files, records).checkpoint()
    version = new_version(store)
    for name in LOAN_TABLES:
        loaded = judged.where((F.col("result") == "loaded") & (F.col("table_name") == name)).select("file_id")
        cells = records.where("record > 0").join(loaded, "file_id", "left_semi")
        blank = "" if name == "borrowers" else None
        landed = cells.select(
            *[
                F.when(F.get("cells", F.lit(at)) == "", F.lit(blank)).otherwise(F.get("cells", F.lit(at))).alias(column)
                for at, column in enumerate(LANDED_SCHEMAS[name].fieldNames())
            ]
        )
        typed_table(name, landed).write.parquet(os.path.join(version, name))
    refused = judged.where("result <> 'loaded'").select("file_id", "result")
    files.join(refused, "file_id").write.parquet(os.path.join(version, REFUSED))
    publish(spark, store, version)
    return judged

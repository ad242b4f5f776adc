"""The stored rates table: Parquet partitioned by UTC day, refreshed one day at a time.

Layout: ``<table>/rate_date=YYYY-MM-DD/`` per UTC day of ``timestamp`` (rows with
no timestamp sit in the default NULL partition). Because a refresh replaces whole
days, it is a dynamic partition overwrite: only the days that received a newer
snapshot are rewritten, an empty batch writes nothing, and a rerun with the same
responses rewrites the same files with the same rows.

Each row written by a refresh also carries ``applied``, the fetch time of its day's
snapshot, so a day and the record of what was written for it change in one write. The
refresh uses it so that a response that lands late never replaces a newer snapshot of
its day, also after a run that was stopped.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType, TimestampType

from parbook.functions.dates import utc_date
from parbook.operators.rates import (
    CURRENCY_CODES,
    RATE_COLUMNS,
    candidate_rows,
    day_winners,
    replace_rates_literal,
)
from parbook.schemas import RATES_SCHEMA

FILE_SCHEMA = StructType([*RATES_SCHEMA.fields, StructField("applied", TimestampType())])
TABLE_SCHEMA = StructType([*FILE_SCHEMA.fields, StructField("rate_date", DateType())])


def _write_days(df: DataFrame, path: str) -> None:
    """Overwrite exactly the ``rate_date`` partitions present in ``df``, one file per day.

    The partition count is given explicitly: a day holds a few rows, and without a
    count adaptive execution would merge the whole shuffle into one task that then
    writes every day's file in turn.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartition(tasks, "rate_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("rate_date")
        .parquet(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_rows(stored: DataFrame) -> DataFrame:
    """Rates rows (five columns) as the table keeps them, no snapshot having been applied yet."""
    return stored.select(*RATE_COLUMNS, F.lit(None).cast("timestamp").alias("applied"), utc_date("timestamp").alias("rate_date"))


def create_rates_table(stored: DataFrame, table_path: str) -> None:
    """Lay out ``stored`` rates rows (five columns) as a day-partitioned table at a new path.

    The rows are written beside the path and moved there when they are complete, so a table
    that exists is a whole one, also after a run that was stopped here.
    """
    unfinished = f"{table_path.rstrip('/')}-unfinished-{uuid.uuid4().hex[:12]}"
    _write_days(table_rows(stored), unfinished)
    jvm = stored.sparkSession.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(unfinished), jvm.org.apache.hadoop.fs.Path(table_path)
    fs = target.getFileSystem(stored.sparkSession.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(source)  # a table without rows has no folder yet
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{table_path} exists or cannot be created")


def read_rates_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The five rates columns of a day-partitioned table."""
    return spark.read.schema(TABLE_SCHEMA).parquet(table_path).select(*RATE_COLUMNS)


def replacement_rows(candidates: DataFrame, stored: DataFrame, todo: DataFrame) -> DataFrame:
    """The new rows of the days in ``todo(rate_date, winner, applied)``.

    A day takes the rows of its winning fetch. When the table holds rows of the same fetch
    already, the day keeps the union of both.
    """
    fresh = candidates.join(
        todo,
        (utc_date(candidates["timestamp"]) == todo["rate_date"]) & (candidates["timestamp"] == todo["winner"]),
    ).select(*RATE_COLUMNS, F.col("winner").alias("applied"), "rate_date")
    same_fetch = (
        stored.join(todo.where("winner = applied").select("rate_date", "winner"), "rate_date")
        .where("timestamp = winner")
        .select(*RATE_COLUMNS, F.col("winner").alias("applied"), "rate_date")
    )
    return fresh.unionByName(same_fetch).distinct()


def apply_snapshots(
    spark: SparkSession,
    payloads: DataFrame,
    table_path: str,
    codes: tuple[str, ...] = CURRENCY_CODES,
) -> None:
    """Write each day's newest snapshot from ``payloads`` into the table at ``table_path``.

    A day is rewritten when the batch holds a snapshot at least as new as the one
    last written for it. When the fetch times are equal, the day keeps the union of
    both, so a response counted twice (re-landed, or a retried batch) changes
    nothing. A batch with no newer snapshot writes no file at all.
    The rows to write are checkpointed before the table's partitions are replaced,
    since they may include rows read from those same partitions.
    """
    candidates = candidate_rows(payloads, codes)
    # One row per calendar day: small enough to broadcast.
    winners = day_winners(candidates).checkpoint()
    first, last = winners.agg(F.min("rate_date"), F.max("rate_date")).first()
    if first is None:
        return
    stored = spark.read.schema(TABLE_SCHEMA).parquet(table_path).where(F.col("rate_date").between(first, last))
    applied = stored.groupBy("rate_date").agg(F.max("applied").alias("applied"))
    todo = winners.join(applied, "rate_date", "left").where("applied IS NULL OR winner >= applied")
    todo = F.broadcast(todo.checkpoint())
    if todo.isEmpty():
        return
    _write_days(replacement_rows(candidates, stored, todo).checkpoint(), table_path)


def refresh_rates_table(
    spark: SparkSession,
    payloads: DataFrame,
    table_path: str,
    codes: tuple[str, ...] = CURRENCY_CODES,
) -> DataFrame:
    """Apply every landed response to the table in one batch and return the refreshed table."""
    apply_snapshots(spark, payloads, table_path, codes)
    return read_rates_table(spark, table_path)


def replace_rates_table(
    spark: SparkSession,
    stored: DataFrame,
    payloads: DataFrame,
    out_path: str,
    codes: tuple[str, ...] = CURRENCY_CODES,
) -> DataFrame:
    """Write the whole-table replacement (only the newest snapshot survives) to ``out_path``."""
    result = replace_rates_literal(stored, payloads, codes).checkpoint(eager=True)
    result.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(RATES_SCHEMA).parquet(out_path)


def drop_rates_day(spark: SparkSession, table_path: str, day: dt.date) -> DataFrame:
    """Remove UTC ``day`` from the table in place; rows without a timestamp stay.

    The table is registered under a temporary catalog name for the statement
    ``INSERT OVERWRITE ... PARTITION (rate_date = day)`` with no rows, which
    replaces that one partition by nothing. Dropping the external definition
    afterwards leaves the files alone.
    """
    name = f"parbook_rates_{uuid.uuid4().hex[:12]}"
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLE_SCHEMA.fields)
    nothing = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in FILE_SCHEMA.fields
    )
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY (rate_date) LOCATION '{table_path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        spark.sql(
            f"INSERT OVERWRITE {name} PARTITION (rate_date = DATE'{day.isoformat()}') "
            f"SELECT {nothing} WHERE false"
        )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    return read_rates_table(spark, table_path)

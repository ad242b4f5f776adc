"""Structured Streaming upkeep of the rates table from responses as they land.

Responses land as files in a folder. The file source tracks which files each
micro-batch consumed in the query's checkpoint, and every micro-batch applies its
responses to the day-partitioned table with ``apply_snapshots``. That step is
idempotent - it compares each day's snapshot with the one last written - so a
batch replayed after a failure, or a response landing twice, changes nothing,
and a response that lands late never replaces a newer snapshot of its day.
No watermark or in-memory state is needed: the table itself holds the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parbook.operators.rates import CURRENCY_CODES
from parbook.plans.rate_store import (
    apply_snapshots,
    create_rates_table,
    path_exists,
    read_rates_table,
)
from parbook.schemas import RATES_SCHEMA
from parbook.sources.rate_payloads import PAYLOAD_SCHEMA


def start_rates_stream(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    stored: DataFrame | None = None,
    fmt: str = "json",
    files_per_batch: int | None = None,
    available_now: bool = True,
    codes: tuple[str, ...] = CURRENCY_CODES,
    glob: str | None = None,
) -> StreamingQuery:
    """Start the refresh stream; returns the running query.

    ``stored`` seeds the table on first start (when ``table_path`` does not exist
    yet). ``available_now`` consumes what has landed and stops, which suits a
    scheduled run; otherwise the query keeps running and picks up new files.
    ``glob`` restricts the landing folder to matching file names.
    """
    if not path_exists(spark, table_path):
        if stored is None:
            stored = spark.createDataFrame([], RATES_SCHEMA)
        create_rates_table(stored, table_path)

    reader = spark.readStream.schema(PAYLOAD_SCHEMA).format(fmt)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    responses = reader.load(landing)

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        apply_snapshots(batch.sparkSession, batch, table_path, codes)

    writer = responses.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def refresh_rates_stream(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    stored: DataFrame | None = None,
    fmt: str = "json",
    files_per_batch: int | None = None,
    codes: tuple[str, ...] = CURRENCY_CODES,
    glob: str | None = None,
) -> DataFrame:
    """Consume every landed response (restartable from ``checkpoint``) and return the table."""
    query = start_rates_stream(
        spark, landing, table_path, checkpoint, stored, fmt, files_per_batch, True, codes, glob
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_rates_table(spark, table_path)

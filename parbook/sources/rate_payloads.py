"""Landed exchange-rate responses: one JSON object per fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

QUOTE_SCHEMA = StructType(
    [
        StructField("quotecurrency", StringType()),
        StructField("mid", DoubleType()),
        StructField("inverse", DoubleType()),
    ]
)

PAYLOAD_SCHEMA = StructType(
    [
        StructField("fetched_at", TimestampType()),
        StructField("landed_at", TimestampType()),
        StructField("to", ArrayType(QUOTE_SCHEMA)),
    ]
)


def scan_rate_payloads(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Read landed responses with a fixed schema (no inference pass over the files)."""
    return spark.read.schema(PAYLOAD_SCHEMA).format(fmt).load(path)

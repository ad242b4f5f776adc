"""The list of landed source files: share links and declared file types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parbook.functions.text import file_id

# File types the loan-book loader reads, compared exactly (case and spaces count).
SUPPORTED_FILE_TYPES = ("sheet", "csv", "xlsx")


def source_file_ids(sources: DataFrame) -> DataFrame:
    """The file id after the first '/d/' of each share link; NULL when absent or empty."""
    return sources.select("source_id", file_id("url").alias("file_id"))


def unsupported_sources(sources: DataFrame) -> DataFrame:
    """Sources whose file type the loader cannot read (for example 'pdf', 'CSV', 'xlsx ')."""
    return sources.where(~F.col("file_type").isin(*SUPPORTED_FILE_TYPES)).select(
        "source_id", "source_name", "file_type"
    )


SOURCE_FILE_IDS_SQL = r"""
SELECT source_id, nullif(regexp_extract(url, '/d/([A-Za-z0-9_-]*)', 1), '') AS file_id
FROM source_files"""

UNSUPPORTED_SOURCES_SQL = """
SELECT source_id, source_name, file_type FROM source_files
WHERE file_type IS NULL OR file_type NOT IN ('sheet', 'csv', 'xlsx')"""

"""Runnable jobs: each reads its tables from one folder and applies one operator to all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parbook.llm import (
    block_dedup,
    byte_bpe,
    contamination,
    jaccard_join,
    language_crf,
    ordinal_quality,
    page_text,
    shared_search,
    sorted_lists,
    suffix_dedup,
    token_alignment,
    token_prefixes,
)
from parbook.session import shared_dir
from parbook.sources.tables import read_table


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token counts of every document, for context limits and budgets."""
    return token_prefixes.count_tokens(read_table(spark, tables_dir, "documents"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    return byte_bpe.token_digests(read_table(spark, tables_dir, "documents"))


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected quality grade of every document, learned from the rated ones."""
    return ordinal_quality.grade_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold benchmark text, and how much of it."""
    return contamination.judge_contamination(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, learned from the documents that state theirs."""
    return language_crf.predict_languages(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document when passages of earlier documents are removed."""
    return block_dedup.removal_digests(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document when each run of 100 bytes is kept only where it occurs first."""
    return suffix_dedup.removed_byte_digests(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    shared_dir(spark)
    return jaccard_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of two tokenizers end together in every document, and how common those pairs are."""
    return token_alignment.align_tokens(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding by inner product, exactly."""
    return sorted_lists.nearest_vectors(read_table(spark, tables_dir, "embeddings"))


def documents_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return shared_search.search_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

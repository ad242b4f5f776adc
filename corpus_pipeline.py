"""Prepare training text: five stages from raw documents to token ids.

Each stage takes the documents that the stage before it kept and returns those it keeps,
in the columns of ``documents``; the last one returns token ids. ``run`` writes every
stage's result as Parquet in the shared folder and reads it again, so a lost executor
costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parbook.llm import block_dedup, byte_bpe, contamination, jaccard_join, ordinal_quality
from parbook.session import new_work_dir, shared_dir
from parbook.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that probably have the best grade; abusive and poor ones go."""
    graded = ordinal_quality.grade_documents(docs, read_table(spark, tables_dir, "labels"))
    return docs.join(graded.where("keep").select("doc_id"), "doc_id", "left_semi").select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    shared_dir(spark)
    grouped = jaccard_join.near_duplicates(docs)
    return docs.join(grouped.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of nothing else goes, the others stay."""
    cut = block_dedup.remove_repeats(docs, carry=("lang", "source", "n_chars"))
    changed = F.col("n_removed") > 0
    return cut.where(~changed | (F.col("n_removed") < F.col("n_words"))).select(
        "doc_id",
        F.col("kept").alias("text"),
        "lang",
        "source",
        F.when(changed, F.char_length("kept").cast("bigint")).otherwise(F.col("n_chars")).alias("n_chars"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which one word in 20 or more is benchmark text."""
    judged = contamination.judge_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(judged.where("NOT contaminated").select("doc_id"), "doc_id", "left_semi").select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of what is left."""
    return byte_bpe.encode_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, written as Parquet and read again, and returns
documents with the columns of the documents table; the last returns packed pieces of tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import bpe, line_dedup, packing, quality_rules, secret_scan, simhash
from tributary.llm.texts import saved
from tributary.session import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    rules = quality_rules.learn_from_labels(docs, read_table(spark, sf_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    return quality_rules.judge_quality(rows, rules, keep=["row"]).where("kept").select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs, words=3, bits=2)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and passages that an earlier document has."""
    return line_dedup.remove_repeats(docs).select(*docs.columns).withColumn("n_chars", F.char_length("text").cast("long"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into token pieces and pack them into sequences of 2048."""
    return packing.pack_documents(docs, bpe.tokenizer_file(), 2048, 1)


STAGES = [("quality", quality), ("near_duplicates", near_duplicates), ("repeated_lines", repeated_lines),
          ("secrets", secrets), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)

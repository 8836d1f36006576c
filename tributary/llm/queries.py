"""The corpus jobs over the tables of a data folder, with the parameters used in production.

Every function takes a session and the folder and returns one row per document (or per packed
piece) with compact columns: counts, digests and spans instead of the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import (bpe, context_tree, hard_negatives, importance_resampling, line_dedup, minhash, packing, preference_ranking,
                           quality_rules, secret_scan, simhash, suffix_dedup)
from tributary.llm.token_counts import count_tokens
from tributary.session import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def texts_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document under word frequencies and under a context tree."""
    return context_tree.score_documents(documents(spark, data_dir))


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that stand more than once, and the spans of bytes removed."""
    done = suffix_dedup.remove_repeated_strings(documents(spark, data_dir))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return done.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "removed")


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the strong kinds, their digest, and all spans."""
    found = secret_scan.scan_secrets(documents(spark, data_dir))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", secret_scan.spelled_spans().alias("spans"))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines and sentences that an earlier one has, and where they stood."""
    return line_dedup.remove_repeats(documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and which documents exceed 512 of them."""
    return count_tokens(documents(spark, data_dir), bpe.tokenizer_file()).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens and digests of ids and text."""
    done = bpe.round_trip_digests(documents(spark, data_dir), bpe.tokenizer_file())
    return done.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def fingerprints_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The MinHash fingerprint of every document, and its likeness to an edited copy and to the next document."""
    return minhash.compare_with_edits(documents(spark, data_dir))


def documents_judged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics of every document and whether the learned quality rules keep it."""
    docs = documents(spark, data_dir)
    rules = quality_rules.learn_from_labels(docs, read_table(spark, data_dir, "labels"))
    return quality_rules.judge_quality(docs, rules, keep=["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicate_groups(documents(spark, data_dir), words=3, bits=2, seed=42)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document's tokens with its sequence of at most 2048 tokens and its offset there."""
    return packing.pack_documents(documents(spark, data_dir), bpe.tokenizer_file(), 2048, 1, with_ids=False)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document as a ranking learned from labelled ones tells it, and whether it was held out."""
    docs = documents(spark, data_dir).withColumn("held_out", preference_ranking.held_out())
    ranking = preference_ranking.learn_from_labels(docs.where("NOT held_out"), read_table(spark, data_dir, "labels"))
    return preference_ranking.score_quality(docs, ranking, keep=["doc_id", "held_out"])


def negatives_mined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for one in a hundred embeddings.

    One row in seven gets the next label first, so that labels aren't the clusters of the vectors.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The importance of every document for the benchmark's distribution, and the ranks of the five percent drawn."""
    drawn = importance_resampling.resample(documents(spark, data_dir), read_table(spark, data_dir, "benchmark").select("text"), keep=["doc_id"])
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")

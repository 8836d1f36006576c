"""Rating counts and item popularity over a ratings table (every raw row counts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.aggregations import rating_breakdown as breakdown
from tributary.operators.relational import broadcast_lookup, global_rank
from tributary.session import read_table

RATING_BREAKDOWN_SQL = """
SELECT rating, count(*) AS count FROM ratings GROUP BY rating
"""

ITEM_COUNTS_PADDED_SQL = """
SELECT item_id, count(*) AS ratings, printf('%05d', count(*)) AS padded,
       CAST(row_number() OVER (ORDER BY count(*), item_id) AS INTEGER) AS position
FROM ratings GROUP BY item_id
"""

POPULAR_TITLES_SQL = """
SELECT r.item_id, t.title, r.ratings,
       CAST(row_number() OVER (ORDER BY r.ratings, r.item_id) AS INTEGER) AS position
FROM (SELECT item_id, count(*) AS ratings FROM ratings GROUP BY item_id) r
LEFT JOIN titles t ON t.item_id = r.item_id
"""


def item_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("ratings"))


def items_by_padded_count(ratings: DataFrame, width: int = 5) -> DataFrame:
    """Ratings per item, the count also as zero-padded text, positioned from least rated."""
    counts = item_counts(ratings).withColumn("padded", F.format_string(f"%0{width}d", F.col("ratings")))
    ranked = global_rank(counts, [F.col("ratings").asc(), F.col("item_id").asc()], "position")
    return ranked.select("item_id", "ratings", "padded", "position")


def item_popularity(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Ratings per item with its title (null when unknown), positioned from least rated."""
    named = broadcast_lookup(item_counts(ratings), titles.select("item_id", "title"), "item_id")
    ranked = global_rank(named, [F.col("ratings").asc(), F.col("item_id").asc()], "position")
    return ranked.select("item_id", "title", "ratings", "position")


def rating_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rating rows per rating value."""
    return breakdown(read_table(spark, data_dir, "ratings").select("rating"))


def item_counts_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per item with a zero-padded count, from least to most rated."""
    return items_by_padded_count(read_table(spark, data_dir, "ratings").select("item_id"))


def popular_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per item with its title, from least to most rated."""
    return item_popularity(read_table(spark, data_dir, "ratings").select("item_id"),
                           read_table(spark, data_dir, "titles"))

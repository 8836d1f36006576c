"""Keyed aggregates, word counts, document metrics and histograms.

All aggregates are declarative ``groupBy``/``agg`` steps, so Spark computes a partial
aggregate on each map task before the shuffle; hot keys therefore cost one row per task,
not one row per input row.  Histogram gap filling generates the bucket range with
``spark.range`` (distributed) instead of exploding a sequence in a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.text import NON_WORD_RUN, WHITESPACE_TOKEN
from tributary.operators.relational import global_rank, spread

# ------------------------------------------------------------------------- keyed aggregates


def rating_breakdown(ratings: DataFrame, col: str = "rating") -> DataFrame:
    """Number of rows per rating value."""
    return ratings.groupBy(col).agg(F.count(F.lit(1)).alias("count"))


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Number of rows per key value."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def average_by_key(df: DataFrame, key: str, value: str, name: str = "avg") -> DataFrame:
    """Mean of ``value`` per key by true division, ordered by key."""
    return (df.groupBy(key).agg((F.sum(value).cast("double") / F.count(value)).alias(name))
            .orderBy(key))


def sum_by_keys(df: DataFrame, keys: list[str], value: str, name: str = "total",
                rank_col: str | None = "rank") -> DataFrame:
    """Sum of ``value`` per key combination; ``rank_col`` numbers rows by total
    descending, then keys ascending."""
    out = df.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(name))
    if rank_col:
        out = global_rank(out, [F.col(name).desc()] + [F.col(k).asc() for k in keys], rank_col)
    return out


def filtered_sum_by_keys(df: DataFrame, cond: Column, keys: list[str], value: str,
                         name: str = "total", rank_col: str | None = "rank") -> DataFrame:
    """``sum_by_keys`` over the rows satisfying ``cond``."""
    return sum_by_keys(df.where(cond), keys, value, name, rank_col)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named frame, one row per name."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = row if out is None else out.unionByName(row)
    return out


# ------------------------------------------------------------------------------ word counts


def word_count(df: DataFrame, col: str) -> DataFrame:
    """Occurrences of each whitespace-separated word; case and punctuation stay."""
    words = spread(df).select(F.explode(F.regexp_extract_all(F.col(col), F.lit(WHITESPACE_TOKEN), 0)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_normalized(df: DataFrame, col: str, keep_empty: bool = False,
                          rank_col: str | None = "position") -> DataFrame:
    """Lower-cased words split on runs of non-word characters, counted and ranked from
    least to most frequent (ties by word)."""
    words = spread(df).select(F.explode(F.split(F.lower(F.col(col)), NON_WORD_RUN)).alias("word"))
    if not keep_empty:
        words = words.where(F.col("word") != "")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    if rank_col:
        counts = global_rank(counts, [F.col("count").asc(), F.col("word").asc()], rank_col)
    return counts


# -------------------------------------------------------------------------- document metrics


def metric_aggs(docs: DataFrame, metrics: dict[str, tuple[str, str]]) -> DataFrame:
    """Named sum/avg/min/max/count aggregates in one pass, e.g.
    ``{"total_sales": ("sum", "total_amount")}``."""
    fns = {"sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max, "count": F.count}
    return docs.agg(*[fns[fn](F.col(c)).alias(name) for name, (fn, c) in metrics.items()])


def cardinality(docs: DataFrame, col: str, exact: bool = True, rsd: float = 0.01,
                name: str = "cardinality") -> DataFrame:
    """Number of distinct non-null values; the approximate form uses HyperLogLog++ with
    relative standard deviation ``rsd`` and bounded memory."""
    c = F.col(col)
    if exact:
        return docs.agg(F.count_distinct(c).alias(name))
    return docs.agg(F.approx_count_distinct(c, rsd).cast("double").alias(name))


def value_count(docs: DataFrame, col: str, name: str = "values_count") -> DataFrame:
    """Number of non-null values; each non-null element of an array counts."""
    c = F.col(col)
    if docs.schema[col].dataType.typeName() == "array":
        return docs.agg(F.coalesce(F.sum(F.size(F.array_compact(c))), F.lit(0)).cast("bigint").alias(name))
    return docs.agg(F.count(c).alias(name))


def stats(docs: DataFrame, col: str) -> DataFrame:
    """Count, min, max, avg and sum of the non-null values together."""
    c = F.col(col)
    return docs.agg(F.count(c).alias("count"), F.min(c).alias("min"), F.max(c).alias("max"),
                    F.avg(c).alias("avg"), F.sum(c).alias("sum"))


# -------------------------------------------------------------------------------- histograms


def _bucket_counts(docs: DataFrame, col: str, interval: float) -> DataFrame:
    """Documents by whole bucket number; multiples of a fractional width don't compare equal."""
    number = F.floor(F.col(col) / F.lit(float(interval))).cast("bigint")
    return docs.where(F.col(col).isNotNull()).groupBy(number.alias("number")).agg(F.count(F.lit(1)).alias("doc_count"))


def _from_number(counts: DataFrame, interval: float) -> DataFrame:
    return counts.select((F.col("number") * F.lit(float(interval))).alias("bucket"), "doc_count")


def _fill_buckets(counts: DataFrame, interval: float, lo: int | None, hi: int | None) -> DataFrame:
    """Left-join the counts onto every bucket from ``lo`` to ``hi``; gaps get 0."""
    spark = counts.sparkSession
    if lo is None or hi is None:
        return _from_number(counts.limit(0), interval)
    filled = (spark.range(lo, hi + 1).withColumnRenamed("id", "number").join(counts, "number", "left")
              .select("number", F.coalesce("doc_count", F.lit(0)).cast("bigint").alias("doc_count")))
    return _from_number(filled, interval)


def histogram(docs: DataFrame, col: str, interval: float = 25) -> DataFrame:
    """Documents per bucket ``floor(v / interval) * interval`` from the lowest to the
    highest non-empty bucket, empty buckets included."""
    counts = _bucket_counts(docs, col, interval).cache()
    lo, hi = counts.agg(F.min("number"), F.max("number")).first()
    out = _fill_buckets(counts, interval, lo, hi)
    return out


def histogram_min_count(docs: DataFrame, col: str, interval: float = 25, min_doc_count: int = 1) -> DataFrame:
    """Histogram keeping only buckets with at least ``min_doc_count`` documents."""
    if min_doc_count <= 0:
        return histogram(docs, col, interval)
    return _from_number(_bucket_counts(docs, col, interval).where(F.col("doc_count") >= min_doc_count), interval)


def histogram_extended(docs: DataFrame, col: str, interval: float = 25, bounds=(0, 500),
                       where: Column | None = None) -> DataFrame:
    """Histogram over the rows satisfying ``where``, with empty buckets filled across
    ``bounds``.  Bounds only add buckets; data outside them keeps its buckets."""
    if where is not None:
        docs = docs.where(where)
    counts = _bucket_counts(docs, col, interval).cache()
    lo, hi = counts.agg(F.min("number"), F.max("number")).first()
    b_lo, b_hi = (int(float(b) // interval) for b in bounds)
    lo = b_lo if lo is None else min(lo, b_lo)
    hi = b_hi if hi is None else max(hi, b_hi)
    return _fill_buckets(counts, interval, lo, hi)


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def date_histogram(docs: DataFrame, col: str, unit: str = "month", name: str = "month") -> DataFrame:
    """Documents per calendar month (UTC), every month between the first and last included."""
    if unit != "month":
        raise ValueError("only calendar months are supported")
    month = F.trunc(utc_date(F.col(col)), "month")
    counts = (docs.where(F.col(col).isNotNull()).groupBy(month.alias(name))
              .agg(F.count(F.lit(1)).alias("doc_count")).cache())
    lo, hi = counts.agg(F.min(name), F.max(name)).first()
    spark = docs.sparkSession
    if lo is None:
        return counts
    n = (hi.year - lo.year) * 12 + (hi.month - lo.month) + 1
    grid = spark.range(0, n).select(F.add_months(F.lit(lo), F.col("id").cast("int")).alias(name))
    return (grid.join(counts, name, "left")
            .select(name, F.coalesce("doc_count", F.lit(0)).cast("bigint").alias("doc_count")))

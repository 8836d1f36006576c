"""Projections, predicates, joins, sorts and ranks.

These are thin on purpose: each is one declarative DataFrame step so Catalyst can push
filters into the Parquet scan and prune columns.  The only non-trivial pieces are

* ``broadcast_if_small`` - broadcast a join side only after proving it is small;
* ``global_rank`` - an exact 1..N position over a total order without funnelling all
  rows through one task (range-partitioned sort, per-partition counts, offsets);
* ``top_k`` - a bounded ranked page (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import use_checkpoint_dir

# Row bound below which a dimension may be broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


# --------------------------------------------------------------------------- projections


def filter_range(df: DataFrame, col: str, gte=None, lte=None) -> DataFrame:
    """Inclusive numeric range; either bound may be omitted.  Null never matches."""
    cond = F.lit(True)
    if gte is not None:
        cond = cond & (F.col(col) >= F.lit(gte))
    if lte is not None:
        cond = cond & (F.col(col) <= F.lit(lte))
    return df.where(F.coalesce(cond, F.lit(False)))


# --------------------------------------------------------------------- document predicates
# A predicate on an array column holds when any element matches; a missing value is false.


def _any_element(col: str, pred) -> Column:
    c = F.col(col)
    return F.coalesce(F.exists(c, lambda x: F.coalesce(pred(x), F.lit(False))), F.lit(False))


def is_array(df: DataFrame, col: str) -> bool:
    return df.schema[col].dataType.typeName() == "array"


def filter_keyword(df: DataFrame, col: str, value: str) -> DataFrame:
    """Whole-value, case-sensitive equality on a keyword field (any element of an array)."""
    if is_array(df, col):
        return df.where(_any_element(col, lambda x: x == F.lit(value)))
    return df.where(F.coalesce(F.col(col) == F.lit(value), F.lit(False)))


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Whole value starts with ``prefix`` (case-sensitive)."""
    if is_array(df, col):
        return df.where(_any_element(col, lambda x: x.startswith(prefix)))
    return df.where(F.coalesce(F.col(col).startswith(prefix), F.lit(False)))


def wildcard_to_like(pattern: str) -> str:
    """Translate ``*`` / ``?`` wildcards to a SQL LIKE pattern, escaping LIKE's own specials."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in ("%", "_", "\\"):
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def filter_wildcard(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """``*`` is any run of characters, ``?`` exactly one; matched against the whole value."""
    like = wildcard_to_like(pattern)
    if is_array(df, col):
        return df.where(_any_element(col, lambda x: x.like(like)))
    return df.where(F.coalesce(F.col(col).like(like), F.lit(False)))


def anchored(pattern: str) -> str:
    """Anchor a regular expression so that it must match the entire value."""
    return r"\A(?:" + pattern + r")\z"


def filter_regexp(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Regular expression over the whole value (not a substring search)."""
    rx = anchored(pattern)
    if is_array(df, col):
        return df.where(_any_element(col, lambda x: x.rlike(rx)))
    return df.where(F.coalesce(F.col(col).rlike(rx), F.lit(False)))


def filter_exists(df: DataFrame, col: str) -> DataFrame:
    """The field holds a value: non-null scalar, or an array with a non-null element."""
    if is_array(df, col):
        return df.where(_any_element(col, lambda x: x.isNotNull()))
    return df.where(F.col(col).isNotNull())


def filter_date_range(df: DataFrame, col: str, gte: str | None = None, lte: str | None = None,
                      fmt: str = "yyyy/MM/dd", value_fmt: str = "yyyy/MM/dd") -> DataFrame:
    """Inclusive date range.  Bounds are parsed with ``fmt``; text values with ``value_fmt``.

    Values that do not fit ``value_fmt`` (and nulls) never match.
    """
    c = F.col(col)
    value = c if df.schema[col].dataType.typeName() == "date" else strict_date(c, value_fmt)
    cond = F.lit(True)
    if gte is not None:
        cond = cond & (value >= F.to_date(F.lit(gte), fmt))
    if lte is not None:
        cond = cond & (value <= F.to_date(F.lit(lte), fmt))
    return df.where(F.coalesce(cond, F.lit(False)))


def strict_date(c: Column, fmt: str) -> Column:
    """Parse text as a date with ``fmt``; anything that does not fit exactly gives null."""
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    # Re-format and compare, so lenient parses (e.g. a one-digit month) are rejected.
    ok = F.date_format(parsed, fmt) == c
    return F.when(ok, F.to_date(parsed))


def match_all(df: DataFrame, key: str, size: int = 10) -> DataFrame:
    """Every document with constant score 1.0; the first ``size`` by key, ranked."""
    return top_k(df.select(key, F.lit(1.0).alias("score")), [F.col(key).asc()], size)


def get_by_ids(df: DataFrame, key: str, ids: Sequence) -> DataFrame:
    """Fetch rows by a list of ids; unknown ids give nothing and repeats give one row."""
    wanted = sorted({i for i in ids if i is not None})
    return df.where(F.col(key).isin(wanted))


def spread(df: DataFrame, factor: int = 2) -> DataFrame:
    """Spread a frame read as few partitions over the cluster before a step that multiplies
    its rows (tokenizing, exploding, pairing); frames already split finely pass unchanged."""
    target = df.sparkSession.sparkContext.defaultParallelism * factor
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


# ---------------------------------------------------------------------------------- joins


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       known_small: bool = False) -> DataFrame:
    """Hint a broadcast only when the side is proven small; otherwise let the planner
    (sort-merge join with adaptive skew splitting) decide."""
    if known_small or fits(df, max_rows):
        return F.broadcast(df)
    return df


def broadcast_lookup(df: DataFrame, dim: DataFrame, key: str, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add columns of a small dictionary; a missing id gives nulls (left join)."""
    return df.join(broadcast_if_small(dim, max_rows), key, "left")


# ------------------------------------------------------------------------- sorts and ranks


def sort_by(df: DataFrame, keys) -> DataFrame:
    """Total order on one or more keys (pass ``Column.desc()`` for descending)."""
    return df.orderBy(*_cols(keys))


def top_k(df: DataFrame, order, k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1..k in ``rank_col``.

    ``orderBy().limit()`` plans as a distributed top-k; the numbering then runs over at
    most ``k`` rows.
    """
    order = _cols(order)
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))


def ranked_within(df: DataFrame, group, order, k: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Number rows 1.. within each group under ``order``; keep the first ``k`` if given.

    With a ``k`` the planner inserts a partial per-group limit before the shuffle, so a hot
    group does not carry all of its rows to one task.
    """
    w = Window.partitionBy(*_cols(group)).orderBy(*_cols(order))
    out = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(rank_col) <= k)
    return out


def global_rank(df: DataFrame, order, rank_col: str = "position") -> DataFrame:
    """Exact 1..N position of every row under a total ``order``, computed in parallel.

    1. Range-partition and sort by ``order`` (the sampler splits heavy keys over several
       partitions), tag rows with ``monotonically_increasing_id`` (partition id in the high
       bits, row index within the partition in the low 33 bits) and checkpoint the result to
       the shared checkpoint folder, so the numbering is fixed even if tasks rerun.
    2. Count rows per partition (one row per partition), turn counts into offsets.
    3. position = offset of the partition + index within it + 1.
    """
    use_checkpoint_dir(df.sparkSession)
    order = _cols(order)
    tagged = (df.orderBy(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    tagged = tagged.withColumn("_pid", F.shiftright(F.col("_mid"), 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    # One row per partition: the offsets table is bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), "_pid")
    pos = F.col("_off") + F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)) + F.lit(1)
    return out.withColumn(rank_col, pos).drop("_mid", "_pid", "_off")

"""Train/test splits of a ratings table by position: per-user holdout and k contiguous folds.

Positions are exact 1-based ranks under a total order.  They are computed without a
window over a whole user (or the whole table) in one task: rows are range-partitioned and
sorted by (group, order), tagged with their place inside the sorted partition, and
checkpointed; per (partition, group) counts then give each group's offset in each
partition.  A user holding a third of all rows is thus ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.relational import _cols
from tributary.session import use_checkpoint_dir


def group_rank(df: DataFrame, group: list[str], order, rank_col: str = "position") -> DataFrame:
    """Exact 1-based position of each row within its group under ``order``."""
    use_checkpoint_dir(df.sparkSession)
    order = _cols(order)
    tagged = (df.orderBy(*[F.col(g) for g in group], *order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True)
              .withColumn("_pid", F.shiftright("_mid", 33)))
    # One row per (partition, group present in it): bounded by partitions + groups.
    parts = tagged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    out = tagged.join(parts, ["_pid", *group])
    pos = F.col("_off") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return out.withColumn(rank_col, pos.cast("int")).drop("_mid", "_pid", "_first", "_off")


def holdout_per_user(df: DataFrame, user: str, order, start: int = 1, stop: int = 10,
                     max_test: int = 0) -> DataFrame:
    """Rows ``start..stop`` (1-based, inclusive) of each user are ``test``, the rest ``base``.

    ``max_test`` > 0 caps the number of test rows overall, taking them in (position, user)
    order; 0 or less means no cap.
    """
    ranked = group_rank(df, [user], order, "position")
    in_range = (F.col("position") >= start) & (F.col("position") <= stop)
    if max_test and max_test > 0:
        from tributary.operators.relational import global_rank

        cand = ranked.where(in_range)
        capped = global_rank(cand, [F.col("position"), F.col(user)] + _cols(order), "_g")
        test = capped.where(F.col("_g") <= max_test).drop("_g").withColumn("split", F.lit("test"))
        base = ranked.join(test.select(*ranked.columns), ranked.columns, "left_anti").withColumn("split", F.lit("base"))
        return test.unionByName(base)
    return ranked.withColumn("split", F.when(in_range, F.lit("test")).otherwise(F.lit("base")))


def kfold_split(df: DataFrame, order, k: int = 5) -> DataFrame:
    """k contiguous, disjoint folds numbered 1..k under ``order``; the first N mod k folds
    hold one row more than the others."""
    from tributary.operators.relational import global_rank

    ranked = global_rank(df, order, "_pos")
    n = ranked.count()
    q, r = divmod(n, k)
    pos = F.col("_pos")
    big = F.lit(r * (q + 1))
    fold = F.when(pos <= big, F.floor((pos - 1) / F.lit(q + 1)) + 1).otherwise(
        F.lit(r) + F.floor((pos - 1 - big) / F.lit(max(q, 1))) + 1)
    return ranked.withColumn("fold", fold.cast("int")).drop("_pos")

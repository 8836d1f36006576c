"""Rating jobs: item similarity, similar titles, ALS recommendations and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import recommend as rec
from tributary.operators import splits
from tributary.session import read_table, work_dir
from tributary.sources.sinks import replace_table_as

ALS_RANK, ALS_ITERATIONS, ALS_REG, ALS_SEED = 10, 6, 0.01, 42
SIMILAR_ITEM, MIN_SCORE, MIN_PAIRS, TOP_K = 1, 0.97, 50, 10
HOLDOUT_ORDER = ["ts", "item_id", "rating"]
KFOLD_ORDER = ["user_id", "item_id", "ts", "rating"]

_CO = """WITH r AS (SELECT user_id, item_id, CAST(rating AS DOUBLE) AS rating FROM ratings),
pairs AS (SELECT a.item_id AS item1, b.item_id AS item2, a.rating AS x, b.rating AS y
          FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id < b.item_id),
sims AS (SELECT item1, item2,
           CASE WHEN sqrt(sum(x * x)) * sqrt(sum(y * y)) = 0 THEN 0.0
                ELSE sum(x * y) / (sqrt(sum(x * x)) * sqrt(sum(y * y))) END AS score,
           count(*) AS pairs FROM pairs GROUP BY item1, item2)"""

ITEM_PAIR_SIMILARITY_SQL = _CO + "\nSELECT item1, item2, score, pairs FROM sims"

SIMILAR_TITLES_SQL = _CO + f""",
mine AS (SELECT CASE WHEN item1 = {SIMILAR_ITEM} THEN item2 ELSE item1 END AS similar_item, score, pairs
         FROM sims WHERE (item1 = {SIMILAR_ITEM} OR item2 = {SIMILAR_ITEM})
           AND score > {MIN_SCORE} AND pairs > {MIN_PAIRS}),
top AS (SELECT CAST(row_number() OVER (ORDER BY score DESC, pairs DESC, similar_item) AS INTEGER) AS rank,
               similar_item, score, pairs FROM mine ORDER BY rank LIMIT {TOP_K})
SELECT top.rank, top.similar_item, t.title, top.score, top.pairs
FROM top LEFT JOIN titles t ON t.item_id = top.similar_item
"""

SIMILAR_TITLES_ALL_SQL = _CO + f""",
kept AS (SELECT * FROM sims WHERE score > {MIN_SCORE} AND pairs > {MIN_PAIRS}),
sym AS (SELECT item1 AS item_id, item2 AS similar_item, score, pairs FROM kept
         UNION ALL SELECT item2, item1, score, pairs FROM kept),
ranked AS (SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, pairs DESC,
           similar_item) AS INTEGER) AS rank, similar_item, score, pairs FROM sym)
SELECT * FROM ranked WHERE rank <= {TOP_K}
"""

RATINGS_HOLDOUT_SPLIT_SQL = """
SELECT user_id, item_id, rating, ts, position, CASE WHEN position BETWEEN 1 AND 10 THEN 'test' ELSE 'base' END AS split
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id, rating) AS INTEGER) AS position
      FROM ratings)
"""

RATINGS_KFOLD_SPLIT_SQL = """
WITH p AS (SELECT *, row_number() OVER (ORDER BY user_id, item_id, ts, rating) AS pos, count(*) OVER () AS n FROM ratings),
q AS (SELECT *, n // 5 AS q, n % 5 AS r FROM p)
SELECT user_id, item_id, rating, ts,
  CAST(CASE WHEN pos <= r * (q + 1) THEN (pos - 1) // (q + 1) + 1
            ELSE r + (pos - 1 - r * (q + 1)) // q + 1 END AS INTEGER) AS fold
FROM q
"""


def _ratings(spark, data_dir):
    return read_table(spark, data_dir, "ratings")


def pair_table(spark: SparkSession, data_dir: str, **limits: float) -> DataFrame:
    """The similarity of every co-rated item pair, or of those above ``min_score`` and ``min_pairs``."""
    return rec.item_cosine_similarity(_ratings(spark, data_dir).select("user_id", "item_id", "rating", "ts"), **limits)


def item_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of every co-rated item pair, written as a table for further jobs."""
    return replace_table_as(spark, "item_pairs", pair_table(spark, data_dir), f"{work_dir(spark, 'pairs')}/item_pairs")


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten items most similar to item 1 above the score and co-rating limits, with titles."""
    sims = rec.item_similarity_for(_ratings(spark, data_dir), SIMILAR_ITEM)
    out = rec.similar_items(sims, read_table(spark, data_dir, "titles"), MIN_SCORE, MIN_PAIRS, TOP_K)
    return out.select("rank", "similar_item", "title", "score", "pairs")


def similar_titles_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item's ten most similar items above the limits."""
    return rec.similar_items_all(pair_table(spark, data_dir, min_score=MIN_SCORE, min_pairs=MIN_PAIRS), MIN_SCORE, MIN_PAIRS, TOP_K)


USER_RATING_HISTORY_SQL = """
SELECT r.item_id, r.user_id, r.rating, r.ts, t.title FROM ratings r LEFT JOIN titles t ON t.item_id = r.item_id
WHERE r.user_id = 1
"""


def user_rating_history(spark: SparkSession, data_dir: str, user: int = 1) -> DataFrame:
    """One user's ratings with their titles (null for unknown items)."""
    return rec.user_history(_ratings(spark, data_dir), read_table(spark, data_dir, "titles"), user).select(
        "item_id", "user_id", "rating", "ts", "title")


def _model(ratings: DataFrame):
    """ALS with the fixed settings."""
    return rec.als_train(ratings, ALS_RANK, ALS_ITERATIONS, ALS_REG, ALS_SEED)


def als_recommend_titles(spark: SparkSession, data_dir: str, user: int = 1) -> DataFrame:
    """User 1's ten best predicted titles from ALS trained on all ratings; the user's own
    ratings with titles are written next to them."""
    ratings = _ratings(spark, data_dir)
    titles = read_table(spark, data_dir, "titles")
    out = work_dir(spark, "als")
    rec.user_history(ratings, titles, user).write.mode("overwrite").parquet(f"{out}/history")
    model = _model(ratings)
    users = spark.createDataFrame([(user,)], "user_id long")
    recs = rec.als_recommend(model, users, TOP_K)
    named = recs.join(titles.select("item_id", "title"), "item_id", "left")
    return named.select("user_id", "rank", "item_id", "title", "prediction")


def als_recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten predicted items for every user."""
    return rec.als_recommend_all(_model(_ratings(spark, data_dir)), TOP_K)


def ratings_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first ten ratings (by time, item, rating) are test; the rest base."""
    out = splits.holdout_per_user(_ratings(spark, data_dir), "user_id", HOLDOUT_ORDER, 1, 10, 0)
    return out.select("user_id", "item_id", "rating", "ts", "position", "split")


def ratings_kfold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five contiguous equal folds of all ratings ordered by user, item, time and rating."""
    return splits.kfold_split(_ratings(spark, data_dir), KFOLD_ORDER, 5).select(
        "user_id", "item_id", "rating", "ts", "fold")


def held_out_rows(test: DataFrame, base: DataFrame) -> DataFrame:
    """The test rows whose user and item both occur in the base."""
    return (test.join(base.select("user_id").distinct(), "user_id", "left_semi")
            .join(base.select("item_id").distinct(), "item_id", "left_semi"))


def als_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on each user's ratings after the first ten and measure error on those ten, and on the
    base rows that the model was trained on."""
    split = splits.holdout_per_user(_ratings(spark, data_dir), "user_id", HOLDOUT_ORDER, 1, 10, 0)
    split = split.checkpoint(eager=True)
    base = split.where(F.col("split") == "base")
    test = split.where(F.col("split") == "test")
    model = _model(base)
    mean = base.agg(F.avg(F.col("rating").cast("double"))).first()[0]
    known = held_out_rows(test, base)
    scored = rec.rmse(model, known)
    trained = rec.rmse(model, base).select(F.col("rmse").alias("base_rmse"))
    baseline = known.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2))).alias("baseline_rmse"))
    counts = test.agg(F.count(F.lit(1)).alias("test_rows"))
    one = F.lit(1).alias("_k")
    return (counts.select("*", one).join(scored.select("*", one), "_k", "left")
            .join(baseline.select("*", one), "_k", "left").join(trained.select("*", one), "_k", "left")
            .select("test_rows", "scored_rows", "rmse", "baseline_rmse", "base_rmse"))


def choose_regularization(ratings: DataFrame, model_path: str, choices: tuple[float, ...] = (0.01, 0.03, 0.1, 0.3), held: int = 10) -> DataFrame:
    """Compare regularizations by their error on two disjoint test sets; train and save the best model.

    The first ``held`` ratings of every user are test set a, the next ``held`` test set b; each is
    predicted from all other ratings.  The model saved at ``model_path`` learns from all ratings.
    """
    spark = ratings.sparkSession
    ranked = splits.group_rank(ratings, ["user_id"], HOLDOUT_ORDER, "position").checkpoint(eager=True)
    found = {reg: [] for reg in choices}
    for first in (1, held + 1):
        tested = F.col("position").between(first, first + held - 1)
        base = ranked.where(~tested)
        known = held_out_rows(ranked.where(tested), base).checkpoint(eager=True)
        for reg in choices:
            found[reg].append(rec.rmse(rec.als_train(base, ALS_RANK, ALS_ITERATIONS, reg, ALS_SEED), known).first())
    means = {reg: (a["rmse"] + b["rmse"]) / 2 for reg, (a, b) in found.items() if a["scored_rows"] and b["scored_rows"]}
    best = min(means or choices, key=lambda reg: (means.get(reg, 0.0), reg))
    rec.als_train(ratings, ALS_RANK, ALS_ITERATIONS, best, ALS_SEED).save(model_path)
    rows = [(reg, a["scored_rows"], b["scored_rows"], a["rmse"], b["rmse"], means.get(reg), reg == best) for reg, (a, b) in found.items()]
    return spark.createDataFrame(rows, "regularization double, scored_a long, scored_b long, rmse_a double, rmse_b double, mean_rmse double, chosen boolean")


def als_choose_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-out errors of four regularizations; the best one trains the final model."""
    return choose_regularization(_ratings(spark, data_dir), f"{work_dir(spark, 'als')}/model")


RECOMMEND_UNRATED_TITLES_SQL = _CO + f""",
near AS (SELECT item1, item2, score FROM sims WHERE score > {MIN_SCORE} AND pairs > {MIN_PAIRS}
         UNION ALL SELECT item2, item1, score FROM sims WHERE score > {MIN_SCORE} AND pairs > {MIN_PAIRS}),
latest AS (SELECT user_id, item_id, arg_max(rating, (ts, rating)) AS rating FROM ratings GROUP BY ALL),
found AS (SELECT l.user_id, n.item2 AS item_id, round(sum(n.score * l.rating) / sum(n.score), 6) AS prediction, count(*) AS based_on
          FROM latest l JOIN near n ON n.item1 = l.item_id GROUP BY ALL),
ranked AS (SELECT f.*, CAST(row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, based_on DESC, item_id) AS INTEGER) AS rank
           FROM found f ANTI JOIN latest USING (user_id, item_id))
SELECT user_id, rank, item_id, title, prediction, based_on FROM ranked LEFT JOIN titles USING (item_id) WHERE rank <= {TOP_K}
"""


def recommend_unrated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten titles for every user that they have not rated, from their ratings of similar titles."""
    ratings = _ratings(spark, data_dir)
    near = pair_table(spark, data_dir, min_score=MIN_SCORE, min_pairs=MIN_PAIRS)
    found = rec.recommend_unrated(ratings, near, MIN_SCORE, MIN_PAIRS, TOP_K)
    named = found.join(read_table(spark, data_dir, "titles").select("item_id", "title"), "item_id", "left")
    return named.select("user_id", "rank", "item_id", "title", "prediction", "based_on")

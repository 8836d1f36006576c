"""Hourly traffic, published snapshots, archived spool files, export reports, and the choice of a model."""

import os
import random

import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from tributary.functions.logs import size_of, status_of
from tributary.operators import recommend as rec
from tributary.plans import recommend, warehouse


def log_line(time, status=200, size="10"):
    return f'1.2.3.4 - - [{time}] "GET /x HTTP/1.1" {status} {size}'


def test_numbers_missing_from_a_log_line_are_null(spark):
    """Made-up lines: complete, without a size, with numbers too large or written with zeros, cut off, empty, and missing."""
    lines = {'a "GET /" 200 15': (200, 15), 'a "GET /" 304 -': (304, None), 'a "GET /" 200 99999999999': (200, None), 'a "GET /" 007 0012': (7, 12),
             "cut off": (None, None), "": (None, None), None: (None, None)}
    rows = spark.createDataFrame([(line,) for line in lines], "value string").select("value", status_of(F.col("value")), size_of(F.col("value")))
    assert {row[0]: tuple(row[1:]) for row in rows.collect()} == lines


def test_exports_hold_every_summary_row(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    report = warehouse.warehouse_export_files(spark, data)
    rows = {r.export_name: r.n for r in report.groupBy("export_name").agg(F.sum("row_count").alias("n")).collect()}
    assert rows == {name: getattr(warehouse, name)(spark, data).count() for name in warehouse.EXPORTS}
    assert report.where("largest_bytes > 96 * 1024 * 1024 OR largest_bytes > total_bytes OR files < 1").count() == 0


def test_regularization_with_the_least_error_trains_the_saved_model(spark, tmp_path):
    draw = random.Random(2)
    rows = [(u, i, draw.randrange(1, 6), t) for u in range(25) for t, i in enumerate(draw.sample(range(40), 30))]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating int, ts long")
    path = str(tmp_path / "model")
    found = recommend.choose_regularization(ratings, path, choices=(0.01, 0.3)).collect()
    assert len({(r.scored_a, r.scored_b) for r in found}) == 1 and 0 < found[0].scored_a <= 250
    assert [r.regularization for r in found if r.chosen] == [min(found, key=lambda r: r.mean_rmse).regularization]
    assert ALSModel.load(path).userFactors.count() == 25


def test_model_fits_its_own_rows_better(spark, sf):
    found = recommend.als_holdout_rmse(spark, sf).first()
    assert found.base_rmse < found.rmse and found.base_rmse < found.baseline_rmse


def test_recommendations_are_ranked_with_titles(spark, sf):
    mine = recommend.als_recommend_titles(spark, sf).orderBy("rank").collect()
    everyone = recommend.als_recommend_all_users(spark, sf).where("user_id = 1").orderBy("rank").collect()
    assert [r.item_id for r in mine] == [r.item_id for r in everyone] and [r["rank"] for r in mine] == list(range(1, 11))
    assert [r.prediction for r in mine] == sorted((r.prediction for r in mine), reverse=True)


def test_factorization_takes_ids_of_any_size(spark, tmp_path):
    draw = random.Random(4)
    far = 10 ** 12
    rows = [(far + u, i - far, draw.randrange(1, 6), t) for u in range(25) for t, i in enumerate(draw.sample(range(40), 30))]
    ratings = spark.createDataFrame(rows, "user_id long, item_id long, rating int, ts long")
    model = rec.als_train(ratings)
    assert rec.rmse(model, ratings).first().scored_rows == len(rows)
    everyone = rec.als_recommend_all(model, 5).collect()
    assert len(everyone) == 125 and {r.user_id for r in everyone} == {r[0] for r in rows} and {r.item_id for r in everyone} <= {r[1] for r in rows}
    mine = rec.als_recommend(model, spark.createDataFrame([(far,), (3,)], "user_id long"), 5).collect()
    assert sorted(mine) == sorted(r for r in everyone if r.user_id == far)
    path = str(tmp_path / "model")
    assert sum(r.chosen for r in recommend.choose_regularization(ratings, path, choices=(0.01, 0.3)).collect()) == 1
    assert spark.read.parquet(f"{path}/user_ids").count() == ALSModel.load(path).userFactors.count() == 25


def ratings_from(spark, folder, first: int) -> str:
    """Write ratings and titles whose user and item ids start at ``first``."""
    draw = random.Random(6)
    rows = [(first + u, first + i, draw.randrange(1, 6), t) for u in range(25) for t, i in enumerate(draw.sample(range(40), 30))]
    spark.createDataFrame(rows, "user_id long, item_id long, rating int, ts long").write.parquet(f"{folder}/ratings.parquet")
    titles = [(first + i, f"Title {i}") for i in range(39)]
    spark.createDataFrame(titles, "item_id long, title string").write.parquet(f"{folder}/titles.parquet")
    return str(folder)


def test_titles_are_recommended_alike_under_ids_of_any_size(spark, tmp_path):
    found = []
    for first in (1, 10 ** 12):
        rows = recommend.als_recommend_titles(spark, ratings_from(spark, tmp_path / str(first), first), first).orderBy("rank").collect()
        assert [(r.user_id, r["rank"]) for r in rows] == [(first, n) for n in range(1, 11)]
        assert all(r.title == (f"Title {r.item_id - first}" if r.item_id - first < 39 else None) for r in rows)
        found.append({r.item_id - first: r.prediction for r in rows})
    assert found[0] == pytest.approx(found[1], rel=1e-4) and len(found[0]) == 10


def test_held_out_errors_are_alike_under_ids_of_any_size(spark, tmp_path):
    small, large = (recommend.als_holdout_rmse(spark, ratings_from(spark, tmp_path / str(first), first)).first() for first in (1, 10 ** 12))
    assert (small.test_rows, small.scored_rows) == (large.test_rows, large.scored_rows) == (250, 250)
    assert small.asDict() == pytest.approx(large.asDict(), rel=1e-4)


@pytest.mark.parametrize("hot_rows", [7, 10_000])
def test_pairs_of_a_hot_user_are_exact(spark, hot_rows):
    """One user has most rows, repeated ones among them; chunks of any size give the same pairs."""
    draw = random.Random(9)
    rows = [(1, draw.randrange(30), draw.randrange(1, 6), t) for t in range(60)] + [(u, draw.randrange(30), 3, 0) for u in range(2, 6) for _ in range(4)]
    rows += rows[:5]
    found = rec.co_ratings(spark.createDataFrame(rows, "user_id long, item_id long, rating int, ts long"), hot_rows)
    expected = sorted((a[1], b[1], a[2], b[2]) for a in rows for b in rows if a[0] == b[0] and a[1] < b[1])
    assert sorted(map(tuple, found.collect())) == expected


def test_approximate_distinct_count_is_near_the_exact_one(spark, sf):
    from tributary.plans import orders

    exact = orders.order_salesmen_distinct(spark, sf).first()[0]
    assert abs(orders.order_salesmen_distinct_approx(spark, sf).first()[0] - exact) <= 0.1 * exact

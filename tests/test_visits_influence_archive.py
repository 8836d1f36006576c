"""Web visits, vertex influence, the post archive, profits and unrated titles."""

import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.oracle import assert_same_rows
from tributary.operators import graph as g
from tributary.operators import recommend as rec
from tributary.plans import feeds, recommend, traffic, warehouse

CASES = [(traffic.web_visits, traffic.WEB_VISITS_SQL), (warehouse.ssb_profit_report, warehouse.sql_text("profit_by_nation")),
         (feeds.stream_post_archive, feeds.STREAM_POST_ARCHIVE_SQL), (recommend.recommend_unrated_titles, recommend.RECOMMEND_UNRATED_TITLES_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data), data, sql)


def request(client, time, page="/", size="5"):
    return f'{client} - - [{time} +0000] "GET {page} HTTP/1.1" 200 {size}'


def test_visits_end_after_more_than_half_an_hour_of_silence(spark):
    """Log lines made up for this test: pauses of 30:00 and 30:01, late and resent lines, and lines without client or time."""
    lines = [request("a.b.c", "01/Mar/2024:23:45:00", "/in"), request("a.b.c", "02/Mar/2024:00:15:00", "/mid", "-"), request("a.b.c", "02/Mar/2024:00:45:01", "/next"),
             request("a.b.c", "01/Mar/2024:23:50:00", "/late"), request("a.b.c", "02/Mar/2024:00:45:01", "/next"), request("A.b.c", "02/Mar/2024:00:00:00"),
             request("", "02/Mar/2024:00:00:00"), "a.b.c - - broken", None]
    df = spark.createDataFrame([("x.log", i, v) for i, v in enumerate(lines)], "log_file string, line_no long, value string")
    found = sorted((r.client, str(r.visit_start)[8:], str(r.visit_end)[8:], r.requests, r.bytes, r.entry_page, r.exit_page) for r in traffic.group_visits(df).collect())
    assert found == [("A.b.c", "02 00:00:00", "02 00:00:00", 1, 5, "/", "/"), ("a.b.c", "01 23:45:00", "02 00:15:00", 3, 10, "/in", "/mid"),
                     ("a.b.c", "02 00:45:01", "02 00:45:01", 2, 10, "/next", "/next")]


def test_influence_solves_its_equations(spark):
    """Groups made up for this test, with repeated members, one hub, lone vertices and nulls."""
    draw = random.Random(6)
    rows = [(i, draw.randrange(12)) for i in range(40) for _ in range(draw.randrange(1, 5))] + [(i, 0) for i in range(25)] + [(99, 50), (None, 1), (3, None)]
    links = np.zeros((51, 51))
    for a in range(len(rows)):
        for b in range(len(rows)):
            if None not in rows[a] + rows[b] and rows[a][0] == rows[b][0] and rows[a][1] != rows[b][1]:
                links[rows[a][1], rows[b][1]] += 1
    shares = links / np.maximum(links.sum(axis=1, keepdims=True), 1)
    expected = np.linalg.solve(np.eye(51) - 0.85 * shares.T, np.full(51, 0.15))
    found = {r.vertex_id: r.influence for r in g.co_membership_influence(spark.createDataFrame(rows, "group long, vertex long")).collect()}
    assert set(found) == {*range(12), 50}
    assert all(found[v] == pytest.approx(expected[v], rel=1e-3) for v in found)
    assert g.co_membership_influence(spark.createDataFrame([], "group long, vertex long")).count() == 0


def test_predictions_are_weighted_means_of_latest_ratings(spark):
    ratings = spark.createDataFrame([(1, 10, 1, 5), (1, 10, 4, 6), (1, 11, 2, 1), (2, 13, 5, 1), (3, 12, 3, 1)], "user_id long, item_id long, rating int, ts long")
    sims = spark.createDataFrame([(10, 12, 0.98, 60), (11, 12, 0.99, 60), (10, 11, 1.0, 99), (12, 13, 0.99, 50), (13, 14, 0.97, 90)],
                                 "item1 long, item2 long, score double, pairs long")
    found = {(r.user_id, r.item_id): (r["rank"], r.prediction, r.based_on) for r in rec.recommend_unrated(ratings, sims).collect()}
    assert found == {(1, 12): (1, round((0.98 * 4 + 0.99 * 2) / 1.97, 6), 2), (3, 10): (1, 3.0, 1), (3, 11): (2, 3.0, 1)}


def shuffled_rows(plan) -> list[int]:
    """Rows written by each exchange of a plan that has run."""
    name = plan.nodeName()
    if name.startswith("AdaptiveSparkPlan"):
        return shuffled_rows(plan.executedPlan())
    if "QueryStage" in name:
        return shuffled_rows(plan.plan())
    own = [plan.metrics().apply("shuffleRecordsWritten").value()] if name == "Exchange" else []
    return own + [n for i in range(plan.children().size()) for n in shuffled_rows(plan.children().apply(i))]


def test_unrated_items_are_found_without_shuffling_every_candidate(spark, monkeypatch):
    """Ratings made up for this test, of items that are all similar to each other: tiles of any size give the rows of the plain definition."""
    draw = random.Random(8)
    first = 10 ** 12
    rows = [(first + u, first + i, draw.randrange(1, 6), draw.randrange(3)) for u in range(300) for i in draw.choices(range(60), k=10)]
    sims = {(first + i, first + j): draw.choice((0.98, 0.99, 1.0)) for i in range(60) for j in range(i + 1, 60)}
    own = {}
    for u, i, rating, ts in rows:
        mine = own.setdefault(u, {})
        mine[i] = max(mine.get(i, (ts, rating)), (ts, rating))
    expected = {}
    for u, mine in own.items():
        found = []
        for i in {first + i for i in range(60)} - set(mine):
            weights = {j: sims[min(i, j), max(i, j)] for j in mine}
            found.append((-round(sum(w * mine[j][1] for j, w in weights.items()) / sum(weights.values()), 6), -len(mine), i))
        expected |= {(u, rank): (i, -p, -n) for rank, (p, n, i) in enumerate(sorted(found)[:10], 1)}
    r = spark.createDataFrame(rows, "user_id long, item_id long, rating int, ts long")
    pairs = spark.createDataFrame([(i, j, s, 60) for (i, j), s in sims.items()], "item1 long, item2 long, score double, pairs long")
    out = rec.recommend_unrated(r, pairs)
    assert {(x.user_id, x["rank"]): (x.item_id, x.prediction, x.based_on) for x in out.collect()} == expected
    assert 0 < max(shuffled_rows(out._jdf.queryExecution().executedPlan())) <= len(rows) + 2 * len(sims)
    for name, value in (("TILE_TERMS", 50_000), ("BLOCK_SIMILAR", 1_000), ("STEP_TERMS", 100)):
        monkeypatch.setattr(rec, name, value)
    assert {(x.user_id, x["rank"]): (x.item_id, x.prediction, x.based_on) for x in rec.recommend_unrated(r, pairs).collect()} == expected


def test_many_items_with_the_best_prediction_are_not_all_put_in_order(monkeypatch):
    """Where most items tie, those based on the most ratings are picked out first; users with few or no candidates keep what they have."""
    items = range(100, 1100)
    similar = [(i, rated, 1.0) for i in items for rated in range(1 + i % 5)]
    rated = [(1, item, 5.0) for item in range(5)] + [(2, 0, 3.0), (2, 100, 1.0), (3, 7, 4.0)]
    rows = [(*r, True) for r in rated] + [(*s, False) for s in similar if s[0] < 1099]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["id", "item_id", "value", "is_user"])
    ordered, lexsort = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: ordered.append(len(keys[0])) or lexsort(keys))
    for k in (3, 2000):
        found = [tuple(row.values()) for out in rec._unrated_of_tile(iter([batch]), k) for row in out.to_pylist()]
        first = sorted((-(1 + i % 5), i) for i in items if i < 1099)[:k]
        second = [i for i in items if 100 < i < 1099][:k]
        assert found == [(1, i, 5.0, -n) for n, i in first] + [(2, i, 3.0, 1) for i in second]
        if k == 3:
            assert sum(ordered) < 1300

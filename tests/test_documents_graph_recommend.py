import json
import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tributary.operators import documents as docs
from tributary.operators import graph as g
from tributary.operators import recommend as rec
from tributary.operators import splits
from tributary.plans import products
from tributary.sources.files import adjacency_edges, adjacency_lines

FIELDS = {"name": "string", "in_stock": "int", "tags": "array<string>", "supplier_note": "string"}


def _changes(spark, rows):
    return spark.createDataFrame(rows, "seq long, batch_id string, op string, product_id long, doc string, "
                                       "field string, amount int")


def test_change_log_small_case(spark):
    base = spark.createDataFrame([(1, "Tuna", 4, None)], "product_id long, name string, in_stock int, tags array<string>")
    log = _changes(spark, [
        (1, "b", "patch", 1, '{"in_stock": 3}', None, None),
        (2, "b", "patch", 1, '{"tags": ["Fish"]}', None, None),
        (3, "b", "decrement", 1, None, "in_stock", None),
        (4, "b", "assign", 1, None, "in_stock", 10),
        (5, "b", "subtract", 1, None, "in_stock", 4),
    ])
    out = docs.apply_change_log(base, log, "product_id", FIELDS).first()
    assert (out.in_stock, out.tags) == (6, ["Fish"])
    log2 = log.unionByName(_changes(spark, [(6, "b", "index", 1, '{"name": "Tuna", "in_stock": 4}', None, None)]))
    out2 = docs.apply_change_log(base, log2, "product_id", FIELDS).first()
    assert (out2.in_stock, out2.tags, out2.name) == (4, None, "Tuna")


def test_change_log_odd_cases(spark):
    base = spark.createDataFrame([(1, "A", 5, None), (2, "B", None, None)],
                                 "product_id long, name string, in_stock int, tags array<string>")
    log = _changes(spark, [
        (1, "b", "delete", 1, None, None, None),
        (2, "b", "patch", 1, '{"name": "gone"}', None, None),         # on a deleted id: no effect
        (3, "b", "index", None, '{"name": "new"}', None, None),        # new id -3
        (4, "b", "decrement", 2, None, "in_stock", None),             # null stays null
        (5, "b", "patch", 2, '{"supplier_note": "x", "name": null}', None, None),
        (6, "b", "delete", 99, None, None, None),                     # unknown id
        (7, "b", "patch", 2, "{not json", None, None),                 # skipped
    ])
    valid, skipped = docs.split_change_log(log)
    assert [r.seq for r in skipped.collect()] == [7]
    out = {r.product_id: r for r in docs.apply_change_log(base, valid, "product_id", FIELDS).collect()}
    assert set(out) == {2, -3}
    assert out[2].in_stock is None and out[2].supplier_note == "x" and out[2].name is None
    assert out[-3].name == "new" and out[-3].in_stock is None


def _fold(products_df: pd.DataFrame, changes: pd.DataFrame) -> dict:
    """Apply the change log one change at a time (the brute-force answer)."""
    cols = list(products.CHANGED_FIELDS)
    state = {}
    for r in products_df.to_dict("records"):
        state[r["product_id"]] = {c: r.get(c) for c in cols}
    for c in changes.sort_values("seq").to_dict("records"):
        doc = None
        if c["doc"] is not None:
            try:
                doc = json.loads(c["doc"])
            except ValueError:
                continue
            if not isinstance(doc, dict):
                continue
        pid = c["product_id"]
        if c["op"] == "index":
            pid = -c["seq"] if pid is None or (isinstance(pid, float) and math.isnan(pid)) else pid
            state[int(pid)] = {k: doc.get(k) for k in cols}
            continue
        if pid is None or (isinstance(pid, float) and math.isnan(pid)) or int(pid) not in state:
            continue
        d = state[int(pid)]
        if c["op"] == "delete":
            del state[int(pid)]
        elif c["op"] == "patch":
            for k, v in doc.items():
                if k in d:
                    d[k] = v
        elif c["field"] in d:
            f = c["field"]
            if c["op"] == "assign":
                d[f] = c["amount"]
            elif d[f] is not None:
                d[f] = d[f] - (1 if c["op"] == "decrement" else c["amount"])
    return state


def test_change_log_against_sequential_fold(spark, sf):
    p = spark.read.parquet(f"{sf}/products.parquet")
    ch = spark.read.parquet(f"{sf}/product_changes.parquet")
    valid, _ = docs.split_change_log(ch)
    got = {r.product_id: r for r in docs.apply_change_log(p, valid, "product_id", products.CHANGED_FIELDS).collect()}
    expected = _fold(p.toPandas().astype(object).where(p.toPandas().notna(), None),
                     ch.toPandas().astype(object).where(ch.toPandas().notna(), None))
    assert set(got) == set(expected)
    for pid, want in expected.items():
        row = got[pid]
        for k in ("in_stock", "sold", "name", "supplier_note", "created", "is_active"):
            w = want[k]
            assert (None if w is None else w) == row[k] or (w is not None and row[k] is not None and float(w) == float(row[k])), (pid, k, w, row[k])
        if want["price"] is not None:
            assert row.price == pytest.approx(float(want["price"]), rel=1e-6)
        tags = want["tags"]
        assert (list(tags) if tags is not None else None) == (list(row.tags) if row.tags is not None else None)


def test_simple_document_changes(spark):
    base = spark.createDataFrame([(1, "a", 4), (2, "b", 5)], "id long, name string, stock int")
    new = spark.createDataFrame([(2, "B", 9), (3, "c", 1)], "id long, name string, stock int")
    up = {r.id: (r.name, r.stock) for r in docs.upsert_documents(base, new, "id").collect()}
    assert up == {1: ("a", 4), 2: ("B", 9), 3: ("c", 1)}
    ids = spark.createDataFrame([(2,), (2,), (7,)], "id long")
    assert [r.id for r in docs.get_documents(base, ids, "id").collect()] == [2]
    assert [r.id for r in docs.delete_documents(base, ids, "id").collect()] == [1]
    upd = docs.update_with_expression(base, F.col("id") == 1, {"stock": F.col("stock") - 1})
    assert {r.id: r.stock for r in upd.collect()} == {1: 3, 2: 5}
    patches = spark.createDataFrame([(1, ["note"], "hello")], "id long, fields array<string>, note string")
    pat = {r.id: r.note for r in docs.add_document_field(base, patches, "id").collect()}
    assert pat == {1: "hello", 2: None}
    ins = docs.insert_documents(base, spark.createDataFrame([("b1", 1, "z", 0)], "batch_id string, seq long, name string, stock int"), "id")
    assert ins.count() == 3 and ins.where("name = 'z'").first().id is not None


# ---------------------------------------------------------------------------------- graph


def test_connection_counts_and_degrees(spark):
    lines = spark.createDataFrame([("1 2 3",), ("1 2",), ("2 3",), ("4",)], "value string")
    conn = {r.vertex_id: r.connections for r in g.connection_counts(adjacency_lines(lines)).collect()}
    assert conn == {1: 3, 2: 1, 4: 0}
    deg = {r.vertex_id: r.degree for r in g.edge_degrees(adjacency_edges(lines)).collect()}
    assert deg == {1: 3, 2: 3, 3: 2}


def test_bfs_hop_cap_and_direction(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(11)] + [(12, 0)], "src long, dst long")
    names = spark.createDataFrame([(i, f"v{i}") for i in range(13)], "vertex_id long, name string")
    hops = {r.vertex_id: r.hops for r in g.hop_distances(g.bfs_edges(edges, 0, 10), names).collect()}
    assert hops[10] == 10 and hops[11] is None and hops[12] is None and hops[0] == 0


def _members(seed=1):
    random.seed(seed)
    return [(random.randint(0, 30), random.randint(0, 25)) for _ in range(200)] + [(99, 5)] * 3 + [(100, 7)]


def test_co_membership_matches_explicit_pairs(spark):
    rows = _members()
    m = spark.createDataFrame(rows, "group long, vertex long")
    pairs = [(a[1], b[1]) for i, a in enumerate(rows) for j, b in enumerate(rows)
             if i != j and a[0] == b[0] and a[1] != b[1]]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    deg_pairs = {r.vertex_id: r.degree for r in g.edge_degrees(edges).collect()}
    deg_groups = {r.vertex_id: r.degree for r in g.co_membership_degrees(m).collect() if r.degree}
    assert deg_pairs == deg_groups
    root = min(v for _, v in rows)
    a = {r.vertex_id: r.hops for r in g.bfs_edges(edges, root, 10).collect()}
    b = {r.vertex_id: r.hops for r in g.bfs_co_membership(m, root, 10).collect()}
    assert a == b
    one = {r.vertex_id: r.hops for r in g.bfs_co_membership(m, root, 1).collect()}
    assert all(b[v] == h for v, h in one.items())


# ------------------------------------------------------------------------------ recommend

RATINGS = [(1, 10, 5, 0), (1, 20, 4, 0), (1, 30, 1, 0), (2, 10, 3, 0), (2, 20, 3, 0), (3, 10, 4, 0), (3, 30, 5, 0)]


@pytest.mark.parametrize("hot_rows", [50_000, 1])
def test_cosine_similarity(spark, hot_rows):
    r = spark.createDataFrame(RATINGS, "user_id long, item_id long, rating int, ts long")
    sims = {(x.item1, x.item2): (round(x.score, 6), x.pairs) for x in rec.item_cosine_similarity(r, hot_rows).collect()}
    assert sims == {(10, 20): (0.994692, 2), (10, 30): (0.765705, 2), (20, 30): (1.0, 1)}


def test_similarity_for_one_item_matches_all_pairs(spark, sf):
    r = spark.read.parquet(f"{sf}/ratings.parquet")
    one = {x.similar_item: (round(x.score, 9), x.pairs) for x in rec.item_similarity_for(r, 7).collect()}
    allp = rec.item_cosine_similarity(r).where("item1 = 7 or item2 = 7")
    full = {(x.item2 if x.item1 == 7 else x.item1): (round(x.score, 9), x.pairs) for x in allp.collect()}
    assert one == full


def test_holdout_with_cap(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), ("a", 4), ("b", 5)], "u string, o int")
    out = splits.holdout_per_user(df, "u", ["o"], 1, 2, max_test=3)
    assert sorted(r.o for r in out.where("split = 'test'").collect()) == [1, 2, 3]
    assert out.count() == 5


def test_kfold_sizes(spark):
    df = spark.range(23).withColumnRenamed("id", "k")
    folds = {r.fold: r["count"] for r in splits.kfold_split(df, ["k"], 5).groupBy("fold").count().collect()}
    assert folds == {1: 5, 2: 5, 3: 5, 4: 4, 5: 4}


def test_als_beats_the_mean_on_planted_low_rank_data(spark):
    random.seed(11)
    users = [[random.gauss(0, 1) for _ in range(2)] for _ in range(60)]
    items = [[random.gauss(0, 1) for _ in range(2)] for _ in range(40)]
    rows = []
    for u, uf in enumerate(users):
        for i in random.sample(range(40), 25):
            rows.append((u, i, 3 + uf[0] * items[i][0] + uf[1] * items[i][1], 0))
    r = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    model = rec.als_train(r, rank=2, iterations=10, reg=0.05)
    err = rec.rmse(model, r).first().rmse
    mean = sum(x[2] for x in rows) / len(rows)
    base = math.sqrt(sum((x[2] - mean) ** 2 for x in rows) / len(rows))
    assert err < base
    recs = rec.als_recommend(model, spark.createDataFrame([(0,), (1,)], "user_id long"), 5).collect()
    assert len(recs) == 10
    for u in (0, 1):
        preds = [x.prediction for x in sorted((x for x in recs if x.user_id == u), key=lambda x: x["rank"])]
        assert preds == sorted(preds, reverse=True) and len({x.item_id for x in recs if x.user_id == u}) == 5


def test_similarities_shuffle_ratings_and_not_their_pairs(spark, monkeypatch):
    """Tiles and steps of any size give the pairs of the plain definition, repeated rows included, after one shuffle."""
    draw = random.Random(5)
    rows = [(u, draw.randrange(25), draw.randrange(0, 6), t) for u in range(12) for t in range(30)]
    rows += rows[:20]
    expected = {}
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[1] < b[1]:
                sums = expected.setdefault((a[1], b[1]), [0, 0, 0, 0])
                for k, v in enumerate((a[2] * b[2], a[2] ** 2, b[2] ** 2, 1)):
                    sums[k] += v
    expected = {k: (round(xy / math.sqrt(xx * yy), 9) if xx * yy else 0.0, n) for k, (xy, xx, yy, n) in expected.items()}
    r = spark.createDataFrame(rows, "user_id long, item_id long, rating int, ts long")
    for tile_pairs in (300, 10 ** 6):
        sims = rec.item_cosine_similarity(r, tile_pairs)
        found = [((x.item1, x.item2), (round(x.score, 9), x.pairs)) for x in sims.collect()]
        assert len(found) == len(expected) and dict(found) == expected
        assert sims._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange ") == 1
    # Steps of a few pairs cut the ratings of one item apart.
    monkeypatch.setattr(rec, "STEP_PAIRS", 7)
    columns = list(zip(*[(u, i, x, True, True) for u, i, x, _ in rows]))
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["user_id", "item_id", "rating", "smaller", "larger"])
    found = [tuple(row.values()) for out in rec._tile_similarity(iter([batch])) for row in out.to_pylist()]
    assert {(i, j): (round(score, 9), n) for i, j, score, n in found} == expected and len(found) == len(expected)


def test_similarities_above_limits_from_compressed_ratings(spark, monkeypatch):
    """Limits leave out just the pairs at or below them, and a rating that goes to a tile takes less than a plain number."""
    draw = random.Random(6)
    rows = [(10 ** 12 + u, 10 ** 12 + int(draw.random() ** 2 * 40), draw.randrange(1, 6), t) for u in range(60) for t in range(40)]
    r = spark.createDataFrame(rows, "user_id long, item_id long, rating int, ts long")
    every = rec.item_cosine_similarity(r, 10_000).collect()
    expected = {tuple(x) for x in every if x.score > 0.85 and x.pairs > 50}
    assert 0 < len(expected) < len(every)
    assert {tuple(x) for x in rec.item_cosine_similarity(r, 10_000, min_score=0.85, min_pairs=50).collect()} == expected
    # Steps that hold few items, and steps that cut the ratings of one item apart.
    columns = list(zip(*[(u, i, x, True, True) for u, i, x, _ in rows]))
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["user_id", "item_id", "rating", "smaller", "larger"])
    for step in (5_000, 100):
        monkeypatch.setattr(rec, "STEP_PAIRS", step)
        found = [tuple(row.values()) for out in rec._tile_similarity(iter([batch]), 0.85, 50) for row in out.to_pylist()]
        assert len(found) == len(expected) and set(found) == expected
    many = pa.RecordBatch.from_pydict({"user_id": [10 ** 12 + n // 50 for n in range(50_000)], "item_id": [10 ** 12 + draw.randrange(5000) for _ in range(50_000)],
                                       "rating": [draw.randrange(1, 6) for _ in range(50_000)], "block": [n % 2 for n in range(50_000)]})
    pieces = [piece for out in rec._pieces(iter([many])) for piece in out["ratings"].to_pylist()]
    assert len(pieces) == 2 and sum(map(len, pieces)) < 8 * many.num_rows


def test_sums_of_pairs_do_not_depend_on_how_densely_items_are_rated(monkeypatch):
    """Few keys are summed up in place and scattered ones after a sort, with the same results."""
    keys = np.array([4, 1, 4, 9, 1, 4])
    values = [np.ones(6), np.arange(6.0)]
    expected = [[1, 4, 9], [2, 3, 1], [5, 7, 3]]
    assert [list(v) for v in rec._sums(keys, values, 10 ** 9)] == expected
    with monkeypatch.context() as m:
        m.setattr(np, "argsort", None)
        assert [list(v) for v in rec._sums(np.tile(keys, 2), [np.tile(v, 2) / 2 for v in values], 10)] == expected


def test_similarity_of_the_largest_ratings_missing_ratings_and_repeated_rows(spark):
    """Sums of squares may pass the range of a long; a missing rating counts as 0, and rows without a user or an item don't count."""
    top = 2 ** 31 - 1
    rows = [(u, i, top) for u in range(4) for i in (1, 2)] + [(9, 1, 3), (9, 3, None), (9, 3, None), (8, 4, 3), (8, 5, 4), (8, 5, 4), (None, 1, 5), (None, 2, 5), (8, None, 5)]
    r = spark.createDataFrame(rows, "user_id long, item_id long, rating int")
    found = {(x.item1, x.item2): (round(x.score, 9), x.pairs) for x in rec.item_cosine_similarity(r).collect()}
    assert found == {(1, 2): (1.0, 4), (1, 3): (0.0, 2), (4, 5): (1.0, 2)}


@pytest.mark.parametrize("first_id", [0, 10 ** 12])
def test_every_user_gets_the_items_with_the_best_predictions(spark, monkeypatch, first_id):
    """Blocks of any size give each user the best of all items, under the ids of the ratings."""
    for name, value in (("BLOCK_USERS", 9), ("BLOCK_ITEMS", 11), ("STEP_SCORES", 30)):
        monkeypatch.setattr(rec, name, value)
    draw = random.Random(7)
    rows = [(first_id + u, first_id + 100 + i, draw.randrange(1, 6), 0) for u in range(25) for i in draw.sample(range(30), 12)]
    model = rec.als_train(spark.createDataFrame(rows, "user_id long, item_id long, rating int, ts long"), rank=3, iterations=3)
    pairs = spark.createDataFrame([(u, i) for u in {r[0] for r in rows} for i in {r[1] for r in rows}], "user_id long, item_id long")
    numbers = {c: {x.id: x.number for x in ids.collect()} if ids else None for c, ids in (("user_id", model.users), ("item_id", model.items))}
    factors = {c: {x.id: x.features for x in f.collect()} for c, f in (("user_id", model.factors.userFactors), ("item_id", model.factors.itemFactors))}

    def of(column, known):
        return factors[column][numbers[column][known] if numbers[column] else known]

    expected = {}
    for u, i in pairs.collect():
        expected.setdefault(u, []).append((-sum(a * b for a, b in zip(of("user_id", u), of("item_id", i))), i))
    for recs in (rec.als_recommend_all(model, 5), rec.als_recommend(model, pairs.select("user_id"), 5)):
        found = {}
        for x in recs.orderBy("user_id", "rank").collect():
            found.setdefault(x.user_id, []).append((round(x.prediction, 4), x.item_id))
        assert found == {u: [(round(-p, 4), i) for p, i in sorted(best)[:5]] for u, best in expected.items()}

"""Quality ranking, hard negatives and importance resampling against brute-force versions and held-out rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm import hard_negatives, importance_resampling, preference_ranking, queries
from tributary.session import read_table

WORDS = "the river runs past old stone mills while children watch boats drift slowly under a grey morning sky".split()


def made_up_text(draw, good):
    """Invented prose for the tests; bad texts carry marks on every word."""
    words = [draw.choice(WORDS) for _ in range(draw.randrange(30, 80))]
    return " ".join(words if good else [w + draw.choice(("$$$", "###")) for w in words])


# ------------------------------------------------------------------------- quality ranking


def test_ranking_tells_held_out_texts_apart(spark):
    draw = random.Random(3)
    rows = [(i, made_up_text(draw, i % 4 > 0), int(i % 4 > 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(1, None), (None, 0), (99999, 1)], "doc_id long, quality int")
    ranking = preference_ranking.learn_from_labels(docs.where("doc_id < 200"), labels)
    scored = preference_ranking.score_quality(docs.where("doc_id >= 200"), ranking).collect()
    assert len(scored) == 200
    assert all(r["predicted"] == int(r["doc_id"] % 4 > 0) == int(r["score"] >= 0.3) for r in scored)


def test_held_out_labels_of_the_corpus(spark, sf):
    found = queries.quality_scores(spark, sf).where("held_out").join(read_table(spark, sf, "labels").where("quality IS NOT NULL"), "doc_id")
    right, total = found.agg(F.count_if(F.col("predicted") == F.col("quality")), F.count("*")).first()
    assert total > 50 and right >= 0.97 * total


def test_ranking_of_odd_texts(spark):
    """Null, empty and very long texts, repeated rows and clashing columns get a score like any other."""
    rows = [(None, None, "x"), (1, "", "x"), (1, "", "x"), (2, "word " * 200_000, None), (3, " \n ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    ranking = preference_ranking.learn_ranking(np.random.default_rng(1).random((50, len(preference_ranking.FEATURES))), np.arange(50) % 2 == 0)
    scored = preference_ranking.score_quality(docs, ranking).collect()
    assert len(scored) == 5 and all(0 <= r["score"] <= 1 for r in scored)
    assert len({r["score"] for r in scored if not (r["text"] or "").strip()}) == 1
    assert preference_ranking.score_quality(docs.limit(0), ranking).collect() == []


def test_ranking_without_preferences(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scored = preference_ranking.score_quality(docs, preference_ranking.learn_from_labels(docs, labels)).first()
    assert scored["score"] == pytest.approx(0.5) and scored["predicted"] == 1


def test_logistic_loss_is_least_at_the_weights():
    differences = np.random.default_rng(5).normal(0.3, 1, (300, 4))
    weights = preference_ranking.fit_differences(differences)

    def loss(w):
        return np.log1p(np.exp(-differences @ w)).sum() + preference_ranking.RIDGE * w @ w / 2

    assert all(loss(weights) < loss(weights + step) for step in np.concatenate([np.eye(4), -np.eye(4)]) * 0.01)


# -------------------------------------------------------------------------- hard negatives


@pytest.mark.parametrize("largest", [3, 300, 2 ** 20, 2 ** 28])
def test_packed_products_are_exact(largest):
    """Small numbers share a double, larger ones stand alone, and the largest use unbounded integers."""
    draw = np.random.default_rng(largest)
    left, right = (draw.integers(-largest, largest + 1, (n, 5)) for n in (4, 11))
    found = hard_negatives.packed_products(left.astype(float), right.astype(float), 5 * largest ** 2)
    assert (found == left @ right.T).all()


def negatives_by_brute_force(rows, anchors, positives=5, negatives=5):
    values = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    found = []
    for a in filter(anchors, values):
        label, own = values[a]
        ranked = sorted((-sum(x * y for x, y in zip(own, v)), i) for i, (_, v) in values.items())
        for p, i in [(-s, i) for s, i in ranked if values[i][0] == label and i != a][:positives]:
            fits = [(-s, k) for s, k in ranked if values[k][0] != label and 80 * p <= -100 * s <= 100 * p]
            found += [(a, i, rank, k, p, s) for rank, (s, k) in enumerate(fits[:negatives], 1)]
    return sorted(found)


def test_negatives_match_brute_force(spark, monkeypatch):
    """Many small blocks, ties, a label with most of the rows, one with a single row, and rows that take no part."""
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 60)
    draw = random.Random(4)
    rows = [(i, 0 if i % 3 else draw.randrange(1, 4), [draw.choice((-0.5, 0.1, 0.25, 0.3, 0.9)) for _ in range(3)]) for i in range(160)]
    rows.append((200, 9, [0.9, 0.9, 0.9]))
    odd = [(300, None, [0.9] * 3), (301, 1, None), (302, 1, [0.9, None, 0.9]), (303, 1, [float("nan")] * 3), (304, 1, [float("inf")] * 3),
           (None, 1, [0.9] * 3), rows[0], rows[10]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<double>").withColumn("rank", F.lit("x")).withColumn("cell", F.lit(1))
    mined = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    expected = negatives_by_brute_force(rows, lambda i: i % 10 == 0)
    assert len(expected) > 100
    assert sorted(map(tuple, mined.collect())) == expected


def test_negatives_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, label int, vector array<float>")
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect() == []


# ------------------------------------------------------------------- importance resampling


def features_by_brute_force(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 10000 for r in runs]


def test_resampling_matches_brute_force(spark):
    draw = random.Random(6)
    texts = [made_up_text(draw, i % 5 > 0) + " Ünïcode_4 x" * (i % 3) for i in range(300)] + [None, "", "too short", "long " * 50_000]
    target = [" ".join(WORDS[:12]), None, "", " ".join(WORDS[3:9])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("rank", F.lit("x")).withColumn("score", F.lit(1))
    drawn = importance_resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=10)

    found = [features_by_brute_force(t) for t in texts]
    corpus, wanted = Counter(b for _, f in found for b in f), Counter(b for t in target for b in features_by_brute_force(t)[1])
    total = (corpus.total() + 10000) / (wanted.total() + 10000)
    rows = []
    for i, (n_words, buckets) in enumerate(found):
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) / (corpus[b] + 1) * total)) for b in buckets)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, n_words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(able[:len(able) * 10 // 100], 1):
        row[5] = rank
    got = drawn.select("doc_id", "n_words", "n_features", "weight", "score", "rank").orderBy("doc_id").collect()
    assert [list(r) for r in got] == rows


def test_radix_places_sort_by_all_keys(spark, monkeypatch):
    """Ties, a value that most rows share, many blocks and digits: the order is that of a plain sort."""
    monkeypatch.setattr(importance_resampling, "DIGIT_BITS", 3)
    monkeypatch.setattr(importance_resampling, "BLOCK_BITS", 4)
    draw = random.Random(8)
    rows = [(7 if draw.random() < 0.6 else draw.randrange(70), draw.randrange(9)) for _ in range(500)]
    placed = importance_resampling.radix_places(spark.createDataFrame(rows, "a long, b long"), ["a", "b"]).orderBy("place").collect()
    assert [r["place"] for r in placed] == list(range(500))
    assert [(r["a"], r["b"]) for r in placed] == sorted(rows)


def test_resampling_odd_rows(spark):
    """Repeated rows are ranked one by one, null ids come last among ties, and empty tables stay empty."""
    docs = spark.createDataFrame([(5, "w " * 30)] * 3 + [(None, "w " * 30)] * 2, "doc_id long, text string")
    target = spark.createDataFrame([], "text string")
    drawn = importance_resampling.resample(docs, target, percent=100).collect()
    assert sorted(r["rank"] for r in drawn) == [1, 2, 3, 4, 5]
    assert importance_resampling.resample(docs.limit(0), target).collect() == []
    unranked = importance_resampling.resample(spark.createDataFrame([(1, None)], "doc_id long, text string"), target).first()
    assert (unranked["weight"], unranked["rank"]) == (0, None)


def test_corpus_jobs_on_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    n = read_table(spark, odd, "documents").count()
    assert queries.quality_scores(spark, odd).count() == queries.target_like_documents(spark, odd).count() == n
    rows = [(i, (label + 1) % 10 if i % 7 == 0 else label, v) for i, label, v in read_table(spark, odd, "embeddings").select("vec_id", "label", "embedding").dropna().collect()
            if all(x is not None and math.isfinite(x) for x in v)]
    assert sorted(map(tuple, queries.negatives_mined(spark, odd).collect())) == negatives_by_brute_force(rows, lambda i: i % 100 == 0)

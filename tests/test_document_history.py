"""Versions of documents under a change log."""

import os
import random

import pytest

from tributary.operators.documents import apply_change_log
from tributary.operators.history import document_history
from tributary.plans import products

FIELDS = {"name": "string", "in_stock": "int", "tags": "array<string>", "note": "string"}
LOG = "seq long, op string, product_id long, doc string, field string, amount int"


def test_versions_of_a_small_log(spark):
    base = spark.createDataFrame([(1, "A", 5, None), (2, "B", None, ["x"])], "product_id long, name string, in_stock int, tags array<string>")
    log = spark.createDataFrame([
        (1, "decrement", 1, None, "in_stock", None), (2, "patch", 1, '{"name": "A"}', None, None), (3, "subtract", 1, None, "in_stock", 0),
        (4, "delete", 1, None, None, None), (5, "patch", 1, '{"name": "gone"}', None, None), (6, "index", 1, '{"name": "A"}', None, None),
        (7, "patch", 2, '{"note": "n", "tags": null}', None, None), (8, "decrement", 2, None, "in_stock", None), (9, "index", None, '{"in_stock": 3.0}', None, None),
        (10, "delete", 99, None, None, None)], LOG)
    found = sorted(tuple(r) for r in document_history(base, log, "product_id", FIELDS).collect())
    assert found == [(-9, 1, 9, None, "index", None, 3, None, None),
                     (1, 1, None, 1, None, "A", 5, None, None), (1, 2, 1, 4, "decrement", "A", 4, None, None), (1, 3, 6, None, "index", "A", None, None, None),
                     (2, 1, None, 7, None, "B", None, ["x"], None), (2, 2, 7, None, "patch", "B", None, None, "n")]


def test_every_point_of_a_log_matches_the_collection_then(spark):
    """A random log made up for this test: what is valid after each change equals the log applied up to it."""
    draw = random.Random(4)
    base = spark.createDataFrame([(i, "N", i, None) for i in range(3)], "product_id long, name string, in_stock int, tags array<string>")
    rows = []
    for seq in range(1, 60):
        op = draw.choice(["index", "patch", "patch", "decrement", "assign", "subtract", "delete"])
        doc = draw.choice(['{"name": "M"}', '{"in_stock": 2}', '{"in_stock": null, "note": "k"}', '{"tags": ["a"]}']) if op in ("index", "patch") else None
        rows.append((seq, op, draw.randrange(4), doc, None if doc or op == "delete" else "in_stock", draw.choice([1, 2, None]) if op in ("assign", "subtract") else None))
    log = spark.createDataFrame(rows, LOG)
    versions = document_history(base, log, "product_id", FIELDS).collect()
    for seq in range(0, 60, 6):
        then = sorted(map(str, apply_change_log(base, log.where(f"seq <= {seq}"), "product_id", FIELDS).collect()))
        valid = [v for v in versions if (v.from_seq or 0) <= seq and (v.to_seq is None or v.to_seq > seq)]
        assert sorted(f"Row(product_id={v.product_id}, name={v.name!r}, in_stock={v.in_stock}, tags={v.tags}, note={v.note!r})" for v in valid) == then


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_last_versions_are_the_collection(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    history = products.product_history(spark, data).cache()
    last = history.where("to_seq IS NULL").drop("version", "from_seq", "to_seq", "op")
    applied = products.product_changes_apply(spark, data).select(last.columns)
    assert last.exceptAll(applied).count() == applied.exceptAll(last).count() == 0
    assert history.count() > last.count() > 0
    assert history.groupBy("product_id").agg({"version": "max", "*": "count"}).where("`max(version)` != `count(1)`").count() == 0

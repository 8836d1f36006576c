"""Properties: results do not depend on the partition count; upserts are idempotent;
folds are disjoint and complete; the gzip loader feeds typed, bucketed tables."""

import gzip
import os
import tempfile

from pyspark.sql import functions as F

from tributary.operators import documents as docs
from tributary.operators import splits
from tributary.plans import ratings, recommend, warehouse
from tributary.sources import warehouse as wsrc


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partition_count(spark, sf):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            out.append((_rows(ratings.item_counts_padded(spark, sf)),
                        _rows(recommend.ratings_kfold_split(spark, sf)),
                        _rows(recommend.similar_titles(spark, sf))))
        assert out[0] == out[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_upsert_is_idempotent(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    new = spark.createDataFrame([(2, "B"), (3, "c")], "id long, name string")
    once = docs.upsert_documents(base, new, "id")
    twice = docs.upsert_documents(once, new, "id")
    assert _rows(once) == _rows(twice) == [(1, "a"), (2, "B"), (3, "c")]


def test_folds_are_disjoint_and_complete(spark, sf):
    r = spark.read.parquet(f"{sf}/ratings.parquet")
    folded = splits.kfold_split(r, ["user_id", "item_id", "ts", "rating"], 5)
    assert folded.count() == r.count()
    sizes = sorted(x["count"] for x in folded.groupBy("fold").count().collect())
    assert sizes[-1] - sizes[0] <= 1 and len(sizes) == 5


def test_holdout_marks_first_ten_per_user(spark, sf):
    out = recommend.ratings_holdout_split(spark, sf)
    per_user = out.groupBy("user_id").agg(F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).alias("t"),
                                          F.min("position").alias("lo"), F.count("*").alias("n"),
                                          F.max("position").alias("hi"))
    assert per_user.where("t != 10 or lo != 1 or hi != n").count() == 0


def test_gzip_prefix_load_into_typed_tables(spark):
    base = tempfile.mkdtemp(prefix="tributary-load-")
    rows = ["1|Supplier#1|addr|CITY     1|NATION|REGION|phone", "2|Supplier#2||CITY     2|NATION|REGION|phone",
            "3|Supplier#3|addr|TOO LONG CITY NAME|NATION|REGION|phone"]
    for i, chunk in enumerate([rows[:2], rows[2:]]):
        with gzip.open(os.path.join(base, f"supplier_{i}.gz"), "wt") as fh:
            fh.write("\n".join(chunk) + "\n")
    conformed = wsrc.load_gzip_prefix(spark, os.path.join(base, "supplier_"), wsrc.SSB_SUPPLIER)
    reasons = {r.row_key: r.reason for r in wsrc.rejected_rows(conformed, wsrc.SSB_SUPPLIER).collect()}
    assert reasons == {2: "null:s_address", 3: "too_long:s_city"}
    table = wsrc.create_typed_table(spark, wsrc.loaded_rows(conformed), wsrc.SSB_SUPPLIER, os.path.join(base, "t"))
    assert [r.s_suppkey for r in table.collect()] == [1]


def test_fact_table_is_bucketed_and_sorted(spark, sf):
    tables = warehouse.loaded_star(spark, sf)
    info = spark.sql("DESCRIBE TABLE EXTENDED warehouse_lineorder").collect()
    text = " ".join(f"{r.col_name}={r.data_type}" for r in info)
    assert "Bucket Columns=[`lo_partkey`]" in text and "Sort Columns=[`lo_orderdate`]" in text
    assert tables["lineorder"].count() > 0

"""Cases at the edges of token rules, histograms, strict JSON and changing data."""

from pyspark.sql import functions as F
from tributary.operators import aggregations, text


def test_narrow_buckets_keep_every_row(spark):
    rows = spark.range(1000).select((F.col("id") / 37.0).alias("v"))
    assert aggregations.histogram(rows, "v", 0.1).agg(F.sum("doc_count")).first()[0] == 1000


def test_tokens_are_cut_before_they_are_lowered(spark):
    docs = spark.createDataFrame([(1, "\u0130stanbul 5\u00b2,3")], "id int, t string")
    assert [r.term for r in text.tokens_simple(docs, "id", "t").collect()] == ["i\u0307stanbul"]
    assert [r.term for r in text.tokens_standard(docs, "id", "t").collect()] == ["i\u0307stanbul", "5\u00b2", "3"]
    split = spark.createDataFrame([(1, "a\x1cb c")], "id int, t string")
    assert [r.term for r in text.tokens_whitespace(split, "id", "t").collect()] == ["a\x1cb", "c"]

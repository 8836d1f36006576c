import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tributary.operators import aggregations as agg
from tributary.operators import relational as rel
from tributary.plans import people, ratings


def test_average_by_key(spark):
    df = spark.createDataFrame([(20, 1), (20, 2), (30, 7)], "age int, num_friends int")
    out = {r.age: r.avg_friends for r in people.friends_by_age(df).collect()}
    assert out == {20: 1.5, 30: 7.0}


def test_station_temperatures(spark):
    df = spark.createDataFrame([("s", "TMIN", -100.0), ("s", "TMIN", 0.0), ("s", "TMAX", 250.0), ("s", "PRCP", -999.0)],
                               "station string, entry_type string, value double")
    assert people.station_min_temperature(df).first().shown == "14.00F"
    assert people.station_max_temperature(df).first().shown == "77.00F"


def test_word_count_normalized_keeps_unicode_words(spark):
    df = spark.createDataFrame([("não é, ação_1!",), (None,)], "text string")
    words = {r.word: r["count"] for r in agg.word_count_normalized(df, "text").collect()}
    assert words == {"não": 1, "é": 1, "ação_1": 1}
    with_empty = agg.word_count_normalized(df, "text", keep_empty=True, rank_col=None)
    assert with_empty.where("word = ''").count() == 1


def test_word_count_splits_on_unicode_white_space(spark):
    df = spark.createDataFrame([("The the the, x\x1fy",)], "text string")
    words = {r.word: r["count"] for r in agg.word_count(df, "text").collect()}
    assert words == {"The": 1, "the": 1, "the,": 1, "x": 1, "y": 1}


def test_histograms(spark):
    df = spark.createDataFrame([(10.0,), (24.99,), (25.0,), (110.0,), (None,)], "v double")
    h = {r.bucket: r.doc_count for r in agg.histogram(df, "v", 25).collect()}
    assert h == {0.0: 2, 25.0: 1, 50.0: 0, 75.0: 0, 100.0: 1}
    m = {r.bucket for r in agg.histogram_min_count(df, "v", 25, 1).collect()}
    assert m == {0.0, 25.0, 100.0}
    b = agg.histogram_extended(df, "v", 25, (0, 500), where=F.col("v") >= 100).collect()
    assert len(b) == 21 and {r.bucket for r in b if r.doc_count} == {100.0}
    assert sum(r.doc_count for r in agg.histogram(df, "v", 25).collect()) == 4


def test_histogram_bounds_never_cut_data(spark):
    df = spark.createDataFrame([(150.0,), (730.0,)], "v double")
    b = {r.bucket: r.doc_count for r in agg.histogram_extended(df, "v", 25, (0, 500)).collect()}
    assert b[725.0] == 1 and b[0.0] == 0 and max(b) == 725.0


def test_padded_counts_are_never_cut(spark):
    rows = [(7,)] * 7 + [(8,)] * 3
    df = spark.createDataFrame(rows, "item_id long")
    out = {r.item_id: (r.ratings, r.padded, r.position) for r in ratings.items_by_padded_count(df).collect()}
    assert out == {8: (3, "00003", 1), 7: (7, "00007", 2)}
    assert spark.range(1).select(F.format_string("%05d", F.lit(123456))).first()[0] == "123456"


def test_global_rank_matches_row_number(spark):
    random.seed(3)
    rows = [(random.randint(0, 5), random.randint(0, 1000)) for _ in range(3000)] + [(1, 7)] * 50
    df = spark.createDataFrame(rows, "k int, v int").repartition(7)
    ranked = rel.global_rank(df, [F.col("k").desc(), F.col("v").asc()], "pos")
    got = sorted((r.pos, r.k, r.v) for r in ranked.collect())
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda kv: (-kv[0], kv[1]))
    assert [(k, v) for _, k, v in got] == expected


def test_top_k_ranks_a_page(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(20)], "id int, g int")
    out = rel.top_k(df, [F.col("g").desc(), F.col("id").asc()], 4).collect()
    assert [(r["rank"], r.id) for r in out] == [(1, 2), (2, 5), (3, 8), (4, 11)]


@pytest.mark.parametrize("pattern,expect", [("Veg*ble", True), ("Veg?ble", False), ("V*", True), ("veg*", False)])
def test_wildcard(spark, pattern, expect):
    df = spark.createDataFrame([(1, ["Vegetable"])], "id int, tags array<string>")
    assert (rel.filter_wildcard(df, "tags", pattern).count() == 1) is expect


def test_wildcard_escapes_like_specials(spark):
    df = spark.createDataFrame([(1, "100%"), (2, "1000"), (3, "a_b"), (4, "axb")], "id int, s string")
    assert [r.id for r in rel.filter_wildcard(df, "s", "100%").collect()] == [1]
    assert [r.id for r in rel.filter_wildcard(df, "s", "a_b").collect()] == [3]


def test_array_predicates_on_odd_values(spark):
    df = spark.createDataFrame([(1, None), (2, []), (3, [None]), (4, ["a"]), (5, ["Vegetable", None])],
                               "id int, tags array<string>")
    assert [r.id for r in rel.filter_exists(df, "tags").orderBy("id").collect()] == [4, 5]
    assert [r.id for r in rel.filter_prefix(df, "tags", "Vege").collect()] == [5]
    assert [r.id for r in rel.filter_regexp(df, "tags", "Veg[a-zA-Z]+ble").collect()] == [5]
    assert rel.filter_regexp(df, "tags", "Veg").count() == 0
    assert [r.id for r in rel.filter_keyword(df, "tags", "a").collect()] == [4]


def test_date_range_is_strict_about_the_pattern(spark):
    df = spark.createDataFrame([(1, "2010/01/01"), (2, "2011-06-27"), (3, None), (4, "2012/12/31"), (5, "2013/01/01"),
                                (6, "2011/6/27")], "id int, created string")
    a = {r.id for r in rel.filter_date_range(df, "created", "2010/01/01", "2012/12/31").collect()}
    b = {r.id for r in rel.filter_date_range(df, "created", "01-01-2010", "31-12-2012", fmt="dd-MM-yyyy").collect()}
    assert a == b == {1, 4}


def test_broadcast_only_when_small(spark):
    small = spark.range(10)
    assert rel.fits(small, 10) and not rel.fits(small, 9)
    plan = spark.range(100).join(rel.broadcast_if_small(small, 100), "id")._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan or "broadcast" in plan.lower()


def test_window_free_group_rank_with_hot_group(spark):
    from tributary.operators.splits import group_rank
    random.seed(5)
    rows = [(0, random.randint(0, 10_000)) for _ in range(4000)] + [(u, random.randint(0, 50)) for u in range(1, 40) for _ in range(5)]
    df = spark.createDataFrame(rows, "u int, t int").repartition(5)
    ranked = group_rank(df, ["u"], [F.col("t")], "p")
    check = ranked.withColumn("t_at", F.first("t").over(Window.partitionBy("u", "p")))
    assert check.groupBy("u").agg(F.min("p"), F.max("p"), F.count("*").alias("n"), F.count_distinct("p").alias("d")) \
        .where("`min(p)` != 1 or `max(p)` != n or d != n").count() == 0
    # positions follow the order within each group
    bad = ranked.withColumn("prev", F.lag("t").over(Window.partitionBy("u").orderBy("p"))).where("prev > t")
    assert bad.count() == 0


def test_months_are_utc_whatever_the_session_zone(spark):
    import datetime
    ts = datetime.datetime(2024, 1, 31, 23, 30, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        months = [r.month for r in agg.date_histogram(df, "t").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert months == [datetime.date(2024, 1, 1)]

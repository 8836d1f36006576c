"""Plan shape: filters reach the scan, only needed columns are read, no cartesian product."""

from tributary.plans import products, ratings, recommend, warehouse


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf):
    plan = _plan(products.products_tag_keyword(spark, sf))
    assert "ReadSchema: struct<product_id:bigint,tags:array<string>>" in plan
    plan = _plan(products.products_get_by_ids(spark, sf))
    assert "PushedFilters: [In(product_id" in plan


def test_no_cartesian_products(spark, sf):
    for df in (warehouse.revenue_by_city_pair(warehouse.loaded_star(spark, sf)),
               recommend.similar_titles(spark, sf), ratings.popular_titles(spark, sf)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_dimensions_are_broadcast_after_a_size_check(spark, sf):
    plan = _plan(warehouse.revenue_by_region_category_brand(warehouse.star_views(spark, sf)))
    assert plan.count("BroadcastHashJoin") >= 3


def test_summaries_read_only_the_columns_they_use(spark, sf):
    plan = _plan(warehouse.revenue_by_city_pair(warehouse.loaded_star(spark, sf)))
    fact_scan = [line for line in plan.splitlines() if "lo_custkey" in line and "ReadSchema" in line]
    assert fact_scan and all("lo_shipmode" not in line for line in fact_scan)

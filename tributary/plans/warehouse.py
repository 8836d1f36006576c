"""Star-schema warehouse jobs: load with validation, row counts, three revenue summaries.

``load_star`` writes the five typed tables (fact bucketed by part key and sorted by order
date, dimensions sorted by key) plus a quarantine table of rejected rows.  The summaries
join the fact to its dimensions, sum ``lo_revenue`` in integer cents, replace a summary
table and export it as partitioned Parquet.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators.relational import fits
from tributary.session import read_table, work_dir
from tributary.sources.sinks import export_partitioned, exported_files, files_read, replace_table_as
from tributary.sources.warehouse import (
    DWDATE, LINEORDER, SSB_CUSTOMER, SSB_PART, SSB_SUPPLIER, STAR_TABLES, TableSpec,
    conform, create_typed_table, loaded_rows, rejected_rows,
)

SQL_DIR = Path(__file__).with_name("sql")

# Dimensions up to this many rows are broadcast; larger ones are joined by sort-merge.
DIMENSION_BROADCAST_ROWS = 2_000_000


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def conformed_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Each raw star table, typed and tagged with its reject reason."""
    return {spec.name: conform(read_table(spark, data_dir, spec.name), spec) for spec in STAR_TABLES}


def star_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The rows a load accepts, per table, without writing anything."""
    return {name: loaded_rows(df) for name, df in conformed_star(spark, data_dir).items()}


def quarantine_raw(conformed: DataFrame, spec: TableSpec, out_dir: str) -> DataFrame:
    """Write the rejected raw rows, every column kept, with their reason; returns them read
    back tagged as conformed rows, so later reports need not scan the raw table again."""
    bad = conformed.where(F.col("_reject").isNotNull()).withColumnRenamed("_reject", "reason")
    path = f"{out_dir}/quarantine/{spec.name}"
    bad.write.mode("overwrite").parquet(path)
    return conformed.sparkSession.read.parquet(path).withColumnRenamed("reason", "_reject")


def load_star(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Load the five tables under ``out_dir``; rejected rows go to ``ssb_rejects`` (their
    identity and reason) and, whole, to ``quarantine/<table>``."""
    conformed = conformed_star(spark, data_dir)
    rejects = None
    tables = {}
    for spec in STAR_TABLES:
        c = conformed[spec.name]
        tables[spec.name] = create_typed_table(spark, loaded_rows(c), spec, f"{out_dir}/{spec.name}")
        r = rejected_rows(quarantine_raw(c, spec, out_dir), spec)
        rejects = r if rejects is None else rejects.unionByName(r)
    replace_table_as(spark, "ssb_rejects", rejects, f"{out_dir}/ssb_rejects")
    tables["ssb_rejects"] = spark.table("ssb_rejects")
    return tables


def loaded_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The typed warehouse tables of ``data_dir``, loaded anew into a fresh folder."""
    return load_star(spark, data_dir, work_dir(spark, "warehouse"))


def row_counts(tables: dict[str, DataFrame], rejects: DataFrame) -> DataFrame:
    """Loaded and rejected row counts per table, counted from what was written."""
    parts = [rejects.select("table_name", F.lit(0).alias("loaded"), F.lit(1).alias("rejected"))]
    for spec in STAR_TABLES:
        parts.append(tables[spec.name].agg(F.count(F.lit(1)).alias("loaded"))
                     .select(F.lit(spec.name).alias("table_name"), "loaded", F.lit(0).alias("rejected")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name").agg(F.sum("loaded").cast("bigint").alias("loaded_rows"),
                                           F.sum("rejected").cast("bigint").alias("rejected_rows"))


def ssb_load_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema into typed not-null tables and count what each table holds."""
    tables = load_star(spark, data_dir, work_dir(spark, "warehouse"))
    return row_counts(tables, tables["ssb_rejects"])


def ssb_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row the load rejects, with the first rule it breaks, kept in a quarantine table
    (and each rejected raw row, whole, under ``quarantine/<table>``)."""
    conformed = conformed_star(spark, data_dir)
    out_dir = work_dir(spark, "warehouse")
    rejects = None
    for spec in STAR_TABLES:
        r = rejected_rows(quarantine_raw(conformed[spec.name], spec, out_dir), spec)
        rejects = r if rejects is None else rejects.unionByName(r)
    return replace_table_as(spark, "ssb_rejects", rejects, f"{out_dir}/ssb_rejects")


# ------------------------------------------------------------------------ revenue summaries


def star_revenue(fact: DataFrame, dims: list[tuple[DataFrame, str, str]], group: list,
                 broadcast_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Sum ``lo_revenue`` over the fact joined (inner) to ``dims``, grouped by ``group``.

    ``dims`` holds ``(dimension, fact_key, dimension_key)``.  Dimensions proven small are
    broadcast and probed while the fact streams by, with no shuffle.  A dimension too large
    to broadcast is joined by sort-merge, but only after the rows are summed to the grain of
    the keys still needed and the attributes gathered so far: each such step shuffles far
    fewer rows than the fact holds, and a hot key (one large customer) arrives as a few
    partial sums.  Adaptive execution splits whatever skew remains.
    """
    small = [fits(d, broadcast_rows) for d, _, _ in dims]
    cur = fact.select(*[fk for _, fk, _ in dims], "lo_revenue")
    for (dim, fk, dk), is_small in zip(dims, small):
        if is_small:
            cur = cur.join(F.broadcast(dim), F.col(fk) == F.col(dk), "inner").drop(fk, dk)
    for (dim, fk, dk), is_small in zip(dims, small):
        if not is_small:
            grain = [c for c in cur.columns if c != "lo_revenue"]
            cur = (cur.groupBy(*grain).agg(F.sum("lo_revenue").alias("lo_revenue"))
                   .join(dim, F.col(fk) == F.col(dk), "inner").drop(fk, dk))
    return cur.groupBy(*group).agg(F.sum("lo_revenue").cast("bigint").alias("revenue"))


def revenue_by_region_category_brand(star: dict[str, DataFrame]) -> DataFrame:
    dims = [
        (star["dwdate"].select("d_datekey", "d_month", "d_year"), "lo_orderdate", "d_datekey"),
        (star["ssb_part"].select("p_partkey", "p_mfgr", "p_category", "p_brand1"), "lo_partkey", "p_partkey"),
        (star["ssb_supplier"].select("s_suppkey", "s_region"), "lo_suppkey", "s_suppkey"),
    ]
    group = [F.col("d_month").alias("month"), F.col("d_year").alias("year"),
             F.col("s_region").alias("supplier_region"), F.col("p_mfgr").alias("manufacturer"),
             F.col("p_category").alias("category"), F.col("p_brand1").alias("brand")]
    return star_revenue(star["lineorder"], dims, group)


def revenue_by_region_city_brand(star: dict[str, DataFrame]) -> DataFrame:
    dims = [
        (star["dwdate"].select("d_datekey", "d_month", "d_year"), "lo_orderdate", "d_datekey"),
        (star["ssb_part"].select("p_partkey", "p_brand1"), "lo_partkey", "p_partkey"),
        (star["ssb_supplier"].select("s_suppkey", "s_region", "s_city"), "lo_suppkey", "s_suppkey"),
    ]
    group = [F.col("d_month").alias("month"), F.col("d_year").alias("year"),
             F.col("s_region").alias("supplier_region"), F.col("s_city").alias("supplier_city"),
             F.col("p_brand1").alias("brand")]
    return star_revenue(star["lineorder"], dims, group)


def revenue_by_city_pair(star: dict[str, DataFrame]) -> DataFrame:
    dims = [
        (star["ssb_customer"].select("c_custkey", "c_city"), "lo_custkey", "c_custkey"),
        (star["ssb_supplier"].select("s_suppkey", "s_city"), "lo_suppkey", "s_suppkey"),
        (star["dwdate"].select("d_datekey", "d_month", "d_year"), "lo_orderdate", "d_datekey"),
    ]
    group = [F.col("c_city").alias("customer_city"), F.col("s_city").alias("supplier_city"),
             F.col("d_year").alias("year"), F.col("d_month").alias("month")]
    return star_revenue(star["lineorder"], dims, group)


def save_and_export(spark: SparkSession, summary: DataFrame, name: str, by: list[str],
                    out_dir: str) -> DataFrame:
    """Replace the summary table, export it partitioned by ``by`` and return the table."""
    table = replace_table_as(spark, name, summary, f"{out_dir}/{name}")
    export_partitioned(table, f"{out_dir}/export/{name}", by, max_mb=96)
    return table


def ssb_revenue_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue by supplier region, manufacturer, category and brand."""
    summary = revenue_by_region_category_brand(star_views(spark, data_dir))
    return save_and_export(spark, summary, "revenue_by_manufacturer", ["year", "month", "supplier_region"],
                           work_dir(spark, "warehouse"))


def ssb_revenue_by_city_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue by supplier region, supplier city and brand."""
    summary = revenue_by_region_city_brand(star_views(spark, data_dir))
    return save_and_export(spark, summary, "revenue_by_city_brand", ["year", "month", "supplier_region"],
                           work_dir(spark, "warehouse"))


def ssb_revenue_by_city_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by customer city, supplier city, year and month."""
    summary = revenue_by_city_pair(star_views(spark, data_dir))
    return save_and_export(spark, summary, "revenue_by_city_pair", ["year", "month"],
                           work_dir(spark, "warehouse"))


# The revenue summaries by their jobs' names: how to sum them, and what their exports are partitioned by.
EXPORTS = {
    "ssb_revenue_by_manufacturer": (revenue_by_region_category_brand, ["year", "month", "supplier_region"]),
    "ssb_revenue_by_city_brand": (revenue_by_region_city_brand, ["year", "month", "supplier_region"]),
    "ssb_revenue_by_city_pair": (revenue_by_city_pair, ["year", "month"]),
}


def check_pruning(export: DataFrame, report: DataFrame, by: list[str]) -> None:
    """Read one partition back and make sure that Spark opens only that partition's files."""
    one = report.select("files", *by).first()
    if one:
        opened = files_read(export.where(reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(one[c])) for c in by])))
        if opened != one["files"]:
            raise RuntimeError(f"a partition with {one['files']} files was read from {opened}")


def warehouse_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all revenue summaries and report rows, files and file sizes of every partition.

    The star schema is loaded once for the three of them.
    """
    star = loaded_star(spark, data_dir)
    out_dir, reports = work_dir(spark, "exports"), []
    for name, (summarize, by) in EXPORTS.items():
        table = save_and_export(spark, summarize(star), f"{name}_exported", by, out_dir)
        export = spark.read.schema(table.schema).parquet(f"{out_dir}/export/{name}_exported")
        report = exported_files(export, by)
        check_pruning(export, report, by)
        region = F.col("supplier_region") if "supplier_region" in by else F.lit(None).cast("string")
        reports.append(report.select(F.lit(name).alias("export_name"), "year", "month", region.alias("supplier_region"),
                                     "row_count", "files", "total_bytes", "largest_bytes"))
    return reduce(DataFrame.unionByName, reports)


def profit_by_nation(star: dict[str, DataFrame]) -> DataFrame:
    """Yearly revenue and profit by customer nation, with subtotals and the profit of the year before.

    The fact is summed up by day and customer before it meets a dimension, so a customer with many
    orders takes part with one row a day.
    """
    sums = [F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")]
    fact = star["lineorder"].select("lo_orderdate", "lo_custkey", F.col("lo_revenue").cast("long").alias("revenue"),
                                    (F.col("lo_revenue") - F.col("lo_supplycost")).cast("long").alias("profit"))
    daily = fact.groupBy("lo_orderdate", "lo_custkey").agg(*sums)
    days = star["dwdate"].select("d_datekey", F.col("d_year").alias("year"))
    yearly = daily.join(days, F.col("lo_orderdate") == F.col("d_datekey")).groupBy("year", "lo_custkey").agg(*sums)
    customers = star["ssb_customer"].select("c_custkey", "c_region", "c_nation")
    by_nation = yearly.join(customers, F.col("lo_custkey") == F.col("c_custkey")).groupBy("year", "c_region", "c_nation").agg(*sums)
    levels = by_nation.rollup("year", "c_region", "c_nation").agg(*sums, F.grouping_id().alias("summed")).where("summed < 7")
    level = F.when(F.col("summed") == 0, "nation").when(F.col("summed") == 1, "region").otherwise("total")
    before = F.lag(F.struct("year", "profit")).over(Window.partitionBy("summed", "c_region", "c_nation").orderBy("year"))
    report = levels.withColumn("before", before)
    return report.select("year", level.alias("level"), F.col("c_region").alias("customer_region"), F.col("c_nation").alias("customer_nation"),
                         "revenue", "profit", F.when(F.col("before.year") == F.col("year") - 1, F.col("before.profit")).alias("previous_profit"))


def ssb_profit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue and profit by customer nation, region and in total, saved as a table."""
    return replace_table_as(spark, "profit_by_nation", profit_by_nation(star_views(spark, data_dir)), f"{work_dir(spark, 'warehouse')}/profit_by_nation")

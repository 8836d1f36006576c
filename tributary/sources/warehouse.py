"""Typed, not-null warehouse tables for the star schema.

A load checks each raw row against the declared schema: every column is ``not null`` and
each text column has a maximum length in characters.  Rows that pass go to the typed
warehouse table; rows that fail are kept apart with the first rule they break (in column
order).  Parquet itself does not enforce ``NOT NULL``, so the check is explicit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableSpec:
    """Declared layout of one warehouse table."""

    name: str
    columns: tuple[tuple[str, str, int | None], ...]  # (column, Spark type, max length)
    key: str
    line_column: str | None = None  # second part of the row identity in reject reports
    bucket_by: str | None = None    # distribution key of the fact table
    sort_by: tuple[str, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _, _ in self.columns]

    @property
    def table(self) -> str:
        """Catalog name of the loaded table."""
        return f"warehouse_{self.name}"


def _cols(*spec):
    return tuple(spec)


# Declared star-schema tables: column, type and maximum text length (None for numbers).
LINEORDER = TableSpec(
    "lineorder",
    _cols(("lo_orderkey", "bigint", None), ("lo_linenumber", "int", None), ("lo_custkey", "bigint", None),
          ("lo_partkey", "bigint", None), ("lo_suppkey", "bigint", None), ("lo_orderdate", "int", None),
          ("lo_orderpriority", "string", 15), ("lo_shippriority", "string", 1), ("lo_quantity", "int", None),
          ("lo_extendedprice", "bigint", None), ("lo_ordertotalprice", "bigint", None), ("lo_discount", "int", None),
          ("lo_revenue", "bigint", None), ("lo_supplycost", "bigint", None), ("lo_tax", "int", None),
          ("lo_commitdate", "int", None), ("lo_shipmode", "string", 10)),
    key="lo_orderkey", line_column="lo_linenumber", bucket_by="lo_partkey", sort_by=("lo_orderdate",),
)
DWDATE = TableSpec(
    "dwdate",
    _cols(("d_datekey", "int", None), ("d_date", "string", 19), ("d_dayofweek", "string", 10),
          ("d_month", "string", 10), ("d_year", "int", None), ("d_yearmonthnum", "int", None),
          ("d_yearmonth", "string", 8), ("d_daynuminweek", "int", None), ("d_daynuminmonth", "int", None),
          ("d_daynuminyear", "int", None), ("d_monthnuminyear", "int", None), ("d_weeknuminyear", "int", None),
          ("d_sellingseason", "string", 13), ("d_lastdayinweekfl", "string", 1),
          ("d_lastdayinmonthfl", "string", 1), ("d_holidayfl", "string", 1), ("d_weekdayfl", "string", 1)),
    key="d_datekey", sort_by=("d_datekey",),
)
SSB_CUSTOMER = TableSpec(
    "ssb_customer",
    _cols(("c_custkey", "bigint", None), ("c_name", "string", 25), ("c_address", "string", 25),
          ("c_city", "string", 10), ("c_nation", "string", 15), ("c_region", "string", 12),
          ("c_phone", "string", 15), ("c_mktsegment", "string", 10)),
    key="c_custkey", sort_by=("c_custkey",),
)
SSB_SUPPLIER = TableSpec(
    "ssb_supplier",
    _cols(("s_suppkey", "bigint", None), ("s_name", "string", 25), ("s_address", "string", 25),
          ("s_city", "string", 10), ("s_nation", "string", 15), ("s_region", "string", 12),
          ("s_phone", "string", 15)),
    key="s_suppkey", sort_by=("s_suppkey",),
)
SSB_PART = TableSpec(
    "ssb_part",
    _cols(("p_partkey", "bigint", None), ("p_name", "string", 22), ("p_mfgr", "string", 6),
          ("p_category", "string", 7), ("p_brand1", "string", 9), ("p_color", "string", 11),
          ("p_type", "string", 25), ("p_size", "int", None), ("p_container", "string", 10)),
    key="p_partkey", sort_by=("p_partkey",),
)

STAR_TABLES = (LINEORDER, DWDATE, SSB_CUSTOMER, SSB_SUPPLIER, SSB_PART)


def reject_reason(spec: TableSpec) -> Column:
    """First broken rule in column order: ``null:<col>`` or ``too_long:<col>``; null if none."""
    checks = []
    for name, _, max_len in spec.columns:
        c = F.col(name)
        if max_len is None:
            checks.append(F.when(c.isNull(), F.lit(f"null:{name}")))
        else:
            checks.append(F.when(c.isNull(), F.lit(f"null:{name}"))
                          .when(F.char_length(c) > max_len, F.lit(f"too_long:{name}")))
    return F.coalesce(*checks)


def conform(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast raw rows to the declared types and tag each with its reject reason (or null)."""
    typed = raw.select(*[F.col(c).cast(t).alias(c) for c, t, _ in spec.columns])
    return typed.withColumn("_reject", reject_reason(spec))


def loaded_rows(conformed: DataFrame) -> DataFrame:
    """Rows that pass every rule, without the tag."""
    return conformed.where(F.col("_reject").isNull()).drop("_reject")


def rejected_rows(conformed: DataFrame, spec: TableSpec) -> DataFrame:
    """Rejected rows reduced to their identity and reason."""
    line = F.col(spec.line_column).cast("int") if spec.line_column else F.lit(None).cast("int")
    return conformed.where(F.col("_reject").isNotNull()).select(
        F.lit(spec.name).alias("table_name"),
        F.col(spec.key).cast("bigint").alias("row_key"),
        line.alias("line_number"),
        F.col("_reject").alias("reason"),
    )


def create_typed_table(spark: SparkSession, df: DataFrame, spec: TableSpec, path: str,
                       buckets: int | None = None) -> DataFrame:
    """Write ``df`` as the warehouse table ``spec.table`` at ``path`` with its layout.

    The fact table is bucketed by its distribution key and sorted by its sort key inside
    each bucket, so joins on that key can skip the shuffle and range filters on the sort key
    can skip row groups.  Dimensions are written sorted by key.
    """
    spark.sql(f"DROP TABLE IF EXISTS {spec.table}")
    if spec.bucket_by:
        n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        (df.write.mode("overwrite").format("parquet").option("path", path)
         .bucketBy(n, spec.bucket_by).sortBy(*spec.sort_by).saveAsTable(spec.table))
    else:
        (df.orderBy(*spec.sort_by).write.mode("overwrite").format("parquet")
         .option("path", path).saveAsTable(spec.table))
    return spark.table(spec.table)


def load_gzip_prefix(spark: SparkSession, prefix: str, spec: TableSpec, sep: str = "|") -> DataFrame:
    """Read every (optionally gzip-compressed) delimited file under ``prefix`` with the
    declared schema; the result is conformed and ready for ``create_typed_table``."""
    schema = ", ".join(f"{c} {t}" for c, t, _ in spec.columns)
    raw = (spark.read.option("sep", sep).option("header", "false").option("mode", "PERMISSIVE")
           .schema(schema).csv(prefix.rstrip("/") + "*"))
    return conform(raw, spec)

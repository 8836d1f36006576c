"""Batch file sources: text lines, delimited records, lookup dictionaries, adjacency
lists, vertex names and numbered lines.  All return DataFrames with explicit schemas, so no
job depends on schema inference unless it asks for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.text import WHITESPACE_TOKEN


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``) from a local or object-store path."""
    return spark.read.text(path)


def scan_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Headerless records typed by ``schema``.  ``sep=None`` splits on runs of white space.
    Malformed records fail the read (``FAILFAST``) rather than turning into nulls."""
    if sep is None:
        fields = [f.strip().split()[0] for f in schema.split(",")]
        types = [f.strip().split()[1] for f in schema.split(",")]
        parts = F.regexp_extract_all(F.col("value"), F.lit(WHITESPACE_TOKEN), 0)
        lines = spark.read.text(path).where(F.size(parts) > 0)
        return lines.select(*[parts[i].cast(t).alias(n) for i, (n, t) in enumerate(zip(fields, types))])
    return (spark.read.option("sep", sep).option("header", "false").option("mode", "FAILFAST")
            .schema(schema).csv(path))


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header row and inferred column types (an extra pass over the data)."""
    return spark.read.option("header", "true").option("inferSchema", "true").csv(path)


def scan_encoded_lookup(spark: SparkSession, path: str, encoding: str = "ISO-8859-1",
                        ascii_only: bool = False, sep: str = "|") -> DataFrame:
    """``id|title|...`` dictionary lines read in ``encoding``; with ``ascii_only`` every
    non-ASCII character is dropped from the title."""
    raw = (spark.read.option("sep", sep).option("header", "false").option("encoding", encoding)
           .option("quote", "").csv(path))
    title = F.col("_c1")
    if ascii_only:
        title = F.regexp_replace(title, r"[^\x00-\x7F]", "")
    return raw.select(F.col("_c0").try_cast("bigint").alias("item_id"), title.alias("title"))


def adjacency_edges(lines: DataFrame, col: str = "value") -> DataFrame:
    """Lines ``src n1 n2 ...`` to one directed edge per neighbour; repeats stay."""
    ids = F.regexp_extract_all(F.col(col), F.lit(WHITESPACE_TOKEN), 0)
    parsed = lines.select(ids.alias("ids")).where(F.size("ids") > 0)
    return parsed.select(F.col("ids")[0].try_cast("bigint").alias("src"),
                         F.explode(F.slice("ids", 2, F.size("ids"))).alias("dst")) \
        .select("src", F.col("dst").try_cast("bigint").alias("dst"))


def adjacency_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Lines ``v n1 n2 ...`` as arrays of ids (for connection counts)."""
    ids = F.regexp_extract_all(F.col(col), F.lit(WHITESPACE_TOKEN), 0)
    return lines.select(F.transform(ids, lambda x: x.try_cast("bigint")).alias("ids")).where(F.size("ids") > 0)


def scan_adjacency(spark: SparkSession, path: str) -> DataFrame:
    return adjacency_edges(spark.read.text(path))


def vertex_names(lines: DataFrame, max_id: int | None = None, col: str = "value") -> DataFrame:
    """Lines ``id "name"`` to ``(vertex_id, name)``; unquoted lines and ids above
    ``max_id`` are dropped."""
    m = F.regexp_extract(F.col(col), r'^\s*(\d+)\s+"(.*)"\s*$', 1)
    name = F.regexp_extract(F.col(col), r'^\s*(\d+)\s+"(.*)"\s*$', 2)
    out = lines.select(m.try_cast("bigint").alias("vertex_id"), name.alias("name")).where(
        F.col("vertex_id").isNotNull())
    if max_id is not None:
        out = out.where(F.col("vertex_id") <= max_id)
    return out


def scan_vertex_names(spark: SparkSession, path: str, max_id: int | None = None) -> DataFrame:
    return vertex_names(spark.read.text(path), max_id)


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files with its place: (file_name, line_no from 1, value).

    Spark reads a large file in several splits.  Lines are numbered inside each split, and the
    lines of the splits before it are added, so no task holds a whole file.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_name").alias("file_name"),
                                         F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"), "value")
    splits = lines.groupBy("file", "start").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("file", "start", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("file", "start").orderBy("at"))
    return (lines.withColumn("within", within).join(splits, ["file", "start"])
            .select("file_name", (F.col("before") + F.col("within")).alias("line_no"), "value"))

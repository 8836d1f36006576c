"""Visits to a web site, from the lines of its access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.logs import INSTANT_PATTERN, endpoint_of, size_of, time_of
from tributary.session import read_table

#: Seconds without a request after which the next one starts another visit.
SILENCE = 1800

WEB_VISITS_SQL = rf"""
WITH l AS (SELECT log_file, line_no, split_part(value, ' ', 1) AS client,
                  try_strptime(regexp_extract(value, '{INSTANT_PATTERN}', 1), '%d/%b/%Y:%H:%M:%S %z') AS made,
                  regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 2) AS endpoint,
                  TRY_CAST(regexp_extract(value, '\s(\d+)$', 1) AS INTEGER) AS size FROM access_log),
b AS (SELECT *, lag(made) OVER (PARTITION BY client ORDER BY made, log_file, line_no) AS before FROM l WHERE client <> '' AND made IS NOT NULL),
v AS (SELECT *, count(*) FILTER (WHERE date_diff('second', before, made) > {SILENCE})
                OVER (PARTITION BY client ORDER BY made, log_file, line_no ROWS UNBOUNDED PRECEDING) AS visit FROM b)
SELECT client, min(made) AS visit_start, max(made) AS visit_end, count(*) AS requests, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
       first(endpoint ORDER BY made, log_file, line_no) AS entry_page, last(endpoint ORDER BY made, log_file, line_no) AS exit_page
FROM v GROUP BY client, visit
"""


def group_visits(lines: DataFrame, silence: int = SILENCE) -> DataFrame:
    """Visits of every client, from lines with log_file, line_no and value.

    A client's requests belong to one visit until more than ``silence`` seconds pass without any.
    Lines without a client or a valid time are left out.

    Requests in one slot of ``silence`` seconds always belong together, so they are summed up first, in
    parts on every task.  Only a client's slots are then put in order, and their number is bounded by
    the time that the logs span, not by how busy a client is.
    """
    value = F.col("value")
    requests = lines.select(F.substring_index(value, " ", 1).alias("client"), size_of(value).alias("size"), F.struct(
        time_of(value).alias("time"), "log_file", "line_no", endpoint_of(value).alias("page")).alias("request"))
    slots = (requests.where("client != '' AND request.time IS NOT NULL")
             .groupBy("client", F.floor(F.unix_seconds("request.time") / silence).alias("slot"))
             .agg(F.min("request").alias("first"), F.max("request").alias("last"), F.count("*").alias("requests"), F.sum("size").alias("bytes")))
    in_order = Window.partitionBy("client").orderBy("slot")
    pause = F.unix_seconds("first.time") - F.unix_seconds(F.lag("last").over(in_order)["time"])
    numbered = slots.withColumn("pause", pause).withColumn("visit", F.count_if(F.col("pause") > silence).over(in_order))
    visits = numbered.groupBy("client", "visit").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"),
                                                     F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))
    return visits.select("client", F.col("first.time").alias("visit_start"), F.col("last.time").alias("visit_end"), "requests", "bytes",
                         F.col("first.page").alias("entry_page"), F.col("last.page").alias("exit_page"))


def web_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's requests grouped into visits, with length, traffic, entry page and exit page."""
    return group_visits(read_table(spark, data_dir, "access_log").select("log_file", "line_no", "value"))

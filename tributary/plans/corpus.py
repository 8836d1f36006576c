"""Word counts over a text corpus and parsing of web-server access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.functions.logs import parse_access_log
from tributary.operators import aggregations as agg
from tributary.session import read_table

# Non-white-space runs; the class lists the Unicode White_Space code points and U+001C..U+001F.
WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_extract_all(text, '[^\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
  FROM documents) GROUP BY word
"""

WORD_COUNT_NORMALIZED_SQL = r"""
WITH w AS (SELECT unnest(regexp_split_to_array(lower(text), '[^\pL\pN_]+')) AS word FROM documents),
c AS (SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word)
SELECT word, count, CAST(row_number() OVER (ORDER BY count, word) AS INTEGER) AS position FROM c
"""

ACCESS_LOG_PARSED_SQL = r"""
SELECT log_file, line_no,
  regexp_extract(value, '^(\S+\.[\S+\.]+\S+)\s', 1) AS host,
  regexp_extract(value, '\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} -\d{4})\]', 1) AS timestamp,
  regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 1) AS method,
  regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 2) AS endpoint,
  regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 3) AS protocol,
  TRY_CAST(regexp_extract(value, '\s(\d{3})\s', 1) AS INTEGER) AS status,
  TRY_CAST(regexp_extract(value, '\s(\d+)$', 1) AS INTEGER) AS content_size
FROM access_log
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace-separated words of every document with their counts."""
    return agg.word_count(read_table(spark, data_dir, "documents").select("text"), "text")


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased words split on non-word runs, counted, from least to most frequent."""
    return agg.word_count_normalized(read_table(spark, data_dir, "documents").select("text"), "text")


def access_log_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common-log-format fields of every access-log line."""
    return parse_access_log(read_table(spark, data_dir, "access_log"), "value", keep=("log_file", "line_no"))

"""Common-log-format parsing with native regular expressions (batch or stream).

Each field is the first match of its pattern; a line that does not match gives '' for
text fields and null for numbers, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field patterns of a common-log-format line (Java regex; \s and \w are ASCII here).
HOST_PATTERN = r"^(\S+\.[\S+\.]+\S+)\s"
TIMESTAMP_PATTERN = r"\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} -\d{4})]"
REQUEST_PATTERN = r'"(\S+)\s(\S+)\s*(\S*)"'
STATUS_PATTERN = r"\s(\d{3})\s"
SIZE_PATTERN = r"\s(\d+)$"
# A time with its offset, in English month abbreviations.
INSTANT_PATTERN = (r"\[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}"
                   r":\d{2}:\d{2}:\d{2} [+-]\d{4})\]")


def _number_of(line: Column, pattern: str) -> Column:
    """The number that a pattern finds, or null.  Casting '' would give null as well, by way of an exception for every line."""
    return F.nullif(F.regexp_extract(line, pattern, 1), F.lit("")).try_cast("int")


def status_of(line: Column) -> Column:
    """HTTP status: the first three-digit run between white space, or null."""
    return _number_of(line, STATUS_PATTERN)


def size_of(line: Column) -> Column:
    """Bytes sent: digits at the end of the line, or null."""
    return _number_of(line, SIZE_PATTERN)


def time_of(line: Column) -> Column:
    """When the request was made, by the offset that its time carries; null without a valid time."""
    return F.try_to_timestamp(F.regexp_extract(line, INSTANT_PATTERN, 1), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def hour_of(line: Column) -> Column:
    """The start of the UTC hour in which the request was made; null without a valid time."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time_of(line)) / 3600) * 3600)


def endpoint_of(line: Column) -> Column:
    """The page that was asked for, or ''."""
    return F.regexp_extract(line, REQUEST_PATTERN, 2)


def parse_access_log(lines: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Host, timestamp text, method, endpoint, protocol, status and content size."""
    v = F.col(col)
    return lines.select(
        *keep,
        F.regexp_extract(v, HOST_PATTERN, 1).alias("host"),
        F.regexp_extract(v, TIMESTAMP_PATTERN, 1).alias("timestamp"),
        F.regexp_extract(v, REQUEST_PATTERN, 1).alias("method"),
        endpoint_of(v).alias("endpoint"),
        F.regexp_extract(v, REQUEST_PATTERN, 3).alias("protocol"),
        status_of(v).alias("status"),
        size_of(v).alias("content_size"),
    )

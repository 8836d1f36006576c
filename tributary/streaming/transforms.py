"""Record transforms shared by batch and streaming jobs (DataFrame in, DataFrame out)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.json import is_json_object, one_json_value, utf8_text
from tributary.functions.logs import hour_of, size_of, status_of
from tributary.functions.text import WORD_RUN


def _json(value: Column) -> Column:
    return one_json_value(utf8_text(value))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _has(j: Column, field: str) -> Column:
    return F.try_variant_get(j, f"$.{field}", "variant").isNotNull()


def is_post(j: Column) -> Column:
    """A JSON object with a string ``text`` and no ``delete`` field."""
    return F.coalesce(is_json_object(j) & ~_has(j, "delete")
                      & (_kind(F.try_variant_get(j, "$.text", "variant")) == "STRING"), F.lit(False))


def is_delete(j: Column) -> Column:
    return F.coalesce(is_json_object(j) & _has(j, "delete"), F.lit(False))


def posts(records: DataFrame) -> DataFrame:
    """Records that are posts, with id, text, followers and point."""
    j = _json(F.col("value"))
    parsed = records.select("partition", "offset", "value", j.alias("j"))
    kept = parsed.where(is_post(F.col("j")))
    return kept.select(
        "partition", "offset", "value",
        F.try_variant_get("j", "$.id", "bigint").alias("post_id"),
        F.try_variant_get("j", "$.text", "string").alias("text"),
        F.try_variant_get("j", "$.coordinates.coordinates[0]", "double").alias("lon"),
        F.try_variant_get("j", "$.coordinates.coordinates[1]", "double").alias("lat"),
    )


def whole_number(j: Column, path: str) -> Column:
    """A JSON integer of at most 64 bits, or null."""
    return F.when(_kind(F.try_variant_get(j, path, "variant")) == "BIGINT", F.try_variant_get(j, path, "bigint"))


def archive_entries(records: DataFrame) -> DataFrame:
    """What an archive of posts needs of each record: kind ('post' or 'notice'), the post's id, and the post.

    place orders records of one id.  A notice without an id is dropped; posts without one are kept.
    """
    j = F.col("j")
    kind = F.when(is_delete(j), "notice").when(is_post(j), "post")
    entries = records.select(_json(F.col("value")).alias("j"), F.struct("timestamp", "topic", "partition", "offset").alias("place")).select(
        kind.alias("kind"), F.when(kind == "notice", whole_number(j, "$.delete.status.id")).otherwise(whole_number(j, "$.id")).alias("post_id"),
        whole_number(j, "$.user.id").alias("user_id"), F.when(kind == "post", F.try_variant_get(j, "$.text", "string")).alias("text"), "place")
    return entries.where("kind = 'post' OR (kind = 'notice' AND post_id IS NOT NULL)")


def followers(records: DataFrame) -> Column:
    """Integer ``user.followers_count``; 0 when absent, not an integer, or the value is not JSON."""
    j = _json(F.col("value"))
    count = F.try_variant_get(j, "$.user.followers_count", "variant")
    is_int = _kind(count).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    return F.when(F.coalesce(is_int, F.lit(False)), F.try_variant_get(j, "$.user.followers_count", "bigint")) \
        .otherwise(F.lit(0).cast("bigint"))


def filter_followers(records: DataFrame, threshold: int = 10000) -> DataFrame:
    """Records, unchanged, whose author has strictly more than ``threshold`` followers."""
    return records.where(followers(records) > threshold)


def hashtags(post_rows: DataFrame) -> DataFrame:
    """Pieces of the text split on single spaces that contain ``#``, case kept."""
    pieces = post_rows.select(F.explode(F.split(F.col("text"), " ")).alias("hashtag"))
    return pieces.where(F.col("hashtag").contains("#"))


def hashtag_counts(post_rows: DataFrame) -> DataFrame:
    """All-time count of every hashtag (a stateful aggregate in a stream)."""
    return hashtags(post_rows).groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))


def track_keywords(post_rows: DataFrame, terms: list[str]) -> DataFrame:
    """Posts with any tracked term as a whole word in any case.

    Words are cut before they are lower-cased, as some capitals become a letter and a mark, which
    would cut a word in two.
    """
    words = F.transform(F.regexp_extract_all("text", F.lit(WORD_RUN), 0), lambda word: F.lower(word))
    wanted = F.array(*[F.lit(t.lower()) for t in terms])
    return post_rows.where(F.coalesce(F.arrays_overlap(words, wanted), F.lit(False)))


def within_boxes(post_rows: DataFrame, boxes: list[tuple[float, float, float, float]],
                 track: list[str] | None = None) -> DataFrame:
    """Posts whose point lies in any (lon_min, lat_min, lon_max, lat_max) box, bounds
    included; with ``track``, posts whose text contains any tracked text are kept too."""
    inside = F.lit(False)
    for lon0, lat0, lon1, lat1 in boxes:
        inside = inside | (F.col("lon").between(lon0, lon1) & F.col("lat").between(lat0, lat1))
    cond = F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.coalesce(inside, F.lit(False))
    for t in track or []:
        cond = cond | F.coalesce(F.col("text").contains(t), F.lit(False))
    return post_rows.where(cond)


def route(records: DataFrame) -> DataFrame:
    """Each record with ``route``: 'delete', 'status' or 'invalid'."""
    j = _json(F.col("value"))
    r = F.when(is_delete(j), "delete").when(is_post(j), "status").otherwise("invalid")
    return records.withColumn("route", r)


def status_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Running count of lines per HTTP status (null when a line has none)."""
    return lines.select(status_of(F.col(col)).alias("status")).groupBy("status").agg(
        F.count(F.lit(1)).alias("count"))


def traffic_by_hour(lines: DataFrame, col: str = "value") -> DataFrame:
    """Requests, server errors and bytes for each UTC hour in which requests were made.

    There is no watermark: a line counts in its own hour however late it comes, and the state is
    one row for each hour.
    """
    line = F.col(col)
    return lines.select(hour_of(line).alias("hour"), status_of(line).between(500, 599).alias("failed"), size_of(line).alias("size")).groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("failed").alias("server_errors"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"))


def line_records(lines: DataFrame, topic: str, col: str = "value") -> DataFrame:
    """Keyless UTF-8 records of lines for a topic."""
    return lines.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                        F.encode(F.col(col), "UTF-8").alias("value"))

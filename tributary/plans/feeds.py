"""Jobs over the post feed, read as a stream from a folder of topic-record Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.session import work_dir
from tributary.streaming import jobs
from tributary.streaming.sources import stream_topic_records

#: A pattern, so that the stream reads a table stored as one file or as a folder.
FEED_TABLE = "feed_records.parque[t]"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_topic_records(spark, path=f"{data_dir}/{FEED_TABLE}")


def _dirs(spark, name):
    w = work_dir(spark, name)
    return f"{w}/out", f"{w}/checkpoint"


def topic_consume_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.consume_records_job(feed(spark, data_dir), *_dirs(spark, "consume"))


def stream_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.hashtag_counts_job(feed(spark, data_dir), *_dirs(spark, "hashtags"))


def stream_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.trending_hashtags_job(feed(spark, data_dir), *_dirs(spark, "trending"))


def stream_follower_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "followers")
    return jobs.follower_filter_job(feed(spark, data_dir), "popular_posts", out, ck)


def stream_tracked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _dirs(spark, "tracked")
    return jobs.tracked_posts_job(feed(spark, data_dir), "tracked_posts", out, ck)


def stream_located_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.located_posts_job(feed(spark, data_dir), *_dirs(spark, "located"))


def stream_route_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.route_deletes_job(feed(spark, data_dir), *_dirs(spark, "routes"))


def stream_post_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.post_archive_job(feed(spark, data_dir), *_dirs(spark, "archive"))


# Records parsed as JSON where they are valid; posts are objects with a string text and no
# delete field.
_PARSED = """WITH r AS (SELECT partition, "offset", value, decode(value) AS t FROM feed_records),
p AS (SELECT *, CASE WHEN json_valid(t) THEN t END AS j FROM r),
posts AS (SELECT partition, "offset", value, j FROM p
          WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR' AND json_extract(j, '$.delete') IS NULL)"""

_HASHTAGS = _PARSED + """,
tags AS (SELECT unnest(string_split(json_extract_string(j, '$.text'), ' ')) AS hashtag FROM posts),
counts AS (SELECT hashtag, count(*) AS count FROM tags WHERE contains(hashtag, '#') GROUP BY hashtag)"""

STREAM_HASHTAG_COUNTS_SQL = _HASHTAGS + "\nSELECT hashtag, count FROM counts"

STREAM_TRENDING_HASHTAGS_SQL = _HASHTAGS + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, hashtag) AS INTEGER) AS rank, hashtag, count
FROM counts ORDER BY rank LIMIT 10"""

STREAM_FOLLOWER_FILTER_SQL = _PARSED + """
SELECT partition, "offset", value FROM p
WHERE (CASE WHEN j IS NOT NULL AND json_type(j, '$.user.followers_count') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(j, '$.user.followers_count') AS BIGINT) ELSE 0 END) > 10000"""

STREAM_TRACKED_POSTS_SQL = _PARSED + r"""
SELECT partition, "offset", CAST(json_extract(j, '$.id') AS BIGINT) AS post_id, json_extract_string(j, '$.text') AS text
FROM posts
WHERE list_has_any(list_transform(regexp_extract_all(json_extract_string(j, '$.text'), '[\pL\p{Nd}_]+'), lambda w: lower(w)),
                   ['launch', 'rain', 'coffee', 'golazo'])"""

STREAM_LOCATED_POSTS_SQL = _PARSED + """,
pts AS (SELECT partition, "offset", CAST(json_extract(j, '$.id') AS BIGINT) AS post_id,
               json_extract_string(j, '$.text') AS text,
               TRY_CAST(json_extract(j, '$.coordinates.coordinates[0]') AS DOUBLE) AS lon,
               TRY_CAST(json_extract(j, '$.coordinates.coordinates[1]') AS DOUBLE) AS lat FROM posts)
SELECT * FROM pts WHERE (lon BETWEEN -10 AND 40 AND lat BETWEEN 35 AND 70)
                     OR (lon BETWEEN -80 AND -30 AND lat BETWEEN -40 AND 10)"""

STREAM_ROUTE_DELETES_SQL = _PARSED + """
SELECT partition, "offset",
  CASE WHEN json_type(j) = 'OBJECT' AND json_extract(j, '$.delete') IS NOT NULL THEN 'delete'
       WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR' THEN 'status'
       ELSE 'invalid' END AS route
FROM p"""

TOPIC_CONSUME_RECORDS_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, partition, "offset", timestamp FROM feed_records"""

STREAM_POST_ARCHIVE_SQL = """
WITH p AS (SELECT timestamp, topic, partition, "offset", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j FROM feed_records),
posts AS (SELECT *, CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.id') AS BIGINT) END AS post_id,
                 CASE WHEN json_type(j, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.user.id') AS BIGINT) END AS user_id,
                 json_extract_string(j, '$.text') AS text FROM p
          WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR' AND json_extract(j, '$.delete') IS NULL),
notices AS (SELECT TRY_CAST(json_extract(j, '$.delete.status.id') AS BIGINT) AS post_id FROM p
            WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')),
last AS (SELECT post_id, arg_max({'user_id': user_id, 'text': text}, (timestamp, topic, partition, "offset")) AS post FROM posts
         WHERE post_id IS NOT NULL AND post_id NOT IN (SELECT post_id FROM notices WHERE post_id IS NOT NULL) GROUP BY post_id)
SELECT post_id, post.user_id AS user_id, post.text AS text FROM last"""

"""Drawing the documents that look most like a target collection, without replacement.

Runs of one to three words are hashed into buckets.  A bucket's gain is the logarithm of how much more
frequent it is in the target texts than in the corpus; a document's weight is the sum of the gains of
its features, read from one small array.  With Gumbel noise added to the weights, the highest scores
are a sample drawn in proportion to importance.

All scores are ranked by a distributed radix sort.  It orders rows by one digit of their keys at a
time, from the last digit to the first.  Each pass is a stable counting sort: digits are counted in
every block of rows, sums over the counts give the first place of each digit of each block, and each
row's place follows from its position among equal digits.  No pass compares rows across blocks, and a
digit that most rows share is spread over all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.texts import saved, text_or_empty, with_text_columns
from tributary.session import ship_package

BUCKETS = 10_000
#: Gains and noise are rounded down to thousandths.
SCALE = 1000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Bits of one digit of the radix sort, and of the positions inside one block of rows.
DIGIT_BITS = 16
BLOCK_BITS = 16
#: Lower-cases A-Z and turns all other ASCII characters but digits and letters into spaces.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def feature_buckets(text: str, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to three words joined by spaces."""
    words = text.encode().translate(WORD_BYTES).split()
    later = [b" " + w for w in words[1:]]
    one = list(map(crc32, words))
    two = list(map(crc32, later, one))  # a checksum goes on from the one of the run's beginning
    three = list(map(crc32, later[1:], two))
    return len(words), np.array(one + two + three, np.int64) % buckets


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                counts += np.bincount(feature_buckets(value, buckets)[1], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts)], names=["bucket", "n"])

    found = docs.select(text_or_empty(text)).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy(int)] = found["n"].to_numpy(int)
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket in thousandths, with one added to every count."""
    size = float(len(corpus))
    all_corpus, all_target = float(corpus.sum()) + size, float(target.sum()) + size
    return np.array([math.floor(SCALE * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add n_words, n_features and weight, the sum of the gains of a text's features (0 without any)."""
    def work(texts: list[str]) -> list:
        found = [feature_buckets(t, len(gains)) for t in texts]
        return [[n for n, _ in found], [len(b) for _, b in found], [int(gains[b].sum()) for _, b in found]]

    return with_text_columns(docs, text, "n_words long, n_features long, weight long", work, keep)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Noise in thousandths that depends on the key and the seed alone; a null key counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(uniform))).cast("long")


def counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Sort rows by a digit, stably: ``place`` becomes the place in the new order, from 0."""
    cut = rows.withColumn("digit", digit).withColumn("block", F.shiftright("place", BLOCK_BITS))
    counts = cut.groupBy("digit", "block").agg(F.count("*").alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row for each digit, so the window over all of them is small.
    digits = counts.groupBy("digit").agg(F.sum("n").alias("n")).select(
        "digit", F.coalesce(F.sum("n").over(before.orderBy("digit")), F.lit(0)).alias("digit_start"))
    starts = counts.select("digit", "block", F.coalesce(F.sum("n").over(before.partitionBy("digit").orderBy("block")), F.lit(0)).alias("start"))
    starts = starts.join(digits, "digit").select("digit", "block", (F.col("start") + F.col("digit_start")).alias("start"))
    among = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place")) - 1
    return (cut.withColumn("among", among).join(starts, ["digit", "block"])
            .withColumn("place", F.col("start") + F.col("among")).select(*rows.columns))


def radix_places(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The place of every row in the order of its keys, the first key first: ``rows`` with place.

    Keys are whole numbers from 0.  Rows with equal keys get different places.  Every pass is
    saved, so a lost executor costs one pass at most.
    """
    placed = saved(rows.withColumn("place", F.monotonically_increasing_id()), "radix-rows")
    largest = placed.agg(*[F.max(k).alias(k) for k in keys]).first()
    for key in reversed(keys):
        for shift in range(0, (largest[key] or 0).bit_length(), DIGIT_BITS):
            digit = F.shiftright(key, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
            placed = saved(counting_pass(placed, digit), "radix-pass")
    return placed


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, text: str = "text", doc_id: str = "doc_id",
             keep: list[str] | None = None) -> DataFrame:
    """Draw ``percent`` of the documents with ``LEAST_WORDS`` words or more, in proportion to importance.

    Adds n_words, n_features, weight, score and rank: 1, 2, 3... for the drawn documents by score
    from high to low, ties by smaller id, and null for the others.  Null texts are read as empty,
    null ids come last among ties, and repeated rows are ranked one by one.  Columns with these names
    are replaced.  ``keep`` names the columns to carry over, the id among them (all by default).
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target))
    weighed = weigh_documents(docs, gains, text, keep)
    scored = saved(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col(doc_id), seed))
                   .withColumn("row_of_rank", F.monotonically_increasing_id()), "importance-scores")
    able = scored.where(F.col("n_words") >= LEAST_WORDS)
    n, highest, least_id, last_id = able.agg(F.count("*"), F.max("score"), F.min(doc_id), F.max(doc_id)).first()
    if not n:
        return scored.withColumn("rank", F.lit(None).cast("long")).drop("row_of_rank")
    order_id = F.coalesce(F.col(doc_id), F.lit((last_id or 0) + 1)) - F.lit(least_id or 0)
    keys = able.select("row_of_rank", (F.lit(highest) - F.col("score")).alias("below"), order_id.cast("long").alias("order_id"))
    drawn = radix_places(keys, ["below", "order_id"]).where(F.col("place") < n * percent // 100)
    ranks = drawn.select("row_of_rank", (F.col("place") + 1).alias("rank"))
    return scored.drop("rank").join(ranks, "row_of_rank", "left").drop("row_of_rank")

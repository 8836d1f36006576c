"""One-permutation MinHash fingerprints, in DataFrame expressions only.

Each shingle is hashed once; the top bits of the hash choose a bin, and the smallest hash of
each bin is kept.  An empty bin borrows the value of another one, found by probing bins in an
order that depends on the empty bin alone (optimal densification), so equal sets always agree.
Of each bin the low-order byte is stored, eight to a long.  The likeness of two texts is the
share of equal bytes, corrected for those that agree by chance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.texts import text_or_empty

BIN_BITS = 7
BINS = 1 << BIN_BITS
WORDS = 5
#: Bits of a hash below its bin number; a value with all of them set marks an empty bin.
REST = 63 - BIN_BITS
EMPTY = (1 << REST) - 1
#: Bins probed one by one before all filled bins are ranked.
PROBES = 8
LEAST_ID = -(1 << 63)


def _filled(value: Column) -> Column:
    return F.when(value.bitwiseAND(F.lit(EMPTY)) != EMPTY, value)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the packed fingerprint of a text column: an array of ``BINS`` / 8 longs.

    Shingles are runs of five words with A-Z lower-cased; a shorter text is one shingle.  A text
    without words has a fingerprint of its own that is alike to no other.
    """
    words = F.split(F.trim(F.translate(F.col(text), "\t\n\x0b\f\r" + "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "     abcdefghijklmnopqrstuvwxyz")), " +")
    hashed = df.withColumn("_words_", F.transform(words, lambda w: F.xxhash64(w)))
    line = F.col("_words_")
    last = F.greatest(F.size(line) - WORDS, F.lit(0))
    shingles = F.transform(F.slice(line, 1, last + 1), lambda h, i: F.xxhash64(
        h, *[F.get(line, i + k) for k in range(1, WORDS)]).bitwiseAND(F.lit((1 << 63) - 1)))
    shingles = F.when(F.trim(F.col(text)) == "", F.array().cast("array<bigint>")).otherwise(shingles)
    marks = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.shiftleft(i.cast("long"), REST).bitwiseOR(F.lit(EMPTY)))
    ordered = hashed.withColumn("_sorted_", F.sort_array(F.concat(shingles, marks))).drop("_words_")
    line = F.col("_sorted_")
    least = F.filter(line, lambda x, i: ~(F.shiftright(x, REST).eqNullSafe(F.shiftright(F.get(line, i - 1), REST))))
    binned = ordered.withColumn("_bins_", least).drop("_sorted_")
    bins = F.col("_bins_")

    def borrowed(i: Column) -> Column:
        probes = [_filled(F.get(bins, F.pmod(F.xxhash64(i, F.lit(k)), F.lit(BINS)).cast("int"))) for k in range(PROBES)]
        full = F.filter(bins, lambda x: x.bitwiseAND(F.lit(EMPTY)) != EMPTY)
        ranked = F.array_min(F.transform(full, lambda x: F.struct(F.xxhash64(i, F.shiftright(x, REST)).alias("rank"), x.alias("value"))))["value"]
        return F.coalesce(*probes, ranked, F.xxhash64(i))

    dense = binned.withColumn("_dense_", F.transform(bins, lambda x, i: F.when(x.bitwiseAND(F.lit(EMPTY)) == EMPTY, borrowed(i)).otherwise(x).bitwiseAND(F.lit(255)))).drop("_bins_")
    codes = F.col("_dense_")
    packed = F.transform(F.sequence(F.lit(0), F.lit(BINS - 8), F.lit(8)), lambda at: reduce(
        Column.bitwiseOR, [F.shiftleft(F.get(codes, at + k), 8 * k) for k in range(8)]))
    return dense.withColumn(name, packed).drop("_dense_")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of common shingles of two fingerprints, from 0 to 1."""
    def different(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for shift in (4, 2, 1):  # gathers each byte's bits in its lowest one
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))

    unlike = F.aggregate(F.zip_with(a, b, different), F.lit(0), lambda total, n: total + n)
    chance = 1 / 256
    return F.greatest(F.lit(0.0), (1 - unlike / BINS - chance) / (1 - chance))


def spelled(fingerprint: Column | str) -> Column:
    """A packed fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Add fingerprint, and next_text and next_fingerprint of the next document by id; the first follows the last.

    A window over all documents would be one task.  Ids are cut into ``parts`` ranges at their
    quantiles, and each range also gets the first document of the range after it.  The driver
    sees only the bounds and one id for each range.
    """
    keyed = docs.withColumn("_id_", F.coalesce(F.col("doc_id").cast("long"), F.lit(LEAST_ID)))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    bounds = docs.select(F.percentile_approx(F.col("doc_id").cast("long"), shares, 20 * parts)).first()[0] or []
    cuts = F.array(*[F.lit(int(b)) for b in sorted(set(bounds))]).cast("array<bigint>")
    ranged = keyed.withColumn("_range_", F.size(F.filter(cuts, lambda b: b < F.col("_id_"))))
    firsts = sorted(ranged.groupBy("_range_").agg(F.min("_id_")).collect())
    before = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    starts = F.broadcast(docs.sparkSession.createDataFrame(before, "_start_ long, _before_ int"))
    repeated = (ranged.join(starts, F.col("_id_") == F.col("_start_")).withColumn("_range_", F.col("_before_")).drop("_start_", "_before_")
                .withColumn("_copy_", F.lit(True)))
    order = Window.partitionBy("_range_").orderBy("_copy_", "_id_", "_tie_")
    both = ranged.withColumn("_copy_", F.lit(False)).unionByName(repeated).withColumn("_tie_", F.xxhash64("text"))
    marked = with_fingerprint(both, "text", "fingerprint")
    ahead = marked.withColumns({f"next_{c}": F.lead(c).over(order) for c in ("text", "fingerprint")})
    return ahead.where(~F.col("_copy_")).drop("_id_", "_range_", "_copy_", "_tie_")


def fingerprint_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The fingerprint of every document: (doc_id, text, fingerprint); null texts are read as empty."""
    return with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text")), "text", "fingerprint")


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How far fingerprints notice an edit: each document against an edited copy and the next document.

    The edited copy ends with the beginning of the next document by id instead of its own last
    quarter.  Null ids come first; rows that share an id are ordered by their texts.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ahead = with_next(docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text")), parts)
    size = F.char_length("text")
    cut = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - cut), F.substring(F.col("next_text"), F.lit(1), cut))
    marked = with_fingerprint(ahead.select("doc_id", size.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited")),
                              "edited", "edited_fingerprint")
    return marked.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), spelled("fingerprint").alias("fingerprint"),
                         spelled("edited_fingerprint").alias("edited_fingerprint"),
                         likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                         likeness("fingerprint", "next_fingerprint").alias("near_next"))

"""SimHash near-duplicates: fingerprints, links found with pivot distances, and their groups.

A fingerprint has 64 bits; a bit is set if more than half of the document's shingle hashes set
it.  Equal fingerprints are collapsed before anything is compared, so a group of a million
copies costs as much as one document.

Links between different fingerprints come from an equi-join on parts of the fingerprint: cut
into six blocks, two fingerprints that differ in two bits agree in at least four blocks, so
each is entered under its 15 choices of four blocks.  Each entry carries a table of Hamming
distances to reference fingerprints.  By the triangle inequality such a distance cannot differ
by more than the distance between the two; pairs with a larger difference in any coordinate
are discarded inside the join, and the survivors are verified bit by bit.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.texts import saved, text_or_empty, with_text_columns

WORD = re.compile(rb"[^\x20\x09-\x0D]+").findall
#: Reference fingerprints, by a rule: the start of the digest of their number.
PIVOTS = [int.from_bytes(hashlib.sha256(bytes([i])).digest()[:8], "big", signed=True) for i in range(16)]
#: Hashes whose bits are counted at once.
COUNTED = 1 << 16


def shingle_hashes(text: str, words: int, seed: int) -> np.ndarray:
    """XXH64 of each run of ``words`` words, joined by spaces, with A-Z lower-cased."""
    found = WORD(text.encode().lower())
    if not found:
        return np.zeros(0, ">u8")
    line = b" ".join(found)
    ends = list(accumulate([len(w) + 1 for w in found]))
    last = min(words, len(found)) - 1
    digest = xxhash.xxh64_intdigest
    return np.array([digest(line[a:b - 1], seed) for a, b in zip([0, *ends], ends[last:])], ">u8")


def fingerprint(text: str, words: int = 3, seed: int = 42) -> int:
    """The text's fingerprint as a signed 64-bit integer; zero without any word."""
    hashes = shingle_hashes(text, words, seed)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED):
        counts += np.unpackbits(hashes[at:at + COUNTED].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, words: int = 3, seed: int = 42, text: str = "text", name: str = "fingerprint",
                      keep: list[str] | None = None) -> DataFrame:
    """Add each text's fingerprint as a long; null and empty texts have fingerprint zero."""
    def work(texts: list[str]) -> list:
        return [[fingerprint(t, words, seed) for t in texts]]

    return with_text_columns(docs, text, f"`{name}` bigint", work, keep)


def _byte(packed: Column, i: int) -> Column:
    return F.shiftrightunsigned(packed, 8 * i).bitwiseAND(F.lit(255))


def _pivot_tables(value: Column) -> list[Column]:
    """Distances to the reference fingerprints, eight to a long."""
    tables = []
    for first in range(0, len(PIVOTS), 8):
        packed = F.lit(0).cast("long")
        for i, pivot in enumerate(PIVOTS[first:first + 8]):
            packed = packed.bitwiseOR(F.shiftleft(F.bit_count(value.bitwiseXOR(F.lit(pivot))).cast("long"), 8 * i))
        tables.append(packed.alias(f"pivots{first // 8}"))
    return tables


def near_fingerprints(fingerprints: DataFrame, bits: int = 2, name: str = "fingerprint") -> DataFrame:
    """All pairs (a, b), a < b, of different fingerprints that differ in at most ``bits`` bits.

    ``fingerprints`` holds distinct values in column ``name``.  A pair comes once for each choice of
    blocks in which it agrees.
    """
    blocks = bits + 4
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(m) for m in combinations(parts, blocks - bits)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    value = F.col(name)
    choices = F.array(*[F.struct(F.lit(i).alias("choice"), value.bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(signed)])
    entries = fingerprints.select(value.alias("value"), *_pivot_tables(value), F.inline(choices))
    a, b = entries.alias("a"), entries.alias("b")
    close = F.col("a.value") < F.col("b.value")
    for i in range(len(PIVOTS)):
        table = f"pivots{i // 8}"
        close = close & (F.abs(_byte(F.col(f"a.{table}"), i % 8) - _byte(F.col(f"b.{table}"), i % 8)) <= bits)
    close = close & (F.bit_count(F.col("a.value").bitwiseXOR(F.col("b.value"))) <= bits)
    same = (F.col("a.choice") == F.col("b.choice")) & (F.col("a.part") == F.col("b.part"))
    return a.join(b, same & close).select(F.col("a.value").alias("a"), F.col("b.value").alias("b"))


def _joined_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one partition by links from each node to the smallest one it reaches there."""
    above: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = above[up]
            node = up
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            low, high = sorted((root(a), root(b)))
            above[high] = low
    nodes = [n for n in above if root(n) != n]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([root(n) for n in nodes], pa.int64())], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: (node, root).

    Each round first joins up the links inside each partition, then hands all neighbours of a node
    over to the smallest of them, until every node but the roots has its root as only neighbour.
    Only links are shuffled, and no task sees more than its partition of them.
    """
    links = saved(links.select("a", "b"), "links")
    while True:
        here = links.select("a", "b").mapInArrow(_joined_here, "a long, b long")
        both = here.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select("x.*")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        joined = both.join(least, "a")
        moved = F.explode(F.array_distinct(F.array("a", "b"))).alias("a")
        links = saved(joined.select(moved, F.col("root").alias("b"), ((F.col("b") != F.col("root")) & (F.col("a") != F.col("root"))).alias("open"))
                      .where("a <> b OR open"), "links")
        if links.where("open").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).distinct()


def with_roots(values: DataFrame, bits: int) -> DataFrame:
    """Add the smallest fingerprint of each group to a table of distinct fingerprints."""
    roots = components(near_fingerprints(values.select("fingerprint"), bits))
    return values.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(docs: DataFrame, words: int = 3, bits: int = 2, seed: int = 42, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """The fingerprint of each row and its group: (doc_id, fingerprint, component_id).

    Two rows are linked if their fingerprints differ in at most ``bits`` bits; component_id is
    the smallest id reachable over links, the row's own included.  Rows without words link like
    any others.  Repeated rows fall into one group; a null id is kept but never names a group
    unless no member has an id.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    marked = saved(with_fingerprints(rows, words, seed, keep=["doc_id"]), "fingerprints")
    values = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprint-values")
    linked = with_roots(values, bits)
    named = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = linked.join(named, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, words: int = 3, bits: int = 2, seed: int = 42, doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest id stays.

    A document without an id stays only if no other of its group has one.  Rows that repeat both id
    and text are reduced to one.  All columns are returned as they came.
    """
    text_key = F.xxhash64(text_or_empty(text)).alias("text_key")
    marked = with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), text_key), words, seed,
                               keep=["doc_id", "text_key"])
    order = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "text_key")
    values = saved(marked.groupBy("fingerprint").agg(F.min(order).alias("least")), "fingerprint-values")
    first = with_roots(values, bits).groupBy("root").agg(F.min("least").alias("least")).select("least.doc_id", "least.text_key")
    numbered = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("row_id"), text_key.alias("row_key"))
    same = (F.col("row_key") == F.col("text_key")) & F.col("row_id").eqNullSafe(F.col("doc_id"))
    return numbered.join(first, same, "left_semi").dropDuplicates(["row_id", "row_key"]).select("row.*")

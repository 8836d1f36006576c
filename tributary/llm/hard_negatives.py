"""Hard negatives: rows of another label that score nearly as high as an anchor's own positives.

Vectors are read as whole numbers, so scores are exact.  Several candidates are packed into one wide
number, each in a field of its own (Kronecker substitution): one multiplication with a component of an
anchor serves them all, and the sums of the products are cut into the separate scores afterwards.
Doubles hold whole numbers up to 2^53 exactly, so the packed products run as matrix products.

Anchors and candidates are dealt into blocks of bounded size by a hash of their ids, and every block
of anchors meets every block of candidates.  Each meeting hands on only the few best rows of each
anchor.  The first pass looks at rows with the anchor's label, the second at all others, so each
pair is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.texts import saved
from tributary.operators.relational import ranked_within
from tributary.session import ship_package

#: Whole numbers for one unit of a component.
UNIT = 256
#: Components in one block of anchors or candidates, at most (on average).
BLOCK_VALUES = 2_000_000
#: Anchors that are multiplied at once.
ANCHOR_ROWS = 128
#: Whole numbers below this are exact in doubles.
EXACT = 1 << 53


def packed_products(anchors: np.ndarray, others: np.ndarray, bound: int) -> np.ndarray:
    """The inner product of every anchor with every other row, exactly.

    Rows hold whole numbers as doubles.  ``bound`` is at least the squared length of any of them,
    and so at least the size of any inner product, partial sums included.  Where doubles would not
    be exact, Python's unbounded integers take their place.
    """
    width = bound.bit_length() + 1
    if bound < EXACT:
        kind, fields = float, 1
        while bound * sum(1 << width * i for i in range(fields + 1)) < EXACT:
            fields += 1
    else:
        whole = np.frompyfunc(int, 1, 1)
        kind, fields, anchors, others = object, 4, whole(anchors), whole(others)
    padded = np.zeros((-(-len(others) // fields) * fields, others.shape[1]), kind)
    padded[:len(others)] = others
    products = anchors @ sum(padded[i::fields] * (1 << width * i) for i in range(fields)).T
    if kind is float:
        products = products.astype(np.int64)
    scores = np.empty((len(anchors), len(padded)), np.int64)
    half = 1 << width - 1
    for i in range(fields):
        field = ((products + half) & (2 * half - 1)) - half
        scores[:, i::fields] = field
        products = (products - field) >> width
    return scores[:, :len(others)]


def best_of_each(group: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of each group, ties by smaller id."""
    order = np.lexsort((ids, -scores, group))
    first = np.searchsorted(group[order], group[order])
    return order[np.arange(len(order)) - first < most]


def _rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and whole-number vectors of a block, sorted by label."""
    ids, labels = (table[c].to_numpy() for c in ("vec_id", "label"))
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(ids), -1)
    order = np.argsort(labels, kind="stable")
    return ids[order], labels[order], np.floor(UNIT * vectors[order])


def _meetings(anchors: tuple, others: tuple, bound: int, same: bool) -> Iterator[tuple]:
    """Places of some anchors of one label, places of the rows to compare them with, and their scores."""
    (_, labels, vectors), (_, other_labels, other_vectors) = anchors, others
    for label in np.unique(labels):
        rows = np.flatnonzero(labels == label)
        wanted = np.flatnonzero((other_labels == label) == same)
        if len(wanted):
            for begin in range(0, len(rows), ANCHOR_ROWS):
                some = rows[begin:begin + ANCHOR_ROWS]
                yield some, wanted, packed_products(vectors[some], other_vectors[wanted], bound)


def positives_in_block(anchors: pa.Table, others: pa.Table, bound: int, most: int) -> pa.Table:
    """The best ``most`` other rows with each anchor's label."""
    left, right = _rows(anchors), _rows(others)
    found = [np.empty((0, 3), np.int64)]
    for some, wanted, scores in _meetings(left, right, bound, same=True):
        allowed = left[0][some][:, None] != right[0][wanted]
        if scores.shape[1] > most + 1:  # one of the best may be the anchor itself
            allowed &= scores >= np.partition(scores, -most - 1, axis=1)[:, [-most - 1]]
        row, column = allowed.nonzero()
        ids, scores = right[0][wanted[column]], scores[row, column]
        best = best_of_each(row, scores, ids, most)
        found.append(np.stack([left[0][some[row[best]]], ids[best], scores[best]], axis=1))
    return pa.table(list(np.concatenate(found).T), ["anchor_id", "positive_id", "positive_score"])


def negatives_in_block(anchors: pa.Table, others: pa.Table, bound: int, most: int, least_percent: int) -> pa.Table:
    """The best ``most`` rows of other labels for each positive, in the range that its score allows."""
    left, right = _rows(anchors), _rows(others)
    by_anchor = {a: p for a, p in zip(anchors["vec_id"].to_pylist(), anchors["positives"].to_pylist())}
    found = [np.empty((0, 5), np.int64)]
    for some, wanted, scores in _meetings(left, right, bound, same=False):
        positives = [by_anchor[a] for a in left[0][some].tolist()]
        # A negative score allows no range, as its share of it is the larger number.
        limits = [[p["positive_score"] for p in ps if p["positive_score"] >= 0] for ps in positives]
        low = np.array([-(-min(x) * least_percent // 100) if x else 1 for x in limits])
        high = np.array([max(x) if x else 0 for x in limits])
        row, column = ((scores >= low[:, None]) & (scores <= high[:, None])).nonzero()
        ids, near = right[0][wanted[column]], scores[row, column]
        for i in range(max(map(len, positives))):
            own, score = np.array([(p[i]["positive_id"], p[i]["positive_score"]) if i < len(p) else (0, -1) for p in positives]).T
            least = np.array([-(-x * least_percent // 100) for x in score.tolist()])
            fits = np.flatnonzero((near >= least[row]) & (near <= score[row]))
            best = fits[best_of_each(row[fits], near[fits], ids[fits], most)]
            at = row[best]
            found.append(np.stack([left[0][some[at]], own[at], score[at], ids[best], near[best]], axis=1))
    return pa.table(list(np.concatenate(found).T), ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def usable_rows(rows: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector of finite components; of a repeated id the smallest row."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"))
    kept = kept.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    return kept.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels.

    ``rows`` has vec_id, label and vector (other columns are ignored); ``is_anchor`` is a condition on
    vec_id or label.  Components x count as floor(256 * x), and scores are inner products.  An anchor's
    positives are its best ``positives`` other rows of the same label.  A negative's score lies between
    ``least_percent`` percent and all of the positive's.  Ties go to the smaller vec_id.

    Rows without a label or with a null, infinite or missing component take no part; a repeated vec_id
    counts once; shorter vectors end in zeros.  Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score, with no row where nothing fits.
    """
    spark = rows.sparkSession
    ship_package(spark)
    kept = saved(usable_rows(rows), "vectors")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + (F.abs(x * UNIT) + 1) * (F.abs(x * UNIT) + 1))
    n, anchors, size, longest = kept.agg(F.count("*"), F.count_if(is_anchor), F.max(F.size("vector")), F.max(length)).first()
    size, bound = max(size or 1, 1), int((longest or 0) * 1.000001) + 1
    if bound >= 1 << 60:
        raise ValueError("vectors are too long: their scores don't fit 64-bit integers")
    block = max(BLOCK_VALUES // size, 1)
    cells, parts = max(-(-n // block), spark.sparkContext.defaultParallelism), -(-anchors // block)
    filled = kept.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), size - F.size("vector"))))

    def dealt(side: DataFrame, own: str, number: int, other: str, copies: int) -> DataFrame:
        """Deal rows into their own blocks, with a copy for each block of the other side."""
        return (side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(max(number, 1))))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(max(copies, 1) - 1)).cast("array<long>"))))

    others = dealt(filled, "cell", cells, "part", parts).groupBy("cell", "part")

    def meet(side: DataFrame, work, schema: str) -> DataFrame:
        return dealt(side, "part", parts, "cell", cells).groupBy("cell", "part").cogroup(others).applyInArrow(work, schema)

    chosen = filled.where(is_anchor)
    near = meet(chosen, lambda left, right: positives_in_block(left, right, bound, positives),
                "anchor_id long, positive_id long, positive_score long")
    near = ranked_within(near, ["anchor_id"], [F.desc("positive_score"), "positive_id"], positives)
    own = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    hard = meet(saved(chosen.join(own, "vec_id"), "positives"),
                lambda left, right: negatives_in_block(left, right, bound, negatives, least_percent),
                "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    best = ranked_within(hard, ["anchor_id", "positive_id"], [F.desc("negative_score"), "negative_id"], negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

"""Ranked full-text search over a term index (BM25), with boolean composition.

An index is the postings table ``(id, term, tf, positions, dl)`` plus two collection
statistics, N (documents with at least one token) and avgdl.  ``scan_index`` reads the
texts once and keeps the postings of the terms that a search asks for, which is all that a single
search needs.  ``build_index`` keeps every term, for many searches over the same texts: written
sorted by term, a lookup reads only the row groups whose term range covers it.

    idf   = ln(1 + (N - df + 0.5) / (df + 0.5))
    score = idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl)),  k1 = 1.2, b = 0.75

Every search returns ``(id, score)``; ``page`` ranks the hits by score descending, then id.
Boolean clauses combine such frames with joins: ``must`` adds scores over an inner join,
``filter`` restricts with a semi-join, ``must_not`` removes with an anti-join and
``should`` adds a score through a left join.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tributary.functions.edit_distance import fuzzy_allowance, osa_distance
from tributary.operators.relational import top_k
from tributary.operators.text import postings
from tributary.session import ship_package, work_dir

K1 = 1.2
B = 0.75

Analyzer = Callable[[DataFrame, str, str], DataFrame]


@dataclass
class TextIndex:
    postings: DataFrame
    id_col: str
    n_docs: int
    avgdl: float
    analyzer: Analyzer

    def analyze(self, text: str) -> list[tuple[int, str]]:
        """(position, term) pairs of a query text, analyzed like the indexed field."""
        return analyze_query(self.postings.sparkSession, self.analyzer, text)


def analyze_query(spark: SparkSession, analyzer: Analyzer, text: str) -> list[tuple[int, str]]:
    """(position, term) pairs of a query text."""
    query = spark.createDataFrame([(0, text)], "qid long, text string")
    return sorted((r.pos, r.term) for r in analyzer(query, "qid", "text").select("pos", "term").collect())


def build_index(docs: DataFrame, id_col: str, col: str, analyzer: Analyzer,
                path: str | None = None) -> TextIndex:
    """Analyze ``docs[col]`` and build its postings; written sorted by term when ``path`` is given."""
    spark = docs.sparkSession
    if path:
        held: list = []
        post = postings(analyzer(docs, id_col, col), id_col, held)
        post.orderBy("term", id_col).write.mode("overwrite").parquet(path)
        for frame in held:
            frame.unpersist()
        post = spark.read.parquet(path)
    else:
        post = postings(analyzer(docs, id_col, col), id_col)
    stats = post.groupBy(id_col).agg(F.first("dl").alias("dl")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("dl").alias("avgdl")).first()
    return TextIndex(post, id_col, int(stats["n"] or 0), float(stats["avgdl"] or 0.0), analyzer)


def scan_index(docs: DataFrame, id_col: str, positions: Column, analyzer: Analyzer, wanted: Callable[[Column], Column]) -> TextIndex:
    """An index of the terms for which ``wanted`` holds, from one scan and without a shuffle.

    ``positions`` is an array with the array of terms at each position of a document's text.  The
    postings that were asked for are written, while the collection statistics are summed up on the way.
    """
    counted = docs.select(id_col, positions.alias("at")).select(id_col, "at", F.size(F.filter("at", lambda terms: F.size(terms) > 0)).alias("dl"))
    totals = Observation()
    counted = counted.where("dl > 0").observe(totals, F.count(F.lit(1)).alias("n"), F.sum("dl").alias("dl"))
    found = F.flatten(F.transform("at", lambda terms, pos: F.transform(
        F.filter(terms, wanted), lambda term: F.struct(term.alias("term"), pos.alias("pos")))))
    hits = counted.select(id_col, "dl", found.alias("found")).select(
        id_col, "dl", "found", F.explode(F.array_distinct("found.term")).alias("term"))
    places = F.transform(F.filter("found", lambda x: x["term"] == F.col("term")), lambda x: x["pos"])
    path = work_dir(docs.sparkSession, "postings")
    hits.select(id_col, "term", F.size(places).alias("tf"), places.alias("positions"), "dl").write.parquet(path)
    n = totals.get["n"]
    return TextIndex(docs.sparkSession.read.parquet(path), id_col, n, totals.get["dl"] / n if n else 0.0, analyzer)


def term_scores(ix: TextIndex, terms: list[str]) -> DataFrame:
    """BM25 parts and score of each (document, term) for the given terms."""
    return score_postings(ix, ix.postings.where(F.col("term").isin(sorted(set(terms)))))


def score_postings(ix: TextIndex, p: DataFrame) -> DataFrame:
    """BM25 parts and score of some of the index's postings, with all documents of each term."""
    dfs = p.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n, avgdl = float(ix.n_docs), float(ix.avgdl)
    idf = F.log(F.lit(1.0) + (F.lit(n) - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5)))
    norm = F.col("tf") + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("dl") / F.lit(avgdl))
    score = idf * F.col("tf") * F.lit(K1 + 1) / norm
    return (p.join(dfs, "term")
            .select(ix.id_col, "term", "tf", "df", F.lit(ix.n_docs).cast("bigint").alias("n_docs"),
                    idf.alias("idf"), "dl", F.lit(avgdl).alias("avgdl"), score.alias("score"), "positions"))


def _clauses(analyzed: list[tuple[int, str]]) -> list[tuple[str, ...]]:
    """Alternatives per query position; identical positions count once."""
    by_pos: dict[int, set[str]] = {}
    for pos, term in analyzed:
        by_pos.setdefault(pos, set()).add(term)
    out: list[tuple[str, ...]] = []
    for pos in sorted(by_pos):
        clause = tuple(sorted(by_pos[pos]))
        if clause not in out:
            out.append(clause)
    return out


def score_clauses(ix: TextIndex, clauses: list[tuple[str, ...]],
                  weights: dict[str, float] | None = None) -> DataFrame:
    """Each clause contributes the best score among its alternatives; clauses add."""
    spark = ix.postings.sparkSession
    if not clauses:
        return spark.createDataFrame([], f"{ix.id_col} long, score double")
    rows = [(i, t, (weights or {}).get(t, 1.0)) for i, clause in enumerate(clauses) for t in clause]
    table = spark.createDataFrame(rows, "clause int, term string, weight double")
    scored = term_scores(ix, [t for _, t, _ in rows]).join(F.broadcast(table), "term")
    best = scored.groupBy(ix.id_col, "clause").agg(F.max(F.col("score") * F.col("weight")).alias("s"))
    return best.groupBy(ix.id_col).agg(F.sum("s").alias("score"))


def search_term(ix: TextIndex, term: str) -> DataFrame:
    """Documents holding the exact (unanalyzed) term."""
    return term_scores(ix, [term]).select(ix.id_col, "score")


def search_match(ix: TextIndex, text: str) -> DataFrame:
    """Analyzed query text; any term may match; each distinct query position scores once,
    taking its best alternative when synonyms give several."""
    return score_clauses(ix, _clauses(ix.analyze(text)))


def search_score_breakdown(ix: TextIndex, term: str) -> DataFrame:
    """Score parts of every hit of one term."""
    return term_scores(ix, [term]).select(ix.id_col, "tf", "df", "n_docs", "idf", "dl", "avgdl", "score")


def constant_score(docs: DataFrame, id_col: str, value: float = 1.0) -> DataFrame:
    return docs.select(id_col, F.lit(float(value)).alias("score"))


def bool_query(id_col: str, must: list[DataFrame] = (), filters: list[DataFrame] = (),
               must_not: list[DataFrame] = (), should: list[DataFrame] = ()) -> DataFrame:
    """Combine scored clauses ``(id, score)`` and unscored id sets.

    With a required clause, ``should`` clauses only raise scores; without one, a hit must
    meet at least one ``should`` clause.
    """
    if must:
        hits = must[0].select(id_col, F.col("score").alias("_s0"))
        cols = ["_s0"]
        for i, m in enumerate(must[1:], 1):
            hits = hits.join(m.select(id_col, F.col("score").alias(f"_s{i}")), id_col, "inner")
            cols.append(f"_s{i}")
        opt = []
        for j, s in enumerate(should):
            hits = hits.join(s.select(id_col, F.col("score").alias(f"_o{j}")), id_col, "left")
            opt.append(F.coalesce(F.col(f"_o{j}"), F.lit(0.0)))
        total = sum([F.col(c) for c in cols] + opt, F.lit(0.0))
        hits = hits.select(id_col, total.alias("score"))
    elif should:
        union = should[0].select(id_col, "score")
        for s in should[1:]:
            union = union.unionByName(s.select(id_col, "score"))
        hits = union.groupBy(id_col).agg(F.sum("score").alias("score"))
    else:
        raise ValueError("a boolean query needs a must or a should clause")
    for f in filters:
        hits = hits.join(f.select(id_col), id_col, "left_semi")
    for n in must_not:
        hits = hits.join(n.select(id_col), id_col, "left_anti")
    return hits


def page(hits: DataFrame, id_col: str, size: int = 10) -> DataFrame:
    """The first page of hits: rank 1..size by score descending, then id."""
    # Rounded so that sums taken in a different order cannot reorder equal scores.
    hits = hits.withColumn("score", F.round("score", 10))
    return top_k(hits, [F.col("score").desc(), F.col(id_col).asc()], size).select("rank", id_col, "score")


# ------------------------------------------------------------------------------- phrases


def phrase_distance(query: list[str], positions: dict[str, list[int]]) -> int | None:
    """Smallest max(p_i - i) - min(p_i - i) over picks of distinct positions p_i of query
    term i, or None when some term is missing."""
    lists = [positions.get(t) for t in query]
    if any(not pl for pl in lists):
        return None
    if len(set(query)) == len(query):
        # Smallest window holding one shifted position from every list (k-way sweep).
        heap = [(lists[i][0] - i, i, 0) for i in range(len(query))]
        heapq.heapify(heap)
        hi = max(v for v, _, _ in heap)
        best = None
        while True:
            lo, i, j = heapq.heappop(heap)
            best = hi - lo if best is None else min(best, hi - lo)
            if j + 1 >= len(lists[i]):
                return best
            v = lists[i][j + 1] - i
            hi = max(hi, v)
            heapq.heappush(heap, (v, i, j + 1))
    best = None
    for pick in product(*lists):
        if len(set(pick)) < len(pick):
            continue
        shifted = [p - i for i, p in enumerate(pick)]
        d = max(shifted) - min(shifted)
        best = d if best is None else min(best, d)
    return best


def search_phrase(ix: TextIndex, text: str, slop: int = 0) -> DataFrame:
    """Documents holding the phrase within ``slop`` position moves; the match score is
    divided by one plus the smallest distance."""
    terms = [t for _, t in ix.analyze(text)]
    if not terms:
        return ix.postings.sparkSession.createDataFrame([], f"{ix.id_col} long, score double")
    ship_package(ix.postings.sparkSession)
    distinct = sorted(set(terms))
    cand = (ix.postings.where(F.col("term").isin(distinct))
            .groupBy(ix.id_col)
            .agg(F.map_from_entries(F.collect_list(F.struct("term", "positions"))).alias("pm"))
            .where(F.size("pm") == len(distinct)))

    @pandas_udf("int")
    def distance(pm: pd.Series) -> pd.Series:
        return pm.map(lambda m: phrase_distance(terms, {k: sorted(v) for k, v in dict(m).items()}))

    near = cand.select(ix.id_col, distance("pm").alias("d")).where(F.col("d") <= slop)
    match = search_match(ix, text)
    return match.join(near, ix.id_col).select(ix.id_col, (F.col("score") / (F.lit(1.0) + F.col("d"))).alias("score"))


# --------------------------------------------------------------------------------- fuzzy


def near_any(term: Column, query_terms: list[str]) -> Column:
    """Whether a term may be within the edit allowance of a query term.

    A swap costs one edit, but two in the Levenshtein distance, which Spark computes: so this
    keeps all that are near enough and a few more.
    """
    near = F.lit(False)
    for q in sorted(set(query_terms)):
        allow = fuzzy_allowance(q)
        near = near | ((F.abs(F.char_length(term) - len(q)) <= allow) & (F.levenshtein(term, F.lit(q)) <= 2 * allow))
    return near


def fuzzy_expansions(ix: TextIndex, query_terms: list[str]) -> DataFrame:
    """(query term, indexed term, distance) within the length-based edit allowance.

    The exact optimal string alignment distance is computed in Python, on distinct terms that
    passed ``near_any`` only.
    """
    ship_package(ix.postings.sparkSession)

    @pandas_udf("int")
    def osa(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([osa_distance(x, y) for x, y in zip(a, b)])

    asked = F.array(*[F.struct(F.lit(q).alias("q"), F.lit(fuzzy_allowance(q)).alias("allow")) for q in sorted(set(query_terms))])
    near = ix.postings.select("term").where(near_any(F.col("term"), query_terms)).distinct().select("term", F.inline(asked))
    return near.select("q", "term", "allow", osa("q", "term").alias("d")).where(F.col("d") <= F.col("allow")).select("q", "term", "d")


def search_fuzzy(ix: TextIndex, text: str) -> DataFrame:
    """Each query term scores its best expansion held by the document, as the expansion's
    term score divided by one plus the edit distance; query terms add."""
    query_terms = [t for _, t in ix.analyze(text)]
    if not query_terms:
        return ix.postings.sparkSession.createDataFrame([], f"{ix.id_col} long, score double")
    near = ix.postings.where(near_any(F.col("term"), query_terms))
    scored = score_postings(ix, near).join(fuzzy_expansions(ix, query_terms), "term")
    best = scored.groupBy(ix.id_col, "q").agg(F.max(F.col("score") / (F.lit(1.0) + F.col("d"))).alias("s"))
    return best.groupBy(ix.id_col).agg(F.sum("s").alias("score"))

"""Corpus analysis: text columns to token tables ``(id, pos, term)`` and index statistics.

Tokenizing is a native regular-expression extraction followed by ``posexplode``, so it
stays inside whole-stage code generation.  Rules for single terms (stop words, possessives,
stemming) are Python functions that run once for each distinct term of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions import porter, portuguese
from tributary.functions.text import LETTER_RUN, STANDARD_TOKEN, UNICODE_WHITESPACE_TOKEN
from tributary.session import ship_package

# English stop words removed by the English analysis.
ENGLISH_STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their then "
    "there these they this to was will with"
).split()


# ------------------------------------------------------------------------------ tokenizers


def _tokens(docs: DataFrame, id_col: str, text: Column, pattern: str, lower: bool = True) -> DataFrame:
    """Cut first, then lower-case: some capitals become two characters, which would cut a word."""
    cut = docs.select(F.col(id_col), F.posexplode(F.regexp_extract_all(text, F.lit(pattern), 0)).alias("pos", "term"))
    return cut.withColumn("term", F.lower("term")) if lower else cut


def tokens_standard(docs: DataFrame, id_col: str, col: str) -> DataFrame:
    """Lower-cased word and number tokens; punctuation dropped (``don't`` and ``3.14`` stay whole)."""
    return _tokens(docs, id_col, F.col(col), STANDARD_TOKEN)


def tokens_simple(docs: DataFrame, id_col: str, col: str) -> DataFrame:
    """Lower-cased runs of letters; digits and punctuation separate tokens."""
    return _tokens(docs, id_col, F.col(col), LETTER_RUN)


def tokens_whitespace(docs: DataFrame, id_col: str, col: str) -> DataFrame:
    """Runs of non-white-space characters; case and punctuation stay."""
    return _tokens(docs, id_col, F.col(col), UNICODE_WHITESPACE_TOKEN, lower=False)


def standard_terms(text: Column) -> Column:
    """The standard tokens of a text column as an array (for predicates on small fields)."""
    return F.transform(F.regexp_extract_all(text, F.lit(STANDARD_TOKEN), 0), lambda term: F.lower(term))


# --------------------------------------------------------------------------- term mappings


def _rewritten(terms: pa.Array, fn: Callable[[str], list[str]]) -> pa.Array:
    """``fn`` of every term; it runs once for each distinct term of the batch."""
    coded = terms.dictionary_encode()
    return pa.array([fn(term) for term in coded.dictionary.to_pylist()], pa.list_(pa.string())).take(coded.indices)


def apply_term_function(tokens: DataFrame, fn: Callable[[str], list[str]]) -> DataFrame:
    """Replace each token by the terms that ``fn`` gives it, at the same position.

    A term without any is dropped; positions of dropped terms stay as gaps.  Tokens stay where they
    are: nothing is shuffled, joined or kept in memory.
    """
    ship_package(tokens.sparkSession)

    @F.arrow_udf("array<string>")
    def rewritten(terms: pa.Array) -> pa.Array:
        return _rewritten(terms, fn)

    id_col = [c for c in tokens.columns if c not in ("pos", "term")][0]
    return tokens.select(id_col, "pos", rewritten("term").alias("terms")).select(id_col, "pos", F.explode("terms").alias("term"))


def terms_by_position(terms: Column, fn: Callable[[str], list[str]]) -> Column:
    """The same for an array of terms: an array with the array of terms at each position.

    The package must be shipped to the executors (``ship_package``) before this column is used.
    """
    @F.arrow_udf("array<array<string>>")
    def rewritten(texts: pa.Array) -> pa.Array:
        sizes = texts.value_lengths().to_numpy(zero_copy_only=False)
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        return pa.ListArray.from_arrays(offsets, _rewritten(texts.flatten(), fn))

    return rewritten(F.coalesce(terms, F.array().cast("array<string>")))


def strip_possessive(term: str) -> str:
    for suffix in ("'s", "’s"):
        if term.endswith(suffix):
            return term[: -len(suffix)]
    return term


def english_terms(term: str) -> list[str]:
    """Possessive removed, stop words dropped, Porter stem."""
    t = strip_possessive(term)
    if not t or t in ENGLISH_STOP_WORDS:
        return []
    return [porter.stem(t)]


def tokens_english(tokens: DataFrame) -> DataFrame:
    """English analysis of standard tokens; dropped words leave position gaps."""
    return apply_term_function(tokens, english_terms)


def portuguese_terms(stop_words: Iterable[str]) -> Callable[[str], list[str]]:
    stops = frozenset(stop_words)

    def fn(term: str) -> list[str]:
        if term in stops:
            return []
        stemmed = portuguese.stem(term)
        return [stemmed] if stemmed else []

    return fn


def tokens_portuguese(tokens: DataFrame) -> DataFrame:
    """Brazilian Portuguese analysis of standard tokens: Spark's Portuguese stop words
    dropped, stemmed, accents folded."""
    from pyspark.ml.feature import StopWordsRemover

    stops = StopWordsRemover.loadDefaultStopWords("portuguese")
    return apply_term_function(tokens, portuguese_terms(stops))


# ------------------------------------------------------------------------------- synonyms


def parse_synonym_rules(rules: Iterable[str]) -> list[tuple[str, str]]:
    """``a => b, c`` maps a to b and c; ``a, b`` maps each member to every member."""
    pairs: list[tuple[str, str]] = []
    for rule in rules:
        if "=>" in rule:
            left, right = rule.split("=>", 1)
            lhs = [t.strip().lower() for t in left.split(",") if t.strip()]
            rhs = [t.strip().lower() for t in right.split(",") if t.strip()]
        else:
            lhs = rhs = [t.strip().lower() for t in rule.split(",") if t.strip()]
        for a in lhs:
            for b in rhs:
                if (a, b) not in pairs:
                    pairs.append((a, b))
    return pairs


def synonym_table(rules: Iterable[str]) -> dict[str, list[str]]:
    """The terms that replace each term named by a rule."""
    table: dict[str, list[str]] = {}
    for a, b in parse_synonym_rules(rules):
        table.setdefault(a, []).append(b)
    return table


def synonyms_of(term: Column, rules: Iterable[str]) -> Column:
    """The terms that stand for ``term``: itself unless a rule replaces it."""
    entries = [x for a, found in synonym_table(rules).items() for x in (F.lit(a), F.array(*map(F.lit, found)))]
    return F.coalesce(F.create_map(*entries)[term], F.array(term)) if entries else F.array(term)


def tokens_with_synonyms(tokens: DataFrame, rules: Iterable[str]) -> DataFrame:
    """Apply synonym rules; replacements take the position of the term they replace."""
    id_col = [c for c in tokens.columns if c not in ("pos", "term")][0]
    return tokens.select(id_col, "pos", F.explode(synonyms_of(F.col("term"), rules)).alias("term"))


def chain_terms(rules: Iterable[str]) -> Callable[[str], list[str]]:
    """Synonyms, then the Porter stem of every alternative (duplicates removed)."""
    table = synonym_table(rules)

    def fn(term: str) -> list[str]:
        out: list[str] = []
        for alt in table.get(term, [term]):
            s = porter.stem(alt)
            if s not in out:
                out.append(s)
        return out

    return fn


def tokens_custom_chain(tokens: DataFrame, rules: Iterable[str]) -> DataFrame:
    """Standard tokens, synonyms, then English stemming; stop words are kept."""
    return apply_term_function(tokens, chain_terms(list(rules)))


# -------------------------------------------------------------------------- index statistics


def postings(tokens: DataFrame, id_col: str, persisted: list | None = None) -> DataFrame:
    """Per (document, term): tf (rows of the term), sorted positions, and the document's
    field length ``dl`` (distinct positions).

    Both aggregates run on one partitioning of the tokens by document id (a document is a
    group bounded by its length), so the join between them needs no further exchange.
    With ``persisted`` (a list), the partitioned tokens are persisted (memory, spilling to
    disk) so the text is analyzed once for every branch that reads them; the frame is
    appended to the list for the caller to unpersist once the result is written.
    """
    by_doc = tokens.repartition(id_col)
    if persisted is not None:
        from pyspark import StorageLevel

        by_doc = by_doc.persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(by_doc)
    lengths = by_doc.groupBy(id_col).agg(F.count_distinct("pos").cast("int").alias("dl"))
    grouped = by_doc.groupBy(id_col, "term").agg(
        F.count(F.lit(1)).cast("int").alias("tf"),
        F.sort_array(F.collect_list("pos")).alias("positions"),
    )
    return grouped.join(lengths, id_col).select(id_col, "term", "tf", "positions", "dl")


def doc_freq(post: DataFrame) -> DataFrame:
    """Number of documents holding each term."""
    return post.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))


def term_statistics(tokens: DataFrame, id_col: str, persisted: list | None = None) -> DataFrame:
    """tf, positions, field length and document frequency per (document, term).

    Pass ``persisted`` to analyze the text once for all branches (see ``postings``).
    """
    post = postings(tokens, id_col, persisted)
    return post.join(doc_freq(post), "term").select(
        id_col, "term", "tf", "positions", F.col("dl").alias("field_length"), "doc_freq")

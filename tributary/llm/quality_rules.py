"""Quality rules learned from labelled documents, as an ordered list of threshold conditions.

Spark computes a few statistics of every text.  From a bounded sample of labelled documents,
sequential covering learns rules such as "symbol_share > 0.2 and mean_word < 3": a rule grows by
the condition with the most information gain, is pruned on rows that it has not seen, and what
it covers is set aside before the next rule grows.  The rules become one ordered ``CASE WHEN``
expression, so applying them costs no Python.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.texts import with_text_columns

WORD = re.compile(r"[^\x20\x09-\x0D]+").findall
SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
              "n_lines bigint, n_distinct bigint, n_digits bigint")
#: Labelled rows that a list is learned from, at most.
SAMPLE_ROWS = 20_000
#: Share of truly bad documents that a rule must reach on rows it has not seen.
LEAST_PRECISION = 0.97
#: Bad documents that a rule must cover among the rows it has not seen.
LEAST_COVERED = 5
#: Candidate thresholds per statistic, at quantiles.
THRESHOLDS = 50


def text_statistics(text: str) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for one text.

    n_repeat_words counts the words inside three-word windows that occur twice or more,
    n_dup_lines the lines with a word that equal an earlier line.
    """
    words = WORD(text)
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated = 0
    if len(seen) < len(windows):
        until = 0
        for i, window in enumerate(windows):
            if seen[window] > 1:
                repeated += i + 3 - max(i, until)
                until = i + 3
    lines = [line for line in text.split("\n") if WORD(line)]
    digits = sum(map(text.count, "0123456789"))
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated,
            len(lines), len(set(words)), digits)


def with_statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the columns of ``STATISTICS``; all are zero for null and empty texts."""
    return with_text_columns(docs, text, STATISTICS, lambda texts: list(zip(*map(text_statistics, texts))), keep)


def base_failed() -> Column:
    """Too short (under 50 words) or mostly repetition (over half of the words)."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def features() -> dict[str, Column]:
    """What the conditions compare: shares and means that do not depend on the text's length."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "mean_word": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / words,
        "digit_share": F.col("n_digits") / F.greatest("word_chars", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / lines,
        "repeat_share": F.col("n_repeat_words") / words,
        "distinct_share": F.col("n_distinct") / words,
        "words_a_line": F.col("n_words") / lines,
    }


@dataclass(frozen=True)
class Condition:
    """One comparison with a threshold."""
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        column = values[self.feature]
        return column > self.threshold if self.above else column <= self.threshold

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covered(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    size = len(next(iter(values.values())))
    return reduce(np.logical_and, [c.holds(values) for c in rule], np.ones(size, bool))


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition with the most information gain until no good document is covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while (good := inside & ~bad).any() and (inside & bad).any():
        had = (inside & bad).sum()
        before = np.log2(had / inside.sum())
        best = (1e-9, None)
        for feature, column in values.items():
            for threshold in np.unique(np.quantile(column[inside & bad], np.linspace(0, 1, THRESHOLDS))):
                for above in (True, False):
                    hit = column > threshold if above else column <= threshold
                    p, n = (hit & inside & bad).sum(), (hit & good).sum()
                    if p and (gain := p * (np.log2(p / (p + n)) - before)) > best[0]:
                        best = (gain, Condition(feature, above, float(threshold)))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(values)
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """The beginning of the rule that separates unseen rows best."""
    def worth(size: int) -> float:
        hit = covered(rule[:size], values)
        return ((hit & bad).sum() - (hit & ~bad).sum()) / max(hit.sum(), 1)

    return rule[:max(range(1, len(rule) + 1), key=lambda size: (worth(size), -size))]


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, most: int = 20) -> list[Rule]:
    """Rules that recognise bad rows, in the order in which they were learned.

    Every third row is kept for pruning.  Learning ends when a pruned rule is not precise enough
    or covers too little there, and gives no rules when one of the classes is missing.
    """
    unseen = np.arange(len(bad)) % 3 == 2
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < most:
        grow, check = left & ~unseen, left & unseen
        if not (bad[grow].any() and (~bad[grow]).any()):
            break
        rule = _grow({k: v[grow] for k, v in values.items()}, bad[grow])
        if not rule:
            break
        rule = _prune(rule, {k: v[check] for k, v in values.items()}, bad[check])
        hit = covered(rule, values)
        found = (hit & check & bad).sum()
        if found < LEAST_COVERED or found < LEAST_PRECISION * (hit & check).sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def rejecting_rule(rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a row, from 1; null if none does."""
    number = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        number = F.when(reduce(Column.__and__, [c.column() for c in rule]), i).otherwise(number)
    return number


def learn_from_labels(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, doc_id: str = "doc_id", text: str = "text") -> list[Rule]:
    """Learn rules from at most ``rows`` labelled documents, drawn by a hash of their ids.

    ``labels`` has doc_id and quality (0: bad).  Null labels and labels without a document are
    left out; of repeated ones the smallest counts.
    """
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select(F.col("doc_id").alias("labelled"), "quality"))
    chosen = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
              .join(F.broadcast(known), F.col("doc_id") == F.col("labelled")))
    measured = with_statistics(chosen, keep=["doc_id", "quality"]).where(~base_failed())
    sample = measured.select("doc_id", "quality", *[c.alias(k) for k, c in features().items()]).dropDuplicates(["doc_id"]).toPandas()
    sample = sample.sort_values("doc_id")
    return learn_rules({k: sample[k].to_numpy(float) for k in features()}, sample["quality"].to_numpy() == 0)


def judge_quality(docs: DataFrame, rules: list[Rule], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the statistics, base_failed, the number of the rejecting rule, and kept.

    A document is kept if it passes the base test and no rule rejects it.  Null and empty texts
    fail the base test.
    """
    measured = with_statistics(docs, text, keep)
    return (measured.withColumn("base_failed", base_failed()).withColumn("rejected_by", rejecting_rule(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()))

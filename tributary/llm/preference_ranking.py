"""A quality score for every text, learned from pairs of which one text is preferred.

In the Bradley-Terry model each text has a strength, and the chance that one text is preferred to
another is the logistic function of the difference of their strengths.  Here a strength is a weighted
sum of features of the text, so the weights follow from a logistic loss on differences of features.
The texts are then ranked by strength, and the quantile that leaves out the expected share of bad
texts becomes the threshold.

Spark computes the features and scores; weights are fitted on a bounded sample of labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.texts import with_text_columns

#: Labelled texts that the weights are fitted on, at most.
SAMPLE_ROWS = 20_000
#: Pairs that each text of the larger class takes part in.
PARTNERS = 20
#: Score of a text whose strength equals the threshold.
THRESHOLD_SCORE = 0.3
#: Pull of the weights towards zero, in pairs.
RIDGE = 1.0

FEATURES = ("length", "mean_word", "distinct_words", "repeated_pairs", "repeated_lines", "capitals", "digits", "marks", "stops",
            "wide", "same_follows")
#: Kinds of bytes that are counted: capitals, digits, ASCII marks other than . and ,, full stops and commas, non-ASCII bytes.
KINDS = np.zeros((256, 5))
KINDS[65:91, 0] = KINDS[48:58, 1] = KINDS[128:, 4] = 1
KINDS[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,"], 2] = 1
KINDS[[ord("."), ord(",")], 3] = 1


def text_features(text: str) -> list[float]:
    """The values of ``FEATURES``: shares between 0 and 1, but for the logarithm of the length and
    the mean length of words.  All are 0 for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    raw = np.frombuffer(text.encode(), np.uint8)
    kinds = np.bincount(raw, minlength=256) @ KINDS
    letters = len(raw) - len(words) + 1
    lines = [line for line in text.split("\n") if line]
    following = set(zip(words, words[1:]))
    same = sum(map(str.__eq__, words, words[1:]))
    return [np.log1p(len(words)), letters / len(words), len(set(words)) / len(words), 1 - (len(following) + 1) / len(words),
            1 - len(set(lines)) / len(lines), *(kinds / max(letters, 1)), same / len(words)]


@dataclass(frozen=True)
class Ranking:
    """What turns features into scores: knots that bend each feature, weights, and the threshold."""
    centre: np.ndarray
    spread: np.ndarray
    knots: np.ndarray
    weights: np.ndarray
    threshold: float

    def bent(self, values: np.ndarray) -> np.ndarray:
        """Features in units of their spread, with what exceeds each knot beside them."""
        scaled = np.clip((values - self.centre) / self.spread, -10, 10)
        return np.concatenate([scaled, *(np.maximum(scaled - k, 0) for k in self.knots)], axis=1)

    def strengths(self, values: np.ndarray) -> np.ndarray:
        return self.bent(values) @ self.weights

    def scores(self, values: np.ndarray) -> np.ndarray:
        """The chance to be preferred, from 0 to 1; ``THRESHOLD_SCORE`` at the threshold."""
        even = np.log(THRESHOLD_SCORE / (1 - THRESHOLD_SCORE))
        return 1 / (1 + np.exp(-np.clip(self.strengths(values) - self.threshold + even, -500, 500)))


def fit_differences(differences: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Weights with the least logistic loss over rows of (preferred - other), by Newton's method."""
    weights = np.zeros(differences.shape[1])
    for _ in range(rounds):
        lost = 1 / (1 + np.exp(np.clip(differences @ weights, -500, 500)))
        slope = differences.T @ lost - RIDGE * weights
        bend = (differences * (lost * (1 - lost))[:, None]).T @ differences + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn_ranking(values: np.ndarray, good: np.ndarray, seed: int = 42) -> Ranking:
    """Fit a ranking to texts of which the good ones are preferred to all others.

    Each text of the larger class is paired with ``PARTNERS`` of the other class.  The threshold
    is the quantile of all strengths at the share of texts that aren't good.  With one class
    missing there is no preference: every text gets the score of 0.5.
    """
    width = values.shape[1]
    if not good.any() or good.all():
        even = np.log(THRESHOLD_SCORE / (1 - THRESHOLD_SCORE))
        return Ranking(np.zeros(width), np.ones(width), np.zeros(0), np.zeros(width), even)
    blank = Ranking(np.median(values, axis=0), values.std(axis=0) + 1e-3, np.array([-1.0, 0.0, 1.0]), np.zeros(0), 0.0)
    bent = blank.bent(values)
    chosen, others = np.flatnonzero(good), np.flatnonzero(~good)
    draw, most = np.random.default_rng(seed), max(len(chosen), len(others))
    pairs = [np.resize(draw.permutation(rows), most) for _ in range(PARTNERS) for rows in (chosen, others)]
    weights = fit_differences(bent[np.concatenate(pairs[::2])] - bent[np.concatenate(pairs[1::2])])
    threshold = float(np.quantile(bent @ weights, 1 - good.mean(), method="midpoint"))
    return Ranking(blank.centre, blank.spread, blank.knots, weights, threshold)


def learn_from_labels(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Ranking:
    """Learn from at most ``rows`` labelled documents, drawn by a hash of their ids.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1: good).  Null labels and labels
    without a document are left out; of repeated ones the smallest counts.
    """
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    measured = with_text_columns(labelled, "text", "features array<double>", lambda texts: [[text_features(t) for t in texts]],
                                 keep=["doc_id", "quality"])
    sample = measured.toPandas().sort_values(["doc_id", "quality"])
    values = np.array(sample["features"].tolist(), float).reshape(-1, len(FEATURES))
    return learn_ranking(values, sample["quality"].to_numpy() == 1)


def score_quality(docs: DataFrame, ranking: Ranking, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add score (0 to 1, higher: better) and predicted (1 from the threshold on, else 0).

    Null and empty texts are scored like texts without words.  Columns with these names are replaced.
    """
    def work(texts: list[str]) -> list:
        return [ranking.scores(np.array([text_features(t) for t in texts])).tolist()]

    scored = with_text_columns(docs, text, "score double", work, keep)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD_SCORE).cast("int"))


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """One in ``folds`` documents, by a checksum of the id: never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))

"""Removal of repeated lines and sentences across a corpus; the earliest occurrence stays.

Texts are cut into lines and these into sentences, so a passage is found wherever it stands in a
line.  Both are normalised (lower case, single spaces) and digested.  Digests are grouped over
all documents; every occurrence after the one in the document with the smallest id is marked.
Marked lines are removed whatever their length.  Marked sentences that are only parts of a line
are removed where they form a run of at least ``run_words`` words, so that short phrases that
recur by chance stay.  Removed parts are reported by their offsets in the original text.
"""

from __future__ import annotations

import re
from itertools import chain

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.texts import saved, text_or_empty, with_text_columns

#: A sentence ends before the next one in its line, or with its line and the blank lines after it.
UNIT_END = re.compile(r"(?<=[.!?])[^\S\n]+(?!\s)|\n(?:[^\S\n]*\n)*")
#: Sentences with fewer words are not compared; they go if both neighbours or their whole line go.
UNIT_WORDS = 3
#: Words in a row that must be repeated before parts of a line are removed.
RUN_WORDS = 8

Unit = tuple[int, int, int, bytes | None]


def digest_of(words: list[str]) -> bytes:
    return xxhash.xxh3_128_digest(" ".join(words).encode())


def units(text: str, run_words: int) -> tuple[list[Unit], list[Unit]]:
    """The sentences and the lines of a text: start, end, number of words and digest of each.

    Short sentences have no digest.  Blank lines are left out, and so are lines of several sentences
    that all have digests and make up a run by themselves: where such a line is repeated, its run is.
    """
    cuts = [m.end() for m in UNIT_END.finditer(text)]
    sentences: list[Unit] = []
    lines: list[Unit] = []
    line: list[str] = []
    first = 0
    for start, end in zip([0, *cuts], [*cuts, len(text)]):
        if start == end:
            continue
        words = text[start:end].lower().split()
        sentences.append((start, end, len(words), digest_of(words) if len(words) >= UNIT_WORDS else None))
        line += words
        if end == len(text) or text.find("\n", start, end) >= 0:
            inside = sentences[first:]
            if len(inside) == 1 and inside[0][3]:
                lines += inside
            elif line and (len(line) < run_words or not all(s[3] for s in inside)):
                lines.append((inside[0][0], end, len(line), digest_of(line)))
            line, first = [], len(sentences)
    return sentences, lines


def new_digests(text: str, run_words: int) -> list[dict]:
    """Each digest of a text once, with the number of the sentence or line that has it first."""
    first: dict[bytes, int] = {}
    for i, (_, _, _, digest) in enumerate(chain(*units(text, run_words))):
        if digest is not None:
            first.setdefault(digest, i)
    return [{"digest": d, "unit": i} for d, i in first.items()]


def repeated_spans(text: str, elsewhere: list[int] | None, run_words: int) -> list[tuple[int, int]]:
    """Spans to remove: lines, and runs of sentences, that occur earlier in this text or in an earlier document.

    ``elsewhere`` numbers the sentences and lines whose digest an earlier document has.
    """
    sentences, lines = units(text, run_words)
    both = [*sentences, *lines]
    known = {both[i][3] for i in elsewhere or ()}
    first: dict[bytes | None, int] = {}
    for start, _, _, digest in both:
        first[digest] = min(start, first.get(digest, start))

    def repeated(unit: Unit) -> bool:
        return unit[3] in known or first.get(unit[3], unit[0]) < unit[0]

    spans = [(line[0], line[1]) for line in lines if repeated(line)]
    begin = end = words = 0
    for unit in [*sentences, (len(text), len(text), UNIT_WORDS, b"")]:
        if unit[3] is None:
            continue  # inside a run if the next sentence continues it
        if repeated(unit):
            if not words:
                begin = unit[0]
            end, words = unit[1], words + unit[2]
        else:
            if words >= run_words:
                spans.append((begin, end))
            words = 0
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            start, stop = merged[-1][0], max(stop, merged.pop()[1])
        merged.append((start, stop))
    return merged


def remove_repeats(docs: DataFrame, run_words: int = RUN_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return every row with its text shortened and the removed spans beside it.

    Adds removed (an array of start and end, in characters of the original text).  Documents are
    ranked by id, null last; rows that share an id count as one document, so repeated rows keep
    the same text.  Null texts are read as empty.
    """
    rank = F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1))
    keyed = docs.select(F.struct("*").alias("row"), rank.alias("rank"), text_or_empty(text).alias("text"))
    keyed = keyed.withColumn("text_key", F.xxhash64("text"))
    listed = with_text_columns(keyed, "text", "found array<struct<digest: binary, unit: int>>",
                               lambda texts: [[new_digests(t, run_words) for t in texts]], keep=["rank", "text_key"])
    found = saved(listed.select("rank", "text_key", F.inline("found")), "digests")
    firsts = (found.groupBy("digest").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first < last")
              .select("digest", "first"))
    marks = (found.join(firsts, "digest").where("rank > first").groupBy("rank", "text_key")
             .agg(F.collect_set("unit").alias("elsewhere")))
    marked = keyed.join(marks, ["rank", "text_key"], "left")

    def work(texts: list[str], elsewhere: list) -> list:
        spans = [repeated_spans(t, e, run_words) for t, e in zip(texts, elsewhere, strict=True)]
        kept = ["".join(t[a:b] for a, b in zip([0, *[s[1] for s in cut]], [*[s[0] for s in cut], len(t)]))
                for t, cut in zip(texts, spans, strict=True)]
        return [kept, [[{"start": a, "end": b} for a, b in cut] for cut in spans]]

    added = "kept_text string, removed array<struct<start: bigint, `end`: bigint>>"
    done = with_text_columns(marked, "text", added, work, keep=["row"], also="elsewhere")
    names = [F.col("kept_text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c != "removed"]
    return done.select(*names, "removed")

"""Removal of every long string that occurs more than once, byte for byte, with suffix arrays.

Comparing all suffixes of a corpus is out of reach, so strings are brought together first.  Every
window of ``length`` bytes is filed under one of the shorter strings inside it, the leftmost with the
smallest hash, its anchor; equal windows are filed alike.  Neighbouring windows with one anchor form a
stretch.  Stretches that are equal as a whole need no more work.  The others that share an anchor are
compared in one small suffix array for each anchor, built by induced sorting: suffixes are classed as
falling or rising, the leftmost rising ones are sorted by their substrings, recursively where those
tie, and the order of all others is induced in two linear passes.  Permuted common prefixes then tell
which windows occur twice.  All stretches hold their anchor, so it is one letter there.

An anchor with very many different stretches, such as one in a passage that is quoted everywhere, would
outgrow a task.  It is widened by its neighbouring bytes, half of what a window still holds at a time:
at least so many lie before or behind the anchor, so each window can be filed again under a wider one,
and equal windows still meet.  What differs beside a passage falls apart this way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.texts import saved, text_or_empty, with_text_columns
from tributary.session import ship_package

LENGTH = 400
#: Share of a window that its first anchor takes up.
ANCHOR_SHARE = 0.4
#: Bytes in one suffix array, at most; the anchors of larger groups are widened.
SHARD_BYTES = 500_000
#: A window repeats only if all strings of this many bytes in it do.
GRAM = 32
FACTOR = 0x9E3779B97F4A7C15
STRETCH = "struct<anchor: bigint, digest: binary, low: bigint, high: bigint, place: bigint, times: bigint>"


def suffix_array(text: list[int], letters: int) -> list[int]:
    """The starts of all suffixes in order, by induced sorting; the last letter must be the only 0."""
    size = len(text)
    rising = bytearray(size)
    rising[-1] = 1
    for i in range(size - 2, -1, -1):
        rising[i] = text[i] < text[i + 1] or (text[i] == text[i + 1] and rising[i + 1])
    leftmost = [i for i in range(1, size) if rising[i] and not rising[i - 1]]
    counts = np.bincount(text, minlength=letters)
    ends = np.cumsum(counts)
    heads, tails = (ends - counts).tolist(), ends.tolist()

    def induce(seeds: list[int]) -> list[int]:
        order, place = [-1] * size, tails.copy()
        for i in reversed(seeds):
            place[text[i]] -= 1
            order[place[text[i]]] = i
        place = heads.copy()
        for i in order:  # grows ahead of the loop
            if i > 0 and not rising[i - 1]:
                order[place[text[i - 1]]] = i - 1
                place[text[i - 1]] += 1
        place = tails.copy()
        for at in range(size - 1, -1, -1):
            i = order[at]
            if i > 0 and rising[i - 1]:
                place[text[i - 1]] -= 1
                order[place[text[i - 1]]] = i - 1
        return order

    if len(leftmost) < 2:
        return induce(leftmost)
    following = dict(zip(leftmost, [*leftmost[1:], size - 1]))
    names, name, before = {}, -1, None
    for i in induce(leftmost):
        if i in following:
            piece = text[i:following[i] + 1]
            name += piece != before
            names[i], before = name, piece
    if name + 1 < len(leftmost):
        inner = suffix_array([names[i] for i in leftmost], name + 1)
        return induce([leftmost[k] for k in inner])
    return induce(sorted(leftmost, key=names.__getitem__))


def repeated_starts(text: list[int], order: list[int], length: int) -> np.ndarray:
    """Whether the ``length`` letters from each start also stand elsewhere.

    Common prefixes with the suffix before are found in text order, where each is at most one shorter
    than the last; more than ``length`` letters need not be compared.
    """
    before = [-1] * len(text)
    for a, b in zip(order, order[1:]):
        before[b] = a
    found, same = np.zeros(len(text), bool), 0
    last = len(text) - 1
    for i, other in enumerate(before):
        if other < 0:
            same = 0
            continue
        while same < length and i + same < last and other + same < last and text[i + same] == text[other + same]:
            same += 1
        if same >= length:
            found[i] = found[other] = True
        same = max(same - 1, 0)
    return found


def anchor_size(length: int) -> int:
    """Bytes of the anchors of windows of ``length`` bytes."""
    return max(int(length * ANCHOR_SHARE), 1)


def rolling_hashes(raw: bytes, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each position on."""
    data = np.frombuffer(raw, np.uint8).astype(np.uint64)
    up, down = (np.multiply.accumulate(np.full(len(data), x, np.uint64)) for x in (FACTOR, pow(FACTOR, -1, 1 << 64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * up)])
    return (sums[size:] - sums[:-size]) * down[:len(data) - size + 1]


def stretches(text: str, length: int) -> list[list]:
    """Runs of windows of a text that are filed under one anchor, as rows of ``STRETCH``.

    place is the anchor's position.  A run that stands several times in the text is listed once, with its
    number of times; its later places follow as rows with 0 times, joined up where they touch.
    """
    raw = text.encode()
    if len(raw) < length:
        return []
    size = anchor_size(length)
    hashes = rolling_hashes(raw, size)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    wide = length - size + 1
    blocks = np.pad(hashes, (0, -len(hashes) % wide), constant_values=np.iinfo(np.uint64).max).reshape(-1, wide)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(raw) - length + 1
    least = np.minimum(right[:windows], left[wide - 1:wide - 1 + windows])
    lows = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    highs = [*(lows[1:] - 1).tolist(), windows - 1]
    found: dict[bytes, list] = {}
    later: list[list] = []
    for anchor, low, high in zip(least[lows], lows.tolist(), highs):
        for place in ((hashes[low:high + wide] == anchor).nonzero()[0] + low).tolist():
            if low > high:
                break
            last = min(high, place)
            digest = xxhash.xxh3_128_digest(raw[low:last + length])
            if digest not in found:
                found[digest] = [anchor, digest, low, last, place, 1]
            else:
                found[digest][5] += 1
                if later and later[-1][3] == low - 1:
                    later[-1][3] = last
                else:
                    later.append([0, b"", low, last, 0, 0])
            low = place + 1
    return [*found.values(), *later]


def filed_stretches(texts: list[str], length: int) -> pa.Array:
    """The stretches of each text, as an Arrow array of lists."""
    found = [stretches(t, length) for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(f) for f in found])])
    anchors, digests, *others = zip(*(row for f in found for row in f)) if offsets[-1] else ((),) * 6
    columns = [pa.array(np.array(anchors, np.uint64).view(np.int64)), pa.array(digests, pa.binary()), *(pa.array(c, pa.int64()) for c in others)]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                    pa.StructArray.from_arrays(columns, ["anchor", "digest", "low", "high", "place", "times"]))


def runs_of(marks: np.ndarray) -> list[tuple[int, int]]:
    """First and last position of each run of marks."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), (edges[1::2] - 1).tolist()))


def hopeful_parts(rows: list[tuple], length: int) -> list[tuple]:
    """The parts of stretches in which every string of ``GRAM`` bytes stands twice in the group; no other window can repeat."""
    size = min(GRAM, length)
    _, codes, counts = np.unique(rolling_hashes(b"".join(piece for *_, piece in rows), size), return_inverse=True, return_counts=True)
    lonely = np.concatenate([[0], np.cumsum(counts[codes] == 1)])
    reach = length - size + 1
    free, begin, found = lonely[reach:] == lonely[:-reach], 0, []
    for key, low, place, piece in rows:
        found += [(key, low + a, place, piece[a:b + length]) for a, b in runs_of(free[begin:begin + len(piece) - length + 1])]
        begin += len(piece)
    return found


def repeated_in_group(rows: list[tuple], size: int, length: int) -> list[tuple[int, int, int]]:
    """The windows that occur twice in stretches with one anchor of ``size`` bytes: (text_key, low, high).

    ``rows`` has text_key, low, place and the bytes of each stretch.  Equal windows have their anchor at the
    same place, so it is one letter here, and a window has so many letters less.
    """
    rows = hopeful_parts(rows, length)
    if not rows:
        return []
    letters: dict[bytes, int] = {}
    text: list[int] = []
    begins = []
    for _, low, place, piece in rows:
        begins.append(len(text))
        at = place - low
        text += [x + 1 for x in piece[:at]]
        text.append(letters.setdefault(piece[at:at + size], 258 + len(letters)))
        text += [x + 1 for x in piece[at + size:]]
        text.append(257)  # no byte has this letter
    text.append(0)
    marks = repeated_starts(text, suffix_array(text, 258 + len(letters)), length - size + 1)
    return [(key, low + a, low + b) for (key, low, _, piece), begin in zip(rows, begins)
            for a, b in runs_of(marks[begin:begin + len(piece) - length + 1])]


def compare_stretches(pieces: DataFrame, size: int, length: int) -> DataFrame:
    """The windows of each piece that occur twice under its anchor: (text_key, low, high)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for _, group in groupby(rows, itemgetter(0)):
            found = repeated_in_group([row[1:] for row in group], size, length)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["text_key", "low", "high"])

    grouped = pieces.select("anchor", "text_key", "low", "place", "piece").repartition("anchor").sortWithinPartitions("anchor")
    return grouped.mapInArrow(run, "text_key long, low long, high long")


def widen_anchors(pieces: DataFrame, size: int, wider: int, length: int) -> DataFrame:
    """File the windows of stretches under anchors of ``wider`` bytes: the old one with what stands before it where
    a window holds that much, and with what follows it elsewhere."""
    names = ["anchor", "digest", "text_key", "low", "high", "place", "times", "piece"]
    more = wider - size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key, low, high, place, piece in zip(*(c.to_pylist() for c in batch.columns)):
                for first, last, at in ((low, min(high, place - more), place - more), (max(low, place - more + 1), high, place)):
                    if first <= last:
                        part = piece[first - low:last - low + length]
                        anchor = xxhash.xxh3_64_intdigest(part[at - first:at - first + wider]) - (1 << 63)
                        found.append((anchor, xxhash.xxh3_128_digest(part), key, first, last, at, 1, part))
            columns = zip(*found) if found else ((),) * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n in ("digest", "piece") else pa.int64()) for n, c in zip(names, columns)], names)

    return pieces.select("text_key", "low", "high", "place", "piece").mapInArrow(
        run, "anchor long, digest binary, text_key long, low long, high long, place long, times long, piece binary")


def sort_out(filed: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Tell stretches that repeat as a whole from those that need a closer look.

    The first table has the windows of all that have an equal: (text_key, low, high).  The second has one of
    each kind where an anchor has several kinds that aren't all known to repeat; large tells that they
    exceed one suffix array.
    """
    rest = [c for c in filed.columns if c not in ("anchor", "digest", "times")]
    kinds = saved(filed.groupBy("anchor", "digest").agg(F.sum("times").alias("n"), F.min(F.struct(*rest)).alias("first")), "stretch-kinds")
    copies = filed.join(kinds.where("n > 1").select("digest"), "digest", "left_semi").select("text_key", "low", "high")
    size = F.sum(F.col("first.high") - F.col("first.low") + length)
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("fewest"), (size > SHARD_BYTES).alias("large"))
    return copies, kinds.join(mixed.where("kinds > 1 AND fewest = 1").select("anchor", "large"), "anchor").select("anchor", "large", "first.*")


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """Every window that stands more than once: (text_key, low, high), from (text_key, text)."""
    ship_package(texts.sparkSession)
    filed = with_text_columns(texts, "text", f"found array<{STRETCH}>", lambda t: [filed_stretches(t, length)], keep=["text_key"])
    found = saved(filed.select("text_key", F.inline("found")), "stretches")
    copies, wanted = sort_out(found.where("times > 0"), length)
    repeated = found.where("times = 0").select("text_key", "low", "high").union(copies)
    by_text = wanted.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "large", "low", "high", "place")).alias("wanted"))
    # Repeated texts have one key and are reduced to one before they meet.
    cut = texts.dropDuplicates(["text_key"]).join(by_text, "text_key").select("text_key", "text", F.inline("wanted"))
    pieces = saved(cut.select("anchor", "large", "text_key", "low", "high", "place", F.substring(
        F.col("text").cast("binary"), F.col("low").cast("int") + 1, (F.col("high") - F.col("low")).cast("int") + length).alias("piece")), "pieces")
    size = anchor_size(length)
    while True:
        repeated = repeated.union(compare_stretches(pieces.where("NOT large"), size, length))
        large = pieces.where("large")
        if large.isEmpty():
            return repeated
        # An anchor as long as a window leaves stretches of one window, which are equal; so this ends.
        wider = size + (length - size + 1) // 2
        copies, wanted = sort_out(saved(widen_anchors(large, size, wider, length), "widened"), length)
        repeated, pieces, size = repeated.union(copies), saved(wanted, "pieces"), wider


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, text: str = "text") -> DataFrame:
    """Return every row with removed (spans of bytes, end exclusive) and kept (the other bytes).

    A byte goes if any string of ``length`` bytes that covers it starts at another place too, in the
    same text or another; all are judged on the input.  Strings never run over the end of a text.
    Of repeated rows with long texts nothing is kept.  Null texts are read as empty.
    """
    whole = text_or_empty(f"`{text}`")
    key = F.xxhash64(whole, F.octet_length(whole)).alias("text_key")
    marks = repeated_windows(docs.select(key, whole.alias("text")), length).distinct()
    spans = marks.groupBy("text_key").agg(F.collect_list(F.struct("low", "high")).alias("marks"))

    def work(texts: list[str], marks: list) -> list:
        kept, removed = [], []
        for raw, found in zip((t.encode() for t in texts), marks, strict=True):
            spans: list[list[int]] = []
            for low, high in sorted((m["low"], m["high"] + length) for m in found or ()):
                if spans and low <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], high)
                else:
                    spans.append([low, high])
            edges = [0, *(x for s in spans for x in s), len(raw)]
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in spans])
        return [removed, kept]

    joined = docs.select(F.struct("*").alias("row"), key).join(spans, "text_key", "left")
    done = with_text_columns(joined, f"row.`{text}`", "removed array<struct<start: bigint, `end`: bigint>>, kept binary", work, keep=["row"], also="marks")
    return done.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in ("removed", "kept")], "removed", "kept")

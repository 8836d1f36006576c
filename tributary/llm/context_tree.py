"""Context-tree weighting over bytes: a language model that prices every text.

A text is read as its words with A-Z lower-cased, a space after each, and one end.  Each byte is coded as
eight binary decisions.  At every decision the Krichevsky-Trofimov estimates of all contexts, from none to
the four bytes before, are mixed with the weights of context-tree weighting.  Contexts run on over the words
before, but never over the start of a text.

Texts are cut into blocks.  A block lists each byte with its context once, and so each word, with its number
of training occurrences; the lists are added up over all blocks.  Then the weighted tree prices every listed
byte, and each block gets back the prices of its own list, so no table has to fit into every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.texts import groups_of, saved, text_or_empty
from tributary.session import ship_package

#: Bytes of context.
CONTEXT = 4
#: Where the contexts of a key begin, the longest first, down to those of two bytes.  Shorter ones are
#: weighted on the driver, from at most 256 * 256 counts.
SHIFTS = [8 * k for k in range(1, CONTEXT)]
NEAREST = 8 * CONTEXT
#: Characters that are worked on at once, and bytes of a block.
CHUNK_CHARS = 2_000_000
BLOCK_BYTES = 32_000_000
#: The end of a text, as long as a context, so that nothing before it matters; no UTF-8 text has this byte.
CLOSED = b"\xff"
END = CLOSED * CONTEXT + b" "
BLOCK = "block long, word boolean, key long, trained long, stream binary, members array<struct<doc_id: long, held_out: boolean>>"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
#: An odd multiplier for hashes of words.
MIX = np.uint64(0x9E3779B97F4A7C15)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for positive values, by Stirling's series."""
    shifted = x + 8
    series = (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + 1 / (12 * shifted) - 1 / (360 * shifted**3)
    return series - np.log(np.prod([x + k for k in range(8)], axis=0))


#: Values for small counts; most contexts are rare.
HALVES, WHOLES = log_gamma(np.arange(4096) + 0.5), log_gamma(np.arange(4096) + 1.0)


def log_gamma_of(counts: np.ndarray, table: np.ndarray, above: float) -> np.ndarray:
    values = table[np.minimum(counts, len(table) - 1).astype(np.int64)]
    large = np.flatnonzero(counts.ravel() >= len(table))
    values.ravel()[large] = log_gamma(counts.ravel()[large] + above)
    return values


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The Krichevsky-Trofimov probability (logarithm) of a sequence with these counts."""
    return log_gamma_of(zeros, HALVES, 0.5) + log_gamma_of(ones, HALVES, 0.5) - log_gamma_of(zeros + ones, WHOLES, 1.0) - np.log(np.pi)


def stream_of(texts: list[str]) -> np.ndarray:
    """The bytes of some texts as the model reads them, with an end before the first and after each."""
    raw = np.frombuffer(END + b"".join(t.encode().lower() + b" " + END for t in texts), np.uint8)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    kept = ~blank
    kept[1:] |= ~blank[:-1]
    stream = raw[kept]
    stream[blank[kept]] = 32
    return stream


def word_hashes(stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each token, word or end, and the number of the text that it stands in."""
    starts = np.append(0, np.flatnonzero(stream == 32)[:-1] + 1)
    sizes = np.diff(np.append(starts, len(stream)))
    powers = np.multiply.accumulate(np.full(sizes.max(), MIX))
    terms = (stream.astype(np.uint64) + np.uint64(1)) * powers[np.arange(len(stream)) - np.repeat(starts, sizes)]
    sums = np.add.reduceat(terms, starts)
    ends = stream[starts] == CLOSED[0]
    return ((sums ^ (sums >> np.uint64(32))) * MIX).view(np.int64)[1:], (np.cumsum(ends) - ends - 1)[1:]


def byte_runs(stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every coded byte with its context as one key, and the number of the text that it stands in.

    From its highest bits on, a key has the bytes before, the nearest first, and the coded byte.  Of an
    end only the first byte is coded.
    """
    keys = stream.astype(np.int64)
    for k in range(1, CONTEXT + 1):
        keys[k:] |= stream[:-k].astype(np.int64) << (8 * (CONTEXT + 1 - k))
    closed = stream == CLOSED[0]
    after = np.append(True, closed[:-1])
    coded = ~(after & (closed | (stream == 32)))
    first = closed & ~after
    return keys[coded], (np.cumsum(first) - first)[coded]


def key_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every key once, with the sum of its counts."""
    coded = pa.array(keys).dictionary_encode()
    return coded.dictionary.to_numpy(), np.bincount(coded.indices.to_numpy(), counts, len(coded.dictionary)).astype(np.int64)


def document_blocks(docs: DataFrame) -> DataFrame:
    """Cut doc_id, text and held_out into blocks, as rows of ``BLOCK``.

    A block has one row for each of its words and byte runs, with the number of training occurrences, and
    rows with its documents and their compressed bytes.
    """
    names = ["block", "word", "key", "trained", "stream", "members"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 32, 0
        listed: dict[bool, list] = {True: [], False: []}

        def keys_of_block() -> Iterator[pa.RecordBatch]:
            for word, parts in listed.items():
                keys, counts = key_counts(*map(np.concatenate, zip(*parts)))
                n = len(keys)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(n, block)), pa.array(np.full(n, word)), pa.array(keys), pa.array(counts),
                                                  pa.nulls(n, pa.binary()), pa.nulls(n, pa.list_(kind))], names)
                parts.clear()

        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in groups_of(texts, CHUNK_CHARS):
                stream = stream_of(texts[part])
                ids, held = (batch.column(i).slice(part.start, part.stop - part.start) for i in (0, 2))
                members = pa.StructArray.from_arrays([ids, held], ["doc_id", "held_out"])
                kind = members.type
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.nulls(1, pa.bool_()), pa.nulls(1, pa.int64()), pa.array([len(stream)]),
                                                  pa.array([pa.compress(stream.tobytes(), "zstd", asbytes=True)]),
                                                  pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), members)], names)
                trained = ~held.to_numpy(zero_copy_only=False)
                for word, found in ((True, word_hashes), (False, byte_runs)):
                    keys, text_of = found(stream)
                    listed[word].append(key_counts(keys, trained[text_of]))
                size += len(stream)
                if size >= BLOCK_BYTES:
                    yield from keys_of_block()
                    block, size = block + 1, 0
        if size:
            yield from keys_of_block()

    return docs.mapInArrow(run, BLOCK)


class Level:
    """One binary decision of all contexts of one depth: counts, weights and the node of each key."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, bit: int):
        nodes = keys >> (8 - bit)
        first = np.concatenate([[True], nodes[1:] != nodes[:-1]])
        self.node_of, self.first = np.cumsum(first) - 1, np.flatnonzero(first)
        one = ((keys >> (7 - bit)) & 1).astype(bool)
        size = len(self.first)
        self.ones = np.bincount(self.node_of, counts * one, size)
        self.zeros = np.bincount(self.node_of, counts * ~one, size)
        self.one = one

    def weigh(self, below: np.ndarray | None) -> None:
        """Set the weighted probability of each node from its own estimate and its longer contexts'."""
        own = log_estimate(self.zeros, self.ones)
        self.weighted = own if below is None else np.logaddexp(own, below) - np.log(2)
        self.own_share = np.ones(len(own)) if below is None else np.exp(own - np.log(2) - self.weighted)


def weighted_levels(keys: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, list[Level]]]:
    """For each length of context, the longest first: its keys, each byte run's place among them, and the eight decisions."""
    found: list[tuple[np.ndarray, np.ndarray, list[Level]]] = []
    places, at, n, before = np.arange(len(keys)), keys, counts.astype(float), SHIFTS[0]
    for shift in SHIFTS:
        at, inverse = np.unique((at >> (8 + shift - before) << 8) | (at & 255), return_inverse=True)
        places, n, before = inverse[places], np.bincount(inverse, n, len(at)), shift
        levels = [Level(at, n, bit) for bit in range(8)]
        for bit, level in enumerate(levels):
            longer = found[-1][2][bit] if found else None
            level.weigh(None if longer is None else np.bincount(level.node_of[inverse[longer.first]], longer.weighted, len(level.first)))
        found.append((at, places, levels))
    return found


class TopContexts:
    """The contexts of no and one byte, as dense tables over the 255 inner nodes of a byte."""

    def __init__(self, counts: np.ndarray, below: np.ndarray):
        def estimates(leaves: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            totals = np.zeros((len(leaves), 512))
            totals[:, 256:] = leaves
            for node in range(255, 0, -1):
                totals[:, node] = totals[:, 2 * node] + totals[:, 2 * node + 1]
            zeros, ones = totals[:, 0:512:2], totals[:, 1:512:2]
            own = log_estimate(zeros, ones)
            weighted = np.logaddexp(own, deeper) - np.log(2)
            return (ones + 0.5) / (zeros + ones + 1), np.exp(own - np.log(2) - weighted), weighted, zeros + ones > 0

        self.one_p, self.one_share, weighted, self.one_seen = estimates(counts, below)
        self.none_p, self.none_share, _, _ = estimates(counts.sum(axis=0, keepdims=True), weighted.sum(axis=0, keepdims=True))


def code_lengths(keys: np.ndarray, counts: np.ndarray, top: TopContexts) -> np.ndarray:
    """The base-10 logarithm of each byte's probability in its context.

    Contexts without training data add nothing; the mix then ends at the longest known one.
    """
    total = np.zeros(len(keys))
    depths = weighted_levels(keys, counts)
    nearest, byte = keys >> NEAREST, keys & 255
    for bit in range(8):
        p, seen = np.full(len(keys), 0.5), np.zeros(len(keys), bool)
        for _, places, levels in depths:
            level = levels[bit]
            node = level.node_of[places]
            n = (level.zeros + level.ones)[node]
            own = (level.ones[node] + 0.5) / (n + 1)
            share = np.where(seen, level.own_share[node], 1.0)
            p, seen = share * own + (1 - share) * p, seen | (n > 0)
        node = (1 << bit) | (byte >> (8 - bit))
        share = np.where(seen, top.one_share[nearest, node], 1.0)
        p, seen = share * top.one_p[nearest, node] + (1 - share) * p, seen | top.one_seen[nearest, node]
        share = np.where(seen, top.none_share[0, node], 1.0)
        p = share * top.none_p[0, node] + (1 - share) * p
        total += np.log10(np.where((byte >> (7 - bit)) & 1, p, 1 - p))
    return total


def price_runs(runs: DataFrame) -> DataFrame:
    """The code length of every byte run: (run, log_p), from (run, n)."""
    # All runs with the same two bytes before them meet.  With a number given, small partitions stay apart: their rows are few but dear.
    shards = runs.repartition(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.shiftright("run", SHIFTS[-1]))

    def table_of(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        columns = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        return tuple(np.concatenate(c) for c in zip(*columns)) if columns else (np.zeros(0, np.int64),) * 2

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = table_of(batches)
        if len(keys):
            at, _, levels = weighted_levels(keys, n)[-1]
            for bit, level in enumerate(levels):
                first = at[level.first]
                nodes = (1 << bit) | ((first & 255) >> (8 - bit))
                yield pa.RecordBatch.from_arrays([pa.array(first >> 16), pa.array(nodes), pa.array(level.weighted)], ["nearest", "node", "weighted"])

    counts, below = np.zeros((256, 256)), np.zeros((256, 256))
    for nearest, byte, n in runs.groupBy(F.shiftright("run", NEAREST), F.col("run").bitwiseAND(F.lit(255))).agg(F.sum("n")).collect():
        counts[nearest, byte] = n
    sums = shards.mapInArrow(subtrees, "nearest long, node long, weighted double").groupBy("nearest", "node").agg(F.sum("weighted"))
    for nearest, node, weighted in sums.collect():
        below[nearest, node] = weighted
    top = runs.sparkSession.sparkContext.broadcast(TopContexts(counts, below))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = table_of(batches)
        if len(keys):
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(code_lengths(keys, n, top.value))], ["run", "log_p"])

    return shards.mapInArrow(price, "run long, log_p double")


def values_of(keys: np.ndarray, known: pa.Table, otherwise: float) -> np.ndarray:
    """The value of each key in a table of key and value."""
    places = pc.fill_null(pc.index_in(pa.array(keys), known["key"].combine_chunks()), len(known))
    return np.append(known["value"].to_numpy(), otherwise)[places.to_numpy()]


def score_documents(docs: DataFrame, held_out: Callable | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model learned from the documents that aren't held out.

    ``held_out`` turns the id column into a condition; by default a tenth of the ids, drawn by
    CRC-32, is held out.  Returns one row per row: doc_id, held_out, n_tokens (words and one end),
    n_known (tokens that training has), train_tokens, base_score (word frequencies with additive
    smoothing) and score (the context tree), both as base-10 logarithms.  A null text is empty and
    costs one end; a null id counts as the empty id; repeated rows are each scored and counted.
    Words are told apart by 64-bit hashes.
    """
    ship_package(docs.sparkSession)
    name = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    held = F.crc32(name.cast("binary")) % 10 == 0 if held_out is None else held_out(F.col(doc_id))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text"), held.alias("held_out"))
    blocks = saved(document_blocks(rows), "blocks")
    listed = blocks.where("key IS NOT NULL")
    counts = saved(listed.groupBy("word", "key").agg(F.sum("trained").alias("n")), "key-counts")
    total, distinct = counts.where("word").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    # Words that training has once are the most; blocks take them as given.
    words = counts.where("word AND n != 1").select("word", "key", F.col("n").cast("double").alias("value"))
    runs = price_runs(counts.where("NOT word").select(F.col("key").alias("run"), "n"))
    values = words.union(runs.select(F.lit(False), "run", F.col("log_p").cast("float").cast("double")))

    def add_up(streams: pa.Table, known: pa.Table) -> pa.Table:
        words, runs = known.filter(known["word"]), known.filter(pc.invert(known["word"]))
        found = []
        for row in streams.select(["trained", "stream", "members"]).to_batches(1):
            size, packed, members = (column[0] for column in row.columns)
            stream = np.frombuffer(pa.decompress(packed.as_buffer(), size.as_py(), "zstd"), np.uint8)
            ids, held = members.values.flatten()
            hashes, text_of = word_hashes(stream)
            n = values_of(hashes, words, 1.0)
            tokens, base, trained = (np.bincount(text_of, v, len(ids)) for v in (None, np.log10((n + 0.1) / (total + 0.1 * (distinct + 1))), n > 0))
            keys, text_of = byte_runs(stream)
            score = np.bincount(text_of, values_of(keys, runs, 0.0), len(ids))
            found.append(pa.table({"doc_id": ids, "held_out": held, "n_tokens": tokens, "n_known": trained.astype(np.int64),
                                   "train_tokens": np.full(len(ids), total), "base_score": base, "score": score}))
        return pa.concat_tables(found)

    priced = listed.select("block", "word", "key").join(values, ["word", "key"]).select("block", "word", "key", "value")
    streams = blocks.where("stream IS NOT NULL").select(F.col("block").alias("texts_of"), "trained", "stream", "members")
    return streams.groupBy("texts_of").cogroup(priced.groupBy("block")).applyInArrow(add_up, SCORES)

"""Exact byte-pair encoding by backtracking, and decoding from an offset table.

A text is split into pre-tokens; each pre-token is encoded on its own.  An Aho-Corasick
automaton finds all vocabulary entries inside a pre-token.  The encoder takes the longest
entry at each position and keeps it only if it can stand beside the previous one, that is, if
merging the two together would leave both as they are.  Every prefix has just one valid
encoding, so a position that proves a dead end never has to be visited again and the time is
linear in the length of the pre-token.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tributary.llm.texts import with_text_columns

#: The pre-token pattern of byte-level vocabularies.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Entries that a table of results per pre-token or pair holds before it is emptied.
TABLE_ENTRIES = 600_000
#: Longer pre-tokens are encoded anew each time.
LONGEST_KEPT = 64


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer definition, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_definition(spark: SparkSession, path: str) -> Broadcast:
    """The definition's text for every task; a vocabulary file has a few megabytes at any corpus size."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes get characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class KeptResults(dict):
    """Results of a function by its argument, computed at the first use, in bounded memory."""

    def __init__(self, compute, entries: int = TABLE_ENTRIES):
        super().__init__()
        self.compute, self.entries = compute, entries

    def __missing__(self, key):
        value = self.compute(key)
        if not isinstance(key, str) or len(key) <= LONGEST_KEPT:
            if len(self) >= self.entries:
                self.clear()
            self[key] = value
        return value


class BytePairs:
    """A byte-level byte-pair vocabulary, read from a tokenizer definition in JSON."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        alphabet = byte_alphabet()
        spelled = parts["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.bytes_of = {i: bytes(alphabet[c] for c in token) for token, i in spelled.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.order: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.born: dict[int, int] = {}
        for order, merge in enumerate(parts["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (spelled[left], spelled[right]), spelled[left + right]
            if whole in self.halves:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.order[pair], self.halves[whole], self.born[whole] = order, pair, order
        self.matcher = ahocorasick.Automaton()
        for token, i in spelled.items():
            if token not in self.special:
                self.matcher.add_word(self.bytes_of[i].decode("latin-1"), (i, len(self.bytes_of[i]), i.to_bytes(4, "little")))
        self.matcher.make_automaton()
        self.split = regex.compile(PRE_TOKEN).findall
        self.special_at = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.fits = KeptResults(self._fits, 2 * TABLE_ENTRIES)
        self.pieces = KeptResults(self._encode_piece)
        sizes = np.zeros(max(self.bytes_of) + 1, np.int64)
        for i, raw in self.bytes_of.items():
            sizes[i] = len(raw)
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.spellings = np.frombuffer(b"".join(self.bytes_of.get(i, b"") for i in range(len(sizes))), np.uint8)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces that stand at one end of a token while it is built, each with the merge that ends it."""
        edge, until = [(token, inf)], inf
        while token in self.halves:
            until, token = self.born[token], self.halves[token][side]
            edge.append((token, until))
        return edge

    def _fits(self, pair: tuple[int, int]) -> bool:
        """Whether two neighbouring tokens stay apart: no pair across their border merges first.

        Of equal merges the leftmost comes first, so a tie goes to the left token's own merge.
        """
        right_edge = self._edge(pair[1], 0)
        for x, x_until in self._edge(pair[0], 1):
            for y, y_until in right_edge:
                order = self.order.get((x, y))
                if order is not None and order < x_until and order <= y_until:
                    return False
        return True

    def _encode_piece(self, piece: str) -> bytes:
        """The ids of one pre-token, as little-endian unsigned 32-bit integers."""
        raw = piece.encode()
        size = len(raw)
        untried: list[list[tuple[int, int, bytes]]] = [[] for _ in range(size + 1)]
        for last, match in self.matcher.iter(raw.decode("latin-1")):
            untried[last + 1 - match[1]].append(match)  # the longest comes last
        at, taken, dead = 0, [], bytearray(size + 1)
        while at < size:
            here = untried[at]
            while here:
                match = here.pop()
                if not dead[at + match[1]] and (not taken or self.fits[taken[-1][0], match[0]]):
                    taken.append(match)
                    at += match[1]
                    break
            else:
                dead[at] = 1
                at -= taken.pop()[1]
        return b"".join([match[2] for match in taken])

    def encode(self, text: str) -> bytes:
        """The ids of a text, as little-endian unsigned 32-bit integers; special strings become their own id."""
        ids = self.pieces.__getitem__
        if self.special_at is None or not self.special_at.search(text):
            return b"".join(map(ids, self.split(text)))
        return b"".join(self.special[part].to_bytes(4, "little") if part in self.special else b"".join(map(ids, self.split(part)))
                        for part in self.special_at.split(text))

    def decode(self, ids: bytes | np.ndarray) -> bytes:
        """The bytes that ids stand for, gathered from one table of spellings by offset and size."""
        tokens = np.frombuffer(ids, "<u4") if isinstance(ids, bytes) else ids
        sizes = self.sizes[tokens]
        ends = np.cumsum(sizes)
        if not len(ends):
            return b""
        return self.spellings[np.repeat(self.starts[tokens] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes()


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> BytePairs:
    """The vocabulary of a definition, built once in each Python worker."""
    return BytePairs(definition)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each text (an array of integers).

    Null and empty texts have no ids.  Repeated rows are each encoded; no row is dropped.
    """
    shared = share_definition(docs.sparkSession, tokenizer)

    def work(texts: list[str]) -> list:
        encode = vocabulary(shared.value).encode
        return [[np.frombuffer(encode(t), "<i4") for t in texts]]

    return with_text_columns(docs, text, f"`{ids}` array<int>", work)


def round_trip_digests(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Encode and decode every text and add n_tokens, ids_sha256 and decoded_sha256.

    ids_sha256 covers the ids as little-endian unsigned 32-bit integers, decoded_sha256 the
    decoded text in UTF-8.  Null and empty texts have no tokens and the digests of no bytes.
    """
    shared = share_definition(docs.sparkSession, tokenizer)

    def work(texts: list[str]) -> list:
        words = vocabulary(shared.value)
        encoded = [words.encode(t) for t in texts]
        return [[len(e) // 4 for e in encoded], [hashlib.sha256(e).hexdigest() for e in encoded],
                [hashlib.sha256(words.decode(e)).hexdigest() for e in encoded]]

    added = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return with_text_columns(docs, text, added, work)

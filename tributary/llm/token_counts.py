"""Token counts without token ids: pieces per distinct pre-token times its frequency in a document.

A document is a bag of pre-tokens, and a pre-token always splits into the same pieces.  Each
task therefore keeps a table from pre-token to number of pieces, fills it once per distinct
pre-token, and joins it to the pre-token frequencies of each document.  Nothing is shuffled:
the table holds a few hundred thousand entries, while the pairs of document and pre-token would
outweigh the texts.
"""

from __future__ import annotations

import json
from collections import Counter
from functools import lru_cache

import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.bpe import PRE_TOKEN, KeptResults, byte_alphabet, share_definition
from tributary.llm.texts import text_or_empty, with_text_columns


@lru_cache(maxsize=2)
def fast_encoding(definition: str) -> tiktoken.Encoding:
    """The compiled encoder for a byte-level tokenizer definition in JSON.

    It merges in the order of ids, so the ids must follow the order of merges.
    """
    parts = json.loads(definition)
    alphabet, spelled = byte_alphabet(), parts["model"]["vocab"]
    special = {t["content"]: t["id"] for t in parts["added_tokens"]}
    made = [spelled["".join(m.split(" ") if isinstance(m, str) else m)] for m in parts["model"]["merges"]]
    if made != sorted(made):
        raise ValueError("the ids of this vocabulary don't follow the order of its merges")
    ranks = {bytes(alphabet[c] for c in token): i for token, i in spelled.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=special)


class PieceCounts:
    """Counts tokens from pre-token frequencies."""

    def __init__(self, definition: str):
        encoding = fast_encoding(definition)
        special = sorted(encoding.special_tokens_set)
        self.split = regex.compile("|".join([*map(regex.escape, special), PRE_TOKEN])).findall
        if special:  # a pre-token ends where a special string begins
            self.special_at = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        self.special = frozenset(special)
        self.pieces = KeptResults(lambda piece: len(encoding.encode(piece, allowed_special="all")))

    def count(self, text: str) -> int:
        parts = self.special_at.split(text) if any(s in text for s in self.special) else [text]
        frequencies: Counter[str] = Counter()
        for part in parts:
            frequencies.update(self.split(part))
        pieces = self.pieces
        return sum([n * pieces[token] for token, n in frequencies.items()])


@lru_cache(maxsize=2)
def piece_counts(definition: str) -> PieceCounts:
    """The counter of a definition with its table, kept in each Python worker."""
    return PieceCounts(definition)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, text: str = "text") -> DataFrame:
    """Add n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) to every row.

    Null and empty texts have no bytes and no tokens.  Repeated rows are each counted.
    """
    shared = share_definition(docs.sparkSession, tokenizer)

    def work(texts: list[str]) -> list:
        count = piece_counts(shared.value).count
        return [list(map(count, texts))]

    sized = docs.withColumn("n_bytes", F.octet_length(text_or_empty(text)).cast("long"))
    counted = with_text_columns(sized, text, "n_tokens bigint", work)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

"""Packing of token streams into sequences: first-fit decreasing in random groups of documents.

Each document becomes its token ids and one end id.  Longer documents are cut into full
sequences and a rest; rests and short documents are placed, longest first, into the first
sequence with room for them.  A tournament tree over the free room of all sequences finds that
place in logarithmic time.  Groups of pieces, drawn by a hash, are packed apart from each other, so
no task sees more than its group, and only lengths decide.  A group has about ``GROUP_DOCS``
documents' worth of pieces, or ``GROUP_BYTES`` of text if documents are long.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.llm.bpe import share_definition
from tributary.llm.texts import text_or_empty, with_text_columns
from tributary.llm.token_counts import fast_encoding
from tributary.session import ship_package

#: Documents in a group, on average; more of them fill sequences better but take longer.
GROUP_DOCS = 2048
#: Most bytes of text in a group, on average; their token ids take at most four times as much memory.
GROUP_BYTES = 32 << 20


class RoomTree:
    """The free room of equal bins, each inner node holding the most room below it."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.most = [room] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Take ``size`` from the first bin that has it, and return the bin."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        place = node - self.leaves
        most[node] -= size
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return place


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its offset there; equal lengths keep their order."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, used = RoomTree(len(lengths), room), [0] * len(lengths)
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        at = tree.place(size)
        bins[i], offsets[i] = at, used[at]
        used[at] += size
    return bins, offsets


def document_pieces(docs: DataFrame, tokenizer: str, sequence_tokens: int, end_id: int, doc_id: str = "doc_id", text: str = "text",
                    with_ids: bool = True) -> DataFrame:
    """Cut every document's tokens into pieces of at most ``sequence_tokens``.

    One row per piece: the document's id, start, length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers), doc_tokens and, on request, the ids themselves.
    """
    shared = share_definition(docs.sparkSession, tokenizer)
    piece = "start: bigint, length: bigint, ids_crc32: bigint" + ", ids: array<int>" * with_ids

    def cut(ids: np.ndarray) -> list[dict]:
        parts = [(at, ids[at:at + sequence_tokens]) for at in range(0, len(ids), sequence_tokens)]
        rows = [{"start": at, "length": len(part), "ids_crc32": zlib.crc32(part.tobytes())} for at, part in parts]
        return [r | {"ids": part.astype("i4")} for r, (_, part) in zip(rows, parts, strict=True)] if with_ids else rows

    def work(texts: list[str]) -> list:
        encoding = fast_encoding(shared.value)
        streams = [np.append(encoding.encode_to_numpy(t, allowed_special="all"), end_id).astype("<u4") for t in texts]
        return [[len(s) for s in streams], list(map(cut, streams))]

    added = f"doc_tokens bigint, pieces array<struct<{piece}>>"
    cuts = with_text_columns(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", added, work, keep=["doc_id"])
    return cuts.select("doc_id", "doc_tokens", F.inline("pieces"))


def number_of_groups(docs: DataFrame, text: str = "text") -> int:
    """Groups enough for both the number of documents and their size."""
    rows, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text_or_empty(text))), F.lit(0))).first()
    return max(1, -(-rows // GROUP_DOCS), -(-size // GROUP_BYTES))


def pack_documents(docs: DataFrame, tokenizer: str, sequence_tokens: int = 2048, end_id: int = 1, doc_id: str = "doc_id",
                   text: str = "text", with_ids: bool = True) -> DataFrame:
    """Give every piece of every document its sequence and its offset there.

    Returns the columns of ``document_pieces`` with sequence_id and offset.  The pieces of a
    sequence follow each other without gaps from offset 0.  A null or empty text is one end id;
    each repeated row is packed as a document of its own, and null ids are allowed.
    """
    ship_package(docs.sparkSession)
    groups = number_of_groups(docs, text)
    pieces = document_pieces(docs, tokenizer, sequence_tokens, end_id, doc_id, text, with_ids)
    drawn = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)).alias("group")
    schema = StructType([*pieces.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")])

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("doc_id", "start", "ids_crc32")])
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), sequence_tokens)
        return (rows.drop_columns("group").append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins))
                .append_column("offset", pa.array(offsets)))

    return pieces.withColumn("group", drawn).groupBy("group").applyInArrow(pack, schema)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, token ids in order, and their number."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (pieces.groupBy("sequence_id").agg(ordered.alias("parts"))
            .select("sequence_id", F.flatten(F.col("parts.ids")).alias("ids"))
            .withColumn("length", F.size("ids").cast("long")))

"""Helpers that the corpus jobs share: Arrow column functions over texts, and saved tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.session import ship_package, work_dir

#: Texts are handed to a function in groups of about this many characters.
GROUP_CHARS = 8_000_000


def text_or_empty(column: Column | str) -> Column:
    """The text as a string, with null read as the empty text."""
    return F.coalesce((F.col(column) if isinstance(column, str) else column).cast("string"), F.lit(""))


def groups_of(texts: list[str], chars: int = GROUP_CHARS) -> Iterator[slice]:
    """Slices of a list of texts that hold about ``chars`` characters each (one text at least)."""
    begin = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= chars:
            yield slice(begin, i + 1)
            begin, total = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def with_text_columns(docs: DataFrame, text: str, added: str, work: Callable[..., list],
                      keep: list[str] | None = None, also: str | None = None) -> DataFrame:
    """Add columns that a Python function computes from the texts, one Arrow batch at a time.

    ``work`` gets a list of texts (null as the empty text) and returns one list or Arrow array
    for each field of ``added``, a list of columns with their types.  ``keep`` names the input columns to carry over (all by
    default); an input column with the name of an added one is replaced.  ``also`` names a
    second column that ``work`` gets as a list beside the texts; it is not carried over.
    """
    added = StructType.fromDDL(added)
    ship_package(docs.sparkSession)
    names = [c for c in (docs.columns if keep is None else keep) if c not in added.fieldNames() and c != also]
    inputs = docs.select(text_or_empty(text).alias("_text_"), (F.col(also) if also else F.lit(None).cast("int")).alias("_also_"),
                         *[F.col(f"`{c}`") for c in names])
    types = [_arrow_type(f.dataType) for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            beside = [batch.column(1).to_pylist()] if also else []
            for part in groups_of(texts):
                made = work(texts[part], *[values[part] for values in beside])
                rows = batch.slice(part.start, part.stop - part.start)
                columns = [rows.column(i) for i in range(2, rows.num_columns)]
                columns += [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, *added.fieldNames()])

    schema = StructType([*(f for c in names for f in [inputs.schema[c]]), *added])
    return inputs.mapInArrow(run, schema)


def _arrow_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(kind)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    This cuts the lineage: later steps read the files whichever executors are lost.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

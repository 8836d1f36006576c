"""Document collections keyed by id: typing, set-based changes and change-log application.

A document table is a DataFrame with an id column and one column per field.  Changes are
applied as set-based transforms that produce a new table (Parquet has no in-place
update).  ``apply_change_log`` folds an ordered log of index/patch/update/delete changes
into a collection without sorting any product's changes in one task: only the last
``index`` or ``delete`` of an id matters for its base state, and after it each field's
final value is its last assignment plus the decrements that follow, found with two
aggregations and a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.json import is_json_object, one_json_value
from tributary.operators.relational import strict_date

# ------------------------------------------------------------------------------- typing


def conform_documents(raw: DataFrame, mapping: dict[str, str], date_formats: dict[str, str] | None = None,
                      id_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Type documents by ``mapping``; date fields are parsed with their declared format.

    Returns the typed documents and a report of rows whose non-null date text does not fit
    its format.  Undeclared columns stay as they are.
    """
    date_formats = date_formats or {}
    cols = []
    problems = []
    for name in raw.columns:
        typ = mapping.get(name)
        c = F.col(name)
        if name in date_formats:
            parsed = strict_date(c, date_formats[name])
            problems.append(F.when(c.isNotNull() & parsed.isNull(), F.lit(name)))
            cols.append(parsed.alias(name))
        elif typ and typ != "date" and raw.schema[name].dataType.simpleString() != typ:
            cols.append(c.cast(typ).alias(name))
        else:
            cols.append(c)
    typed = raw.select(*cols)
    key = [id_col] if id_col else []
    if problems:
        report = raw.select(*key, *date_formats.keys(), F.array_compact(F.array(*problems)).alias("bad_fields"))
        report = report.where(F.size("bad_fields") > 0)
    else:
        report = raw.limit(0)
    return typed, report


def reindex_documents(docs: DataFrame, mapping: dict[str, str], date_formats: dict[str, str],
                      keyword_fields: list[str], path: str) -> DataFrame:
    """Reload documents under a new mapping into ``path``; keyword fields keep the whole value."""
    typed, _ = conform_documents(docs, mapping, date_formats)
    for f in keyword_fields:
        typed = typed.withColumn(f, F.col(f).cast("string"))
    typed.write.mode("overwrite").parquet(path)
    return docs.sparkSession.read.parquet(path)


# ------------------------------------------------------------------------ simple changes


def insert_documents(docs: DataFrame, new: DataFrame, id_col: str, batch_col: str = "batch_id",
                     seq_col: str = "seq") -> DataFrame:
    """Append documents under generated ids (a hash of batch id and sequence number)."""
    gen = F.conv(F.substring(F.sha2(F.concat_ws(":", F.col(batch_col), F.col(seq_col).cast("string")), 256), 1, 15),
                 16, 10).cast("bigint")
    added = new.withColumn(id_col, gen).drop(batch_col, seq_col)
    return docs.unionByName(added, allowMissingColumns=True)


def upsert_documents(docs: DataFrame, new: DataFrame, id_col: str) -> DataFrame:
    """Create each new document at its id or replace the existing one whole."""
    kept = docs.join(new.select(id_col), id_col, "left_anti")
    return kept.unionByName(new, allowMissingColumns=True)


def get_documents(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Documents whose id appears in ``ids`` (a semi-join, so repeated ids give one row)."""
    return docs.join(ids.select(id_col), id_col, "left_semi")


def delete_documents(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Remove documents by id; unknown ids change nothing."""
    return docs.join(ids.select(id_col), id_col, "left_anti")


def patch_documents(docs: DataFrame, patches: DataFrame, id_col: str, fields_col: str = "fields") -> DataFrame:
    """Overwrite the fields a patch supplies (``fields_col`` lists them, so an explicit null
    differs from an absent field) and keep the others; new fields become columns that
    other rows hold as null."""
    value_cols = [c for c in patches.columns if c not in (id_col, fields_col)]
    p = patches.select(id_col, fields_col, *[F.col(c).alias(f"_p_{c}") for c in value_cols])
    joined = docs.join(p, id_col, "left")
    out = []
    for c in dict.fromkeys(docs.columns + value_cols):
        if c == id_col:
            out.append(F.col(id_col))
            continue
        supplied = F.coalesce(F.array_contains(F.col(fields_col), c), F.lit(False))
        if c in value_cols and c in docs.columns:
            out.append(F.when(supplied, F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c))
        elif c in value_cols:
            out.append(F.when(supplied, F.col(f"_p_{c}")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def add_document_field(docs: DataFrame, patches: DataFrame, id_col: str, fields_col: str = "fields") -> DataFrame:
    """A patch that brings a new field: the union of both schemas, null elsewhere."""
    return patch_documents(docs, patches, id_col, fields_col)


def update_with_expression(docs: DataFrame, where: Column, updates: dict[str, Column]) -> DataFrame:
    """Set columns to expressions on the rows matching ``where``: decrement, assign or
    subtract a parameter, written as Columns."""
    return docs.withColumns({c: F.when(where, e).otherwise(F.col(c)) for c, e in updates.items()})


# --------------------------------------------------------------------------- change log

INDEX, PATCH, DELETE = "index", "patch", "delete"
ARITHMETIC = ("decrement", "assign", "subtract")


def _is_object(doc: Column) -> Column:
    return is_json_object(one_json_value(doc))


def split_change_log(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid changes, and the skipped ones (a present doc that is not a JSON object)."""
    bad = F.col("doc").isNotNull() & ~F.coalesce(_is_object(F.col("doc")), F.lit(False))
    skipped = changes.where(bad).select("seq", "batch_id", "op", "product_id", "doc",
                                        F.lit("doc is not a JSON object").alias("reason"))
    return changes.where(~bad), skipped


def _typed(json_value: Column, typ: str) -> Column:
    if typ in ("int", "bigint", "smallint"):
        return json_value.try_cast("double").cast(typ)
    if typ.startswith("array"):
        return F.from_json(json_value, typ)
    if typ == "string":
        # A JSON string comes back unquoted; other JSON values keep their text.
        return json_value
    return json_value.try_cast(typ)


def apply_change_log(docs: DataFrame, changes: DataFrame, id_col: str, fields: dict[str, str]) -> DataFrame:
    """The collection after applying ``changes`` in ascending ``seq``.

    ``changes`` columns: seq, op, <id_col>, doc (JSON object text), field, amount.  ``fields``
    maps every output field to its type.
    """
    spark = docs.sparkSession
    ch = changes.withColumn(
        id_col, F.when((F.col("op") == INDEX) & F.col(id_col).isNull(), -F.col("seq")).otherwise(F.col(id_col)))
    ch = ch.where(F.col(id_col).isNotNull())

    # 1. The last reset (index or delete) of each id decides its base state.
    resets = (ch.where(F.col("op").isin(INDEX, DELETE))
              .groupBy(id_col)
              .agg(F.max_by(F.struct("seq", "op", "doc"), "seq").alias("r"))
              .select(id_col, F.col("r.seq").alias("reset_seq"), F.col("r.op").alias("reset_op"),
                      F.col("r.doc").alias("reset_doc")))
    # JSON has one kind of number: whole fields are read as double, so that 3.0 is 3.
    schema = ", ".join(f"`{k}` {'double' if v in ('int', 'bigint', 'smallint') else v}" for k, v in fields.items())
    indexed = resets.where(F.col("reset_op") == INDEX).select(
        id_col, "reset_seq", F.from_json("reset_doc", schema).alias("d"))
    indexed = indexed.select(id_col, "reset_seq", *[F.col(f"d.`{k}`").cast(v).alias(k) for k, v in fields.items()])
    untouched = docs.join(resets.select(id_col), id_col, "left_anti")
    for k, v in fields.items():
        if k not in untouched.columns:
            untouched = untouched.withColumn(k, F.lit(None).cast(v))
    base = (untouched.select(id_col, F.lit(None).cast("bigint").alias("reset_seq"), *fields)
            .unionByName(indexed.select(id_col, "reset_seq", *fields)))

    # 2. Field events after the reset, on ids that exist after it.
    later = ch.join(base.select(id_col, "reset_seq"), id_col, "inner").where(
        F.col("reset_seq").isNull() | (F.col("seq") > F.col("reset_seq")))
    patch_events = (later.where(F.col("op") == PATCH)
                    .select(id_col, "seq", "doc", F.explode(F.json_object_keys("doc")).alias("field"))
                    .where(F.col("field").isin(list(fields)))
                    .select(id_col, "seq", "field", F.lit(True).alias("is_set"),
                            F.expr("get_json_object(doc, concat('$.', field))").alias("value"),
                            F.lit(0.0).alias("delta"), F.lit(False).alias("null_delta")))
    amount = F.col("amount").cast("double")
    arith = later.where(F.col("op").isin(*ARITHMETIC) & F.col("field").isin(list(fields))).select(
        id_col, "seq", "field",
        (F.col("op") == "assign").alias("is_set"),
        F.when(F.col("op") == "assign", F.col("amount").cast("string")).alias("value"),
        F.when(F.col("op") == "decrement", F.lit(-1.0)).when(F.col("op") == "subtract", -amount)
        .otherwise(F.lit(0.0)).alias("delta"),
        ((F.col("op") == "subtract") & F.col("amount").isNull()).alias("null_delta"),
    )
    events = patch_events.unionByName(arith)

    # 3. Per (id, field): the last assignment, then the decrements after it.
    last_set = (events.where("is_set").groupBy(id_col, "field")
                .agg(F.max_by(F.struct("seq", "value"), "seq").alias("s"))
                .select(id_col, "field", F.col("s.seq").alias("set_seq"), F.col("s.value").alias("set_value")))
    deltas = (events.where(~F.col("is_set")).join(last_set, [id_col, "field"], "left")
              .where(F.col("set_seq").isNull() | (F.col("seq") > F.col("set_seq")))
              .groupBy(id_col, "field")
              .agg(F.sum("delta").alias("delta"), F.max(F.col("null_delta").cast("int")).alias("null_delta")))
    state = last_set.join(deltas, [id_col, "field"], "full_outer")

    # 4. One row per id with a column per touched field (the field list is fixed and small).
    per_id = state.groupBy(id_col).agg(*[
        agg for k in fields for agg in (
            F.max(F.when(F.col("field") == k, F.col("set_seq").isNotNull())).alias(f"_{k}_set"),
            F.max(F.when(F.col("field") == k, F.col("set_value"))).alias(f"_{k}_value"),
            F.sum(F.when(F.col("field") == k, F.col("delta"))).alias(f"_{k}_delta"),
            F.max(F.when(F.col("field") == k, F.col("null_delta"))).alias(f"_{k}_null"),
        )])
    out = base.join(per_id, id_col, "left")
    final = []
    for k, typ in fields.items():
        start = F.when(F.coalesce(F.col(f"_{k}_set"), F.lit(False)), _typed(F.col(f"_{k}_value"), typ)) \
            .otherwise(F.col(k))
        delta = F.col(f"_{k}_delta")
        if typ in ("int", "bigint", "smallint", "float", "double"):
            moved = F.when(F.coalesce(F.col(f"_{k}_null"), F.lit(0)) == 1, F.lit(None)).when(
                delta.isNotNull() & (delta != 0), (start.cast("double") + delta)).otherwise(start.cast("double"))
            value = F.when(delta.isNull() | (delta == 0), start).otherwise(moved.cast(typ))
            value = F.when(F.coalesce(F.col(f"_{k}_null"), F.lit(0)) == 1, F.lit(None).cast(typ)).otherwise(value)
        else:
            value = start
        final.append(value.cast(typ).alias(k))
    return out.select(id_col, *final)

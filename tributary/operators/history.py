"""Every version that the documents of a collection went through under an ordered change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.documents import DELETE, INDEX, PATCH, _typed

WHOLE = ("int", "bigint", "smallint")
NUMBERS = (*WHOLE, "float", "double")


def _field_events(name: str, kind: str, doc: Column) -> Column:
    """What a change does to one field: whether it sets it, to which value, and what it adds; lost tells that
    an unknown amount was taken off."""
    op, named = F.col("op"), F.coalesce(F.col("field") == name, F.lit(False))
    amount = F.col("amount").cast("double")
    patched = F.coalesce((op == PATCH) & F.array_contains(F.json_object_keys("doc"), name), F.lit(False))
    value = F.when(op == INDEX, doc[name].cast(kind)).when(patched, _typed(F.get_json_object("doc", f"$.{name}"), kind))
    return F.struct(((op == INDEX) | patched | ((op == "assign") & named)).alias("sets"),
                    value.when(named, _typed(F.col("amount").cast("string"), kind)).cast(kind).alias("value"),
                    F.when(named & (op == "decrement"), -1.0).when(named & (op == "subtract"), F.coalesce(-amount, F.lit(0.0))).otherwise(0.0).alias("added"),
                    (named & (op == "subtract") & amount.isNull()).cast("int").alias("lost")).alias(name)


def document_history(docs: DataFrame, changes: DataFrame, id_col: str, fields: dict[str, str]) -> DataFrame:
    """One row for each version of each document: its id, version, from_seq, to_seq, op and ``fields``.

    ``changes`` is read as ``apply_change_log`` reads it, and the rows without to_seq are what that
    returns.  A document in ``docs`` is version 1.  Changes that alter nothing leave no trace, and a
    document that is created again after a delete goes on with the next number.

    A field's state is its last assignment and what was added since, so running sums and the last
    assignment give all states in one pass over each document's changes in order.  That pass streams
    and spills; it never holds all changes of a document.
    """
    # JSON has one kind of number: whole fields are read as double, so that 3.0 is 3.
    schema = ", ".join(f"`{k}` {'double' if v in WHOLE else v}" for k, v in fields.items())
    log = changes.withColumn(id_col, F.when((F.col("op") == INDEX) & F.col(id_col).isNull(), -F.col("seq")).otherwise(F.col(id_col)))
    whole = F.from_json(F.when(F.col("op") == INDEX, F.col("doc")), schema)
    events = log.where(F.col(id_col).isNotNull()).select(id_col, "seq", "op", *[_field_events(k, v, whole) for k, v in fields.items()])
    first = docs.select(id_col, F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("op"), *[
        F.struct(F.lit(True).alias("sets"), (F.col(k) if k in docs.columns else F.lit(None)).cast(v).alias("value"), F.lit(0.0).alias("added"),
                 F.lit(0).alias("lost")).alias(k) for k, v in fields.items()])

    order = Window.partitionBy(id_col).orderBy(F.asc_nulls_first("seq"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = F.when(F.col("op").isNull() | (F.col("op") == INDEX), True).when(F.col("op") == DELETE, False)
    summed = first.unionByName(events).select(id_col, "seq", "op", F.coalesce(F.last(here, True).over(so_far), F.lit(False)).alias("here"), *[
        F.struct(F.col(k)["sets"].alias("sets"), F.col(k)["value"].alias("value"), F.sum(F.col(k)["added"]).over(so_far).alias("added"),
                 F.sum(F.col(k)["lost"]).over(so_far).alias("lost")).alias(k) for k in fields])

    def state(name: str, kind: str) -> Column:
        last = F.last(F.when(F.col(name)["sets"], F.col(name)), True).over(so_far)
        if kind not in NUMBERS:
            return last["value"].alias(name)
        added = F.col(name)["added"] - last["added"]
        moved = F.when(added == 0, last["value"]).otherwise((last["value"].cast("double") + added).cast(kind))
        return F.when(F.col(name)["lost"] == last["lost"], moved).alias(name)

    states = summed.select(id_col, "seq", "op", "here", F.struct(*[state(k, v) for k, v in fields.items()]).alias("state"))
    before = states.withColumn("before", F.lag(F.struct("here", "state")).over(order))
    was_here = F.coalesce(F.col("before.here"), F.lit(False))
    starts = F.col("here") & ~(was_here & F.col("state").eqNullSafe(F.col("before.state")))
    traces = before.withColumn("starts", starts).where(F.col("starts") | (was_here & ~F.col("here")))
    versions = traces.select(id_col, F.count_if("starts").over(so_far).cast("int").alias("version"), F.col("seq").alias("from_seq"),
                             F.lead("seq").over(order).alias("to_seq"), "op", "state.*", "seq", "starts")
    return versions.where("starts").drop("seq", "starts")

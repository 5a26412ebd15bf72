"""The registry: every destination table's columns, with type, mode and when each was added.

Registry rows have ``table_name``, ``column_name`` (lower-cased), ``type``,
``mode``, ``added_seq`` (the ``seq`` of the message that brought the column,
``-1`` for columns that existed before the batch) and ``known`` (true for
those).  A column's type is fixed by the message that adds it and never
changes; columns are only ever appended.

By default every valid message adds the fields its table lacks, so a column's
type is simply that of its first sighting: a ``min``/``min_by`` aggregate over
exploded fields, computed map-side first so only one small row per table,
field and partition is shuffled.  With ``atomic=True`` a message that conflicts
with its table adds nothing, which makes the registry a fold; see
:func:`fold_atomic`.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TYPE_NAMES = ["STRING", "FLOAT64", "INT64", "BOOL", "TIMESTAMP"]

REGISTRY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("type", T.StringType(), False),
    T.StructField("mode", T.StringType(), False),
    T.StructField("added_seq", T.LongType(), False),
    T.StructField("known", T.BooleanType(), False),
])


def type_code(type_col: str = "type", mode_col: str = "mode") -> F.Column:
    """Pack type and mode into a small int, so ``min_by`` keeps a hash aggregate."""
    idx = F.array_position(F.array(*[F.lit(t) for t in TYPE_NAMES]), F.col(type_col)) - 1
    return (idx * 2 + F.when(F.col(mode_col) == "REPEATED", 1).otherwise(0)).cast("int")


def decode_type(code: F.Column) -> tuple[F.Column, F.Column]:
    types = F.array(*[F.lit(t) for t in TYPE_NAMES])
    type_name = F.element_at(types, (F.floor(code / 2) + 1).cast("int"))
    mode = F.when(code % 2 == 1, F.lit("REPEATED")).otherwise(F.lit("NULLABLE"))
    return type_name, mode


def schema_rows(analyzed: DataFrame) -> DataFrame:
    """infer_schemas rows: one per stored field of each valid message."""
    from ingestra.functions.rows import explode_rows
    return (explode_rows(analyzed, F.col("cells"), "c", "message_id", "seq", "publish_time", "table_name")
            .select("message_id", "seq", "publish_time", "table_name",
                    F.col("c.field").alias("field"), F.col("c.type").alias("type"), F.col("c.mode").alias("mode")))


def first_sightings(analyzed: DataFrame) -> DataFrame:
    """Per (table, field): the earliest valid message having it and its type and mode."""
    rows = schema_rows(analyzed).withColumn("code", type_code())
    agg = (rows.groupBy("table_name", "field")
           .agg(F.min("seq").alias("added_seq"), F.min_by("code", "seq").alias("code"),
                F.min_by("message_id", "seq").alias("first_message_id"),
                F.min_by("publish_time", "seq").alias("first_time")))
    type_name, mode = decode_type(F.col("code"))
    return agg.select("table_name", F.col("field").alias("column_name"),
                      type_name.alias("type"), mode.alias("mode"), "added_seq", "first_message_id", "first_time")


def new_columns_first_sighting(analyzed: DataFrame, prior: DataFrame) -> DataFrame:
    """Columns added by the batch under the default rule: first sightings not already known."""
    firsts = first_sightings(analyzed)
    return (firsts.join(prior.select("table_name", "column_name"), ["table_name", "column_name"], "left_anti")
            .withColumn("known", F.lit(False)))


def shapes(analyzed: DataFrame) -> DataFrame:
    """Distinct schemas per table with the seq of their first message."""
    shape = F.array_sort(F.expr("transform(cells, c -> named_struct('field', c.field, 'type', c.type, 'mode', c.mode))"))
    return (analyzed.where(F.col("reason").isNull())
            .select("table_name", "seq", "message_id", "publish_time", shape.alias("shape"))
            .groupBy("table_name", "shape").agg(F.min("seq").alias("first_seq"),
                                                F.min_by("message_id", "seq").alias("first_message_id"),
                                                F.min_by("publish_time", "seq").alias("first_time")))


def fold_atomic(analyzed: DataFrame, prior: DataFrame, prior_rows: list | None = None) -> DataFrame:
    """Columns added by the batch when conflicting messages add nothing.

    Only the columns that exist when a message arrives decide whether it
    conflicts, and columns are never retyped, so a schema that conflicts once
    conflicts forever and one that fits adds all its fields the first time.
    The fold therefore only needs each distinct schema's first sighting: the
    messages are reduced to distinct (table, schema) pairs by a hash
    aggregate, and the pairs of one table are folded in order in
    ``applyInPandas``.  A table's group holds its distinct schemas, not its
    messages, so a hot table does not make a large group.
    """
    if prior_rows is None:
        prior_rows = prior.select("table_name", "column_name", "type", "mode").collect()
    prior_map: dict[str, dict[str, tuple[str, str]]] = {}
    for r in prior_rows:
        prior_map.setdefault(r["table_name"], {})[r["column_name"]] = (r["type"], r["mode"])

    out_schema = ("table_name string, column_name string, type string, mode string, added_seq long,"
                  " first_message_id long, first_time timestamp")

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        table = pdf["table_name"].iloc[0]
        columns = dict(prior_map.get(table, {}))
        exists = table in prior_map
        added = []
        ordered = sorted(zip(pdf["shape"], pdf["first_seq"], pdf["first_message_id"], pdf["first_time"]),
                         key=lambda p: p[1])
        for shape, first_seq, first_id, first_time in ordered:
            fields = [(f["field"], f["type"], f["mode"]) for f in shape]
            if exists and any(name in columns and columns[name] != (t, m) for name, t, m in fields):
                continue
            exists = True
            for name, t, m in fields:
                if name not in columns:
                    columns[name] = (t, m)
                    added.append((table, name, t, m, int(first_seq), first_id, first_time))
        return pd.DataFrame(added, columns=["table_name", "column_name", "type", "mode", "added_seq",
                                            "first_message_id", "first_time"])

    return (shapes(analyzed).groupBy("table_name").applyInPandas(fold, out_schema)
            .withColumn("known", F.lit(False)))

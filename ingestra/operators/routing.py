"""Judging each event against its table's schema just before it.

The registry is reduced to one row per table holding a map from column name to
``(type, mode, added_seq)`` and the table's creation ``seq``.  That frame is
schema-sized, so Spark's own size check broadcasts it and every message is
judged in place with higher-order functions over its own fields, without a
shuffle of the events.  Because ``added_seq`` records when each column appeared,
"the schema just before message m" is simply the columns with
``added_seq < seq(m)``, which is how a sequential rule is evaluated in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestra.functions import json as J
from ingestra.functions.types import spark_type_name


def registry_by_table(registry: DataFrame) -> DataFrame:
    """One row per table: ``cols`` (name -> type, mode, added_seq) and ``created_seq``."""
    return (registry.groupBy("table_name")
            .agg(F.map_from_entries(F.collect_list(F.struct(
                "column_name", F.struct("type", "mode", "added_seq")))).alias("cols"),
                 F.when(F.max(F.col("known").cast("int")) == 1, F.lit(-1).cast("long"))
                 .otherwise(F.min("added_seq")).alias("created_seq")))


# Typed slots a converted value lands in, by column type and mode.
SLOTS = [
    ("STRING", "NULLABLE", "s"), ("FLOAT64", "NULLABLE", "d"), ("INT64", "NULLABLE", "i"),
    ("BOOL", "NULLABLE", "b"), ("TIMESTAMP", "NULLABLE", "t"), ("STRING", "REPEATED", "ls"),
    ("FLOAT64", "REPEATED", "ld"), ("INT64", "REPEATED", "li"), ("BOOL", "REPEATED", "lb"),
    ("TIMESTAMP", "REPEATED", "lt"),
]


def slot_name(type_name: str, mode: str) -> str:
    return next(n for t, m, n in SLOTS if t == type_name and m == mode)


def typed_value_sql(v: str, vt: str, type_col: str, mode_col: str) -> str:
    """SQL: a struct with one slot per column type; only the column's own slot is filled."""
    def slots(filled: str, value: str) -> str:
        return "named_struct(" + ", ".join(
            f"'{name}', {value if name == filled else f'cast(NULL AS {spark_type_name(t, m)})'}" for t, m, name in SLOTS) + ")"

    # One choice for the whole struct: a choice in each slot would be made ten times for every value.
    branches = " ".join(f"WHEN {type_col} = '{t}' AND {mode_col} = '{m}' THEN {slots(name, J.convert(v, vt, t, m))}"
                        for t, m, name in SLOTS)
    return f"CASE {branches} ELSE {slots('', '')} END"


def converts_sql(v: str, vt: str, type_col: str, mode_col: str) -> str:
    """SQL: does the variant convert to the column type held in ``type_col``/``mode_col``?"""
    branches = " ".join(f"WHEN {type_col} = '{t}' AND {mode_col} = '{m}' THEN ({J.convert(v, vt, t, m)}) IS NOT NULL"
                        for t, m, _ in SLOTS)
    return f"CASE {branches} ELSE false END"


def judge(analyzed: DataFrame, registry: DataFrame, atomic: bool = False) -> DataFrame:
    """Give every message its route, outcome and reason.

    Adds ``route`` (invalid, create, conflict, evolve, direct), ``outcome``
    (stored or dead_letter), ``final_reason``, ``final_location``, and
    ``judged``: the message's cells tagged with their column (``col``),
    whether that column existed before the message (``before``), was brought
    by it (``own``), is retyped, and whether the value converts to the
    column's type (``ok``).  Most values have the type of their column, which
    shows without a conversion; :func:`with_values` adds the converted values.
    """
    df = analyzed.join(registry_by_table(registry), "table_name", "left")
    # A text column takes numbers as written, also inside arrays; only messages with such a value are read again.
    as_written = "coalesce({col}.type = 'STRING' AND {vt} NOT IN ('STRING', 'BOOLEAN', 'ARRAY<STRING>'), false)"
    any_written = as_written.format(col="element_at(cols, x.field)", vt="x.vt")
    written = f"CASE WHEN exists(cells, x -> {any_written}) THEN transform_keys({J.written_data('raw')}, (k, v) -> lower(k)) END"
    as_written = as_written.format(col="x.col", vt="x.vt")
    # The steps are one expression: between columns Spark would copy all values into rows and read them back.
    tagged = ("transform(cells, x -> named_struct('field', x.field, 'type', x.type, 'mode', x.mode,"
              " 'vt', x.vt, 'v', x.v, 'col', element_at(cols, x.field)))")
    value = f"CASE WHEN {as_written} THEN coalesce(element_at(_written, x.field), x.v) ELSE x.v END"
    read = (f"CASE WHEN _written IS NULL THEN {tagged} ELSE transform({tagged}, x -> named_struct('field', x.field, 'type', x.type,"
            f" 'mode', x.mode, 'vt', CASE WHEN {as_written} THEN schema_of_variant({value}) ELSE x.vt END, 'v', {value}, 'col', x.col)) END")
    # The elements of an array were not compared with its type yet, so arrays are always converted.
    ok = ("CASE WHEN x.col IS NULL OR x.col.added_seq > seq OR (x.mode = 'NULLABLE' AND x.col.mode = x.mode AND x.col.type = x.type)"
          f" THEN true ELSE {converts_sql('x.v', 'x.vt', 'x.col.type', 'x.col.mode')} END")
    judged = (f"transform({read}, x -> named_struct('field', x.field, 'type', x.type, 'mode', x.mode, 'vt', x.vt, 'v', x.v, 'col', x.col,"
              " 'before', x.col IS NOT NULL AND x.col.added_seq < seq,"
              " 'own', x.col IS NOT NULL AND x.col.added_seq = seq,"
              " 'retyped', x.col IS NOT NULL AND x.col.added_seq < seq"
              " AND (x.col.type <> x.type OR x.col.mode <> x.mode),"
              f" 'ok', {ok}))")
    route = ("CASE WHEN reason IS NOT NULL THEN 'invalid'"
             " WHEN created_seq = seq THEN 'create'"
             " WHEN exists(judged, x -> x.retyped) THEN 'conflict'"
             " WHEN exists(judged, x -> NOT x.before) THEN 'evolve'"
             " ELSE 'direct' END")
    unknown = ("WHEN route = 'conflict' AND exists(judged, x -> NOT x.before AND NOT x.own)"
               " THEN 'unknown_field'") if atomic else ""
    final_reason = ("CASE WHEN reason IS NOT NULL THEN reason"
                    " WHEN exists(judged, x -> NOT x.ok) THEN 'type_mismatch'"
                    f" {unknown} END")
    final_location = ("CASE WHEN final_reason = 'type_mismatch'"
                      " THEN array_min(transform(filter(judged, x -> NOT x.ok), x -> x.field))"
                      " WHEN final_reason = 'unknown_field' THEN NULL ELSE location END")
    return (df.withColumn("_written", F.expr(written))
            .withColumn("judged", F.expr(judged)).drop("_written")
            .withColumn("route", F.expr(route))
            .withColumn("final_reason", F.expr(final_reason))
            .withColumn("final_location", F.expr(final_location))
            .withColumn("outcome", F.when(F.col("final_reason").isNull(), F.lit("stored"))
                        .otherwise(F.lit("dead_letter")))
            # The table's column map and the raw cells are not needed once judged.
            .withColumn("n_columns", F.expr("size(filter(map_values(cols), c -> c.added_seq < seq))"))
            .drop("cols", "cells"))


# A judged cell's value in its column's type; NULL when the column came later.
VALUE_SQL = f"CASE WHEN x.col.added_seq <= seq THEN {typed_value_sql('x.v', 'x.vt', 'x.col.type', 'x.col.mode')} END"


def with_values(judged: DataFrame) -> DataFrame:
    """Add to every judged cell its value converted to the column's type (``val``, one slot per type)."""
    names = ("field", "type", "mode", "col", "before", "own", "retyped", "ok")
    kept = ", ".join(f"'{name}', x.{name}" for name in names)
    return judged.withColumn("judged", F.expr(f"transform(judged, x -> named_struct({kept}, 'val', {VALUE_SQL}))"))


def outcomes(judged: DataFrame) -> DataFrame:
    """The per-message result of ingestion."""
    return judged.select("message_id", "table_name", "route", "outcome",
                         F.col("final_reason").alias("reason"))


def route_by_existence(judged: DataFrame) -> DataFrame:
    """Whether each named destination already existed when its message arrived."""
    return (judged.where(F.col("table_name").isNotNull())
            .select("message_id", "table_name",
                    F.coalesce(F.col("created_seq") < F.col("seq"), F.lit(False)).alias("exists")))


def route_by_schema(judged: DataFrame) -> DataFrame:
    return judged.select("message_id", "table_name", "route")


def compare_schemas(judged: DataFrame) -> DataFrame:
    """Each event's schema against its table's columns just before it."""
    df = judged.where(F.col("route").isin("direct", "evolve", "conflict"))
    n_same = F.expr("size(filter(judged, x -> x.before AND NOT x.retyped))")
    n_fields = F.size("judged")
    n_columns = F.col("n_columns")
    return df.select(
        "message_id", "table_name",
        n_fields.cast("int").alias("n_fields"),
        n_same.cast("int").alias("n_same"),
        F.expr("size(filter(judged, x -> NOT x.before))").cast("int").alias("n_new"),
        F.expr("size(filter(judged, x -> x.retyped))").cast("int").alias("n_retyped"),
        n_columns.cast("int").alias("n_columns"),
        ((n_same == n_fields) & (n_fields == n_columns)).alias("is_equal"),
        (n_same == n_fields).alias("is_subset"))


def find_new_columns(judged: DataFrame) -> DataFrame:
    """Fields an event brings that its existing table lacks."""
    df = judged.where(F.col("route").isin("evolve", "conflict"))
    from ingestra.functions.rows import explode_rows
    return (explode_rows(df, F.expr("filter(judged, x -> NOT x.before)"), "x", "message_id", "table_name")
            .select("message_id", "table_name", F.col("x.field").alias("field"),
                    F.col("x.type").alias("type"), F.col("x.mode").alias("mode")))


def find_type_conflicts(judged: DataFrame) -> DataFrame:
    """Fields whose type or mode differs from their column's, and whether the value still converts."""
    df = judged.where(F.col("route").isin("direct", "evolve", "conflict"))
    from ingestra.functions.rows import explode_rows
    return (explode_rows(df, F.expr("filter(judged, x -> x.retyped)"), "x", "message_id", "table_name")
            .select("message_id", "table_name", F.col("x.field").alias("field"),
                    F.col("x.type").alias("field_type"), F.col("x.mode").alias("field_mode"),
                    F.col("x.col.type").alias("column_type"), F.col("x.col.mode").alias("column_mode"),
                    F.col("x.ok").alias("coercible")))


def split_rejected_rows(judged: DataFrame) -> DataFrame:
    """Rows their table accepts (``ok``) and those it refuses, with the first failing field."""
    df = judged.where(F.col("route").isin("create", "direct", "evolve", "conflict"))
    first_bad = F.expr("array_min(transform(filter(judged, x -> NOT x.ok), x -> x.field))")
    ok = first_bad.isNull()
    return df.select("message_id", "table_name", ok.alias("ok"),
                     F.when(~ok, F.lit("type_mismatch")).alias("reason"),
                     first_bad.alias("field"))


def format_dead_letters(judged: DataFrame) -> DataFrame:
    """Each rejected message as one JSON record ``{error, data, table}``."""
    df = judged.where(F.col("outcome") == "dead_letter")
    return df.select("message_id", F.col("final_reason").alias("reason"),
                     F.col("final_location").alias("location"), record_column().alias("record"))


def record_column() -> F.Column:
    """JSON text ``{"error": {reason, location, message}, "data": ..., "table": ...}``."""
    message = F.concat_ws(" ", F.col("final_reason"),
                          F.when(F.col("final_location").isNotNull(),
                                 F.concat(F.lit("at field "), F.col("final_location"))))
    # Dead letters are few, so their data object is parsed again from the kept body.
    data = F.expr("CASE WHEN final_reason NOT IN ('bad_encoding', 'malformed_json', 'bad_envelope')"
                  " THEN try_variant_get(try_parse_json(raw), '$.data') END")
    rec = F.struct(F.struct(F.col("final_reason").alias("reason"), F.col("final_location").alias("location"),
                            message.alias("message")).alias("error"),
                   data.alias("data"), F.col("table_name").alias("table"))
    return F.to_json(rec, {"ignoreNullFields": "false"})


def conflicts_by_app_version(judged: DataFrame) -> DataFrame:
    """Type conflicts per (table, field, client app_version, field type, column type).

    Ties schema breaks to client releases: each conflicting field of a
    judged message counts once under the ``app_version`` text it carries
    (NULL when absent or not a string), with how many of those values could
    still be converted.
    """
    from ingestra.functions.rows import explode_rows
    version = "try_variant_get(try_parse_json(raw), '$.data.app_version')"
    df = (judged.where(F.col("route").isin("direct", "evolve", "conflict")
                       & F.expr("exists(judged, x -> x.retyped)"))
          .withColumn("app_version", F.expr(f"CASE WHEN {J.kind_of(version)} = 'string'"
                                            f" THEN cast({version} AS string) END")))
    rows = explode_rows(df, F.expr("filter(judged, x -> x.retyped)"), "x", "table_name", "app_version")
    return (rows.groupBy("table_name", F.col("x.field").alias("field"), "app_version",
                         F.col("x.type").alias("field_type"), F.col("x.col.type").alias("column_type"))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(F.col("x.ok").cast("long")).alias("coercible")))

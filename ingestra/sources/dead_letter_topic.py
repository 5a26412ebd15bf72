"""An older dead-letter topic: rows a warehouse refused on insert.

Bodies are ``{"error": {"errors": [{reason, location, ...}], ...}, "data":
{...}, "table": {"projectId", "datasetId", "tableId"}}``.  The destination is
``table.tableId`` when it is a string, else ``data.table_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestra.functions import json as J
from ingestra.operators.envelope import decode_columns


def parse_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Distinct dead letters with ``root`` (a JSON object or NULL), ``destination`` and ``data``."""
    df = decode_columns(dead_letters.dropDuplicates(["message_id"]))
    wrapped = J.wrapped_parse("text")
    df = (df.withColumn("_w", F.expr(wrapped))
          .withColumn("root", F.expr(f"CASE WHEN text IS NOT NULL AND {J.single_value_ok('_w', 'text')}"
                                     " THEN try_variant_get(_w, '$[0]') END"))
          .drop("_w")
          .withColumn("is_object", F.expr("try_cast(root AS map<string,variant>) IS NOT NULL")))
    table_id = "try_variant_get(root, '$.table.tableId')"
    data_tn = "try_variant_get(root, '$.data.table_name')"
    dest = (f"CASE WHEN {J.kind_of(table_id)} = 'string' THEN cast({table_id} AS string)"
            f" WHEN {J.kind_of(data_tn)} = 'string' THEN cast({data_tn} AS string) END")
    return (df.withColumn("destination", F.expr(f"CASE WHEN is_object THEN {dest} END"))
            .withColumn("data", F.expr("try_variant_get(root, '$.data')"))
            .withColumn("data_is_object", F.expr("try_cast(data AS map<string,variant>) IS NOT NULL")))


def dead_letter_report(dead_letters: DataFrame) -> DataFrame:
    """Dead letters per (destination as written, refusal reason), with first and last sighting."""
    df = parse_dead_letters(dead_letters)
    reasons = F.expr(
        "CASE WHEN is_object THEN array_distinct(transform(filter(try_cast(try_variant_get(root, '$.error.errors')"
        " AS array<variant>), e -> schema_of_variant(try_variant_get(e, '$.reason')) = 'STRING'),"
        " e -> cast(try_variant_get(e, '$.reason') AS string))) ELSE array('unreadable') END")
    rows = df.select(F.when(F.col("is_object"), F.col("destination")).alias("table_name"),
                     "publish_time", F.explode_outer(reasons).alias("reason"))
    return (rows.where(F.col("reason").isNotNull())
            .groupBy("table_name", "reason")
            .agg(F.count(F.lit(1)).alias("dead_letters"), F.min("publish_time").alias("first_seen"),
                 F.max("publish_time").alias("last_seen")))


def redrive_input(dead_letters: DataFrame) -> DataFrame:
    """Dead letters rebuilt as envelopes ``{table_name, data}`` in the common input shape.

    A body that is not one JSON object becomes an empty body (``malformed_json``);
    a non-object ``data`` keeps no data (``bad_envelope``); a missing
    destination keeps no name (``bad_table_name``).
    """
    df = parse_dead_letters(dead_letters)
    envelope = (F.when(~F.col("is_object"), F.lit(""))
                .when(~F.col("data_is_object"), F.lit('{"data":null}'))
                .otherwise(F.to_json(F.struct(F.col("destination").alias("table_name"), F.col("data").alias("data")))))
    return df.select(
        F.lit("stream").alias("source"), F.col("message_id").cast("string").alias("source_id"),
        F.lit(1).alias("source_rank"), "message_id",
        F.lit(None).cast("string").alias("file_path"), F.lit(None).cast("long").alias("line_no"),
        "publish_time", F.lit(None).cast("string").alias("ordering_key"),
        F.encode(envelope, "UTF-8").alias("payload"))

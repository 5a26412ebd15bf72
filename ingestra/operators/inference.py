"""Per-field typing outputs: scalar types, timestamps, arrays and each event's schema.

All are projections of :func:`ingestra.operators.envelope.analyze_messages`
output, so they share its single parse.  Copies of a message count once; only
the reported names and types reach the shuffle that drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestra.functions import json as J
from ingestra.functions.rows import message_rows, when_named


def infer_scalar_types(analyzed: DataFrame, integers: bool = False) -> DataFrame:
    """One row per string, number or boolean field whose name does not contain ``time``."""
    rows = F.expr(
        "array_distinct(transform(filter(fields, x -> NOT contains(x.raw_field, 'time')"
        " AND x.kind IN ('string', 'number', 'boolean')),"
        f" x -> named_struct('field', x.field, 'type', {J.scalar_type('x.vt', integers)})))")
    return message_rows(analyzed, when_named(rows), "r").select("message_id", "r.field", "r.type")


def detect_timestamps(analyzed: DataFrame) -> DataFrame:
    """One row per present time-named field: its instant, or ``bad_timestamp``."""
    rows = F.expr("transform(filter(fields, x -> x.is_time AND x.present),"
                  " x -> named_struct('field', x.field, 'ts', x.ts))")
    return (message_rows(analyzed, when_named(rows), "r")
            .select("message_id", "r.field", F.col("r.ts").alias("ts"),
                    F.when(F.col("r.ts").isNull(), F.lit("bad_timestamp")).alias("reason")))


def infer_array_types(analyzed: DataFrame) -> DataFrame:
    """One row per non-empty array field: its first element's type, or ``unsupported_type``."""
    rows = F.expr("transform(filter(fields, x -> NOT contains(x.raw_field, 'time') AND x.kind = 'array'"
                  " AND x.present), x -> named_struct('field', x.field, 'type', x.type, 'unsupported', x.unsupported))")
    return (message_rows(analyzed, when_named(rows), "r")
            .select("message_id", "r.field",
                    F.when(~F.col("r.unsupported"), F.col("r.type")).alias("element_type"),
                    F.when(F.col("r.unsupported"), F.lit("unsupported_type")).alias("reason")))


def infer_schemas(analyzed: DataFrame) -> DataFrame:
    """Each valid event's own schema: one typed, moded row per stored field plus ``table_name``."""
    typed = F.expr("transform(cells, x -> named_struct('field', x.field, 'type', x.type, 'mode', x.mode))")
    return (message_rows(analyzed, typed, "c", "table_name")
            .select("message_id", "table_name", F.col("c.field").alias("field"),
                    F.col("c.type").alias("type"), F.col("c.mode").alias("mode")))

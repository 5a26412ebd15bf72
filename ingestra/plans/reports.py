"""Registry and outcome reports built on the batch plan.

These read the same per-message judgement as ingestion, or the schema-sized
registry, so they add only small aggregates on top of one parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestra.functions.rows import message_rows
from ingestra.functions.types import SPARK_TYPE_NAMES
from ingestra.operators import registry as R
from ingestra.operators.routing import converts_sql, registry_by_table
from ingestra.plans.ingest import BatchPlan


def registry_from_feed(analyzed: DataFrame) -> DataFrame:
    """Columns of every table from the whole feed, typed by their first sighting.

    One hash aggregate over exploded fields (map-side combined), then a window
    over the schema-sized result for positions.
    """
    rows = R.schema_rows(analyzed).withColumn("code", R.type_code())
    agg = (rows.groupBy("table_name", "field")
           .agg(F.min("seq").alias("added_seq"), F.min_by("code", "seq").alias("code"),
                F.min_by("message_id", "seq").alias("first_message_id"),
                F.min_by("publish_time", "seq").alias("first_time")))
    type_name, mode = R.decode_type(F.col("code"))
    w = Window.partitionBy("table_name").orderBy("added_seq", "field")
    return agg.select("table_name", F.col("field").alias("column_name"), type_name.alias("type"),
                      mode.alias("mode"), "first_message_id", "first_time", "added_seq",
                      F.row_number().over(w).cast("int").alias("position"))


def build_registry(analyzed: DataFrame) -> DataFrame:
    return registry_from_feed(analyzed).select("table_name", "column_name", "type", "mode",
                                               "first_message_id", "position")


def registry_by_batch(analyzed: DataFrame) -> DataFrame:
    """The registry after each daily batch: every column whose first message came that day or earlier."""
    reg = registry_from_feed(analyzed).withColumn("added_day", F.to_date("first_time"))
    days = analyzed.select(F.to_date("publish_time").alias("batch_day")).distinct()
    last = days.agg(F.max("batch_day").alias("last_day"))
    one = F.lit(1).alias("_one")
    spread = (reg.select("*", one).join(F.broadcast(last.select("*", one)), "_one")
              .select("table_name", "column_name", "type", "mode", "added_day",
                      F.explode(F.sequence("added_day", "last_day")).alias("batch_day")))
    return (spread.join(F.broadcast(days), "batch_day")
            .select("batch_day", "table_name", "column_name", "type", "mode", "added_day"))


def schema_drift_timeline(analyzed: DataFrame) -> DataFrame:
    """Per (day, table): columns gained that day, the running total, and their names."""
    reg = registry_from_feed(analyzed).withColumn("day", F.to_date("first_time"))
    daily = reg.groupBy("day", "table_name").agg(
        F.count(F.lit(1)).cast("int").alias("added"),
        F.array_join(F.array_sort(F.collect_list("column_name")), ",").alias("new_columns"))
    w = Window.partitionBy("table_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", "table_name", "added", F.sum("added").over(w).cast("int").alias("total"),
                        "new_columns")


def seed_registry_from_catalog(known_columns: DataFrame) -> DataFrame:
    """Registry rows (with Spark types) for the columns of tables that already exist."""
    base = F.create_map(*[x for k, v in SPARK_TYPE_NAMES.items() for x in (F.lit(k), F.lit(v))])
    spark_type = F.element_at(base, F.col("data_type"))
    spark_type = F.when(F.col("column_mode") == "REPEATED", F.concat(F.lit("array<"), spark_type, F.lit(">"))) \
        .otherwise(spark_type)
    return known_columns.select(F.lower("table_name").alias("table_name"), F.lower("column_name").alias("column_name"),
                                spark_type.alias("spark_type"), F.col("column_mode").alias("mode"),
                                F.col("ordinal_position").cast("int").alias("position"))


def ddl_plan(analyzed: DataFrame, known_columns: DataFrame) -> DataFrame:
    """Table creations and column additions the feed needs against the existing tables."""
    reg = build_registry(analyzed)
    known = known_columns.select(F.lower("table_name").alias("table_name"),
                                 F.lower("column_name").alias("column_name")).distinct()
    known_tables = known.select("table_name").distinct().withColumn("table_known", F.lit(True))
    df = (reg.join(F.broadcast(known_tables), "table_name", "left")
          .join(F.broadcast(known.withColumn("col_known", F.lit(True))), ["table_name", "column_name"], "left"))
    action = (F.when(F.col("table_known").isNull(), F.lit("create_table"))
              .when(F.col("col_known").isNull(), F.lit("add_column")))
    return (df.select("table_name", "column_name", action.alias("action"), "type", "mode")
            .where(F.col("action").isNotNull()))


def catalog_type_conflicts(analyzed: DataFrame, known_columns: DataFrame) -> DataFrame:
    """Existing columns whose type differs from what the feed's values carry, with convertibility."""
    known = known_columns.select(F.lower("table_name").alias("table_name"), F.lower("column_name").alias("column_name"),
                                 F.col("data_type").alias("type"), F.col("column_mode").alias("mode"),
                                 F.lit(-1).cast("long").alias("added_seq"), F.lit(True).alias("known"))
    tables = F.broadcast(registry_by_table(known))
    conflicts = F.expr(
        "transform(filter(transform(cells, x -> named_struct('field', x.field, 'type', x.type, 'mode', x.mode,"
        " 'vt', x.vt, 'v', x.v, 'col', element_at(cols, x.field))),"
        " x -> x.col IS NOT NULL AND (x.col.type <> x.type OR x.col.mode <> x.mode)),"
        " x -> named_struct('field', x.field, 'type', x.type, 'mode', x.mode, 'col', x.col,"
        f" 'ok', {converts_sql('x.v', 'x.vt', 'x.col.type', 'x.col.mode')}))")
    cells = message_rows(analyzed.join(tables, "table_name", "left"), conflicts, "x", "table_name")
    return (cells.select("table_name", F.col("x.field").alias("column_name"),
                         F.col("x.col.type").alias("catalog_type"), F.col("x.col.mode").alias("catalog_mode"),
                         F.col("x.type").alias("feed_type"), F.col("x.mode").alias("feed_mode"),
                         F.col("x.ok").cast("long").alias("ok"))
            .groupBy("table_name", "column_name", "catalog_type", "catalog_mode", "feed_type", "feed_mode")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("ok").cast("long").alias("coercible")))


def create_tables(plan: BatchPlan) -> DataFrame:
    """Tables the batch creates, each with the message that defines it and its columns."""
    df = plan.verdicts.where(F.col("route") == "create")
    names = F.expr("array_sort(transform(judged, x -> x.field))")
    return df.select("table_name", "message_id", F.array_join(names, ",").alias("column_list"),
                     F.size(names).cast("int").alias("n_columns"))


def evolve_tables(spark: SparkSession, plan: BatchPlan) -> DataFrame:
    """Columns added to tables that existed before the message bringing them."""
    created = {}
    for r in plan.new_rows:
        created[r["table_name"]] = min(created.get(r["table_name"], r["added_seq"]), r["added_seq"])
    known_tables = {r["table_name"] for r in plan.prior_rows}
    rows = [(r["table_name"], r["column_name"], r["type"], r["mode"], r["first_message_id"], int(r["position"]))
            for r in plan.new_rows
            if r["table_name"] in known_tables or r["added_seq"] > created[r["table_name"]]]
    return spark.createDataFrame(rows, "table_name string, column_name string, type string, mode string,"
                                       " message_id long, position int")


def to_typed_rows(plan: BatchPlan) -> DataFrame:
    """One row per stored message and non-null column value, in the column's typed slot."""
    from ingestra.functions.rows import explode_rows
    df = explode_rows(plan.judged.where(F.col("outcome") == "stored"), F.col("judged"), "x", "message_id", "table_name")
    slots = {
        "value_string": "s", "value_double": "d", "value_bigint": "i", "value_boolean": "b",
        "value_timestamp": "t", "list_string": "ls", "list_double": "ld", "list_boolean": "lb",
        "list_bigint": "li", "list_timestamp": "lt",
    }
    outs = [F.col(f"x.val.{slot}").alias(name) for name, slot in slots.items()]
    return df.select("message_id", "table_name", F.col("x.field").alias("column_name"), *outs)


def outcome_counts(outcomes: DataFrame, by: list[str]) -> DataFrame:
    return outcomes.groupBy(*by).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum((F.col("outcome") == "stored").cast("long")).alias("stored"),
        F.sum((F.col("outcome") == "dead_letter").cast("long")).alias("dead_letters"))


def route_counts(outcomes: DataFrame) -> DataFrame:
    return outcome_counts(outcomes, ["table_name", "route"]).select("table_name", "route", "messages", "stored")


def reconcile_counts(outcomes: DataFrame) -> DataFrame:
    return outcome_counts(outcomes, ["table_name"]).select("table_name", "messages", "stored", "dead_letters")


def dead_letter_reasons(outcomes: DataFrame) -> DataFrame:
    return (outcomes.where(F.col("outcome") == "dead_letter")
            .groupBy("table_name", "reason")
            .agg(F.count(F.lit(1)).alias("dead_letters"), F.min("publish_time").alias("first_seen"),
                 F.max("publish_time").alias("last_seen")))

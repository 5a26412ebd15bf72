"""Ready-to-run jobs over a folder of input tables.

Each job takes a SparkSession and the folder holding the input Parquet tables
(``messages``, ``export_lines``, ``dead_letter_messages``, ``known_columns``)
and returns a DataFrame.  Jobs that write a dataset, a stream checkpoint or a
sink write under the shared folder named by ``spark.checkpoint.dir`` and
return what they read back from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestra.operators import envelope as E
from ingestra.operators import inference as INF
from ingestra.operators import profiles as P
from ingestra.operators import routing as RT
from ingestra.operators import traffic as TR
from ingestra.plans import ingest as I
from ingestra.plans import reports as REP
from ingestra.plans.dataset import Dataset
from ingestra.plans.maintenance import union
from ingestra.session import scratch_path
from ingestra.sources import dead_letter_topic as DLT
from ingestra.sources import export_lines as EL
from ingestra.sources.messages import MESSAGE_COLUMNS, read_messages_batch
from ingestra.streaming import jobs as S


# -- inputs ---------------------------------------------------------------

def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def stream_path(folder: str, name: str) -> str:
    """An input table's path for a file stream, which takes a single file only through a pattern."""
    return os.path.join(folder, f"{name}.parque[t]")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An input table.  Feed times are UTC, so days and hours are cut in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than there are cores.

    A large input is split by the file reader already and is left alone; a
    small one stored as a single row group would otherwise be parsed by one
    task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message table as stored, for jobs that filter it further (filters reach the scan)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return read_messages_batch(spark, table_path(folder, "messages"))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(raw_messages(spark, folder))


def known_columns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "known_columns")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")


def dead_letter_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dead_letter_messages")


def distinct_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message_id (redeliveries are exact copies)."""
    return messages(spark, folder).dropDuplicates(["message_id"])


def analyzed(spark: SparkSession, folder: str, integers: bool = False, exclude=()) -> DataFrame:
    """Analyzed messages, redelivered copies included; each report drops those from the columns it needs."""
    return E.analyze_messages(messages(spark, folder), exclude=exclude, integers=integers)


def analyzed_in_order(spark: SparkSession, folder: str, integers: bool = False) -> DataFrame:
    """Analyzed messages with ``seq`` in (publish_time, message_id) order."""
    seqd = I.sequence(I.stream_input(messages(spark, folder)))
    return E.analyze_messages(seqd, integers=integers)


def new_dataset(spark: SparkSession, name: str) -> Dataset:
    root = scratch_path(spark, name)
    return Dataset(spark, root, os.path.basename(root))


def plan(spark: SparkSession, folder: str, atomic: bool = False) -> I.BatchPlan:
    """Judge the feed without writing."""
    return I.plan_batch(I.stream_input(raw_messages(spark, folder)), I.seed_rows(known_columns(spark, folder)),
                        atomic=atomic)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder and read it back, cutting its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def from_plan(spark: SparkSession, folder: str, build, name: str) -> DataFrame:
    """Judge the feed, derive a result from the plan, store it, and release the plan's cache."""
    p = plan(spark, folder)
    try:
        return materialize(build(p), name)
    finally:
        p.release()


def ingested(spark: SparkSession, folder: str, name: str, atomic: bool = False) -> tuple[Dataset, DataFrame]:
    ds = new_dataset(spark, name)
    out = I.ingest_batch(I.stream_input(raw_messages(spark, folder)), ds, 0, known_columns(spark, folder), writer="batch", atomic=atomic)
    return ds, out


OUTCOME_COLUMNS = ["message_id", "table_name", "route", "outcome", "reason"]


# -- sources and parsing ---------------------------------------------------

def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read messages as a stream into a checkpointed sink, then number them in order."""
    out = scratch_path(spark, "read-messages")
    stream = S.distinct_message_stream(spark, stream_path(folder, "messages"))
    q = (stream.writeStream.format("parquet").option("path", f"{out}/data")
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    landed = read_messages_batch(spark, f"{out}/data")
    numbered = I.sequence(landed.withColumn("source_rank", F.lit(1)).withColumn("file_path", F.lit(None).cast("string"))
                          .withColumn("line_no", F.lit(None).cast("long"))).select(*MESSAGE_COLUMNS, "seq")
    numbered.write.parquet(f"{out}/numbered")
    return I.ranked(spark.read.parquet(f"{out}/numbered"))


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    from ingestra.sources.messages import dedupe_redeliveries as dedupe
    return dedupe(messages(spark, folder))


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return E.decode_payloads(distinct_messages(spark, folder))


def parse_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return E.parse_envelopes(messages(spark, folder))


def extract_table_names(spark: SparkSession, folder: str) -> DataFrame:
    return E.extract_table_names(messages(spark, folder))


def flatten_events(spark: SparkSession, folder: str) -> DataFrame:
    return E.flatten_events(analyzed(spark, folder))


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return EL.read_export_lines(export_lines(spark, folder))


def export_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return EL.export_file_inventory(export_lines(spark, folder))


# -- typing -----------------------------------------------------------------

def infer_scalar_types(spark: SparkSession, folder: str) -> DataFrame:
    return INF.infer_scalar_types(analyzed(spark, folder))


def detect_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return INF.detect_timestamps(analyzed(spark, folder))


def infer_array_types(spark: SparkSession, folder: str) -> DataFrame:
    return INF.infer_array_types(analyzed(spark, folder))


def infer_schemas(spark: SparkSession, folder: str) -> DataFrame:
    return INF.infer_schemas(analyzed(spark, folder))


def build_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The registry from the whole feed, persisted to the shared folder and read back."""
    reg = REP.build_registry(analyzed_in_order(spark, folder))
    out = scratch_path(spark, "registry")
    reg.write.parquet(out)
    return spark.read.parquet(out)


def build_registry_integers(spark: SparkSession, folder: str) -> DataFrame:
    return REP.build_registry(analyzed_in_order(spark, folder, integers=True))


def registry_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    return REP.registry_by_batch(analyzed_in_order(spark, folder))


def schema_drift_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return REP.schema_drift_timeline(analyzed_in_order(spark, folder))


def seed_registry_from_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows for existing tables; the tables are registered in a fresh dataset."""
    kc = known_columns(spark, folder)
    ds = new_dataset(spark, "seed")
    I.seed(ds, kc)
    ds.sync_catalog()
    return REP.seed_registry_from_catalog(kc)


def ddl_plan(spark: SparkSession, folder: str) -> DataFrame:
    return REP.ddl_plan(analyzed_in_order(spark, folder), known_columns(spark, folder))


def catalog_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return REP.catalog_type_conflicts(analyzed(spark, folder), known_columns(spark, folder))


# -- routing and judgement --------------------------------------------------

def route_by_existence(spark: SparkSession, folder: str) -> DataFrame:
    return from_plan(spark, folder, lambda p: RT.route_by_existence(p.verdicts), "route-by-existence")


def route_by_schema(spark: SparkSession, folder: str) -> DataFrame:
    return from_plan(spark, folder, lambda p: RT.route_by_schema(p.verdicts), "route-by-schema")


def compare_schemas(spark: SparkSession, folder: str) -> DataFrame:
    return from_plan(spark, folder, lambda p: RT.compare_schemas(p.verdicts), "compare-schemas")


def find_new_columns(spark: SparkSession, folder: str) -> DataFrame:
    return from_plan(spark, folder, lambda p: RT.find_new_columns(p.verdicts), "find-new-columns")


def find_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return from_plan(spark, folder, lambda p: RT.find_type_conflicts(p.verdicts), "find-type-conflicts")


def conflicts_by_app_version(spark: SparkSession, folder: str) -> DataFrame:
    return from_plan(spark, folder, lambda p: RT.conflicts_by_app_version(p.verdicts), "conflicts-by-app-version")


def split_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    return from_plan(spark, folder, lambda p: RT.split_rejected_rows(p.verdicts), "split-rejected-rows")


def format_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    return from_plan(spark, folder, lambda p: RT.format_dead_letters(p.verdicts), "format-dead-letters")


def to_typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return from_plan(spark, folder, REP.to_typed_rows, "to-typed-rows")


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Tables the feed creates; each is made once, empty and typed, in a fresh dataset."""
    def build(p):
        new_dataset(spark, "create").ensure_tables(p.all_rows)
        return REP.create_tables(p)
    return from_plan(spark, folder, build, "create-tables")


def evolve_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Columns added to existing tables; the DDL is applied to a fresh dataset first."""
    def build(p):
        ds = new_dataset(spark, "evolve")
        ds.ensure_tables(p.prior_rows)
        ds.ensure_tables(p.all_rows)
        return REP.evolve_tables(spark, p)
    return from_plan(spark, folder, build, "evolve-tables")


# -- ingestion --------------------------------------------------------------

def ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all messages as one batch into a fresh dataset; one outcome per message."""
    _, out = ingested(spark, folder, "ingest-batch")
    return out.select(*OUTCOME_COLUMNS)


def atomic_schema_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest with all-or-nothing evolution (conflicting messages add no columns)."""
    _, out = ingested(spark, folder, "ingest-atomic", atomic=True)
    return out.select(*OUTCOME_COLUMNS)


def route_counts(spark: SparkSession, folder: str) -> DataFrame:
    _, out = ingested(spark, folder, "route-counts")
    return REP.route_counts(out)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    _, out = ingested(spark, folder, "reconcile")
    return REP.reconcile_counts(out)


def dead_letter_reasons(spark: SparkSession, folder: str) -> DataFrame:
    _, out = ingested(spark, folder, "dead-letter-reasons")
    return REP.dead_letter_reasons(out)


def write_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    ds, _ = ingested(spark, folder, "write-dead-letters")
    return ds.dead_letters().select("message_id", "table_name", "reason", "raw")


def table_summaries(ds: Dataset) -> DataFrame:
    parts = []
    for table in ds.tables():
        df = ds.table(table)
        names = [f.name for f in df.schema.fields if f.name != "ingest_batch_id"]
        session = F.sum(F.col("session_id").isNotNull().cast("long")) if "session_id" in names else F.lit(0).cast("long")
        ab = F.sum(F.expr("try_cast(ab_bucket AS double)")) if "ab_bucket" in names else F.lit(None).cast("double")
        aggs = [F.count(F.lit(1)).alias("rows"), session.alias("rows_with_session"), ab.alias("ab_bucket_sum")]
        parts.append(df.agg(*aggs).select(F.lit(table).alias("table_name"), "rows",
                                          F.lit(len(names)).cast("int").alias("columns"),
                                          F.lit(",".join(n.lower() for n in names)).alias("column_list"),
                                          "rows_with_session", "ab_bucket_sum"))
    return union(parts).where(F.col("rows") > 0)


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read back every ingested table: rows, width and check values."""
    ds, _ = ingested(spark, folder, "ingest-summary")
    return table_summaries(ds).select("table_name", "rows", "columns", "rows_with_session", "ab_bucket_sum")


def write_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read back each written table: rows and columns in table order."""
    ds, _ = ingested(spark, folder, "write-tables")
    return table_summaries(ds).select("table_name", "rows", "column_list")


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming ingestion over the message table and read back the outcome log."""
    root = scratch_path(spark, "ingest-stream")
    ds = Dataset(spark, f"{root}/dataset", os.path.basename(root))
    out = S.run_ingest_stream(spark, stream_path(folder, "messages"), ds, f"{root}/checkpoint",
                              known_columns(spark, folder))
    return out.select(*OUTCOME_COLUMNS)


def dead_letter_rate_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "dead-letter-rate")
    ds = Dataset(spark, f"{root}/dataset", os.path.basename(root))
    S.start_dead_letter_rate(spark, stream_path(folder, "messages"), ds, f"{root}/checkpoint", f"{root}/rate",
                             known_columns(spark, folder)).awaitTermination()
    return S.read_dead_letter_rate(spark, f"{root}/rate")


def volume_by_minute_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "volume-by-minute")
    q = S.start_volume_by_minute(spark, stream_path(folder, "messages"), f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return S.read_volume_by_minute(spark, f"{root}/out")


def backfill_export_files(spark: SparkSession, folder: str) -> DataFrame:
    ds = new_dataset(spark, "backfill")
    out = I.ingest_batch(EL.export_input(export_lines(spark, folder)), ds, 0, known_columns(spark, folder), writer="batch")
    return out.select("file_path", "line_no", "table_name", "route", "outcome", "reason")


def ingest_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    ds = new_dataset(spark, "all-sources")
    inputs = I.stream_input(messages(spark, folder)).unionByName(EL.export_input(export_lines(spark, folder)))
    out = I.ingest_batch(inputs, ds, 0, known_columns(spark, folder), writer="batch")
    return out.select("source", "source_id", "table_name", "route", "outcome", "reason")


def redrive_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    ds = new_dataset(spark, "redrive")
    out = I.ingest_batch(DLT.redrive_input(dead_letter_messages(spark, folder)), ds, 0, known_columns(spark, folder), writer="batch")
    return out.select(*OUTCOME_COLUMNS)


def dead_letter_report(spark: SparkSession, folder: str) -> DataFrame:
    return DLT.dead_letter_report(dead_letter_messages(spark, folder))


# -- profiles and traffic ----------------------------------------------------

def field_kind_mix(spark: SparkSession, folder: str) -> DataFrame:
    return P.field_kind_mix(analyzed(spark, folder))


def field_presence_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.field_presence_profile(analyzed(spark, folder))


def shape_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return P.shape_catalog(analyzed(spark, folder))


def field_name_audit(spark: SparkSession, folder: str) -> DataFrame:
    return P.field_name_audit(analyzed(spark, folder))


def table_name_audit(spark: SparkSession, folder: str) -> DataFrame:
    return P.table_name_audit(analyzed(spark, folder))


def timestamp_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    return P.timestamp_format_audit(analyzed(spark, folder))


def detect_unsafe_integers(spark: SparkSession, folder: str) -> DataFrame:
    return P.detect_unsafe_integers(analyzed(spark, folder))


def normalize_event_times(spark: SparkSession, folder: str) -> DataFrame:
    return P.normalize_event_times(analyzed(spark, folder))


def payload_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    return P.payload_size_stats(analyzed(spark, folder))


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return TR.late_event_report(normalize_event_times(spark, folder))


def lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return TR.lag_percentiles(normalize_event_times(spark, folder))


def attribute_profile(spark: SparkSession, folder: str) -> DataFrame:
    return TR.attribute_profile(analyzed(spark, folder))


def duplicate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return TR.duplicate_payloads(messages(spark, folder))


def hot_ordering_keys(spark: SparkSession, folder: str) -> DataFrame:
    return TR.hot_ordering_keys(messages(spark, folder))


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    return TR.approx_heavy_keys(messages(spark, folder))


def approx_users_per_table(spark: SparkSession, folder: str) -> DataFrame:
    return TR.approx_users_per_table(analyzed(spark, folder))


def player_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return TR.player_sessions(analyzed(spark, folder))


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return TR.retention_cohorts(analyzed(spark, folder))


def purchase_report(spark: SparkSession, folder: str) -> DataFrame:
    return TR.purchase_report(analyzed(spark, folder))


def top_tables_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return TR.top_tables_by_volume(analyzed(spark, folder))


def sample_per_table(spark: SparkSession, folder: str) -> DataFrame:
    return TR.sample_per_table(analyzed(spark, folder))

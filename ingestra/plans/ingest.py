"""Batch ingestion: route, type, create, widen, store and dead-letter one batch.

One batch runs as:

1. ``sequence``: a range shuffle of the judging-order key alone numbers the
   messages (``seq``); the full rows are de-duplicated (copies collapse
   map-side) and joined to their numbers, so payloads are shuffled once.
2. ``analyze_messages``: decode, parse, name checks, typing; per message, no
   shuffle.  The body and typed cells are persisted, because two jobs read them.
3. Registry: the columns the batch adds, from a map-side-combined aggregate
   (or the atomic fold).  Only this schema-sized result reaches the Spark driver.
4. ``judge``: every message against the columns that existed just before it.  The
   result is written once, cut by outcome and destination.
5. Writes, from that copy and at the same time: each table's rows, the dead letters
   and the outcomes.  Then the copy is removed and the batch is committed to the log.

A batch that fails leaves nothing that can be seen, and one that is committed is
not run again, so a retried or replayed batch stores nothing twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestra.operators import registry as R
from ingestra.operators.envelope import analyze_messages
from ingestra.operators.routing import VALUE_SQL, judge, record_column, slot_name, with_values
from ingestra.plans.dataset import DEAD_LETTER_SCHEMA, OUTCOME_SCHEMA, Change, Dataset, retried
from ingestra.plans.merge import Merge
from ingestra.session import local_frame

# The judging order: time, then source (landed files before the live stream), then id.
ORDER_COLUMNS = ["publish_time", "source_rank", "message_id", "file_path", "line_no"]

INPUT_COLUMNS = ["source", "source_id", "source_rank", "message_id", "file_path", "line_no",
                 "publish_time", "ordering_key", "payload"]


def stream_input(messages: DataFrame) -> DataFrame:
    """Broker messages in the common input shape."""
    return messages.select(
        F.lit("stream").alias("source"), F.col("message_id").cast("string").alias("source_id"),
        F.lit(1).alias("source_rank"), "message_id",
        F.lit(None).cast("string").alias("file_path"), F.lit(None).cast("long").alias("line_no"),
        "publish_time", "ordering_key", "payload")


def sequence(inputs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Drop copies and number messages in judging order.

    Numbering needs a global order, but only of the order key: the key alone
    (a few columns per message) is range-partitioned, de-duplicated and
    numbered, so the range sample and shuffle read no payloads.  Copies of a
    message share the whole key, so they collapse there.  The full rows are
    de-duplicated on the same key (copies collapse map-side first, so a
    message repeated many times cannot load one task) and the numbers reach
    them through a join on that key, whose hash partitioning the
    de-duplication already provides: payloads are shuffled once.  Partitions of the key come out in
    order, so partition index and position give an increasing ``seq``.  Its
    values depend on the partitioning; :func:`ranked` turns them into ranks.
    """
    # One struct key: the range exchange on it also satisfies the clustering
    # that dropDuplicates needs, so no second exchange breaks the order.
    # Without an explicit count, adaptive execution sizes the partitions,
    # merging only neighbouring ranges.
    keyed = inputs.withColumn("_order", F.struct(*ORDER_COLUMNS))
    keys = keyed.select("_order")
    ranged = keys.repartitionByRange(partitions, "_order") if partitions else keys.repartitionByRange("_order")
    numbered = (ranged.dropDuplicates(["_order"])
                .sortWithinPartitions("_order")
                .withColumn("seq", F.monotonically_increasing_id()))
    # Copies are dropped before the join: the partial aggregate collapses them
    # inside each input partition, so even a message repeated a million times
    # reaches the join as one row per input partition.
    return (keyed.dropDuplicates(["_order"])
            .join(numbered, "_order")
            .drop("_order"))


# monotonically_increasing_id() keeps the position within a partition in the low 33 bits.
_POSITION_BITS = 33


def ranked(numbered: DataFrame) -> DataFrame:
    """Replace ``seq`` by the message's rank, which any partitioning of the same input gives.

    ``numbered`` is a stored result of :func:`sequence`.  The driver reads one
    count per partition and adds them up.
    """
    partition = F.shiftright("seq", _POSITION_BITS)
    sizes = numbered.groupBy(partition.alias("partition")).count().orderBy("partition").collect()
    if not sizes:
        return numbered
    before, total = [], 0
    for row in sizes:
        before += [F.lit(row["partition"]), F.lit(total)]
        total += row["count"]
    position = F.col("seq").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return numbered.withColumn("seq", (F.create_map(*before)[partition] + position).cast("long"))


def seed_rows(known_columns: DataFrame | None) -> list[dict]:
    """Registry rows for tables that exist before ingestion (names lower-cased)."""
    if known_columns is None:
        return []
    rows = (known_columns.select(F.lower("table_name").alias("table_name"),
                                 F.lower("column_name").alias("column_name"),
                                 F.col("data_type").alias("type"), F.col("column_mode").alias("mode"),
                                 F.col("ordinal_position").cast("int").alias("position"))
            .dropDuplicates(["table_name", "column_name"]).collect())
    return [dict(r.asDict(), added_seq=-1, first_message_id=None, first_time=None)
            for r in rows]


@dataclass
class BatchPlan:
    """The frames and registry of one judged batch."""
    analyzed: DataFrame
    verdicts: DataFrame
    prior_rows: list[dict]
    new_rows: list[dict]

    @property
    def judged(self) -> DataFrame:
        """The verdicts with every value converted to its column's type, for readers that need the values."""
        return with_values(self.verdicts)

    @property
    def all_rows(self) -> list[dict]:
        return self.prior_rows + self.new_rows

    def release(self) -> None:
        self.analyzed.unpersist()


def _new_column_rows(analyzed: DataFrame, prior_rows: list[dict], atomic: bool) -> list[dict]:
    spark = analyzed.sparkSession
    prior_df = registry_frame(spark, prior_rows, [])
    if atomic:
        added = R.fold_atomic(analyzed, prior_df, prior_rows=prior_rows)
    else:
        added = R.new_columns_first_sighting(analyzed, prior_df)
    rows = [r.asDict() for r in added.collect()]
    # Positions: after the table's existing columns, by first message then name.
    last = {}
    for r in prior_rows:
        last[r["table_name"]] = max(last.get(r["table_name"], 0), r["position"] or 0)
    for r in sorted(rows, key=lambda r: (r["table_name"], r["added_seq"], r["column_name"])):
        last[r["table_name"]] = last.get(r["table_name"], 0) + 1
        r["position"] = last[r["table_name"]]
    return rows


def registry_frame(spark: SparkSession, prior_rows: list[dict], new_rows: list[dict]) -> DataFrame:
    data = [(r["table_name"], r["column_name"], r["type"], r["mode"], -1, True) for r in prior_rows]
    data += [(r["table_name"], r["column_name"], r["type"], r["mode"], int(r["added_seq"]), False) for r in new_rows]
    return local_frame(spark, data, R.REGISTRY_SCHEMA)


def plan_batch(inputs: DataFrame, prior_rows: list[dict], atomic: bool = False, integers: bool = False,
               exclude: Sequence[str] = (), partitions: int | None = None) -> BatchPlan:
    """Sequence, analyze and judge one batch against ``prior_rows`` (no writes); read the judgement once."""
    analyzed = analyze_messages(sequence(inputs, partitions), exclude=exclude, integers=integers)
    # By default Spark keeps every shuffle partition of a cached frame, and a small batch would run a task for each.
    inputs.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
    # Only what judging and writing need is cached: the body once (as ``raw``)
    # and the typed cells, not the payload, parsed root and field analysis.
    kept = [c for c in INPUT_COLUMNS if c != "payload"]
    analyzed = analyzed.select(
        *kept, "seq", "bad_encoding", "raw", "table_name", "cells", "reason", "location",
    ).persist(StorageLevel.MEMORY_AND_DISK)
    new_rows = _new_column_rows(analyzed, prior_rows, atomic)
    verdicts = judge(analyzed, registry_frame(inputs.sparkSession, prior_rows, new_rows), atomic=atomic)
    return BatchPlan(analyzed, verdicts, prior_rows, new_rows)


def seed(dataset: Dataset, known_columns: DataFrame | None) -> None:
    """Start the dataset from tables that exist before the first batch, once."""
    while known_columns is not None and dataset.batch_of("catalog", -1) is None:
        version = dataset.version
        columns = [{k: r[k] for k in ("table_name", "column_name", "type", "mode", "position")} for r in seed_rows(known_columns)]
        dataset.commit(Change("catalog", -1, columns=columns), version)


# What tells messages apart, and one refusal of a message from another.
MESSAGE = ("source", "source_id")
VERDICT = (*MESSAGE, "reason", "location")


def without(rows: DataFrame, others: DataFrame, *key: str, how: str = "left_anti") -> DataFrame:
    """The rows whose ``key`` columns, nulls included, are in none of ``others``; with ``left_semi`` those that are."""
    # Inside a struct, nulls are equal.
    keyed = others.select(F.struct(*key).alias("_key"))
    return rows.withColumn("_key", F.struct(*key)).join(keyed, "_key", how).drop("_key")


def typed_rows(values: DataFrame, columns: list[dict]) -> DataFrame:
    """One table's rows from staged values, each column in its type, in table order."""
    # One call with SQL text: wide tables have many columns, and every small batch writes many tables.
    return values.selectExpr(*(f"element_at(_vals, '{c['column_name']}').{slot_name(c['type'], c['mode'])} AS `{c['column_name']}`"
                               for c in sorted(columns, key=lambda c: c["position"])))


def write_batch(inputs: DataFrame, dataset: Dataset, number: int, writer: str, version: int,
                merge_key: str | None = None, parallelism: int = 8, columns_instead: list[dict] | None = None,
                published: DataFrame | None = None, **options) -> Change:
    """Judge a batch against the dataset's columns at ``version`` and write all it brings, without committing it.

    With ``columns_instead``, the batch is judged against those, and the change will replace what the
    dataset held.  Dead letters that are in ``published`` with the same verdict are not written again.
    """
    change = Change(writer, number, replaces=columns_instead is not None)
    staged = f"{dataset.root}/_staged/{change.part}"
    written = [staged]
    plan = plan_batch(inputs, columns_instead if change.replaces else dataset.columns(version), **options)
    try:
        stored = F.col("outcome") == "stored"
        rows = plan.verdicts.select(
            *(c for c in INPUT_COLUMNS if c not in ("ordering_key", "payload")), "seq", "table_name", "route", "outcome",
            F.col("final_reason").alias("reason"), F.col("final_location").alias("location"),
            F.when(~stored, F.col("raw")).alias("raw"), F.when(~stored, record_column()).alias("record"),
            F.when(stored, F.expr(f"map_from_entries(transform(judged, x -> struct(x.field, {VALUE_SQL} AS val)))")).alias("_vals"),
            F.when(stored, F.col("table_name")).alias("_table"))
        # Rebalanced, so that a table's rows lie in few files and a hot table's in several of like size.
        rows = rows.hint("rebalance", "outcome", "_table")
        retried(lambda: rows.write.mode("overwrite").partitionBy("outcome", "_table").parquet(staged))
        judged = dataset.spark.read.schema(rows.schema).parquet(staged)

        columns: dict[str, list[dict]] = {}
        for c in plan.all_rows:
            columns.setdefault(c["table_name"], []).append(c)
        change.columns = [*(columns_instead or []), *({**{k: r[k] for k in ("table_name", "column_name", "type", "mode", "position", "first_message_id")},
                                                       "first_time": str(r["first_time"])} for r in plan.new_rows)]
        tables = dataset.folders(f"{staged}/outcome=stored", "_table")
        change.dead_letters = bool(dataset.folders(f"{staged}/outcome=dead_letter", "_table"))
        merge = Merge(dataset, change, judged, merge_key, 0 if change.replaces else version) if merge_key and tables else None
        if merge:
            written.append(dataset.key_path(change.part))
            retried(merge.write_keys)
            change.merged = True

        def table_write(table: str):
            values = judged.where(stored & (F.col("_table") == table))
            values = merge.kept(values, table) if merge else values
            return typed_rows(values, columns[table]), dataset.table_path(table, change.part)

        writes = [(judged.select(*OUTCOME_SCHEMA.names), dataset.outcome_path(change.part)), *map(table_write, tables)]
        for table in tables:
            change.parts[table][None] = change.part
        if change.dead_letters:
            letters = judged.where(~stored).select(*DEAD_LETTER_SCHEMA.names[:-1])
            if published is not None:
                letters = without(letters, published, *VERDICT)
            writes.append((letters, dataset.waiting_letters(change.part)))
        if merge:
            writes += merge.rewrites(columns)
        written += [path for _, path in writes]
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(lambda w: retried(lambda: w[0].write.mode("overwrite").parquet(w[1])), writes))
    except BaseException:
        dataset.discard(written)
        raise
    finally:
        plan.release()
    dataset.discard([staged])
    return change


def ingest_batch(inputs: DataFrame, dataset: Dataset, number: int, known_columns: DataFrame | None = None, *,
                 writer: str, atomic: bool = False, integers: bool = False, exclude: Sequence[str] = (),
                 partitions: int | None = None, merge_key: str | None = None) -> DataFrame:
    """Ingest one batch into ``dataset`` and return its per-message outcomes.

    ``number`` counts the batches of ``writer``, which names the job; jobs that
    write to the same dataset need different names.  A batch that was committed
    before is not ingested again: its outcomes are returned.  When another job
    changes the same tables' columns meanwhile, the batch is judged again.

    With ``merge_key`` (such as ``event_id``), rows are merged into their
    tables instead of appended: of rows sharing a key, the earliest message's
    is kept, whichever batch brings it.

    ``inputs`` has the common input shape (see :func:`stream_input`).
    ``known_columns`` seeds the registry with tables that exist before the
    first batch.
    """
    seed(dataset, known_columns)
    while (batch := dataset.batch_of(writer, number)) is None:
        version = dataset.version
        change = write_batch(inputs, dataset, number, writer, version, merge_key, atomic=atomic, integers=integers,
                             exclude=exclude, partitions=partitions)
        if dataset.commit(change, version) is None:
            dataset.discard(dataset.paths_of(change))
    dataset.deliver_dead_letters()
    return dataset.outcomes(batch)

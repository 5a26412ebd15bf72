"""Continuous ingestion and monitoring with Structured Streaming.

Ingestion keeps ``data`` untyped until ``foreachBatch``, because a streaming
query has one fixed schema and the destination tables do not: each
micro-batch is ingested by :func:`ingestra.plans.ingest.ingest_batch` under the
stream's name and the micro-batch's number.  Broker redeliveries are dropped with
keyed state on ``message_id`` (they can arrive long after the first copy, so no
watermark bounds that state; the RocksDB provider keeps it on disk).  Spark
commits source offsets only after ``foreachBatch`` returns, and a replayed
micro-batch that the dataset has committed is not ingested again, so a stop and restart loses and
repeats nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ingestra.operators.envelope import decode_columns, name_columns, parse_columns
from ingestra.plans.dataset import Dataset
from ingestra.plans.ingest import ingest_batch, stream_input
from ingestra.sources.export_lines import export_input
from ingestra.sources.growing_files import RANGE_BYTES, lines_per_range, numbered, read_growing_lines
from ingestra.sources.messages import read_messages_stream

STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_disk_state(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, STATE_PROVIDER)


def distinct_message_stream(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None,
                            file_glob: str | None = None) -> DataFrame:
    """Messages as a stream, each message_id once however late its copies arrive.

    ``source`` is a folder of Parquet files, or a streaming DataFrame with the
    message columns from any other source.
    """
    _use_disk_state(spark)
    if not isinstance(source, DataFrame):
        source = read_messages_stream(spark, source, max_files_per_trigger, file_glob)
    return source.dropDuplicates(["message_id"])


def start_ingest_stream(spark: SparkSession, source: str | DataFrame, dataset: Dataset, checkpoint: str,
                        known_columns: DataFrame | None = None, max_files_per_trigger: int | None = None,
                        available_now: bool = True, file_glob: str | None = None,
                        watch: Callable[[DataFrame, int], None] | None = None, **options) -> StreamingQuery:
    """Start continuous ingestion of ``source`` into ``dataset``; returns the running query.

    ``watch`` is called with the outcomes and the number of every micro-batch once it is
    committed, and again when one is replayed.

    ``options`` are those of :func:`ingestra.plans.ingest.ingest_batch`:
    ``atomic``, ``integers``, ``exclude`` and ``merge_key``.

    The dataset is bound to ``checkpoint``: starting with another checkpoint
    on a used dataset is refused, since it would store the stream again.
    """
    dataset.claim(checkpoint)
    stream = distinct_message_stream(spark, source, max_files_per_trigger, file_glob)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Ingestion reads its input more than once; the source and the keyed state are read once.
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            outcomes = ingest_batch(stream_input(batch), dataset, batch_id, known_columns, writer=checkpoint, **options)
            dataset.sync_catalog()
            if watch:
                watch(outcomes, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_export_stream(spark: SparkSession, folder: str, dataset: Dataset, checkpoint: str, known_columns: DataFrame | None = None,
                        available_now: bool = True, range_bytes: int = RANGE_BYTES, **options) -> StreamingQuery:
    """Ingest JSON-lines files below ``folder`` while producers append to them; returns the running query.

    Each line is ingested once, when its line feed is there.  The lines of a micro-batch are judged
    in order of file and line.  They have no publish time, since a file that grows has no fixed one.
    The dataset may be that of a message stream.  ``options`` are those of :func:`start_ingest_stream`.
    """
    dataset.claim(checkpoint, "exports")
    counts = f"{checkpoint}/lines"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # A batch that is replayed holds the same lines and writes the same counts.
            lines_per_range(batch).groupBy("file_path").agg(F.sum("lines").alias("lines")).coalesce(1).write.mode("overwrite").parquet(
                f"{counts}/batch={batch_id}")
            earlier = spark.read.schema("file_path string, lines bigint, batch bigint").parquet(counts).where(F.col("batch") < batch_id)
            lines = numbered(batch, earlier).withColumn("file_modified", F.lit(None).cast("timestamp"))
            ingest_batch(export_input(lines), dataset, batch_id, known_columns, writer=checkpoint, **options)
            dataset.sync_catalog()
        finally:
            batch.unpersist()

    writer = read_growing_lines(spark, folder, range_bytes).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_ingest_stream(spark: SparkSession, source: str, dataset: Dataset, checkpoint: str,
                      known_columns: DataFrame | None = None, max_files_per_trigger: int | None = None,
                      file_glob: str | None = None) -> DataFrame:
    """Ingest everything available in ``source`` and return the dataset's outcome log."""
    query = start_ingest_stream(spark, source, dataset, checkpoint, known_columns, max_files_per_trigger,
                                file_glob=file_glob)
    query.awaitTermination()
    return dataset.outcomes()


def start_volume_by_minute(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, file_glob: str | None = None) -> StreamingQuery:
    """Count distinct messages per (publish minute, destination) continuously.

    A stateful streaming aggregation in update mode: each micro-batch writes
    the current counts of the windows it touched under its batch id (a replay
    overwrites them).  The latest batch's row for a window is its count.
    """
    stream = distinct_message_stream(spark, source, max_files_per_trigger, file_glob)
    named = name_columns(parse_columns(decode_columns(stream)))
    counts = (named.groupBy(F.date_trunc("minute", "publish_time").alias("window_start"), "table_name")
              .agg(F.count(F.lit(1)).alias("messages")))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return (counts.writeStream.outputMode("update").foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_volume_by_minute(spark: SparkSession, out_path: str) -> DataFrame:
    """The final counts: for every window, its row from the latest batch that updated it."""
    df = spark.read.parquet(out_path)
    return (df.groupBy("window_start", "table_name")
            .agg(F.max_by("messages", "batch_id").alias("messages")))


def start_dead_letter_rate(spark: SparkSession, source: str | DataFrame, dataset: Dataset, checkpoint: str, out_path: str,
                           known_columns: DataFrame | None = None, **options) -> StreamingQuery:
    """Ingest a stream and keep the dead letters of each publish hour counted while it runs.

    Every micro-batch adds its own counts under its number, so a replay changes nothing, and
    :func:`read_dead_letter_rate` gives the rates up to the latest one at any time.
    """
    def count(outcomes: DataFrame, batch_id: int) -> None:
        hourly = (outcomes.groupBy(F.date_trunc("hour", "publish_time").alias("window_start"))
                  .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("outcome") == "dead_letter").alias("dead_letters")))
        hourly.coalesce(1).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return start_ingest_stream(spark, source, dataset, checkpoint, known_columns, watch=count, **options)


def read_dead_letter_rate(spark: SparkSession, out_path: str) -> DataFrame:
    """Share of messages dead-lettered per UTC publish hour, over all micro-batches so far."""
    counts = spark.read.schema("window_start timestamp, messages bigint, dead_letters bigint").parquet(out_path)
    hourly = counts.groupBy("window_start").agg(F.sum("messages").alias("messages"), F.sum("dead_letters").alias("dead_letters"))
    return hourly.withColumn("rate", F.col("dead_letters") / F.col("messages"))

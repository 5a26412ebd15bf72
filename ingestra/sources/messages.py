"""The subscription's message stream, read as a stream or as a batch.

A message is ``message_id``, ``publish_time``, ``ordering_key``, ``attributes``
and the raw ``payload`` bytes.  Brokers redeliver: rows repeating a
``message_id`` are copies and count once.  Every message also gets ``seq``, a
bigint that increases with ``(publish_time, message_id)``; the ingestion job
judges messages in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared up front: a stream cannot infer its schema, and a batch read must
# not either, so that both read the same columns.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType(), False),
    T.StructField("publish_time", T.TimestampType(), False),
    T.StructField("ordering_key", T.StringType(), True),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType(), True), True),
    T.StructField("payload", T.BinaryType(), True),
])

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def read_messages_batch(spark: SparkSession, path: str) -> DataFrame:
    """Messages as a batch DataFrame (for backfill), with the declared schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_messages_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                         file_glob: str | None = None) -> DataFrame:
    """Messages as a streaming DataFrame over a folder of Parquet files.

    ``file_glob`` limits the stream to matching file names in the folder.  On
    a cluster the same projection applies to any broker source; only the
    reader changes.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def dedupe_redeliveries(messages: DataFrame) -> DataFrame:
    """One row per message_id with how many rows carried it.

    Rows sharing a message_id are copies, so publish_time and ordering_key are
    taken from any of them.  A producer retry (same payload, new id) is a
    different message.  Grouping by message_id is a hash aggregate with a
    map-side partial count, so a hot key only adds to one counter.
    """
    return (messages.groupBy("message_id")
            .agg(F.min("publish_time").alias("publish_time"),
                 F.min("ordering_key").alias("ordering_key"),
                 F.count(F.lit(1)).alias("copies")))

"""One dataset written by several jobs, compacted in between, and read from any table layout."""

import os
from pyspark.sql import functions as F

from ingestra import jobs
from ingestra.session import scratch_path
from ingestra.sources.messages import MESSAGE_SCHEMA


def _messages(spark, first_id, bodies):
    rows = [(first_id + i, None, None, None, body.encode()) for i, body in enumerate(bodies)]
    df = spark.createDataFrame(rows, "message_id long, publish_time timestamp, ordering_key string,"
                                     " attributes map<string,string>, payload binary")
    df = df.withColumn("publish_time", F.timestamp_seconds(F.col("message_id") + 1_700_000_000))
    return spark.createDataFrame(df.rdd, MESSAGE_SCHEMA)


def _event(**fields):
    inner = ", ".join(f'"{k}": {v}' for k, v in fields.items())
    return f'{{"table_name": "t", "data": {{{inner}}}}}'


def test_messages_as_file_or_folder_get_the_same_numbers(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    folder = scratch_path(spark, "test-layout")
    spark.read.parquet(f"{source}/messages.parquet").repartition(7).write.parquet(f"{folder}/messages.parquet")
    one = {r.message_id: r.seq for r in jobs.read_messages(spark, source).collect()}
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        many = {r.message_id: r.seq for r in jobs.read_messages(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert one == many
    assert sorted(one.values()) == list(range(len(one)))

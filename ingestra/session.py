"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def build_session(master: str | None = None, app_name: str = "ingestra",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Return a session configured for ingestion work.

    UTC is pinned because every time in the feed is UTC; AQE re-plans joins and
    coalesces small shuffle partitions at run time.  ``master`` is only set when
    given, so a cluster launcher's choice wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def local_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A few rows of the driver as a DataFrame whose size Spark knows, so that it can choose joins by it."""
    columns = list(zip(*rows)) if rows else [()] * len(schema.fields)
    fields = to_arrow_schema(schema)
    return spark.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields), schema)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and job outputs.

    It is the folder named by ``spark.checkpoint.dir`` (or the one set with
    ``SparkContext.setCheckpointDir``).  Jobs never fall back to a machine-local
    temporary folder: on a cluster that folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under :func:`shared_root` for one run of a job."""
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")

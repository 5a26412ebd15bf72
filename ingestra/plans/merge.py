"""Merging rows by a key: of rows that share one, the earliest message's is kept.

Every batch leaves a narrow list of the keys whose rows it holds, each with the
order of its message.  A later batch compares its own keys with those lists.
A row that comes too late is left out; a row of an earlier message takes the place of the
stored one, for which the part with the old row is written again without it.
Keys are kept in buckets of their hash, so a small batch reads only some of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestra.functions.names import BATCH_COLUMN
from ingestra.functions.types import spark_type
from ingestra.plans.dataset import Change, Dataset

BUCKETS = 64
ORDER = ("publish_time", "source_rank", "message_id", "file_path", "line_no")
KEY_SCHEMA = ("_table string, _key string, first struct<publish_time:timestamp,source_rank:int,message_id:bigint,"
              "file_path:string,line_no:bigint>, replaces bigint, bucket int")


def key_text(values: Column, key: str) -> Column:
    """The stored text of a value that rows are merged by, whatever its column's type."""
    value = F.element_at(values, key)
    return F.coalesce(value["s"], *(value[slot].cast("string") for slot in "idbt"))


class Merge:
    """How the stored rows of one batch merge with those of the dataset at ``version``."""

    def __init__(self, dataset: Dataset, change: Change, judged: DataFrame, key: str, version: int):
        self._dataset, self._change, self._key, self._version = dataset, change, key, version
        self._judged = judged.where("outcome = 'stored'").withColumn("_key", key_text(F.col("_vals"), key))

    def _earlier_keys(self, buckets: list[int]) -> DataFrame:
        """For each key of some buckets, the order of the row that is kept so far and the batch that holds it."""
        keys = self._dataset.read_parts(T.StructType.fromDDL(KEY_SCHEMA), self._dataset.key_path(),
                                        self._dataset.key_parts(self._version))
        kept = F.min(F.struct("first", BATCH_COLUMN))
        return (keys.where(F.col("bucket").isin(buckets)).groupBy("_table", "_key").agg(kept.alias("kept"))
                .select("_table", "_key", F.col("kept.first").alias("kept"), F.col(f"kept.{BATCH_COLUMN}").alias("holder")))

    def write_keys(self) -> None:
        """Store the keys whose rows this batch brings, and the batch that held the row until now."""
        bucket = F.pmod(F.xxhash64("_table", "_key"), F.lit(BUCKETS)).cast("int")
        firsts = (self._judged.where("_key IS NOT NULL").groupBy("_table", "_key")
                  .agg(F.min(F.struct(*ORDER)).alias("first")).withColumn("bucket", bucket))
        if self._dataset.key_parts(self._version):
            buckets = [r[0] for r in firsts.select("bucket").distinct().collect()]
            firsts = firsts.join(self._earlier_keys(buckets), ["_table", "_key"], "left").where("kept IS NULL OR first < kept")
        else:
            firsts = firsts.withColumn("holder", F.lit(None).cast("bigint"))
        (firsts.select("_table", "_key", "first", F.col("holder").alias("replaces"), "bucket").repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(self._dataset.key_path(self._change.part)))

    def _new_keys(self, table: str) -> DataFrame:
        keys = self._dataset.spark.read.schema(KEY_SCHEMA).parquet(self._dataset.key_path(self._change.part))
        return keys.where(F.col("_table") == table)

    def kept(self, values: DataFrame, table: str) -> DataFrame:
        """A table's rows of this batch that are the earliest with their key, and those without a key."""
        values = values.withColumn("_key", key_text(F.col("_vals"), self._key)).withColumn("first", F.struct(*ORDER))
        keys = self._new_keys(table).select("_key", "first")
        same = values["_key"].eqNullSafe(keys["_key"]) & values["first"].eqNullSafe(keys["first"])
        return values.where("_key IS NOT NULL").join(keys, same, "left_semi").unionByName(values.where("_key IS NULL"))

    def rewrites(self, columns: dict[str, list[dict]]) -> list[tuple[DataFrame, str]]:
        """Parts of earlier batches without the rows that this batch replaces, and where to write them."""
        keys = self._dataset.spark.read.schema(KEY_SCHEMA).parquet(self._dataset.key_path(self._change.part))
        held = keys.where("replaces IS NOT NULL").select("_table", "replaces").distinct().collect()
        parts, found = self._dataset.parts(self._version), []
        for table, batch in held:
            known = [c for c in sorted(columns[table], key=lambda c: c["position"])]
            schema = T.StructType([T.StructField(c["column_name"], spark_type(c["type"], c["mode"])) for c in known])
            old = self._dataset.spark.read.schema(schema).parquet(self._dataset.table_path(table, parts[table][batch]))
            gone = self._new_keys(table).where(F.col("replaces") == batch).select("_key")
            part = f"{self._change.part}-{batch}"
            self._change.parts[table][batch] = part
            found.append((old.join(gone, old[self._key].cast("string") == gone["_key"], "left_anti"),
                          self._dataset.table_path(table, part)))
        return found

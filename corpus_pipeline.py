"""The corpus pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with their columns; the last returns token ids.  :func:`run` writes every stage's
result to the shared folder and reads it back, so a lost executor or a failed
stage never repeats the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestra.llm.decontamination import leaked_items
from ingestra.llm.expressions import let
from ingestra.llm.jobs import benchmark_items, documents, tokenizer_file
from ingestra.llm.quality import judge_quality
from ingestra.llm.secrets import dismissal_limits, mask_spans, secret_spans
from ingestra.llm.simhash import near_duplicate_groups
from ingestra.llm.tree_codec import decode_bpe, encode_bpe
from ingestra.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that break the base rules or are far from their language and source.

    Null and blank texts go.  Rows are judged one by one: repeated rows stay or go together.
    """
    return judge_quality(docs, verdict_col="__quality").where("__quality.kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every near-duplicate group keep one row, that with the smallest id.

    Rows are told apart by id and text, so an id that stands on two texts drops
    neither for the other's sake.  Of repeated rows one stays, also when their id is null; null ids
    come last.  Null and blank texts are one group.
    """
    key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("__key", key)
    groups = near_duplicate_groups(keyed, shingle_words=3, max_distance=2, id_col="__key")
    stay = groups.where("__key = component_id").groupBy("__key").agg(F.count("*").alias("__copies"))
    rows = keyed.join(stay, "__key")
    # Few rows are repeated; only their texts are shuffled to drop the copies.
    once = rows.where("__copies = 1").unionByName(rows.where("__copies > 1").dropDuplicates(["__key"]))
    return once.select(docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item.  Null and empty texts contain none and stay, as do repeated rows."""
    return docs.where(F.size(leaked_items(F.col("text"), benchmark_items(spark, folder))) == 0)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by a mark; all documents stay, null texts as they are.

    A column ``n_chars`` follows the masked text.
    """
    text, limits = F.col("text"), dismissal_limits(docs)
    masked = docs.withColumn("text", let(secret_spans(text, limits), lambda spans: mask_spans(text, spans)))
    if "n_chars" not in docs.columns:
        return masked
    size = F.coalesce(F.char_length("text"), F.col("n_chars"))
    return masked.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back; null texts count as empty."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", text.alias("text"), encode_bpe(spark, text, ranks).alias("ids"))
            .select("doc_id", F.size("ids").alias("n_tokens"), "ids",
                    (decode_bpe(spark, F.col("ids"), ranks) == F.encode("text", "UTF-8")).alias("round_trip")))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("secret scan", mask_secrets),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the folder's ``documents`` table."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

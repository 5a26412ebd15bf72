"""Ready-made corpus jobs of the form ``job(spark, folder)`` over the folder's ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestra.llm.alignment import align_tokenizers
from ingestra.llm.decontamination import leaked_items
from ingestra.llm.language_id import identify_language, train_language_models
from ingestra.llm.licenses import stated_licenses
from ingestra.llm.ngram_model import score_texts
from ingestra.llm.periodic_runs import periodic_runs, strongest_run
from ingestra.llm.quality import judge_quality
from ingestra.llm.secrets import KINDS, dismissal_limits, secret_spans
from ingestra.llm.simhash import near_duplicate_groups
from ingestra.llm.substrings import remove_repeated_passages
from ingestra.llm.token_counts import token_count
from ingestra.llm.tree_codec import decode_bpe, encode_bpe
from ingestra.llm.toxicity import toxicity_score, train_toxicity


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 1,024-token context."""
    text = F.col("text")
    return (documents(spark, folder)
            .select("doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("n_bytes"),
                    token_count(spark, text, tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > 1024))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, both as digests."""
    return encoding_digests(spark, documents(spark, folder))


def encoding_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return (docs.select("doc_id", encode_bpe(spark, F.col("text"), ranks).alias("ids"))
            .withColumn("decoded", decode_bpe(spark, F.col("ids"), ranks))
            .select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                    F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: three-word shingles, two bits apart."""
    return (near_duplicate_groups(documents(spark, folder), shingle_words=3, max_distance=2)
            .withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")))


def _fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three of four folds."""
    docs, held_out = documents(spark, folder), _fold(4) == 2
    models = train_language_models(docs.where(~held_out).select("text", "lang"))
    return (docs.select("doc_id", held_out.alias("held_out"), identify_language(docs, F.col("text"), models).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"),
                    F.col("found.confidence").alias("score"), F.col("found.rejected").alias("rejected")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of four of five folds."""
    docs, held_out = documents(spark, folder), _fold(5) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train_toxicity(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_score(docs, F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The counts behind the quality rules for every document, and whether it is kept."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"]
    return judge_quality(documents(spark, folder), keep_text=False).select("doc_id", *(F.col("quality")[n].alias(n) for n in names))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: counts and a digest of the known forms, and all spans."""
    docs = documents(spark, folder)
    kinds = F.array(*map(F.lit, KINDS))
    known = F.filter("found", lambda x: x["kind"] < KINDS.index("random"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(kinds, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == KINDS.index(kind))).cast("bigint")
    return (docs.select("doc_id", secret_spans(F.col("text"), dismissal_limits(docs)).alias("found"))
            .select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
                    F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 35 words that also occur elsewhere, and a digest of the rest."""
    return (remove_repeated_passages(documents(spark, folder), window=35)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark's items; they are plain passages, so the first half of the words is the question."""
    words = F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")
    half = F.ceil(F.size(words) / 2).cast("int")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    return spark.read.parquet(f"{folder}/benchmark.parquet").select(
        "item_id", part(F.lit(1), half).alias("question"), part(half + 1, F.size(words)).alias("answer"))


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it was found."""
    docs = documents(spark, folder)
    return (docs.select("doc_id", F.explode_outer(leaked_items(F.col("text"), benchmark_items(spark, folder))).alias("leak"))
            .where("leak IS NOT NULL")
            .select("doc_id", F.col("leak.item_id").cast("bigint").alias("item_id"), "leak.score",
                    "leak.question_overlap", "leak.answer_overlap"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence a document states, with the bytes its wording saved and the words that differ."""
    return (documents(spark, folder).select("doc_id", F.explode_outer(stated_licenses(F.col("text"))).alias("found"))
            .where("found IS NOT NULL").select("doc_id", "found.*"))


def document_runs(docs: DataFrame) -> DataFrame:
    """Per document its periodic runs: their number, the strongest one, and digests of all and of what is left."""
    listed = F.array_join(F.transform("periodic.runs", lambda r: F.concat(
        F.concat_ws(",", *(r[part].cast("string") for part in ("start", "length", "period"))), F.lit("\n"))), "")
    return (docs.select("doc_id", periodic_runs(F.col("text")))
            .withColumn("best", strongest_run(F.col("periodic.runs")))
            .select("doc_id", F.size("periodic.runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("periodic.collapsed", 256).alias("collapsed_sha256")))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document under a model learnt from six of seven folds."""
    docs = documents(spark, folder).withColumn("trains", _fold(7) != 2)
    return (score_texts(docs, "trains")
            .select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every document."""
    return align_tokenizers(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"),
                            digest_groups=True).withColumnRenamed("groups", "groups_sha256")

"""JSON-lines export files landed for backfill.

Lines arrive as ``file_path``, ``line_no``, ``file_modified`` and ``line``.
Cleaning removes a byte-order mark at the start of a file and white space
around each line; lines that are then empty carry no message.  Identical lines,
also in a file uploaded twice, stay separate messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ingestra.operators.envelope import envelope_reason_sql, parse_columns

# Characters trimmed around a landed line: space, tab, carriage return, line feed.
LINE_SPACE = "[ \\t\\r\\n]"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Add ``body``: the line without a leading BOM (line 1 only) and surrounding white space."""
    no_bom = F.when(F.col("line_no") == 1, F.regexp_replace("line", "^\\uFEFF", "")).otherwise(F.col("line"))
    body = F.regexp_replace(no_bom, f"^{LINE_SPACE}+|{LINE_SPACE}+$", "")
    return lines.withColumn("body", body)


def read_export_lines(lines: DataFrame) -> DataFrame:
    """One row per non-blank line with its cleaned body and envelope reason."""
    df = clean_lines(lines).where(F.length("body") > 0)
    df = df.withColumn("bad_encoding", F.lit(False))
    df = parse_columns(df, text_col="body")
    return df.select("file_path", "line_no", "body", F.expr(envelope_reason_sql()).alias("reason"))


def export_input(lines: DataFrame) -> DataFrame:
    """Non-blank lines in the common ingestion input shape (body re-encoded as UTF-8)."""
    df = clean_lines(lines).where(F.length("body") > 0)
    return df.select(
        F.lit("export").alias("source"),
        F.concat_ws(":", "file_path", F.col("line_no").cast("string")).alias("source_id"),
        F.lit(0).alias("source_rank"), F.lit(None).cast("long").alias("message_id"),
        "file_path", F.col("line_no").cast("long").alias("line_no"),
        F.col("file_modified").alias("publish_time"), F.lit(None).cast("string").alias("ordering_key"),
        F.encode("body", "UTF-8").alias("payload"))


def export_file_inventory(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, blank lines, unparseable lines, and the earlier file it duplicates.

    Two files are the same upload when they hold the same sequence of line
    texts.  Instead of gathering a file's lines into one task, each line adds
    four independent 32-bit hashes of (line_no, line) to per-file sums; equal
    sums and line counts identify equal sequences.
    """
    cleaned = clean_lines(lines).withColumn("bad_encoding", F.lit(False))
    parsed = parse_columns(cleaned, text_col="body")
    blank = F.length("body") == 0
    bad = (~blank) & F.expr(envelope_reason_sql()).isNotNull()
    hashes = [F.hash(F.lit(i), "line_no", "line").cast("long") for i in range(4)]
    per_file = (parsed.groupBy("file_path")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.sum(blank.cast("long")).alias("blank_lines"),
                     F.sum(bad.cast("long")).alias("bad_lines"),
                     F.min("file_modified").alias("file_modified"),
                     *[F.sum(h).alias(f"h{i}") for i, h in enumerate(hashes)]))
    w = Window.partitionBy("lines", "h0", "h1", "h2", "h3").orderBy("file_modified", "file_path")
    return (per_file.withColumn("first", F.first("file_path").over(w))
            .select("file_path", "lines", "blank_lines", "bad_lines", "file_modified",
                    F.when(F.col("first") != F.col("file_path"), F.col("first")).alias("duplicate_of")))

"""Corpus operators over the stored tables, with compact digests of what they return.

Each function takes the session and the folder of the tables, applies one
operator to a whole table and sums up texts and spans as counts and hashes, so
that results can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import copies, fingerprints, languages, mixing, pages, passages, personal, phrases, repeats, secrets, spans, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials per document: counts by form, all spans, and how many values look live or are widely copied."""
    base, found = F.col("base"), F.col("found")
    return secrets.find_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id", *[spans.count_kind(base, kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]],
        F.sha2(spans.written(base, secrets.KINDS), 256).alias("base_sha256"),
        spans.written(found, secrets.KINDS).alias("spans"),
        F.size(F.filter(found, lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter(found, lambda s: ~s["live"])).cast("long").alias("n_example"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts by form and all spans, learnt identifiers included."""
    base = F.col("base")
    return personal.find_personal_data(_table(spark, data_dir, "documents")).select(
        "doc_id", *[spans.count_kind(base, kind).alias(f"n_{kind}") for kind in personal.KINDS[:4]],
        F.sha2(spans.written(base, personal.KINDS, kind_first=True), 256).alias("base_sha256"),
        spans.written(F.col("found"), personal.KINDS, kind_first=True).alias("spans"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the one of equal text that stays, and the size of its group."""
    return copies.mark_copies(_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's size and target."""
    return mixing.draw_copies(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learnt from three quarters of the labelled ones."""
    return languages.identify(_table(spark, data_dir, "documents"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page and its length in characters."""
    return pages.extract(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document in hexadecimal, and the smallest document its group reaches."""
    found = fingerprints.near_copies(_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat a test item, and a digest of those items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = phrases.find_phrases(docs, _table(spark, data_dir, "benchmark"))
    items = F.col("found.items")
    return found.select("doc.doc_id", "found.n_words", "found.n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that repeat a run of 50 words of an earlier one, and a digest of the words left."""
    return passages.drop_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that repeat an earlier string of 100 bytes, and a digest of the bytes left."""
    return repeats.drop_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learnt from four fifths of the labelled ones, with the nearest examples."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")

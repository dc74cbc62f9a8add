"""The corpus operators applied to whole tables, one function of (session, tables folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstar.llm import (
    abuse,
    bagminhash,
    byte_windows,
    credentials,
    filter_audit,
    language,
    licenses,
    line_windows,
    packing,
    pages,
    quality,
    subwords,
    tiling,
)
from jobstar.session import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines of three-line windows that occurred before."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return line_windows.remove_repeated_lines(docs)


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in every document, with linked credential parts."""
    return credentials.with_secrets(documents(spark, tables_dir).select("doc_id", "text")).select("doc_id", "secrets.*")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and matching license templates of every document."""
    return licenses.with_licenses(documents(spark, tables_dir).select("doc_id", "text")).select("doc_id", "licenses.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return bagminhash.near_duplicates(documents(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items (as text) and the best coverage."""
    pairs = tiling.contamination(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return pairs.groupBy("doc_id").agg(
        F.max("coverage").alias("coverage"),
        F.array_join(F.array_sort(F.collect_set("item_id")).cast("array<string>"), ",").alias("items"))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.predict(F.col("text"), model).alias("p")).select("doc_id", "held_out", "p.*")


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; ``TOKENIZER_DIR`` names the vocabulary's folder."""
    return packing.pack(documents(spark, tables_dir), os.environ["TOKENIZER_DIR"])


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without bytes in 100-byte strings that occurred before."""
    cut = byte_windows.remove_repeated_bytes(documents(spark, tables_dir))
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda n, x: n + x)
    return cut.select("doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract(read_table(spark, tables_dir, "pages"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule ledger of every document and the verdict of the current policy."""
    failed = F.col("ledger")["failed"]
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    docs = documents(spark, tables_dir)
    marks = abuse.learn(docs, read_table(spark, tables_dir, "labels"))
    return quality.with_ledger(docs.select("doc_id", "text"), marks=marks).select(
        "doc_id", *[F.col("ledger")[m].alias(m) for m in measures], (~quality.accepts(failed, "base")).alias("base_failed"),
        quality.accepts(failed, quality.CURRENT_POLICY).alias("kept"), failed.alias("failed_rules"))


def subword_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the pieces of every document and of what they decode to; ``TOKENIZER_DIR`` names the model's folder."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = subwords.with_pieces(documents(spark, tables_dir).select("doc_id", "text"), model)
    ids = F.array_join(F.col("pieces.ids").cast("array<string>"), ",")
    return pieces.select("doc_id", F.size("pieces.ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                         F.sha2("pieces.decoded", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters do to the documents of each source in each order."""
    return filter_audit.audit(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))

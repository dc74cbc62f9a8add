"""Corpus preparation from raw documents to packed training sequences.

Each stage reads what its predecessor kept.  All but the last return documents with the
columns they came with; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstar.llm import abuse, bagminhash, line_windows, packing, quality, tiling
from jobstar.llm.tables import stored
from jobstar.session import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the current policy rejects.

    A null or empty text has too few words and goes; repeated rows share one verdict.
    """
    marks = abuse.learn(docs, read_table(spark, tables_dir, "labels"))
    measured = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").alias("text"))
    ledger = quality.with_ledger(measured, marks=marks)
    return ledger.where(quality.accepts(F.col("ledger")["failed"], quality.CURRENT_POLICY)).select("row.*")


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut repeated three-line passages; a document of which nothing is left goes.

    ``n_chars``, if the documents have it, counts the remaining text.  A null or blank text that
    lost no line stays as it is, and a row listed twice is no repeat of itself.
    """
    flag = "n_removed_lines" if "n_removed_lines" not in docs.columns else "n_removed_lines_" + "_".join(docs.columns)
    cut = line_windows.remove_repeated_lines(docs, removed=flag)
    kept = cut.where((F.col(flag) == 0) | ~line_windows.is_blank(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.when(F.col(flag) > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
        kept = kept.withColumn("n_chars", length)
    return kept.select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates.

    All null and empty texts are one class, and of rows listed twice one stays.
    """
    return bagminhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain items of the benchmark; null and empty texts contain none."""
    return tiling.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences; ``TOKENIZER_DIR`` names the vocabulary's folder.

    A null or empty text still has its end token, and rows listed twice are packed twice.
    """
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the stored result of the one before."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""Keeping a search index up to date by sending only what changed since the last export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.operators.warehouse import Warehouse
from jobstar.plans.export import DOCUMENT_COLUMNS
from jobstar.session import path_exists

STATE = "search_index_state"


def fingerprints(documents: DataFrame) -> DataFrame:
    """``objectID`` and a digest of all fields of each document; NULL and empty text differ."""
    field = lambda c: F.coalesce(F.concat(F.octet_length(F.col(c).cast("string")).cast("string"), F.lit(":"), F.col(c).cast("string")), F.lit("-"))
    return documents.select("objectID", F.unhex(F.sha2(F.concat(*[field(c) for c in DOCUMENT_COLUMNS]), 256)).alias("digest"))


def changes(exported: DataFrame, documents: DataFrame) -> DataFrame:
    """``change`` and the document of each ``objectID`` that was added, changed or removed.

    ``exported`` holds the fingerprints of the last export.  Only they are compared; removed
    documents have NULL in all other fields.
    """
    old = exported.select("objectID", F.col("digest").alias("old"))
    new = fingerprints(documents).select("objectID", F.col("digest").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old") != F.col("new"), "changed")
    differing = old.join(new, "objectID", "full").select("objectID", change.alias("change")).where("change is not null")
    return differing.join(documents, "objectID", "left").select("change", *DOCUMENT_COLUMNS)


def update_index(wh: Warehouse, documents: DataFrame) -> DataFrame:
    """The changes that bring the index from the last export to ``documents``, which then count as exported.

    The warehouse keeps the fingerprints of what was exported; without any, every document is
    added.  The changes are written before the new state replaces the old one, so a run that
    breaks off is repeated as a whole.
    """
    path = f"{wh.root}/staging/{STATE}"
    schema = "objectID string, digest binary"
    exported = (wh.spark.read.schema(schema).parquet(path) if path_exists(wh.spark, path) else wh.spark.createDataFrame([], schema))
    documents = wh.stage(documents, "search_documents")
    found = wh.stage(changes(exported, documents), "search_index_changes")
    wh.replace_staging(fingerprints(documents), STATE)
    return found

"""Landed RSS 2.0 documents of a jobs feed, parsed with Spark's XML reader."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.functions.timestamps import feed_timestamp
from jobstar.operators.keys import first_per_key
from jobstar.schemas import RSS_DOCUMENT

# Element texts are kept exactly: surrounding spaces are part of the value.
XML_OPTIONS = {"ignoreSurroundingSpaces": "false"}


def feed_items(feeds: DataFrame) -> DataFrame:
    """Every item of every document, with its position (from 0) in document order.

    Entities are decoded and CDATA unwrapped by the XML reader.
    """
    doc = F.from_xml(F.col("body"), RSS_DOCUMENT, XML_OPTIONS)
    keep = [c for c in feeds.columns if c != "body"]
    items = feeds.select(*keep, F.posexplode(doc.getField("channel").getField("item")).alias("position", "it"))
    it = F.col("it")
    author = it.getField("author")
    return items.select(
        *keep, "position",
        it.getField("guid").getField("_VALUE").alias("id"),
        it.getField("link").alias("remote_url"),
        it.getField("location").alias("location"),
        F.coalesce(author.getField("_VALUE"), author.getField("name")).alias("company_name"),
        it.getField("title").alias("title"),
        it.getField("description").alias("description"),
        F.when(F.size(it.getField("category")) > 0, F.array_join(it.getField("category"), ",")).alias("tags"),
        it.getField("pubDate").alias("pub_text"),
    )


def rss_stage(feeds: DataFrame) -> DataFrame:
    """8-column staging, one row per (fetch_id, guid): the first item per guid wins."""
    items = feed_items(feeds).where(F.col("id").isNotNull())
    staged = items.select(
        "fetch_id", "feed", "run_date", "position", "id", "remote_url", "location", "company_name",
        "title", "description", "tags", feed_timestamp(F.col("pub_text")).alias("published_at"),
    )
    return first_per_key(staged.repartition("id"), ["fetch_id", "id"], ["position"])

"""Upkeep of stored postings and companies: repairs, additions and clean-up lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.functions.text import namespaced_hash_id
from jobstar.operators.keys import first_per_key, new_rows_anti_join
from jobstar.schemas import DICE, FEED, GITHUB, LANDING
from jobstar.sources import feeds, pages

#: Sources without expiry dates, whose older loads stored the publication time as the expiry.
NO_EXPIRY = [DICE, GITHUB, FEED]


def repair_publication_times(facts: DataFrame) -> DataFrame:
    """Move publication times that stand in the expiry column back to their own; other rows stay."""
    swapped = F.col("provider_id").isin(NO_EXPIRY) & F.col("published_at").isNull() & F.col("expires_at").isNotNull()
    return facts.withColumns({
        "published_at": F.when(swapped, F.col("expires_at")).otherwise(F.col("published_at")),
        "expires_at": F.when(~F.coalesce(swapped, F.lit(False)), F.col("expires_at")),
    })


def new_landing_companies(records: DataFrame, companies: DataFrame) -> DataFrame:
    """Companies of the offset API that are not stored yet, as their first named record has them."""
    named = records.where(F.col("name").isNotNull()).select(
        F.col("company_id").cast("string").alias("id"), "name", F.col("website").alias("remote_url"), "fetched_at", "record_id")
    first = first_per_key(named.where(F.col("id").isNotNull()), ["id"], ["fetched_at", "record_id"])
    return new_rows_anti_join(first.select("id", "name", "remote_url"), companies, "id").rows


def listings(github_pages: DataFrame, landing_pages: DataFrame, rss_feeds: DataFrame) -> DataFrame:
    """A row for each time that a run of the APIs and feeds lists a posting: provider_id, id, run_date."""
    github = pages.github_postings(pages.kept_github_pages(github_pages))
    landing = pages.landing_postings(pages.kept_landing_pages(landing_pages))
    items = feeds.feed_items(rss_feeds)
    rows = (github.select(F.lit(GITHUB).alias("provider_id"), "id", "run_date")
            .unionByName(landing.select(F.lit(LANDING).alias("provider_id"), F.col("id").cast("string").alias("id"), "run_date"))
            .unionByName(items.select(F.lit(FEED).alias("provider_id"), namespaced_hash_id(F.col("id")).alias("id"), "run_date")))
    return rows.where(F.col("id").isNotNull()).withColumn("run_date", F.col("run_date").cast("date"))


def last_listings(github_pages: DataFrame, landing_pages: DataFrame, rss_feeds: DataFrame) -> DataFrame:
    """The latest run that listed each posting of the APIs and feeds: provider_id, id, last_seen."""
    return listings(github_pages, landing_pages, rss_feeds).groupBy("provider_id", "id").agg(F.max("run_date").alias("last_seen"))


def stale_postings(facts: DataFrame, listings: DataFrame, latest_run) -> DataFrame:
    """Postings that expired before the latest run and that no run has listed since.

    Rows whose expiry is really a publication time (see ``repair_publication_times``) are left out.
    """
    expired = facts.where(F.col("expires_at") < F.lit(latest_run).cast("date").cast("timestamp_ntz"))
    expired = expired.where(~(F.col("provider_id").isin(NO_EXPIRY) & F.col("published_at").isNull()))
    seen_since = F.coalesce(F.col("last_seen").cast("timestamp_ntz") > F.col("expires_at"), F.lit(False))
    return (expired.join(listings, ["provider_id", "id"], "left").where(~seen_since)
            .select("id", "provider_id", "title", "expires_at", "last_seen"))

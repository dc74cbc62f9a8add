"""Incremental ingestion of landed API pages and feed fetches into the star.

Landed payloads are read with a file ``readStream`` (one source per provider) and
each micro-batch is loaded by ``foreachBatch`` with the batch loaders.  The
warehouse itself is the state: a repeated posting is dropped by the anti-join
against stored ids, so replays after a failure and restarts from the checkpoint
add nothing twice, and a posting is accepted however late it lands (no watermark).

Of a run's earlier pages, the cut-off needs only the first empty one.  So each batch adds
the numbers of its empty pages to a small table, and no page is read twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstar.operators import dimensions as dims
from jobstar.operators.warehouse import Warehouse
from jobstar.plans import export, loads
from jobstar.plans import providers as prov
from jobstar.schemas import FACT_COLUMNS
from jobstar.session import path_exists
from jobstar.sources import feeds, pages

GITHUB_PAGES = "github_pages"
LANDING_PAGES = "landing_pages"
RSS_FEEDS = "rss_feeds"


#: For each paged source, the columns that name a run, the page number and the greatest page that a run reads.
PAGED = {
    GITHUB_PAGES: (pages.GITHUB_RUN, "page", pages.GITHUB_PAGE_CAP),
    LANDING_PAGES: (pages.LANDING_RUN, "page_offset", pages.LANDING_OFFSET_CAP),
}


def _kept_pages(wh: Warehouse, source: str, batch: DataFrame) -> DataFrame:
    """Pages of this batch that stand before the first empty page of their run, also if that landed earlier."""
    run_cols, page_col, cap = PAGED[source]
    path = f"{wh.root}/run_ends/{source}"
    ends = batch.select(*run_cols, page_col).where(F.json_array_length(batch["body"]) == 0)
    known = wh.spark.read.schema(ends.schema).parquet(path) if path_exists(wh.spark, path) else None
    # Page bodies only move if a page came twice.
    repeated = batch.groupBy("fetch_id").count().where("count > 1")
    once = batch if repeated.isEmpty() else batch.dropDuplicates(["fetch_id"])
    kept = pages.page_cutoff(once, run_cols, page_col, cap, known)
    # The batch's own ends count either way, so it doesn't matter that they are added before
    # the pages are read, or again by a batch that runs again.
    if not ends.isEmpty():
        ends.coalesce(1).write.mode("append").parquet(path)
    return kept


def _postings_batch(wh: Warehouse, source: str, batch: DataFrame) -> DataFrame:
    """Staged postings of one landed batch."""
    if source == GITHUB_PAGES:
        return pages.github_stage(_kept_pages(wh, source, batch))
    if source == LANDING_PAGES:
        return pages.landing_stage(_kept_pages(wh, source, batch))
    return feeds.rss_stage(batch)


def load_batch(wh: Warehouse, source: str, batch: DataFrame, note: Callable[..., None] | None = None) -> DataFrame | None:
    """Load one landed batch: companies and tags first, then postings.  Returns appended rows.

    ``note`` is called with ``companies=`` or ``postings=``, the new rows, before they are appended.
    """
    def add_companies(new: DataFrame) -> None:
        if note is not None:
            new = wh.stage(new, "new_companies")
            note(companies=new)
        wh.append_companies(new)

    batch = batch.persist()
    staged = None
    try:
        if batch.isEmpty():
            return None
        # Kept by the executors, dealt out by posting, so choosing one row for each posting moves few rows.
        staged = _postings_batch(wh, source, batch).persist()
        if staged.isEmpty():
            return None
        result = loads.LoadResult(rows=None)
        if source == GITHUB_PAGES:
            add_companies(dims.companies_representative(staged, "company", wh.companies(), url_col="company_url"))
            rows = prov.github_fact_rows(staged)
        elif source == LANDING_PAGES:
            wh.append_tags(dims.tags_unnested(staged, wh.tags()))
            rows = prov.landing_fact_rows(staged)
        else:
            add_companies(dims.companies_representative(staged, "company_name", wh.companies()))
            wh.append_tags(dims.tags_unnested(staged, wh.tags()))
            rows = prov.feed_fact_rows(staged)
        return loads.append_new_facts(wh, rows, result,
                                      before_append=None if note is None else lambda new: note(postings=new))
    finally:
        if staged is not None:
            staged.unpersist()
        batch.unpersist()


def start_ingest(spark: SparkSession, wh: Warehouse, landing: dict[str, str], checkpoint_dir: str,
                 refresher: SearchRefresher | None = None, files_per_trigger: int = 1,
                 available_now: bool = True) -> list:
    """Start one stream per landed source; returns the started queries.

    ``landing`` maps a source name (``github_pages``, ``landing_pages``,
    ``rss_feeds``) to the folder its payload files land in.  Files are taken in
    name order, ``files_per_trigger`` per micro-batch.  ``refresher`` exports the days
    that each batch touches.
    """
    queries = []
    for source, path in landing.items():
        schema = spark.read.parquet(path).schema

        def handle(batch_df: DataFrame, epoch_id: int, source=source) -> None:
            if refresher is None:
                load_batch(wh, source, batch_df)
            else:
                name = f"{source}-{epoch_id}"
                load_batch(wh, source, batch_df, partial(refresher.note, name))
                refresher.refresh(name)

        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
                  .parquet(path))
        writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", f"{checkpoint_dir}/{source}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.queryName(f"ingest_{source}").start())
    return queries


def run_to_end(queries) -> None:
    """Wait for available-now queries (run one after another) to finish."""
    for q in queries:
        q.awaitTermination()


def ingest_available(spark: SparkSession, wh: Warehouse, landing: dict[str, str], checkpoint_dir: str,
                     refresher: SearchRefresher | None = None, files_per_trigger: int = 1) -> None:
    """Ingest everything landed so far, source by source, and stop."""
    for source, path in landing.items():
        run_to_end(start_ingest(spark, wh, {source: path}, checkpoint_dir, refresher, files_per_trigger))


# -------------------------------------------------------------- search refresh

class SearchRefresher:
    """Re-exports the publication days that a batch of stored postings touches.

    A day is rewritten when it gains postings, or when the batch adds companies
    that postings of that day refer to; other days' folders are never touched.  The days
    of a batch are noted before anything is appended, so a batch that is repeated after a
    stop still exports them.
    """

    def __init__(self, wh: Warehouse, out_dir: str):
        self.wh = wh
        self.out_dir = out_dir
        self.notes = f"{wh.root}/refresh_notes"

    def export_all(self) -> None:
        facts = self.wh.facts().where(F.col("published_at").isNotNull())
        days = [r[0] for r in facts.select(F.col("published_at").cast("date")).distinct().collect()]
        self._export_days(days)

    def _export_days(self, days) -> None:
        days = sorted(d for d in set(days) if d is not None)
        if not days:
            return
        facts = self.wh.facts()
        docs = export.search_documents(
            facts.where(F.col("published_at").cast("date").isin(days)), self.wh.companies())
        export.write_days(docs, self.out_dir)

    def note(self, batch: str, companies: DataFrame | None = None, postings: DataFrame | None = None) -> None:
        """Note the days that new companies or postings of a batch are about to touch."""
        if companies is not None:
            keys = companies.select(F.col("id").alias("company_id")).distinct()
            postings = self.wh.facts().join(keys, "company_id", "left_semi")
        days = postings.select(F.col("published_at").cast("date").alias("day")).where(F.col("day").isNotNull()).distinct()
        days.write.mode("append").parquet(f"{self.notes}/{batch}")

    def refresh(self, batch: str) -> None:
        """Export the noted days of a batch; the calendar bounds their number."""
        if path_exists(self.wh.spark, f"{self.notes}/{batch}"):
            noted = self.wh.spark.read.schema("day date").parquet(f"{self.notes}/{batch}")
            self._export_days([r["day"] for r in noted.distinct().collect()])

    def documents(self) -> DataFrame:
        return export.read_export(self.wh.spark, self.out_dir)


# -------------------------------------------------------------- running counts

class PostingCounter:
    """Running counts of distinct postings per provider and publication day.

    The set of counted ids is the state (one row per posting, first arrival's
    publication time), stored partitioned by publication day.  Each batch's unseen
    ids are added, and only the days of the batch are recounted, reading only those
    days' state partitions; a replayed batch recounts the same days to the same
    values, and late postings update old days.  State that is already there is kept.
    """

    SEEN_SCHEMA = "provider_id string, id string, published_at timestamp_ntz, day date"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.seen_path = f"{root}/seen"
        self.counts_path = f"{root}/counts"
        spark.createDataFrame([], self.SEEN_SCHEMA).write.mode("ignore").partitionBy("day").parquet(self.seen_path)
        (spark.createDataFrame([], "provider_id string, day date, postings bigint")
         .write.mode("ignore").partitionBy("day").parquet(self.counts_path))

    def seen(self) -> DataFrame:
        return self.spark.read.schema(self.SEEN_SCHEMA).parquet(self.seen_path)

    def counts(self) -> DataFrame:
        return (self.spark.read.schema("provider_id string, postings bigint, day date").parquet(self.counts_path)
                .select("provider_id", "day", "postings"))

    def add(self, postings: DataFrame) -> None:
        """Add one batch of (provider_id, id, published_at, order columns...) rows."""
        from jobstar.operators.keys import first_per_key
        order = prov.order_columns(postings)
        first = first_per_key(postings.where(F.col("id").isNotNull()), ["provider_id", "id"], order) \
            .select("provider_id", "id", "published_at", F.col("published_at").cast("date").alias("day"))
        # Fix the batch's ids in a folder of their own before the state changes.
        batch_path = f"{self.root}/batches/{uuid.uuid4().hex[:12]}"
        counted = self.seen().select("provider_id", "id", F.col("day").alias("_seen_day"), F.lit(True).alias("_seen"))
        first.join(counted, ["provider_id", "id"], "left").write.parquet(batch_path)
        batch = self.spark.read.schema(f"{self.SEEN_SCHEMA}, _seen_day date, _seen boolean").parquet(batch_path)
        new = batch.where("_seen is null").select("provider_id", "id", "published_at", "day")
        if not new.isEmpty():
            new.write.mode("append").partitionBy("day").parquet(self.seen_path)
        # A stop may have come between this append and the recount, so days of ids that are
        # already counted are recounted too.  The calendar bounds the list.
        day = F.when(F.col("_seen"), F.col("_seen_day")).otherwise(F.col("day"))
        days = [r[0] for r in batch.select(day.alias("day")).where("day is not null").distinct().collect()]
        if not days:
            return
        fresh = (self.seen().where(F.col("day").isin(days))
                 .groupBy("provider_id", "day").agg(F.count(F.lit(1)).alias("postings")))
        (fresh.select("provider_id", "postings", "day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.counts_path))


def start_counts(spark: SparkSession, counter: PostingCounter, wh: Warehouse, landing: dict[str, str],
                 checkpoint_dir: str, files_per_trigger: int = 1) -> None:
    """Stream landed pages into running posting counts; runs each source to the end."""
    for source, path in landing.items():
        schema = spark.read.parquet(path).schema

        def handle(batch_df: DataFrame, epoch_id: int, source=source) -> None:
            if batch_df.isEmpty():
                return
            staged = _postings_batch(wh, source, batch_df)
            if source == GITHUB_PAGES:
                rows = prov.github_fact_rows(staged)
            elif source == LANDING_PAGES:
                rows = prov.landing_fact_rows(staged)
            else:
                rows = prov.feed_fact_rows(staged)
            counter.add(rows.select("provider_id", "id", "published_at", *prov.order_columns(rows)))

        q = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)
             .writeStream.foreachBatch(handle).option("checkpointLocation", f"{checkpoint_dir}/{source}")
             .trigger(availableNow=True).start())
        q.awaitTermination()


def appended_rows(wh: Warehouse, stored_ids: DataFrame) -> DataFrame:
    """Fact rows added since ``stored_ids`` (a DataFrame with the ``id`` column) was taken."""
    return wh.facts().join(stored_ids.select("id"), "id", "left_anti").select(*FACT_COLUMNS)

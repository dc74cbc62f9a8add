"""Loads of each provider into the star, and the union of all of them.

Every load follows the same shape: parse the landed input with a fixed schema,
replace its staging table, gate on it, append new companies and tags, then append
new postings.  Stored rows always win (first write wins), so a second run adds
nothing and loading batches one at a time in order gives the same star.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.operators import dimensions as dims
from jobstar.operators.keys import first_per_key, new_rows_anti_join
from jobstar.operators.quality import gate, require_rows, row_counts
from jobstar.operators.warehouse import Warehouse, conform
from jobstar.plans import providers as prov
from jobstar.schemas import DICE, FACT_COLUMNS, FACT_SCHEMA, FEED, GITHUB, JOBTECH, LANDING
from jobstar.sources import csv_records, feeds, html, jsonlines, pages


@dataclass
class LoadResult:
    """Rows appended to the fact, with counts of what was written and set aside.

    ``set_aside_rows`` holds rows put aside as DataFrames; ``set_aside_counts()``
    counts them together with the counts already taken during the load.
    """
    rows: DataFrame
    inserted: dict = field(default_factory=dict)
    set_aside: dict = field(default_factory=dict)
    set_aside_rows: dict = field(default_factory=dict)

    def set_aside_counts(self) -> dict:
        counts = dict(self.set_aside)
        counts.update({k: df.count() for k, df in self.set_aside_rows.items()})
        return counts


def _gate(checks):
    gate(row_counts(checks))


def append_new_facts(wh: Warehouse, fact_rows: DataFrame, result: LoadResult, extra_filter=None, before_append=None) -> DataFrame:
    """First row per id by the ordering columns, minus stored ids, staged then appended."""
    order = prov.order_columns(fact_rows)
    first = first_per_key(fact_rows.where(F.col("id").isNotNull()), ["id"], order).select(*FACT_COLUMNS)
    if extra_filter is not None:
        first = extra_filter(first)
    new = new_rows_anti_join(first, wh.facts(), "id").rows
    staged = wh.stage(conform(new, FACT_SCHEMA), "job_vacancies")
    if before_append is not None:
        before_append(staged)
    wh.write_fact(staged, "append")
    result.inserted["job_vacancies"] = wh.written["job_vacancies"]
    result.rows = staged
    return staged


# -- job-board CSV -----------------------------------------------------------------

def load_dice(wh: Warehouse, records: DataFrame, budget: int = csv_records.DEFAULT_REJECT_BUDGET,
              gates: bool = True) -> LoadResult:
    """Load a CSV export: reject budget, companies, bounded tags, then numbered postings."""
    result = LoadResult(rows=None)
    # Records are parsed once, into a folder of this run, so a load over the reject budget
    # leaves every table as it was.
    classified = wh.stage(csv_records.classify_dice_records(records), "dice_com_records")
    rejects = classified.where(F.col("_reject_reason").isNotNull())
    result.set_aside["csv_rejects"] = csv_records.check_reject_budget(rejects, budget)
    good = classified.where(F.col("_reject_reason").isNull()).select("record_id", "file_name", *csv_records.DICE_STAGE_COLUMNS)
    staged = wh.replace_staging(csv_records.truncate_columns(good), "dice_com_jobs")
    result.set_aside_rows["null_ids"] = staged.where(F.col("page_url").isNull())
    if gates:
        require_rows("staging_dice_com_jobs", wh.written["dice_com_jobs"])
    wh.append_companies(dims.companies_distinct(staged, "organization", wh.companies()))
    wh.append_tags(dims.tags_bounded(staged, wh.tags()))
    facts = wh.facts()
    candidates = prov.dice_candidates(staged)
    candidates = new_rows_anti_join(candidates, facts.where(F.col("provider_id") == DICE), "page_url",
                                    "remote_id_on_provider").rows
    start = prov.stored_dice_max(facts)
    append_new_facts(wh, prov.dice_fact_rows(candidates, start), result)
    if gates:
        _gate([("companies", wh.companies(), None), ("tags", wh.tags(), None),
               (f"job_vacancies:{DICE}", wh.provider_facts(DICE), None)])
    return result


# -- yearly JSON ads -----------------------------------------------------------------

def load_jobtech(wh: Warehouse, lines: DataFrame, years=None, gates: bool = True) -> LoadResult:
    """Load yearly ad lines (optionally only some file years): agencies, then postings."""
    result = LoadResult(rows=None)
    if years is not None:
        lines = lines.where(F.col("file_year").isin(sorted({int(y) for y in years})))
    staged = wh.replace_staging(jsonlines.json_paths_stage(lines), "jobtechdev_jobs")
    if gates:
        require_rows("staging_jobtechdev_jobs", wh.written["jobtechdev_jobs"])
    result.set_aside_rows["null_dates"] = staged.where(F.col("published_at").isNull())
    wh.append_companies(
        dims.companies_distinct(staged, "agency_name", wh.companies(), rank_col="file_year"))
    append_new_facts(wh, prov.jobtech_fact_rows(staged), result)
    if gates:
        _gate([("companies", wh.companies(), None), (f"job_vacancies:{JOBTECH}", wh.provider_facts(JOBTECH), None)])
    return result


# -- paged jobs API --------------------------------------------------------------------

def load_github(wh: Warehouse, landed_pages: DataFrame, gates: bool = True) -> LoadResult:
    result = LoadResult(rows=None)
    kept = pages.kept_github_pages(landed_pages)
    result.set_aside_rows["null_ids"] = pages.github_postings(kept).where(F.col("id").isNull())
    staged = wh.replace_staging(pages.github_stage(kept), "github_jobs")
    if gates:
        require_rows("staging_github_jobs", wh.written["github_jobs"])
    wh.append_companies(
        dims.companies_representative(staged, "company", wh.companies(), url_col="company_url"))
    append_new_facts(wh, prov.github_fact_rows(staged), result)
    if gates:
        _gate([("companies", wh.companies(), None), (f"job_vacancies:{GITHUB}", wh.provider_facts(GITHUB), None)])
    return result


# -- offset-paged jobs API -----------------------------------------------------------------

def load_landing(wh: Warehouse, landed_pages: DataFrame, gates: bool = True) -> LoadResult:
    result = LoadResult(rows=None)
    kept = pages.kept_landing_pages(landed_pages)
    result.set_aside_rows["null_ids"] = pages.landing_postings(kept).where(F.col("id").isNull())
    staged = wh.replace_staging(pages.landing_stage(kept), "landing_jobs")
    if gates:
        require_rows("staging_landing_jobs", wh.written["landing_jobs"])
    wh.append_tags(dims.tags_unnested(staged, wh.tags()))
    append_new_facts(wh, prov.landing_fact_rows(staged), result)
    if gates:
        _gate([("tags", wh.tags(), None), (f"job_vacancies:{LANDING}", wh.provider_facts(LANDING), None)])
    return result


# -- RSS feed ----------------------------------------------------------------------------------

def load_stackoverflow(wh: Warehouse, landed_feeds: DataFrame, gates: bool = True) -> LoadResult:
    result = LoadResult(rows=None)
    result.set_aside_rows["null_ids"] = feeds.feed_items(landed_feeds).where(F.col("id").isNull())
    staged = wh.replace_staging(feeds.rss_stage(landed_feeds), "stackoverflow_jobs")
    if gates:
        require_rows("staging_stackoverflow_jobs", wh.written["stackoverflow_jobs"])
    fact_rows = prov.feed_fact_rows(staged)
    # Companies are named after the item with the greatest guid in binary order.
    wh.append_companies(
        dims.companies_representative(staged, "company_name", wh.companies()))
    wh.append_tags(dims.tags_unnested(staged, wh.tags()))
    append_new_facts(wh, fact_rows, result)
    if gates:
        _gate([("companies", wh.companies(), None), ("tags", wh.tags(), None),
               (f"job_vacancies:{FEED}", wh.provider_facts(FEED), None)])
    return result


# -- crawled HTML ----------------------------------------------------------------------------------

def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Newest crawl per doc_key: greatest fetched_at, then greatest snapshot_id."""
    best = (snapshots.groupBy("doc_key")
            .agg(F.max(F.struct("fetched_at", "snapshot_id", "html")).alias("_b")))
    return best.select("doc_key", "_b.snapshot_id", "_b.fetched_at", "_b.html")


def angel_inputs(snapshots: DataFrame):
    """Extracted companies and flagged listings of the latest crawl of each page."""
    latest = latest_snapshots(snapshots)
    extracted = html.extract_fragments(latest)
    companies = html.html_company_extract(extracted)
    listings = prov.angel_listings(html.html_listing_extract(extracted), companies)
    return extracted, companies, listings


def load_angel(wh: Warehouse, snapshots: DataFrame, run_ts) -> LoadResult:
    """Load the latest crawl of each startup page; incomplete input is counted, never fatal."""
    result = LoadResult(rows=None)
    latest = wh.replace_staging(latest_snapshots(snapshots), "angel_snapshots_latest")
    extracted = wh.stage(html.extract_fragments(latest), "angel_extracted")
    companies = html.html_company_extract(extracted)
    listings = prov.angel_listings(html.html_listing_extract(extracted), companies)
    result.set_aside_rows["incomplete_documents"] = extracted.where(~F.col("has_company"))
    result.set_aside_rows["incomplete_listings"] = listings.where(~F.col("complete"))
    complete = listings.where("complete")
    wh.append_companies(dims.companies_from_html(companies, wh.companies()))
    wh.append_tags(dims.tags_from_dot_text(complete, wh.tags()))
    append_new_facts(wh, prov.angel_fact_rows(complete, run_ts), result)
    return result


# -- load report -----------------------------------------------------------------------------------

SET_ASIDE_REASONS = ["null_ids", "null_dates", "csv_rejects", "incomplete_listings", "incomplete_documents"]
REPORT_SCHEMA = ("run_ts timestamp_ntz, load_name string, companies_added bigint, tags_added bigint, postings_added bigint, "
                 + ", ".join(f"{reason} bigint" for reason in SET_ASIDE_REASONS))


def run_reported(wh: Warehouse, steps: dict[str, Callable[[Warehouse], LoadResult]], run_ts) -> DataFrame:
    """Run loads in order; store and return one row per load: rows added and input rows set aside.

    The rows are appended to the warehouse's ``load_reports`` table, which keeps earlier runs.
    """
    rows = []
    for name, load in steps.items():
        companies, tags = wh.companies().count(), wh.tags().count()
        result = load(wh)
        aside = result.set_aside_counts()
        rows.append((run_ts, name, wh.companies().count() - companies, wh.tags().count() - tags,
                     result.inserted["job_vacancies"], *[aside.get(reason, 0) for reason in SET_ASIDE_REASONS]))
    report = wh.spark.createDataFrame(rows, REPORT_SCHEMA).coalesce(1)
    report.write.mode("append").parquet(f"{wh.root}/load_reports")
    return report


# ---------------------------------------------------------------- expected results as DuckDB SQL
# A load appends the provider's fact rows whose id is not stored yet.

def _new_rows_sql(fact_rows_sql: str) -> str:
    return f"""
with v as ({fact_rows_sql})
select * from v where not exists (select 1 from job_vacancies j where j.id = v.id)
"""


LOAD_JOBTECH_SQL = _new_rows_sql(prov.JOBTECH_VACANCIES_SQL)
LOAD_GITHUB_SQL = _new_rows_sql(prov.GITHUB_VACANCIES_SQL)
LOAD_LANDING_SQL = _new_rows_sql(prov.LANDING_VACANCIES_SQL)

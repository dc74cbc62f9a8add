"""Runnable jobs over a folder of input tables (``<dir>/<table>.parquet``).

Each job takes ``(spark, tables_dir)`` plus optional parameters and returns a
DataFrame.  Jobs that write (loads, exports, staging) work in a private warehouse under the
session's checkpoint folder, layered over the stored tables, so the input folder is
only ever read and never copied.  Parameters left unset are taken from the data (for example the
latest publication day), which keeps every job runnable with no arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstar.functions import text as fx
from jobstar.functions.salary import salary_bounds, split_pay_text
from jobstar.functions.timestamps import ctime_timestamp, feed_timestamp
from jobstar.operators import dimensions as dims
from jobstar.operators import keys as keyops
from jobstar.operators import places
from jobstar.operators.quality import constraint_audit as audit_constraints
from jobstar.operators.quality import gate, row_counts, warehouse_checks
from jobstar.operators.warehouse import Warehouse
from jobstar.plans import analytics, export, history, loads, search_index, upkeep
from jobstar.plans import providers as prov
from jobstar.schemas import DICE, FACT_COLUMNS, FEED, GITHUB, LANDING
from jobstar.session import prepare, read_table, work_dir
from jobstar.sources import csv_records, feeds, html, jsonlines, pages


def _t(spark, d, name):
    return read_table(spark, d, name)


def open_warehouse(spark: SparkSession, tables_dir: str, name: str) -> Warehouse:
    """A private warehouse layered over the stored tables of ``tables_dir`` (read only)."""
    wh = Warehouse(prepare(spark), work_dir(spark, name))
    return wh.on_snapshot(_t(spark, tables_dir, "job_vacancies"), _t(spark, tables_dir, "companies"),
                          _t(spark, tables_dir, "tags"))


def _facts(spark, d):
    return _t(spark, d, "job_vacancies").select(*FACT_COLUMNS)


def latest_publication_day(facts: DataFrame) -> dt.date:
    row = facts.agg(F.max("published_at").alias("m")).first()
    return row["m"].date() if row and row["m"] is not None else dt.date(1970, 1, 1)


def latest_crawl_time(snapshots: DataFrame) -> dt.datetime:
    row = snapshots.agg(F.max("fetched_at").alias("m")).first()
    return row["m"] if row and row["m"] is not None else dt.datetime(1970, 1, 1)


# ---------------------------------------------------------------- job-board CSV

def csv_stage(spark, d):
    """Typed 12-column staging of the good CSV records."""
    return csv_records.csv_stage(_t(spark, d, "dice_records"))


def csv_reject_budget(spark, d, budget: int = csv_records.DEFAULT_REJECT_BUDGET):
    """CSV records that cannot be staged; fails when their number reaches the budget."""
    rejects = csv_records.csv_rejects(_t(spark, d, "dice_records"))
    csv_records.check_reject_budget(rejects, budget)
    return rejects


def truncate_columns(spark, d):
    """Staged CSV rows with over-wide text cut to whole characters within the byte width."""
    return csv_records.truncate_columns(csv_stage(spark, d))


def distinct_rows(spark, d):
    """Whole-row de-duplication of staged CSV rows, with copy counts."""
    return csv_records.distinct_rows(csv_stage(spark, d))


def staging_replace(spark, d):
    """Replace the CSV staging table with the current batch and read it back."""
    wh = Warehouse(prepare(spark), work_dir(spark, "staging"))
    staged = csv_stage(spark, d)
    wh.replace_staging(staged, "dice_com_jobs")
    return wh.replace_staging(staged, "dice_com_jobs")


def provider_scoped_anti_join(spark, d):
    """Staged CSV rows whose URL is not stored as a job-board remote id."""
    staged = csv_stage(spark, d).select("record_id", "page_url")
    from jobstar.operators.keys import provider_scoped_anti_join as scoped
    return scoped(staged, _facts(spark, d), DICE, "page_url")


def sequential_ids(spark, d):
    """Dense ids for new job-board URLs after the greatest stored number, in URL order."""
    facts = _facts(spark, d)
    urls = csv_stage(spark, d).where(F.col("page_url").isNotNull()).select("page_url").distinct()
    new = keyops.new_rows_anti_join(urls, facts.where(F.col("provider_id") == DICE), "page_url", "remote_id_on_provider").rows
    start = prov.stored_dice_max(facts)
    from jobstar.operators.ids import dense_sequence
    numbered = dense_sequence(new, "page_url", start)
    return numbered.select("page_url", "n", F.concat(F.col("n").cast("string"), F.lit(prov.DICE_ID_SUFFIX)).alias("id"))


def dice_vacancies(spark, d):
    """Job-board rows as fact rows, numbered from 1 as if nothing were stored."""
    return prov.dice_vacancies(truncate_columns(spark, d).join(
        _t(spark, d, "dice_records").select("record_id", "file_name"), "record_id"))


def tags_bounded(spark, d):
    """New tags from CSV sector lists (first 60 tokens, trimmed, at most 50 characters)."""
    return dims.tags_bounded(truncate_columns(spark, d), _t(spark, d, "tags"))


def companies_distinct(spark, d, source: str = "dice"):
    """New companies from CSV organizations ('dice') or yearly-ad agencies ('jobtech')."""
    stored = _t(spark, d, "companies")
    if source == "jobtech":
        # Years load in order and a stored company keeps its name, so the earliest year names it.
        return dims.companies_distinct(json_paths_stage(spark, d), "agency_name", stored, rank_col="file_year")
    return dims.companies_distinct(truncate_columns(spark, d), "organization", stored)


def company_slug(spark, d):
    """Slug of every distinct company name found in the raw inputs of four providers."""
    names = (csv_stage(spark, d).select(F.col("organization").alias("name"))
             .unionByName(json_paths_stage(spark, d).select(F.col("agency_name").alias("name")))
             .unionByName(_github_staged(spark, d).select(F.col("company").alias("name")))
             .unionByName(_rss_staged(spark, d).select(F.col("company_name").alias("name")))
             .where(F.col("name").isNotNull()).distinct())
    return names.select("name", fx.company_slug(F.col("name")).alias("slug"))


# ---------------------------------------------------------------- yearly JSON ads

def json_paths_stage(spark, d):
    return jsonlines.json_paths_stage(_t(spark, d, "jobtech_lines"))


def json_auto_stage(spark, d):
    return jsonlines.json_auto_stage(_t(spark, d, "jobtech_lines").drop("file_year"))


def dated_path_scan(spark, d, run_date: dt.date | None = None):
    """Only the yearly file selected by the run date (default: the latest year's first day)."""
    path = f"{d.rstrip('/')}/jobtech_lines.parquet"
    if run_date is None:
        y = spark.read.parquet(path).agg(F.max("file_year")).first()[0]
        run_date = dt.date(int(y) if y is not None else 1970, 1, 1)
    return jsonlines.scan_run_date(prepare(spark), path, run_date)


def content_hash_id(spark, d):
    s = json_paths_stage(spark, d)
    return s.select("line_id", fx.content_hash_id(F.col("agency_name"), F.col("job_title"), F.col("job_description"),
                                                  F.col("published_at")).alias("content_hash"))


def composite_slug(spark, d):
    s = json_paths_stage(spark, d)
    return s.select("line_id", fx.composite_slug(F.col("agency_name"), F.col("job_title"), F.col("published_at")).alias("remote_id"))


def jobtech_vacancies(spark, d):
    return prov.jobtech_vacancies(json_paths_stage(spark, d))


# ---------------------------------------------------------------- paged APIs

def page_cutoff(spark, d):
    """Kept pages of both APIs with their posting counts."""
    g = pages.kept_github_pages(_t(spark, d, "github_pages")).select(F.lit("github_pages").alias("source"), "fetch_id", "items")
    l = pages.kept_landing_pages(_t(spark, d, "landing_pages")).select(F.lit("landing_pages").alias("source"), "fetch_id", "items")
    return g.unionByName(l).select("source", "fetch_id", F.col("items").cast("int"))


GITHUB_STAGE_COLUMNS = ["search", "run_date", "id", "type", "url", "created_at", "company", "company_url", "location",
                        "title", "description", "how_to_apply", "company_logo"]


def _github_staged(spark, d):
    return pages.github_stage(pages.kept_github_pages(_t(spark, d, "github_pages")))


def github_stage(spark, d):
    return _github_staged(spark, d).select(*GITHUB_STAGE_COLUMNS)


def ctime_timestamp_job(spark, d):
    """Distinct API creation-time texts and their timestamps."""
    p = pages.github_postings(_t(spark, d, "github_pages"))
    return (p.where(F.col("created_at").isNotNull()).select(F.col("created_at").alias("created_text")).distinct()
            .select("created_text", ctime_timestamp(F.col("created_text")).alias("created")))


def unicode_scrub(spark, d):
    p = pages.github_postings(_t(spark, d, "github_pages"))
    return (p.where(F.col("title").isNotNull()).select("title").distinct()
            .select("title", fx.unicode_scrub(F.col("title")).alias("scrubbed")))


def company_group_max(spark, d):
    return dims.company_group_max(_github_staged(spark, d), "company")


def representative_join_back(spark, d):
    return dims.representative_names(_github_staged(spark, d), "company")


def companies_representative(spark, d, source: str = "github"):
    if source == "feed":
        return dims.companies_representative(_rss_staged(spark, d), "company_name", _t(spark, d, "companies"))
    return dims.companies_representative(_github_staged(spark, d), "company", _t(spark, d, "companies"),
                                         url_col="company_url")


def github_vacancies(spark, d):
    return prov.github_vacancies(_github_staged(spark, d))


LANDING_STAGE_COLUMNS = ["market", "run_date", "id", "city", "company_id", "country_code", "country_name", "currency_code",
                         "expires_at", "main_requirements", "nice_to_have", "perks", "referral_value", "relocation_paid",
                         "role_description", "title", "created_at", "updated_at", "published_at", "type", "remote",
                         "tags", "url", "gross_salary_low", "gross_salary_high"]


def _landing_staged(spark, d):
    return pages.landing_stage(pages.kept_landing_pages(_t(spark, d, "landing_pages")))


def landing_stage(spark, d):
    return _landing_staged(spark, d).select(*LANDING_STAGE_COLUMNS)


def landing_vacancies(spark, d):
    return prov.landing_vacancies(_landing_staged(spark, d))


def tags_unnested(spark, d, source: str = "landing"):
    staged = _rss_staged(spark, d) if source == "feed" else _landing_staged(spark, d)
    return dims.tags_unnested(staged, _t(spark, d, "tags"))


def relocation_postings_by_country(spark, d):
    staged = _landing_staged(spark, d)
    return analytics.relocation_postings_by_country(prov.landing_vacancies(staged), staged)


def insert_if_absent(spark, d):
    """Keyed insert of the offset-API batch: stored rows win, then the batch's first row."""
    wh = open_warehouse(spark, d, "insert-if-absent")
    batch = prov.landing_fact_rows(_landing_staged(spark, d))
    order = prov.order_columns(batch)
    stored = wh.facts().select("id", F.col("title").alias("stored_title"), F.lit(True).alias("_stored"))
    from jobstar.operators.keys import first_per_key
    first = first_per_key(batch.where(F.col("id").isNotNull()), ["id"], order)
    was_stored = F.col("_stored").isNotNull()
    view = (first.select("id", "title").join(stored, "id", "left")
            .select("id", was_stored.alias("was_stored"),
                    F.when(was_stored, F.col("stored_title")).otherwise(F.col("title")).alias("title")))
    view = wh.stage(view, "insert_if_absent_view")
    wh.insert_facts_if_absent(batch.select(*FACT_COLUMNS, *order), order)
    return view


# ---------------------------------------------------------------- RSS feed

def _rss_staged(spark, d):
    return feeds.rss_stage(_t(spark, d, "rss_feeds"))


def rss_stage(spark, d):
    return _rss_staged(spark, d).select("fetch_id", "run_date", "id", "remote_url", "location", "company_name",
                                        "title", "description", "tags", "published_at")


def feed_timestamp_job(spark, d):
    items = feeds.feed_items(_t(spark, d, "rss_feeds"))
    return (items.where(F.col("pub_text").isNotNull()).select("pub_text").distinct()
            .select("pub_text", feed_timestamp(F.col("pub_text")).alias("published_at")))


def stackoverflow_vacancies(spark, d):
    return prov.stackoverflow_vacancies(_rss_staged(spark, d))


def new_rows_anti_join(spark, d):
    """Feed postings whose id is not yet stored; NULL ids are dropped."""
    from jobstar.operators.keys import new_rows_anti_join as anti
    batch = stackoverflow_vacancies(spark, d)
    res = anti(batch, _facts(spark, d), "id")
    return res.rows.select("id", "remote_id_on_provider", "title", "published_at")


# ---------------------------------------------------------------- crawled HTML

def raw_snapshot_latest(spark, d):
    """Newest crawl per startup page, written as a table and read back."""
    wh = Warehouse(prepare(spark), work_dir(spark, "snapshots"))
    latest = loads.latest_snapshots(_t(spark, d, "angel_snapshots"))
    return wh.replace_staging(latest, "angel_snapshots_latest").select("doc_key", "snapshot_id", "fetched_at", "html")


def _extracted(spark, d):
    return html.extract_fragments(_t(spark, d, "angel_snapshots"))


def html_company_extract(spark, d):
    return html.html_company_extract(_extracted(spark, d))


def html_listing_extract(spark, d):
    return html.html_listing_extract(_extracted(spark, d))


def url_segment_ids(spark, d):
    ex = _extracted(spark, d)
    urls = (html.html_listing_extract(ex).select(F.col("job_url").alias("url"))
            .unionByName(html.html_company_extract(ex).select(F.col("remote_url").alias("url")))
            .where(F.col("url").isNotNull()).distinct())
    return urls.select("url", fx.url_last_segment(F.col("url")).alias("last_segment"),
                       fx.url_second_last_segment(F.col("url")).alias("second_last_segment"))


def dot_tags_normalise(spark, d):
    l = html.html_listing_extract(_extracted(spark, d))
    return (l.where(F.col("tag_text").isNotNull()).select("tag_text").distinct()
            .select("tag_text", fx.dot_tags_normalise(F.col("tag_text")).alias("tags")))


def salary_range(spark, d):
    l = html.html_listing_extract(_extracted(spark, d))
    texts = l.where(F.col("pay_text").isNotNull()).select("pay_text").distinct()
    salary_text, equity_text = split_pay_text(F.col("pay_text"))
    t = texts.select("pay_text", salary_text.alias("salary_text"), equity_text.alias("equity_text"))
    low, high = salary_bounds(F.col("salary_text"))
    return t.select("pay_text", "salary_text", "equity_text", low.alias("salary"), high.alias("salary_max"))


def companies_from_html(spark, d):
    _, companies, _ = loads.angel_inputs(_t(spark, d, "angel_snapshots"))
    return dims.companies_from_html(companies, _t(spark, d, "companies"))


def tags_from_html(spark, d):
    _, _, listings = loads.angel_inputs(_t(spark, d, "angel_snapshots"))
    return dims.tags_from_dot_text(listings.where("complete"), _t(spark, d, "tags"))


def angel_vacancies(spark, d, run_ts: dt.datetime | None = None):
    snaps = _t(spark, d, "angel_snapshots")
    run_ts = run_ts or latest_crawl_time(snaps)
    _, _, listings = loads.angel_inputs(snaps)
    return prov.angel_vacancies(listings.where("complete"), run_ts)


# ---------------------------------------------------------------- loads

def load_dice(spark, d, budget: int = csv_records.DEFAULT_REJECT_BUDGET):
    wh = open_warehouse(spark, d, "load-dice")
    return loads.load_dice(wh, _t(spark, d, "dice_records"), budget).rows


def load_jobtech(spark, d, years=None):
    wh = open_warehouse(spark, d, "load-jobtech")
    return loads.load_jobtech(wh, _t(spark, d, "jobtech_lines"), years).rows


def yearly_backfill(spark, d, first_year: int | None = None, last_year: int | None = None):
    """Load a range of file years at once (default: every year present)."""
    lines_path = f"{d.rstrip('/')}/jobtech_lines.parquet"
    if first_year is None or last_year is None:
        r = spark.read.parquet(lines_path).agg(F.min("file_year"), F.max("file_year")).first()
        first_year = first_year if first_year is not None else r[0]
        last_year = last_year if last_year is not None else r[1]
    wh = open_warehouse(spark, d, "yearly-backfill")
    lines = jsonlines.scan_years(prepare(spark), lines_path, range(int(first_year), int(last_year) + 1))
    return loads.load_jobtech(wh, lines, None).rows


def load_github(spark, d):
    wh = open_warehouse(spark, d, "load-github")
    return loads.load_github(wh, _t(spark, d, "github_pages")).rows


def load_landing(spark, d):
    wh = open_warehouse(spark, d, "load-landing")
    return loads.load_landing(wh, _t(spark, d, "landing_pages")).rows


def load_stackoverflow(spark, d):
    wh = open_warehouse(spark, d, "load-feed")
    return loads.load_stackoverflow(wh, _t(spark, d, "rss_feeds")).rows


def load_angel(spark, d, run_ts: dt.datetime | None = None):
    snaps = _t(spark, d, "angel_snapshots")
    wh = open_warehouse(spark, d, "load-angel")
    return loads.load_angel(wh, snaps, run_ts or latest_crawl_time(snaps)).rows


def load_steps(spark, d, run_ts=None):
    """The six loads by name, in the order in which they run."""
    snaps = _t(spark, d, "angel_snapshots")
    return {
        "load_dice": lambda wh: loads.load_dice(wh, _t(spark, d, "dice_records")),
        "load_jobtech": lambda wh: loads.load_jobtech(wh, _t(spark, d, "jobtech_lines")),
        "load_github": lambda wh: loads.load_github(wh, _t(spark, d, "github_pages")),
        "load_landing": lambda wh: loads.load_landing(wh, _t(spark, d, "landing_pages")),
        "load_stackoverflow": lambda wh: loads.load_stackoverflow(wh, _t(spark, d, "rss_feeds")),
        "load_angel": lambda wh: loads.load_angel(wh, snaps, run_ts or latest_crawl_time(snaps)),
    }


def load_all(wh: Warehouse, spark, d, run_ts=None):
    """All six loads in order on one warehouse; each sees the rows before it."""
    for load in load_steps(spark, d, run_ts).values():
        load(wh)
    return wh


def load_report(spark, d, run_ts: dt.datetime | None = None):
    """What each of the six loads added per table and set aside per reason."""
    run_ts = run_ts or latest_crawl_time(_t(spark, d, "angel_snapshots"))
    return loads.run_reported(open_warehouse(spark, d, "load-report"), load_steps(spark, d, run_ts), run_ts)


def repair_publication_times(spark, d):
    """The whole fact after publication times stored as expiry dates were put right."""
    wh = open_warehouse(spark, d, "repair-times")
    wh.replace_facts(upkeep.repair_publication_times(wh.facts()))
    return wh.facts()


def load_landing_companies(spark, d):
    """Add the offset API's companies to the company dimension; returns the added rows."""
    wh = open_warehouse(spark, d, "landing-companies")
    new = wh.stage(upkeep.new_landing_companies(_t(spark, d, "landing_companies"), wh.companies()), "landing_companies")
    wh.append_companies(new)
    return new


def _load_daily_sources(wh: Warehouse, spark, d) -> None:
    steps = load_steps(spark, d)
    for name in ("load_github", "load_landing", "load_stackoverflow"):
        steps[name](wh)


def _stale(wh: Warehouse, spark, d) -> DataFrame:
    landed = [_t(spark, d, name) for name in ("github_pages", "landing_pages", "rss_feeds")]
    runs = [t.select("run_date") for t in landed]
    latest = runs[0].unionByName(runs[1]).unionByName(runs[2]).agg(F.max("run_date")).first()[0]
    return upkeep.stale_postings(wh.facts(), upkeep.last_listings(*landed), latest)


def stale_postings(spark, d):
    """Postings that expired before the latest run and were not listed again, after loading what was landed."""
    wh = open_warehouse(spark, d, "stale-postings")
    _load_daily_sources(wh, spark, d)
    return _stale(wh, spark, d)


def search_index_changes(spark, d):
    """What the daily loads change in a search index that holds the stored postings.

    Only postings with a publication time have a document, and stale postings lose theirs.
    """
    wh = open_warehouse(spark, d, "search-index")
    dated = lambda facts: export.search_documents(facts.where("published_at is not null"), wh.companies())
    search_index.update_index(wh, dated(wh.facts()))
    _load_daily_sources(wh, spark, d)
    wh.append_companies(wh.stage(upkeep.new_landing_companies(_t(spark, d, "landing_companies"), wh.companies()), "landing_companies"))
    return search_index.update_index(wh, dated(wh.facts().join(_stale(wh, spark, d).select("id"), "id", "left_anti")))


def normalise_locations(spark, d):
    """City and country of every stored posting, as far as its location names known places."""
    api = _landing_staged(spark, d).select("city", "country_name", "country_code").where(
        " and ".join(f"{c} is not null and btrim({c}) != ''" for c in ("city", "country_name", "country_code")))
    ads = json_paths_stage(spark, d).where("address = 'Sverige' and btrim(city) != ''").select("city", F.lit("SE").alias("code"))
    cities = api.select("city", F.col("country_code").alias("code")).unionByName(ads)
    countries = api.select(F.col("country_name").alias("country"), F.col("country_code").alias("code"))
    return places.resolve_locations(_facts(spark, d).select("id", "location"), cities, countries).select("id", "location", "city", "country_code")


def posting_history(spark, d):
    """Every version of each API and feed posting, with the days on which it was listed."""
    return history.posting_history([prov.github_fact_rows(_github_staged(spark, d)), prov.landing_fact_rows(_landing_staged(spark, d)),
                                    prov.feed_fact_rows(_rss_staged(spark, d))])


def source_activity(spark, d):
    """Runs, listed postings and new postings of each daily source, day by day."""
    landed = {name: _t(spark, d, name) for name in ("github_pages", "landing_pages", "rss_feeds")}
    run = lambda provider: [F.lit(provider).alias("provider_id"), F.col("run_date").cast("date").alias("run_date")]
    runs = (landed["github_pages"].select("search", "run_date").distinct().select(*run(GITHUB))
            .unionByName(landed["landing_pages"].select("market", "run_date").distinct().select(*run(LANDING)))
            .unionByName(landed["rss_feeds"].select(*run(FEED))))
    return history.source_activity(runs, upkeep.listings(*landed.values()))


def star_init(spark, d):
    """Replace the three tables of a warehouse with empty ones and describe them."""
    return open_warehouse(spark, d, "star-init").init_empty().describe()


def provider_union(spark, d, run_ts: dt.datetime | None = None):
    """The whole fact after all six loads."""
    wh = load_all(open_warehouse(spark, d, "all-providers"), spark, d, run_ts)
    return wh.facts()


def dimension_append(spark, d):
    wh = open_warehouse(spark, d, "dimension-append")
    staged = csv_records.truncate_columns(csv_stage(spark, d))
    wh.append_companies(dims.companies_distinct(staged, "organization", wh.companies()))
    return wh.companies()


def dimension_reload(spark, d):
    wh = open_warehouse(spark, d, "dimension-reload")
    staged = csv_records.truncate_columns(csv_stage(spark, d))
    return wh.reload_companies(lambda companies: dims.companies_distinct(staged, "organization", companies))


def fact_append(spark, d):
    wh = open_warehouse(spark, d, "fact-append")
    loads.load_dice(wh, _t(spark, d, "dice_records"), gates=False)
    return wh.facts()


# ---------------------------------------------------------------- checks

PROVIDER_FILTER_SQL = "select * from job_vacancies where provider_id = 'dice_com'"


def provider_filter(spark, d, provider: str = DICE):
    return _facts(spark, d).where(F.col("provider_id") == provider)


def row_count_gate(spark, d):
    checks = warehouse_checks(_facts(spark, d), _t(spark, d, "companies"), _t(spark, d, "tags"))
    return gate(row_counts(checks))


def constraint_audit(spark, d):
    return audit_constraints(_facts(spark, d), _t(spark, d, "companies"), _t(spark, d, "tags"))


# ---------------------------------------------------------------- export

def published_on_day(spark, d, day: dt.date | None = None):
    facts = _facts(spark, d)
    day = day or latest_publication_day(facts)
    return export.published_on_day(facts, day).select("id", "provider_id", "published_at")


def vacancy_company_join(spark, d):
    return export.vacancy_company_join(_facts(spark, d), _t(spark, d, "companies")).select(
        "id", "company_id", *export.CHILD_COLUMNS)


def daily_search_documents(spark, d, day: dt.date | None = None):
    facts = _facts(spark, d)
    day = day or latest_publication_day(facts)
    return export.daily_search_documents(facts, _t(spark, d, "companies"), day)


def search_export(spark, d, first_day: dt.date | None = None, last_day: dt.date | None = None):
    """Export a range of days (default: the last seven publication days) as JSON Lines."""
    facts = _facts(spark, d)
    last_day = last_day or latest_publication_day(facts)
    first_day = first_day or (last_day - dt.timedelta(days=6))
    out = work_dir(spark, "search-export")
    return export.export_documents(facts, _t(spark, d, "companies"), first_day, last_day, out)


# ---------------------------------------------------------------- analytics

def postings_by_skill(spark, d, skill: str | None = None):
    facts = _facts(spark, d)
    if skill is None:
        top = analytics.skill_posting_counts(facts).orderBy(F.desc("postings"), "skill").first()
        skill = top["skill"] if top else ""
    return analytics.postings_by_skill(facts, skill)


def postings_by_company(spark, d, name: str | None = None):
    facts = _facts(spark, d)
    if name is None:
        top = (facts.where(F.col("company_name").isNotNull()).groupBy("company_name").count()
               .orderBy(F.desc("count"), "company_name").first())
        name = top["company_name"] if top else ""
    return analytics.postings_by_company(facts, name)


def skill_posting_counts(spark, d):
    return analytics.skill_posting_counts(_facts(spark, d))


def top_skills_by_provider_month(spark, d, k: int = 10):
    return analytics.top_skills_by_provider_month(_facts(spark, d), k)


def company_posting_counts(spark, d):
    return analytics.company_posting_counts(_facts(spark, d))


def daily_postings_by_provider(spark, d):
    return analytics.daily_postings_by_provider(_facts(spark, d))


def salary_by_skill(spark, d):
    return analytics.salary_by_skill(_facts(spark, d))


def skill_cooccurrence(spark, d):
    return analytics.skill_cooccurrence(_facts(spark, d))


def cross_provider_duplicates(spark, d):
    return analytics.cross_provider_duplicates(_facts(spark, d))


def expiring_postings(spark, d, day: dt.date | None = None, days: int = 30):
    facts = _facts(spark, d)
    return analytics.expiring_postings(facts, day or latest_publication_day(facts), days)


def orphan_company_keys(spark, d):
    return analytics.orphan_company_keys(_facts(spark, d), _t(spark, d, "companies"))


def approx_distinct_companies(spark, d):
    return analytics.approx_distinct_companies(_facts(spark, d))


def salary_quantiles(spark, d):
    return analytics.salary_quantiles(_facts(spark, d))


# ---------------------------------------------------------------- graphs

def company_entity_resolution(spark, d):
    from jobstar.plans import graphs
    return graphs.company_entity_resolution(_facts(spark, d), _t(spark, d, "companies"))


def duplicate_posting_clusters(spark, d):
    from jobstar.plans import graphs
    return graphs.duplicate_posting_clusters(_facts(spark, d))


def skill_rank(spark, d):
    from jobstar.plans import graphs
    return graphs.skill_rank(_facts(spark, d))


# ---------------------------------------------------------------- models

def relocation_classifier(spark, d):
    """Relocation scores of held-out offset-API postings."""
    from jobstar.plans import models
    staged = _landing_staged(spark, d)
    return models.relocation_classifier(prov.landing_vacancies(staged), staged)


def salary_estimator(spark, d):
    """Predicted lower salary bounds of held-out offset-API postings."""
    from jobstar.plans import models
    return models.salary_estimator(_landing_staged(spark, d))


def skill_suggestion(spark, d, k: int = 3):
    """Suggested skills for postings without tags.

    Postings are the stored fact plus the new postings of the yearly ads and of the
    paged API (neither source carries tags).  Tagged postings of every provider are
    the training data.
    """
    from jobstar.plans import models
    facts = _facts(spark, d).select("id", "title", "tags")
    extra = (prov.jobtech_vacancies(json_paths_stage(spark, d)).select("id", "title", "tags")
             .unionByName(prov.github_vacancies(_github_staged(spark, d)).select("id", "title", "tags")))
    pool = facts.unionByName(keyops.new_rows_anti_join(extra, facts, "id").rows)
    has_tags = F.size(fx.skills_of(F.col("tags"))) > 0
    return models.skill_suggestion(pool.where(has_tags), pool.where(~has_tags), k)


def near_duplicate_descriptions(spark, d):
    """Pairs of yearly ad lines whose descriptions are nearly the same text."""
    from jobstar.plans import similarity
    lines = json_paths_stage(spark, d).select("line_id", "job_description")
    pairs = similarity.near_duplicates(lines, "line_id", "job_description")
    return pairs.select(F.col("id_a").alias("line_id_a"), F.col("id_b").alias("line_id_b"), "similarity")


# ---------------------------------------------------------------- column rules, shown over the inputs

def namespaced_hash_id(spark, d):
    """Fact id of every distinct feed guid: md5 of the guid and the provider suffix."""
    items = feeds.feed_items(_t(spark, d, "rss_feeds")).where(F.col("id").isNotNull()).select("id").distinct()
    return items.select(F.col("id").alias("guid"), fx.namespaced_hash_id(F.col("id")).alias("id"))


def iso_timestamp(spark, d):
    """Offset-API creation, update and publication texts read as wall times (zone dropped)."""
    from jobstar.functions.timestamps import iso_wall_timestamp
    p = pages.landing_postings(_t(spark, d, "landing_pages"))
    texts = (p.select(F.col("created_at").alias("text")).unionByName(p.select(F.col("updated_at").alias("text")))
             .unionByName(p.select(F.col("published_at").alias("text"))).where(F.col("text").isNotNull()).distinct())
    return texts.select("text", iso_wall_timestamp(F.col("text")).alias("timestamp"))


def bounded_token_expand(spark, d):
    """The first 60 comma tokens of every staged CSV sector list, with their position from 1."""
    staged = truncate_columns(spark, d).where(F.col("sector").isNotNull())
    tokens = F.slice(F.split(F.col("sector"), ",", -1), 1, dims.BOUNDED_TAG_TOKENS)
    return (staged.select("record_id", F.posexplode(tokens).alias("pos", "token"))
            .select("record_id", (F.col("pos") + 1).alias("position"), "token"))


def lateral_tag_unnest(spark, d):
    """Every comma token of the staged offset-API tag lists; NULL or '' lists give none."""
    staged = _landing_staged(spark, d)
    rows = staged.where(F.col("tags").isNotNull() & (F.col("tags") != ""))
    return (rows.select(F.col("market"), F.col("run_date"), F.col("id"),
                        F.posexplode(F.split(F.col("tags"), ",", -1)).alias("pos", "tag"))
            .select("market", "run_date", "id", (F.col("pos") + 1).alias("position"), "tag"))


def tag_length_filter(spark, d):
    """Every distinct tag token of the offset API and the feed, flagged kept when at most 50 characters."""
    toks = (lateral_tag_unnest(spark, d).select("tag")
            .unionByName(_rss_staged(spark, d).where(F.col("tags").isNotNull() & (F.col("tags") != ""))
                         .select(F.explode(F.split(F.col("tags"), ",", -1)).alias("tag")))
            .distinct())
    return toks.select("tag", F.length("tag").alias("characters"), (F.length("tag") <= dims.TAG_MAX_CHARS).alias("kept"))


def boolean_flags(spark, d):
    """Raw relocation and remote flags of offset-API postings next to their stored 0/1 values."""
    p = pages.landing_postings(pages.kept_landing_pages(_t(spark, d, "landing_pages")))
    return (p.select("fetch_id", "position", "id", F.col("relocation_paid").alias("relocation_paid_raw"),
                     F.col("remote").alias("remote_raw"))
            .select("fetch_id", "position", "id", "relocation_paid_raw", "remote_raw",
                    F.when(F.col("relocation_paid_raw"), 1).otherwise(0).alias("relocation_paid"),
                    F.when(F.col("remote_raw"), 1).otherwise(0).alias("remote")))


def compose_text(spark, d):
    """Composed location and description of staged offset-API postings (NULL when any part is)."""
    staged = _landing_staged(spark, d)
    rows = prov.landing_fact_rows(staged)
    return rows.select("id", "location", "description", *prov.order_columns(rows)).drop(*prov.order_columns(rows))


def date_to_timestamp(spark, d):
    """Yearly-ad publication and deadline dates at midnight, per line."""
    from jobstar.functions.timestamps import date_to_timestamp as at_midnight
    s = json_paths_stage(spark, d)
    return s.select("line_id", at_midnight(F.col("published_at")).alias("published_at"),
                    at_midnight(F.col("expires_at")).alias("expires_at"))

"""Mapping of each provider's staged rows to the 17 fact columns.

Each ``*_fact_rows`` function returns fact-shaped rows plus the ordering columns
that decide which row wins a repeated id (``_o1``, ``_o2``, ...).  The
``*_vacancies`` functions keep one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.functions.salary import salary_bounds, split_pay_text
from jobstar.functions.text import (
    company_slug,
    compose_text,
    composite_slug,
    content_hash_id,
    dot_tags_normalise,
    namespaced_hash_id,
    url_last_segment,
)
from jobstar.functions.timestamps import date_to_timestamp
from jobstar.operators.ids import dense_sequence
from jobstar.operators.keys import first_per_key
from jobstar.schemas import ANGEL, DICE, FACT_COLUMNS, FACT_SCHEMA, FEED, GITHUB, JOBTECH, LANDING

# Frequency stored for the offset API's yearly gross salaries (spelling as stored).
LANDING_SALARY_FREQUENCY = "anually"
DICE_ID_SUFFIX = "-dice_com"


def _fact(df: DataFrame, order: list[str], **cols) -> DataFrame:
    exprs = []
    for f in FACT_SCHEMA.fields:
        c = cols.get(f.name)
        exprs.append((c if c is not None else F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*exprs, *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)])


def order_columns(df: DataFrame) -> list[str]:
    return sorted([c for c in df.columns if c.startswith("_o")], key=lambda c: int(c[2:]))


def one_per_id(rows: DataFrame) -> DataFrame:
    """Keep the first row per id by the ordering columns; drop them."""
    order = order_columns(rows)
    return first_per_key(rows.where(F.col("id").isNotNull()), ["id"], order).select(*FACT_COLUMNS)


# -- job-board CSV -------------------------------------------------------------

def dice_candidates(staged: DataFrame) -> DataFrame:
    """One staged row per non-null page_url, the first by (file_name, record_id)."""
    rows = staged.where(F.col("page_url").isNotNull())
    return first_per_key(rows, ["page_url"], ["file_name", "record_id"])


def stored_dice_max(facts: DataFrame) -> int:
    """Greatest n among stored ids '<n>-dice_com' (digits only) of any provider, 0 when none."""
    n = F.regexp_extract(F.col("id"), "^([0-9]+)" + DICE_ID_SUFFIX + "$", 1)
    row = facts.select(F.when(n != "", n.cast("decimal(38,0)")).alias("n")).agg(F.max("n").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def dice_fact_rows(candidates: DataFrame, start_after: int = 0) -> DataFrame:
    """Number candidate URLs after ``start_after`` in binary URL order and map them."""
    # Only the URLs are sorted and numbered; the rows with their long texts join once.
    numbered = candidates.join(dense_sequence(candidates.select("page_url"), "page_url", start_after), "page_url")
    return _fact(
        numbered, ["n"],
        id=F.concat(F.col("n").cast("string"), F.lit(DICE_ID_SUFFIX)),
        provider_id=F.lit(DICE),
        remote_id_on_provider=F.col("page_url"),
        remote_url=F.col("page_url"),
        location=F.col("location"),
        company_id=company_slug(F.col("organization")),
        company_name=F.col("organization"),
        title=F.col("job_title"),
        description=F.col("job_description"),
        tags=F.col("sector"),
        has_relocation_package=F.lit(0),
        published_at=date_to_timestamp(F.col("date_added")),
    )


def dice_vacancies(staged: DataFrame, start_after: int = 0) -> DataFrame:
    return one_per_id(dice_fact_rows(dice_candidates(staged), start_after))


# -- yearly JSON ads ---------------------------------------------------------------

def jobtech_fact_rows(staged: DataFrame) -> DataFrame:
    """Map staged ads with a publication date; order (file_year, line_id)."""
    rows = staged.where(F.col("published_at").isNotNull())
    return _fact(
        rows, ["file_year", "line_id"],
        id=content_hash_id(F.col("agency_name"), F.col("job_title"), F.col("job_description"), F.col("published_at")),
        provider_id=F.lit(JOBTECH),
        remote_id_on_provider=composite_slug(F.col("agency_name"), F.col("job_title"), F.col("published_at")),
        location=F.col("city"),
        company_id=company_slug(F.col("agency_name")),
        company_name=F.col("agency_name"),
        title=F.col("job_title"),
        description=F.col("job_description"),
        has_relocation_package=F.lit(0),
        expires_at=date_to_timestamp(F.col("expires_at")),
        published_at=date_to_timestamp(F.col("published_at")),
    )


def jobtech_vacancies(staged: DataFrame) -> DataFrame:
    return one_per_id(jobtech_fact_rows(staged))


# -- paged jobs API ------------------------------------------------------------------

def github_fact_rows(staged: DataFrame) -> DataFrame:
    """Map staged postings; order (run_date, search, page, position)."""
    return _fact(
        staged, ["run_date", "search", "page", "position"],
        id=F.col("id"),
        provider_id=F.lit(GITHUB),
        remote_id_on_provider=F.col("id"),
        remote_url=F.col("url"),
        location=F.col("location"),
        company_id=company_slug(F.col("company")),
        company_name=F.col("company"),
        title=F.col("title"),
        description=compose_text(F.col("description"), "\n", F.col("how_to_apply")),
        has_relocation_package=F.lit(0),
        published_at=F.col("created_at"),
    )


def github_vacancies(staged: DataFrame) -> DataFrame:
    return one_per_id(github_fact_rows(staged))


# -- offset-paged jobs API -----------------------------------------------------------

def landing_fact_rows(staged: DataFrame) -> DataFrame:
    """Map staged postings; order (run_date, market, page_offset, position)."""
    blank = "\n\n"
    return _fact(
        staged, ["run_date", "market", "page_offset", "position"],
        id=F.col("id").cast("string"),
        provider_id=F.lit(LANDING),
        remote_id_on_provider=F.col("id").cast("string"),
        remote_url=F.col("url"),
        location=compose_text(F.col("city"), ", ", F.col("country_name")),
        currency_code=F.col("currency_code"),
        company_id=F.col("company_id").cast("string"),
        title=F.col("title"),
        description=compose_text("Type: ", F.col("type"), blank, F.col("role_description"), blank,
                                 F.col("main_requirements"), blank, F.col("nice_to_have"), blank, F.col("perks")),
        tags=F.col("tags"),
        salary=F.col("gross_salary_low"),
        salary_max=F.col("gross_salary_high"),
        salary_frequency=F.lit(LANDING_SALARY_FREQUENCY),
        has_relocation_package=F.col("relocation_paid"),
        expires_at=date_to_timestamp(F.col("expires_at")),
        published_at=F.col("created_at"),
    )


def landing_vacancies(staged: DataFrame) -> DataFrame:
    return one_per_id(landing_fact_rows(staged))


# -- RSS feed --------------------------------------------------------------------------

def feed_fact_rows(staged: DataFrame) -> DataFrame:
    """Map staged feed items; order (run_date, feed, fetch, position), so of two fetches on a day the earlier one wins."""
    return _fact(
        staged, ["run_date", "feed", "fetch_id", "position"],
        id=namespaced_hash_id(F.col("id")),
        provider_id=F.lit(FEED),
        remote_id_on_provider=F.col("id"),
        remote_url=F.col("remote_url"),
        location=F.col("location"),
        company_id=company_slug(F.col("company_name")),
        company_name=F.col("company_name"),
        title=F.col("title"),
        description=F.col("description"),
        tags=F.col("tags"),
        has_relocation_package=F.lit(0),
        published_at=F.col("published_at"),
    )


def stackoverflow_vacancies(staged: DataFrame) -> DataFrame:
    return one_per_id(feed_fact_rows(staged))


# -- crawled HTML --------------------------------------------------------------------------

def angel_listings(listings: DataFrame, companies_extracted: DataFrame) -> DataFrame:
    """Listings joined to their document's company link, flagged complete or not.

    A listing is complete when it has a title link, tag text and pay text and its
    document has a company link.
    """
    comp = companies_extracted.select("snapshot_id", "doc_key", "company_id", F.col("name").alias("company_name"),
                                      F.col("remote_url").alias("company_url"), F.lit(True).alias("_has_company"))
    joined = listings.join(comp, "snapshot_id", "left")
    complete = (F.col("title").isNotNull() & F.col("tag_text").isNotNull() & F.col("pay_text").isNotNull()
                & F.col("_has_company").isNotNull())
    return joined.withColumn("complete", complete).drop("_has_company")


def angel_fact_rows(complete_listings: DataFrame, run_ts) -> DataFrame:
    """Map complete listings; order (doc_key, position)."""
    salary_text, _ = split_pay_text(F.col("pay_text"))
    low, high = salary_bounds(salary_text)
    ts = F.lit(run_ts).cast("timestamp_ntz") if not hasattr(run_ts, "_jc") else run_ts.cast("timestamp_ntz")
    return _fact(
        complete_listings, ["doc_key", "position"],
        id=url_last_segment(F.col("job_url")),
        provider_id=F.lit(ANGEL),
        remote_id_on_provider=url_last_segment(F.col("job_url")),
        remote_url=F.col("job_url"),
        location=F.col("location"),
        company_id=F.col("company_id"),
        company_name=F.col("company_name"),
        title=F.col("title"),
        description=F.lit(""),
        tags=dot_tags_normalise(F.col("tag_text")),
        salary=low,
        salary_max=high,
        has_relocation_package=F.lit(1),
        published_at=ts,
    )


def angel_vacancies(complete_listings: DataFrame, run_ts) -> DataFrame:
    return one_per_id(angel_fact_rows(complete_listings, run_ts))



# ---------------------------------------------------------------- expected results as DuckDB SQL

def _jobtech_staged_sql() -> str:
    from jobstar.sources.jsonlines import JSON_PATHS_STAGE_SQL
    return JSON_PATHS_STAGE_SQL


def _hash_sql() -> str:
    return ("md5(coalesce(agency_name, 'agency') || coalesce(job_title, 'title') || coalesce(job_description, 'job_desc')"
            " || strftime(published_at, '%Y-%m-%d'))")


def _jobtech_sql() -> str:
    from jobstar.functions.text import slug_sql
    remote = slug_sql("agency_name || ' ' || job_title || ' ' || strftime(published_at, '%Y-%m-%d')")
    return f"""
with s as ({_jobtech_staged_sql()}),
m as (select {_hash_sql()} as id, {remote} as remote_id_on_provider, city as location,
             {slug_sql('agency_name')} as company_id, agency_name as company_name, job_title as title,
             job_description as description, cast(expires_at as timestamp) as expires_at,
             cast(published_at as timestamp) as published_at, file_year, line_id
      from s where published_at is not null),
r as (select *, row_number() over (partition by id order by file_year, line_id) as rn from m)
select id, 'jobtechdevse' as provider_id, remote_id_on_provider, cast(null as varchar) as remote_url, location,
       cast(null as varchar) as currency_code, company_id, company_name, title, description,
       cast(null as varchar) as tags, cast(null as decimal(18,2)) as salary, cast(null as decimal(18,2)) as salary_max,
       cast(null as varchar) as salary_frequency, 0 as has_relocation_package, expires_at, published_at
from r where rn = 1
"""


def _content_hash_sql() -> str:
    return f"with s as ({_jobtech_staged_sql()}) select line_id, {_hash_sql()} as content_hash from s"


def _composite_slug_sql() -> str:
    from jobstar.functions.text import slug_sql
    remote = slug_sql("agency_name || ' ' || job_title || ' ' || strftime(published_at, '%Y-%m-%d')")
    return f"with s as ({_jobtech_staged_sql()}) select line_id, {remote} as remote_id from s"


JOBTECH_VACANCIES_SQL = _jobtech_sql()
CONTENT_HASH_ID_SQL = _content_hash_sql()
COMPOSITE_SLUG_SQL = _composite_slug_sql()


def _github_vacancies_sql() -> str:
    from jobstar.functions.text import slug_sql
    from jobstar.sources.pages import GITHUB_STAGED_WITH_ORDER_SQL
    return f"""
with s as ({GITHUB_STAGED_WITH_ORDER_SQL}),
r as (select *, row_number() over (partition by id order by run_date, search, page, pos) as rn from s)
select id, 'github_jobs' as provider_id, id as remote_id_on_provider, url as remote_url, location,
       cast(null as varchar) as currency_code, {slug_sql('company')} as company_id, company as company_name, title,
       description || chr(10) || how_to_apply as description, cast(null as varchar) as tags,
       cast(null as decimal(18,2)) as salary, cast(null as decimal(18,2)) as salary_max,
       cast(null as varchar) as salary_frequency, 0 as has_relocation_package, cast(null as timestamp) as expires_at,
       created_at as published_at
from r where rn = 1
"""


def _company_group_max_sql() -> str:
    from jobstar.functions.text import slug_sql
    from jobstar.sources.pages import GITHUB_STAGED_WITH_ORDER_SQL
    return f"""
with s as ({GITHUB_STAGED_WITH_ORDER_SQL})
select {slug_sql('company')} as company_id, max(id) as max_id, max(company_url) as max_url
from s where company is not null group by 1
"""


GITHUB_VACANCIES_SQL = _github_vacancies_sql()
COMPANY_GROUP_MAX_SQL = _company_group_max_sql()


def _landing_vacancies_sql() -> str:
    from jobstar.sources.pages import LANDING_STAGED_WITH_ORDER_SQL
    blank = "chr(10) || chr(10)"
    return f"""
with s as ({LANDING_STAGED_WITH_ORDER_SQL}),
r as (select *, row_number() over (partition by id order by run_date, market, page_offset, pos) as rn from s)
select cast(id as varchar) as id, 'landing_jobs' as provider_id, cast(id as varchar) as remote_id_on_provider,
       url as remote_url, city || ', ' || country_name as location, currency_code,
       cast(company_id as varchar) as company_id, cast(null as varchar) as company_name, title,
       'Type: ' || type || {blank} || role_description || {blank} || main_requirements || {blank}
           || nice_to_have || {blank} || perks as description,
       tags, gross_salary_low as salary, gross_salary_high as salary_max, 'anually' as salary_frequency,
       relocation_paid as has_relocation_package, cast(expires_at as timestamp) as expires_at,
       created_at as published_at
from r where rn = 1
"""


LANDING_VACANCIES_SQL = _landing_vacancies_sql()


def _insert_if_absent_sql() -> str:
    return f"""
with v as ({LANDING_VACANCIES_SQL})
select v.id, jv.id is not null as was_stored, case when jv.id is not null then jv.title else v.title end as title
from v left join job_vacancies jv on jv.id = v.id
"""


INSERT_IF_ABSENT_SQL = _insert_if_absent_sql()

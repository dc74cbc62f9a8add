"""Landed pages of the two paged jobs APIs.

A run is one search (or market) on one day.  The API returns JSON arrays page by
page; a run stops at the first empty page or at the fetch cap.  Pages landed after
the stop are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.functions.text import tags_join, unicode_scrub
from jobstar.functions.timestamps import ctime_timestamp, iso_wall_timestamp
from jobstar.operators.keys import first_per_key
from jobstar.schemas import GITHUB_POSTING, LANDING_POSTING
from pyspark.sql import types as T

# Fetch caps: the paged API loop reads pages 1..11; the offset API offsets 0..550.
GITHUB_PAGE_CAP = 11
LANDING_OFFSET_CAP = 550

GITHUB_RUN = ["search", "run_date"]
LANDING_RUN = ["market", "run_date"]


def page_cutoff(pages: DataFrame, run_cols: list[str], page_col: str, cap: int, ended: DataFrame | None = None) -> DataFrame:
    """Keep pages before the first empty page of their run and within the cap.

    Adds ``items``, the number of postings on the page.  The first empty page of each run
    is a small table of its own, so page bodies don't move.  ``ended`` has the run and number
    of empty pages that landed before, where ``pages`` are not all pages of their runs.
    """
    counted = pages.withColumn("items", F.json_array_length("body")).where(F.col(page_col) <= cap)
    runs = [F.col(c).alias(f"_run{i}") for i, c in enumerate(run_cols)]
    empty = counted.where(F.col("items") == 0).select(*run_cols, page_col)
    if ended is not None:
        empty = empty.unionByName(ended)
    ends = empty.groupBy(*runs).agg(F.min(page_col).alias("_first_empty"))
    same_run = [F.col(c).eqNullSafe(F.col(f"_run{i}")) for i, c in enumerate(run_cols)]
    return (counted.join(F.broadcast(ends), same_run, "left").drop(*[f"_run{i}" for i in range(len(run_cols))])
            .where(F.col("_first_empty").isNull() | (F.col(page_col) < F.col("_first_empty")))
            .where(F.col("items") > 0)
            .drop("_first_empty"))


def _postings(pages: DataFrame, element) -> DataFrame:
    arr = F.from_json("body", T.ArrayType(element))
    return (pages.select("*", F.posexplode(arr).alias("position", "p"))
            .select(*[c for c in pages.columns if c != "body"], "position", "p.*"))


def github_postings(pages: DataFrame) -> DataFrame:
    """Every posting of the given pages, bound by key name, with its position (from 0)."""
    return _postings(pages, GITHUB_POSTING)


def github_stage(kept_pages: DataFrame, scrub: bool = True) -> DataFrame:
    """11-column staging, one row per (search, run_date, id), first by (page, position).

    All rows of a posting stand in one partition, so loads that keep one of them move few rows.
    ``created_at`` is parsed from the ctime form; titles and descriptions have code
    points at or above U+0800 replaced unless ``scrub`` is False.
    """
    p = github_postings(kept_pages)
    title = unicode_scrub(F.col("title")) if scrub else F.col("title")
    desc = unicode_scrub(F.col("description")) if scrub else F.col("description")
    staged = p.select(
        "search", "run_date", "page", "position", "id", "type", "url",
        ctime_timestamp(F.col("created_at")).alias("created_at"),
        "company", "company_url", "location", title.alias("title"), desc.alias("description"),
        "how_to_apply", "company_logo",
    )
    return first_per_key(staged.where(F.col("id").isNotNull()).repartition("id"), ["search", "run_date", "id"], ["page", "position"])


def landing_postings(pages: DataFrame) -> DataFrame:
    return _postings(pages, LANDING_POSTING)


def _flag(c):
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def landing_stage(kept_pages: DataFrame) -> DataFrame:
    """23-column staging, one row per (market, run_date, id), first by (page_offset, position)."""
    p = landing_postings(kept_pages)
    staged = p.select(
        "market", "run_date", "page_offset", "position", "id", "city", "company_id", "country_code",
        "country_name", "currency_code", F.col("expires_at").try_cast("date").alias("expires_at"),
        "main_requirements", "nice_to_have", "perks", "referral_value",
        _flag(F.col("relocation_paid")).alias("relocation_paid"), "role_description", "title",
        iso_wall_timestamp(F.col("created_at")).alias("created_at"),
        iso_wall_timestamp(F.col("updated_at")).alias("updated_at"),
        iso_wall_timestamp(F.col("published_at")).alias("published_at"),
        "type", _flag(F.col("remote")).alias("remote"), tags_join(F.col("tags")).alias("tags"), "url",
        "gross_salary_low", "gross_salary_high",
    )
    return first_per_key(staged.where(F.col("id").isNotNull()).repartition("id"), ["market", "run_date", "id"], ["page_offset", "position"])


def kept_github_pages(pages: DataFrame, cap: int = GITHUB_PAGE_CAP) -> DataFrame:
    return page_cutoff(pages, GITHUB_RUN, "page", cap)


def kept_landing_pages(pages: DataFrame, cap: int = LANDING_OFFSET_CAP) -> DataFrame:
    return page_cutoff(pages, LANDING_RUN, "page_offset", cap)


# ---------------------------------------------------------------- expected results as DuckDB SQL

PAGE_CUTOFF_SQL = f"""
with g as (select *, json_array_length(body) as items,
                  min(case when json_array_length(body) = 0 then page end) over (partition by search, run_date) as stop
           from github_pages),
l as (select *, json_array_length(body) as items,
             min(case when json_array_length(body) = 0 then page_offset end) over (partition by market, run_date) as stop
      from landing_pages)
select 'github_pages' as source, fetch_id, cast(items as integer) as items from g
where page <= {GITHUB_PAGE_CAP} and items > 0 and (stop is null or page < stop)
union all
select 'landing_pages', fetch_id, cast(items as integer) from l
where page_offset <= {LANDING_OFFSET_CAP} and items > 0 and (stop is null or page_offset < stop)
"""

_GITHUB_ITEMS_SQL = """
select unnest(from_json(body, '[{"title": "VARCHAR", "created_at": "VARCHAR"}]')) as it from github_pages
"""

# Creation texts of every landed posting (all pages, cut-off ignored).
CTIME_TIMESTAMP_SQL = f"""
with p as ({_GITHUB_ITEMS_SQL})
select distinct it.created_at as created_text,
       try_strptime(it.created_at, '%a %b %d %H:%M:%S UTC %Y') as created
from p where it.created_at is not null
"""

# Titles of every landed posting; valid text never holds U+D800..U+DFFF, so the
# replaced code points are U+0800..U+D7FF and everything above U+FFFF.
UNICODE_SCRUB_SQL = f"""
with p as ({_GITHUB_ITEMS_SQL})
select distinct it.title as title,
       regexp_replace(it.title, '[\\x{{0800}}-\\x{{D7FF}}\\x{{10000}}-\\x{{10FFFF}}]', '�', 'g') as scrubbed
from p where it.title is not null
"""

_GITHUB_FIELDS = ["id", "type", "url", "created_at", "company", "company_url", "location", "title", "description",
                  "how_to_apply", "company_logo"]
_GITHUB_SHAPE = "[{" + ", ".join(f'"{f}": "VARCHAR"' for f in _GITHUB_FIELDS) + "}]"
_SCRUB_CLASS = "[\\x{0800}-\\x{D7FF}\\x{10000}-\\x{10FFFF}]"

# Postings of kept pages, one per (search, run_date, id): the first by page and position.
GITHUB_STAGED_WITH_ORDER_SQL = f"""
with g as (select *, json_array_length(body) as items,
                  min(case when json_array_length(body) = 0 then page end) over (partition by search, run_date) as stop
           from github_pages),
kept as (select search, run_date, page, from_json(body, '{_GITHUB_SHAPE}') as arr from g
         where page <= {GITHUB_PAGE_CAP} and items > 0 and (stop is null or page < stop)),
items as (select search, run_date, page, unnest(arr) as it, unnest(range(len(arr))) as pos from kept),
ranked as (select *, row_number() over (partition by search, run_date, it.id order by page, pos) as rn
           from items where it.id is not null)
select search, run_date, page, pos, it.id as id, it.type as type, it.url as url,
       try_strptime(it.created_at, '%a %b %d %H:%M:%S UTC %Y') as created_at, it.company as company,
       it.company_url as company_url, it.location as location,
       regexp_replace(it.title, '{_SCRUB_CLASS}', '�', 'g') as title,
       regexp_replace(it.description, '{_SCRUB_CLASS}', '�', 'g') as description,
       it.how_to_apply as how_to_apply, it.company_logo as company_logo
from ranked where rn = 1
"""

GITHUB_STAGE_SQL = f"""
select search, run_date, id, type, url, created_at, company, company_url, location, title, description,
       how_to_apply, company_logo
from ({GITHUB_STAGED_WITH_ORDER_SQL})
"""

_LANDING_SHAPE = ('[{"id": "BIGINT", "city": "VARCHAR", "company_id": "BIGINT", "country_code": "VARCHAR", '
                  '"country_name": "VARCHAR", "currency_code": "VARCHAR", "expires_at": "VARCHAR", '
                  '"main_requirements": "VARCHAR", "nice_to_have": "VARCHAR", "perks": "VARCHAR", '
                  '"referral_value": "VARCHAR", "relocation_paid": "BOOLEAN", "role_description": "VARCHAR", '
                  '"title": "VARCHAR", "created_at": "VARCHAR", "updated_at": "VARCHAR", "published_at": "VARCHAR", '
                  '"type": "VARCHAR", "remote": "BOOLEAN", "tags": ["VARCHAR"], "url": "VARCHAR", '
                  '"gross_salary_low": "DECIMAL(18,2)", "gross_salary_high": "DECIMAL(18,2)"}]')


def _wall_sql(x: str) -> str:
    return f"try_cast(regexp_replace(trim({x}), '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$', '') as timestamp)"


# Postings of kept offset pages, one per (market, run_date, id): the first by offset and position.
LANDING_STAGED_WITH_ORDER_SQL = f"""
with l as (select *, json_array_length(body) as items,
                  min(case when json_array_length(body) = 0 then page_offset end) over (partition by market, run_date) as stop
           from landing_pages),
kept as (select market, run_date, page_offset, from_json(body, '{_LANDING_SHAPE}') as arr from l
         where page_offset <= {LANDING_OFFSET_CAP} and items > 0 and (stop is null or page_offset < stop)),
items as (select market, run_date, page_offset, unnest(arr) as it, unnest(range(len(arr))) as pos from kept),
ranked as (select *, row_number() over (partition by market, run_date, it.id order by page_offset, pos) as rn
           from items where it.id is not null)
select market, run_date, page_offset, pos, it.id as id, it.city as city, it.company_id as company_id,
       it.country_code as country_code, it.country_name as country_name, it.currency_code as currency_code,
       try_cast(it.expires_at as date) as expires_at, it.main_requirements as main_requirements,
       it.nice_to_have as nice_to_have, it.perks as perks, it.referral_value as referral_value,
       case when it.relocation_paid then 1 else 0 end as relocation_paid, it.role_description as role_description,
       it.title as title, {_wall_sql('it.created_at')} as created_at, {_wall_sql('it.updated_at')} as updated_at,
       {_wall_sql('it.published_at')} as published_at, it.type as type,
       case when it.remote then 1 else 0 end as remote, array_to_string(it.tags, ',') as tags, it.url as url,
       it.gross_salary_low as gross_salary_low, it.gross_salary_high as gross_salary_high
from ranked where rn = 1
"""

LANDING_STAGE_SQL = f"""
select * exclude (page_offset, pos) from ({LANDING_STAGED_WITH_ORDER_SQL})
"""

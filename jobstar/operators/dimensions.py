"""Company and tag dimension rows derived from staged postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.functions.text import company_slug, dot_tags_array
from jobstar.operators.keys import new_rows_anti_join
from jobstar.schemas import COMPANY_COLUMNS

TAG_MAX_CHARS = 50
BOUNDED_TAG_TOKENS = 60


def _minus_stored_companies(rows: DataFrame, companies: DataFrame | None) -> DataFrame:
    if companies is None:
        return rows.where(F.col("id").isNotNull())
    return new_rows_anti_join(rows, companies, "id").rows


def _minus_stored_tags(rows: DataFrame, tags: DataFrame | None) -> DataFrame:
    if tags is None:
        return rows.where(F.col("tag").isNotNull())
    return new_rows_anti_join(rows, tags, "tag").rows


def companies_distinct(staged: DataFrame, name_col: str, companies: DataFrame | None,
                       rank_col: str | None = None) -> DataFrame:
    """One company per non-null slug of ``name_col``: the least spelling, no URL.

    With ``rank_col`` (a file year, for example) the name comes from the least rank
    first and then the least spelling, so loading ranks one at a time in order gives
    the same names as loading them together.
    """
    named = staged.select(company_slug(F.col(name_col)).alias("id"), F.col(name_col).alias("name"),
                          *([F.col(rank_col).alias("_rank")] if rank_col else []))
    named = named.where(F.col("id").isNotNull())
    if rank_col:
        grouped = named.groupBy("id").agg(F.min(F.struct("_rank", "name")).getField("name").alias("name"))
    else:
        grouped = named.groupBy("id").agg(F.min("name").alias("name"))
    rows = grouped.select("id", "name", F.lit(None).cast("string").alias("remote_url"))
    return _minus_stored_companies(rows, companies).select(*COMPANY_COLUMNS)


def company_group_max(staged: DataFrame, name_col: str, id_col: str = "id", url_col: str | None = "company_url") -> DataFrame:
    """Per slug: the textual maximum of posting id and, separately, of company URL."""
    url = F.max(F.col(url_col)) if url_col else F.lit(None).cast("string")
    return (staged.select(company_slug(F.col(name_col)).alias("company_id"), F.col(id_col).alias("_id"),
                          *([F.col(url_col)] if url_col else []))
            .where(F.col("company_id").isNotNull())
            .groupBy("company_id").agg(F.max("_id").alias("max_id"), url.alias("max_url")))


def representative_names(staged: DataFrame, name_col: str, id_col: str = "id") -> DataFrame:
    """Per slug: the name on the posting with the greatest id (the least name on ties).

    Two partial aggregations instead of an aggregate joined back to its rows: first
    the least name per (slug, id), then the greatest id per slug with its name.
    """
    per_id = (staged.select(company_slug(F.col(name_col)).alias("company_id"), F.col(id_col).alias("_id"),
                            F.col(name_col).alias("_name"))
              .where(F.col("company_id").isNotNull())
              .groupBy("company_id", "_id").agg(F.min("_name").alias("_name")))
    best = per_id.groupBy("company_id").agg(F.max(F.struct("_id", "_name")).alias("_b"))
    return best.select("company_id", F.col("_b._id").alias("max_id"), F.col("_b._name").alias("name"))


def companies_representative(staged: DataFrame, name_col: str, companies: DataFrame | None,
                             id_col: str = "id", url_col: str | None = None) -> DataFrame:
    """One company per slug, named after the posting with the greatest id in binary order.

    ``remote_url`` is the greatest non-null URL of the group when ``url_col`` is given.
    """
    names = representative_names(staged, name_col, id_col)
    if url_col:
        urls = company_group_max(staged, name_col, id_col, url_col).select("company_id", "max_url")
        names = names.join(urls, "company_id")
        url = F.col("max_url")
    else:
        url = F.lit(None).cast("string")
    rows = names.select(F.col("company_id").alias("id"), "name", url.alias("remote_url"))
    return _minus_stored_companies(rows, companies).select(*COMPANY_COLUMNS)


def companies_from_html(companies_extracted: DataFrame, companies: DataFrame | None) -> DataFrame:
    """Crawled companies keyed by URL segment; the least doc_key supplies name and URL."""
    rows = (companies_extracted.where(F.col("company_id").isNotNull())
            .groupBy(F.col("company_id").alias("id"))
            .agg(F.min(F.struct("doc_key", "name", "remote_url")).alias("_b"))
            .select("id", F.col("_b.name").alias("name"), F.col("_b.remote_url").alias("remote_url")))
    return _minus_stored_companies(rows, companies).select(*COMPANY_COLUMNS)


def _space_trim(c: Column) -> Column:
    return F.regexp_replace(c, "^ +| +$", "")


def tags_bounded(staged: DataFrame, tags: DataFrame | None, sector_col: str = "sector") -> DataFrame:
    """Tags of CSV sector lists: first 60 comma tokens, space-trimmed, at most 50 characters."""
    tokens = F.slice(F.split(F.col(sector_col), ",", -1), 1, BOUNDED_TAG_TOKENS)
    rows = (staged.where(F.col(sector_col).isNotNull())
            .select(F.explode(tokens).alias("tag"))
            .select(_space_trim(F.col("tag")).alias("tag"))
            .where(F.length("tag") <= TAG_MAX_CHARS)
            .distinct())
    return _minus_stored_tags(rows, tags)


def tags_unnested(staged: DataFrame, tags: DataFrame | None, tags_col: str = "tags") -> DataFrame:
    """Every comma token of tag lists, untrimmed, at most 50 characters; NULL or '' give none."""
    rows = (staged.where(F.col(tags_col).isNotNull() & (F.col(tags_col) != ""))
            .select(F.explode(F.split(F.col(tags_col), ",", -1)).alias("tag"))
            .where(F.length("tag") <= TAG_MAX_CHARS)
            .distinct())
    return _minus_stored_tags(rows, tags)


def tags_from_dot_text(listings: DataFrame, tags: DataFrame | None, tag_text_col: str = "tag_text") -> DataFrame:
    """Tags of crawled listings: split on the middle dot and stripped, no length filter."""
    rows = (listings.where(F.col(tag_text_col).isNotNull())
            .select(F.explode(dot_tags_array(F.col(tag_text_col))).alias("tag"))
            .distinct())
    return _minus_stored_tags(rows, tags)


# ---------------------------------------------------------------- expected results as DuckDB SQL

def _tags_unnested_sql() -> str:
    from jobstar.sources.pages import LANDING_STAGE_SQL
    return f"""
with s as ({LANDING_STAGE_SQL}),
t as (select distinct tok as tag from s, unnest(string_split(s.tags, ',')) as u(tok)
      where s.tags is not null and s.tags <> '' and length(tok) <= {TAG_MAX_CHARS})
select tag from t where not exists (select 1 from tags where tags.tag = t.tag)
"""


TAGS_UNNESTED_SQL = _tags_unnested_sql()


def _github_groups_sql() -> str:
    from jobstar.functions.text import slug_sql
    from jobstar.sources.pages import GITHUB_STAGED_WITH_ORDER_SQL
    return f"""
with s as ({GITHUB_STAGED_WITH_ORDER_SQL}),
k as (select {slug_sql('company')} as company_id, id as pid, company, company_url from s where company is not null),
g as (select company_id, max(pid) as max_id, max(company_url) as max_url from k group by company_id)
select g.company_id, g.max_id, g.max_url,
       (select min(k.company) from k where k.company_id = g.company_id and k.pid = g.max_id) as name
from g
"""


REPRESENTATIVE_JOIN_BACK_SQL = f"select company_id, max_id, name from ({_github_groups_sql()})"

COMPANIES_REPRESENTATIVE_SQL = f"""
select company_id as id, name, max_url as remote_url from ({_github_groups_sql()}) g
where not exists (select 1 from companies c where c.id = g.company_id)
"""

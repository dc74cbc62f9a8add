"""Search and reporting queries over the stored fact.

Skills are read from the fact's comma-joined ``tags``: split, stripped of white
space, lower-cased, empties dropped, each counted once per posting.  All reports
are partial aggregations (map-side combine before the shuffle), so a hot skill,
company or provider costs one row per task, not one task for all its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobstar.functions.text import company_slug, skills_of, slug_sql, strip_unicode
from jobstar.plans.export import _day_start


def posting_skills(facts: DataFrame, *cols: str) -> DataFrame:
    """(posting columns..., skill) pairs, one per distinct skill of a posting."""
    return facts.select(*cols, F.explode(skills_of(F.col("tags"))).alias("skill"))


def postings_by_skill(facts: DataFrame, skill: str) -> DataFrame:
    """Postings listing ``skill`` (case and padding ignored); an empty skill matches nothing."""
    wanted = F.lower(strip_unicode(F.lit(skill or "")))
    has = F.exists(F.split(F.col("tags"), ",", -1), lambda t: F.lower(strip_unicode(t)) == wanted)
    return (facts.where(F.col("tags").isNotNull() & (wanted != "") & has)
            .select("id", "provider_id", "title", "company_id", "published_at"))


def postings_by_company(facts: DataFrame, name: str) -> DataFrame:
    """Postings whose company key, or the slug of whose company name, equals slug(name)."""
    key = company_slug(F.lit(name).cast("string"))
    match = (F.col("company_id") == key) | (company_slug(F.col("company_name")) == key)
    return (facts.where(key.isNotNull() & (key != "") & match)
            .select("id", "provider_id", "company_id", "company_name", "title", "published_at"))


def skill_posting_counts(facts: DataFrame) -> DataFrame:
    return (posting_skills(facts, "provider_id").groupBy("skill")
            .agg(F.count(F.lit(1)).alias("postings"), F.countDistinct("provider_id").alias("providers")))


def top_skills_by_provider_month(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k most listed skills per provider and month; ties by skill; ranks without gaps.

    Counts are aggregated first; the ranking window then sees one row per
    (provider, month, skill), and the rank limit is applied inside each window
    partition before anything else.
    """
    counted = (posting_skills(facts.where(F.col("published_at").isNotNull()), "provider_id",
                              F.trunc(F.col("published_at").cast("date"), "month").alias("month"))
               .groupBy("provider_id", "month", "skill").agg(F.count(F.lit(1)).alias("postings")))
    w = Window.partitionBy("provider_id", "month").orderBy(F.desc("postings"), F.asc("skill"))
    return (counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("provider_id", "month", "skill", "postings", F.col("rank").cast("int")))


def company_posting_counts(facts: DataFrame) -> DataFrame:
    return (facts.where(F.col("company_id").isNotNull()).groupBy("company_id")
            .agg(F.min("company_name").alias("name"), F.count(F.lit(1)).alias("postings"),
                 F.countDistinct("provider_id").alias("providers"),
                 F.min("published_at").alias("first_published"), F.max("published_at").alias("last_published")))


def daily_postings_by_provider(facts: DataFrame) -> DataFrame:
    return (facts.where(F.col("published_at").isNotNull())
            .groupBy("provider_id", F.col("published_at").cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("postings"), F.countDistinct("company_id").alias("companies")))


def salary_by_skill(facts: DataFrame) -> DataFrame:
    rows = posting_skills(facts.where(F.col("salary").isNotNull()), "currency_code", "salary", "salary_max")
    return (rows.groupBy("currency_code", "skill")
            .agg(F.count(F.lit(1)).alias("postings"), F.min("salary").alias("min_salary"),
                 F.max("salary_max").alias("max_salary"), F.avg(F.col("salary").cast("double")).alias("avg_salary")))


def skill_cooccurrence(facts: DataFrame) -> DataFrame:
    """Postings per unordered skill pair, skill_a < skill_b.

    Pairs are formed inside each posting's own skill list (a row-local array
    operation, no join), then counted with a partial aggregation.
    """
    skills = facts.select(F.array_sort(skills_of(F.col("tags"))).alias("s")).where(F.size("s") >= 2)
    a = skills.select("s", F.posexplode("s").alias("i", "skill_a"))
    pairs = a.select("skill_a", F.explode(F.slice("s", F.col("i") + 2, F.lit(1_000_000_000))).alias("skill_b"))
    return pairs.groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("postings"))


def expiring_postings(facts: DataFrame, day: dt.date, days: int) -> DataFrame:
    lo, hi = _day_start(day), _day_start(day + dt.timedelta(days=days))
    return (facts.where((F.col("expires_at") >= lo) & (F.col("expires_at") < hi))
            .select("id", "provider_id", "title", "expires_at"))


def normalised_title(title) -> F.Column:
    return F.trim(F.regexp_replace(F.lower(title), "\\s+", " "))


CROSS_PROVIDER_WINDOW_DAYS = 7


def cross_provider_duplicates(facts: DataFrame, window_days: int = CROSS_PROVIDER_WINDOW_DAYS) -> DataFrame:
    """Pairs of postings of different providers with the same company and title, close in time.

    The join key is (company, normalised title, time bucket, lower provider, higher
    provider).  Each posting joins as the lower side of its own bucket once per
    higher-ranked provider, and as the higher side in its own and both neighbouring
    buckets.  Only cross-provider candidates within one bucket of each other ever
    meet, so a company with many same-provider postings produces no pair work.
    """
    secs = window_days * 86400
    base = (facts.where(F.col("company_id").isNotNull() & F.col("published_at").isNotNull() & F.col("title").isNotNull())
            .select("id", "provider_id", "company_id", normalised_title(F.col("title")).alias("nt"),
                    F.unix_micros(F.col("published_at").cast("timestamp")).alias("us"))
            .withColumn("bucket", F.floor(F.col("us") / F.lit(secs * 1_000_000))))
    # The provider column is a handful of values: one small distinct scan.
    names = sorted(r[0] for r in facts.select("provider_id").distinct().collect() if r[0] is not None)
    providers = F.array(*[F.lit(p) for p in names]) if names else F.array().cast("array<string>")
    left = base.select(F.col("id").alias("id_l"), "company_id", "nt", "bucket", F.col("us").alias("us_l"),
                       F.col("provider_id").alias("p_lo"),
                       F.explode(F.filter(providers, lambda p: p > F.col("provider_id"))).alias("p_hi"))
    right = base.select(F.col("id").alias("id_r"), "company_id", "nt", F.col("us").alias("us_r"),
                        F.col("provider_id").alias("p_hi"),
                        F.explode(F.array(F.col("bucket") - 1, F.col("bucket"), F.col("bucket") + 1)).alias("bucket"))
    joined = left.join(right, ["company_id", "nt", "bucket", "p_hi"]).where(F.col("p_lo") < F.col("p_hi"))
    gap = F.abs(F.col("us_l") - F.col("us_r"))
    close = joined.where(gap <= F.lit(secs * 1_000_000))
    return close.select(
        F.least("id_l", "id_r").alias("id_a"), F.greatest("id_l", "id_r").alias("id_b"), "company_id",
        F.floor(gap / F.lit(86400 * 1_000_000)).cast("int").alias("days_apart"),
    ).where(F.col("id_a") < F.col("id_b"))


def approx_distinct_companies(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct companies per provider and month; exact row count."""
    return (facts.where(F.col("published_at").isNotNull())
            .groupBy("provider_id", F.trunc(F.col("published_at").cast("date"), "month").alias("month"))
            .agg(F.approx_count_distinct("company_id", rsd).alias("companies"), F.count(F.lit(1)).alias("postings")))


def salary_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of salary per currency (rank error <= n/accuracy)."""
    q = F.percentile_approx("salary", [0.5, 0.9], accuracy)
    return (facts.where(F.col("salary").isNotNull()).groupBy("currency_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("currency_code", "n", F.col("q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(18,2)").alias("p90")))


def orphan_company_keys(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Company keys used by stored postings that have no companies row, per provider.

    Such keys export documents without company fields; the report shows which loads
    left them behind and how many postings they affect.
    """
    used = facts.where(F.col("company_id").isNotNull())
    missing = used.join(companies.select(F.col("id").alias("company_id")), "company_id", "left_anti")
    return (missing.groupBy("provider_id", "company_id")
            .agg(F.count(F.lit(1)).alias("postings"), F.min("company_name").alias("company_name")))


def relocation_postings_by_country(vacancies: DataFrame, staged: DataFrame) -> DataFrame:
    """Relocating and all postings per country; country from the first staged row of each id."""
    from jobstar.operators.keys import first_per_key
    first = first_per_key(staged.select(F.col("id").cast("string").alias("id"), "country_code", "run_date", "market",
                                        "page_offset", "position"),
                          ["id"], ["run_date", "market", "page_offset", "position"])
    joined = vacancies.select("id", "has_relocation_package").join(first.select("id", "country_code"), "id", "left")
    return (joined.groupBy("country_code")
            .agg(F.count_if(F.col("has_relocation_package") == 1).alias("relocating"), F.count(F.lit(1)).alias("postings"))
            .withColumn("share", F.col("relocating").cast("double") / F.col("postings").cast("double")))


# ---------------------------------------------------------------- expected results as DuckDB SQL
# DuckDB queries over the tables registered as views under their names; tests
# compare each report above with its query.

_SKILLS_SQL = """
    select distinct p.*, lower(regexp_replace(t.tok, '^\\s+|\\s+$', '', 'g')) as skill
    from job_vacancies p, unnest(string_split(coalesce(p.tags, ''), ',')) as t(tok)
"""

SKILL_POSTING_COUNTS_SQL = f"""
with s as ({_SKILLS_SQL})
select skill, count(*) as postings, count(distinct provider_id) as providers
from (select distinct id, provider_id, skill from s where skill <> '') group by skill
"""

COMPANY_POSTING_COUNTS_SQL = """
select company_id, min(company_name) as name, count(*) as postings, count(distinct provider_id) as providers,
       min(published_at) as first_published, max(published_at) as last_published
from job_vacancies where company_id is not null group by company_id
"""

DAILY_POSTINGS_BY_PROVIDER_SQL = """
select provider_id, cast(published_at as date) as day, count(*) as postings, count(distinct company_id) as companies
from job_vacancies where published_at is not null group by all
"""

SALARY_BY_SKILL_SQL = f"""
with s as ({_SKILLS_SQL}), d as (select distinct id, currency_code, salary, salary_max, skill from s
                                 where skill <> '' and salary is not null)
select currency_code, skill, count(*) as postings, min(salary) as min_salary, max(salary_max) as max_salary,
       avg(cast(salary as double)) as avg_salary
from d group by all
"""

SKILL_COOCCURRENCE_SQL = f"""
with s as ({_SKILLS_SQL}), d as (select distinct id, skill from s where skill <> '')
select a.skill as skill_a, b.skill as skill_b, count(*) as postings
from d a join d b on a.id = b.id and a.skill < b.skill group by all
"""

TOP_SKILLS_BY_PROVIDER_MONTH_SQL = f"""
with s as ({_SKILLS_SQL}),
d as (select distinct id, provider_id, date_trunc('month', published_at)::date as month, skill from s
      where skill <> '' and published_at is not null),
c as (select provider_id, month, skill, count(*) as postings from d group by all),
r as (select *, row_number() over (partition by provider_id, month order by postings desc, skill) as rank from c)
select provider_id, month, skill, postings, cast(rank as integer) as rank from r where rank <= 10
"""

CROSS_PROVIDER_DUPLICATES_SQL = """
with b as (select id, provider_id, company_id, trim(regexp_replace(lower(title), '\\s+', ' ', 'g')) as nt, published_at
           from job_vacancies where company_id is not null and title is not null and published_at is not null)
select a.id as id_a, c.id as id_b, a.company_id,
       cast(floor(abs(epoch_us(a.published_at) - epoch_us(c.published_at)) / 86400000000) as integer) as days_apart
from b a join b c on a.company_id = c.company_id and a.nt = c.nt and a.id < c.id and a.provider_id <> c.provider_id
where abs(epoch_us(a.published_at) - epoch_us(c.published_at)) <= 7 * 86400000000
"""

EXPIRING_POSTINGS_SQL = """
with d as (select cast(max(published_at) as date) as day from job_vacancies)
select id, provider_id, title, expires_at from job_vacancies, d
where expires_at >= cast(d.day as timestamp) and expires_at < cast(d.day as timestamp) + interval 30 day
"""

POSTINGS_BY_SKILL_SQL = f"""
with s as ({_SKILLS_SQL}),
top as (select skill from (select skill, count(distinct id) as n from s where skill <> '' group by skill)
        order by n desc, skill limit 1)
select distinct id, provider_id, title, company_id, published_at from s where skill = (select skill from top)
"""

POSTINGS_BY_COMPANY_SQL = f"""
with top as (select company_name from job_vacancies where company_name is not null
             group by company_name order by count(*) desc, company_name limit 1),
k as (select {slug_sql('company_name')} as key from top)
select id, provider_id, company_id, company_name, title, published_at from job_vacancies, k
where k.key is not null and k.key <> ''
  and (company_id = k.key or {slug_sql('job_vacancies.company_name')} = k.key)
"""

ORPHAN_COMPANY_KEYS_SQL = """
select v.provider_id, v.company_id, count(*) as postings, min(v.company_name) as company_name
from job_vacancies v where v.company_id is not null
  and not exists (select 1 from companies c where c.id = v.company_id)
group by all
"""


def _relocation_by_country_sql() -> str:
    from jobstar.plans.providers import LANDING_VACANCIES_SQL
    from jobstar.sources.pages import LANDING_STAGED_WITH_ORDER_SQL
    return f"""
with v as ({LANDING_VACANCIES_SQL}),
s as (select cast(id as varchar) as id, country_code,
             row_number() over (partition by id order by run_date, market, page_offset, pos) as rn
      from ({LANDING_STAGED_WITH_ORDER_SQL})),
j as (select v.has_relocation_package, s.country_code from v left join s on v.id = s.id and s.rn = 1)
select country_code, count(*) filter (where has_relocation_package = 1) as relocating, count(*) as postings,
       cast(count(*) filter (where has_relocation_package = 1) as double) / count(*) as share
from j group by country_code
"""


RELOCATION_POSTINGS_BY_COUNTRY_SQL = _relocation_by_country_sql()

"""Search documents: postings of a publication day with their company's fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.schemas import FACT_COLUMNS

CHILD_COLUMNS = ["child_company_id", "child_company_name", "child_company_remote_url"]
DOCUMENT_COLUMNS = ["objectID"] + FACT_COLUMNS[1:] + CHILD_COLUMNS
# Timestamps in documents keep microseconds.
NTZ_JSON_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _day_start(day) -> F.Column:
    return F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")


def published_between(facts: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Postings with published_at in [first_day 00:00, last_day + 1 00:00).

    A range on the raw column (not a cast to date) reaches the Parquet scan as
    pushed min/max filters.
    """
    lo = _day_start(first_day)
    hi = _day_start(last_day + dt.timedelta(days=1))
    return facts.where((F.col("published_at") >= lo) & (F.col("published_at") < hi))


def published_on_day(facts: DataFrame, day: dt.date) -> DataFrame:
    return published_between(facts, day, day)


def vacancy_company_join(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """Each posting with the companies row whose id equals its company_id; unmatched kept.

    ``companies.id`` is unique, so rows never multiply.  The planner broadcasts the
    dimension when its statistics show it small and shuffles otherwise.
    """
    comp = companies.select(F.col("id").alias("child_company_id"), F.col("name").alias("child_company_name"),
                            F.col("remote_url").alias("child_company_remote_url"))
    return facts.join(comp, facts["company_id"] == comp["child_company_id"], "left")


def search_documents(facts: DataFrame, companies: DataFrame) -> DataFrame:
    joined = vacancy_company_join(facts, companies)
    return joined.select(F.col("id").alias("objectID"), *FACT_COLUMNS[1:], *CHILD_COLUMNS)


def daily_search_documents(facts: DataFrame, companies: DataFrame, day: dt.date) -> DataFrame:
    """One document per posting published on ``day``, with 20 named fields."""
    return search_documents(published_on_day(facts, day), companies)


def export_documents(facts: DataFrame, companies: DataFrame, first_day: dt.date, last_day: dt.date,
                     out_dir: str) -> DataFrame:
    """Write JSON Lines documents, one folder per day, replacing only those days' folders.

    Uses dynamic partition overwrite on ``export_day``: days outside the range keep
    their earlier export.  Null fields are written as null.  Returns what was written.
    """
    docs = search_documents(published_between(facts, first_day, last_day), companies)
    write_days(docs, out_dir)
    spark = facts.sparkSession
    return read_export(spark, out_dir, first_day, last_day)


def write_days(docs: DataFrame, out_dir: str) -> None:
    """Write documents as JSON Lines under ``export_day=`` folders, replacing only those days.

    Dynamic partition overwrite leaves every other day's folder untouched.  Adaptive
    execution splits a large day over many tasks and joins small ones.
    """
    docs = docs.withColumn("export_day", F.col("published_at").cast("date"))
    (docs.hint("rebalance", "export_day").write.mode("overwrite").partitionBy("export_day")
     .option("partitionOverwriteMode", "dynamic").option("ignoreNullFields", "false")
     .option("timestampNTZFormat", NTZ_JSON_FORMAT).json(out_dir))


def read_export(spark, out_dir: str, first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Read exported documents back, optionally only some days."""
    from pyspark.sql import types as T
    from jobstar.schemas import FACT_SCHEMA
    fields = [T.StructField("objectID", T.StringType())] + list(FACT_SCHEMA.fields[1:]) + \
             [T.StructField(c, T.StringType()) for c in CHILD_COLUMNS] + [T.StructField("export_day", T.DateType())]
    docs = spark.read.schema(T.StructType(fields)).option("timestampNTZFormat", NTZ_JSON_FORMAT).json(out_dir)
    if first_day is not None:
        docs = docs.where(F.col("export_day") >= F.lit(first_day))
    if last_day is not None:
        docs = docs.where(F.col("export_day") <= F.lit(last_day))
    return docs.select("export_day", *DOCUMENT_COLUMNS)


# ---------------------------------------------------------------- expected results as DuckDB SQL
# The day defaults to the latest publication day, as in the jobs.

PUBLISHED_ON_DAY_SQL = """
with d as (select cast(cast(max(published_at) as date) as timestamp) as lo from job_vacancies)
select id, provider_id, published_at from job_vacancies, d
where published_at >= d.lo and published_at < d.lo + interval 1 day
"""

VACANCY_COMPANY_JOIN_SQL = """
select v.id, v.company_id, c.id as child_company_id, c.name as child_company_name, c.remote_url as child_company_remote_url
from job_vacancies v left join companies c on v.company_id = c.id
"""

DAILY_SEARCH_DOCUMENTS_SQL = """
with d as (select cast(cast(max(published_at) as date) as timestamp) as lo from job_vacancies)
select v.id as objectID, v.provider_id, v.remote_id_on_provider, v.remote_url, v.location, v.currency_code,
       v.company_id, v.company_name, v.title, v.description, v.tags, v.salary, v.salary_max, v.salary_frequency,
       v.has_relocation_package, v.expires_at, v.published_at,
       c.id as child_company_id, c.name as child_company_name, c.remote_url as child_company_remote_url
from job_vacancies v cross join d left join companies c on v.company_id = c.id
where v.published_at >= d.lo and v.published_at < d.lo + interval 1 day
"""

SEARCH_EXPORT_SQL = """
with d as (select cast(max(published_at) as date) as last_day from job_vacancies)
select cast(v.published_at as date) as export_day, v.id as objectID, v.provider_id, v.remote_id_on_provider,
       v.remote_url, v.location, v.currency_code, v.company_id, v.company_name, v.title, v.description, v.tags,
       v.salary, v.salary_max, v.salary_frequency, v.has_relocation_package, v.expires_at, v.published_at,
       c.id as child_company_id, c.name as child_company_name, c.remote_url as child_company_remote_url
from job_vacancies v cross join d left join companies c on v.company_id = c.id
where v.published_at >= cast(d.last_day - interval 6 day as timestamp)
  and v.published_at < cast(d.last_day + interval 1 day as timestamp)
"""

"""Warehouse and staging schemas, with the declared text widths of each column."""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(18, 2)
NTZ = T.TimestampNTZType()

# Fact table: column name, type, declared width (None when not text).
FACT_FIELDS = [
    ("id", T.StringType(), 255),
    ("provider_id", T.StringType(), 255),
    ("remote_id_on_provider", T.StringType(), 500),
    ("remote_url", T.StringType(), 500),
    ("location", T.StringType(), 255),
    ("currency_code", T.StringType(), 3),
    ("company_id", T.StringType(), 500),
    ("company_name", T.StringType(), 500),
    ("title", T.StringType(), 1000),
    ("description", T.StringType(), 65535),
    ("tags", T.StringType(), 65535),
    ("salary", DEC, None),
    ("salary_max", DEC, None),
    ("salary_frequency", T.StringType(), 50),
    ("has_relocation_package", T.IntegerType(), None),
    ("expires_at", NTZ, None),
    ("published_at", NTZ, None),
]
FACT_COLUMNS = [n for n, _, _ in FACT_FIELDS]
FACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in FACT_FIELDS])
FACT_KEY = "id"
FACT_REQUIRED = ["id", "provider_id"]

COMPANY_FIELDS = [("id", T.StringType(), 500), ("name", T.StringType(), 500), ("remote_url", T.StringType(), 500)]
COMPANY_COLUMNS = [n for n, _, _ in COMPANY_FIELDS]
COMPANY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in COMPANY_FIELDS])

TAG_FIELDS = [("tag", T.StringType(), 255)]
TAG_COLUMNS = ["tag"]
TAG_SCHEMA = T.StructType([T.StructField("tag", T.StringType(), True)])

# Provider identifiers as stored in job_vacancies.provider_id.
DICE = "dice_com"
JOBTECH = "jobtechdevse"
GITHUB = "github_jobs"
LANDING = "landing_jobs"
FEED = "stackoverflow_jobs"
ANGEL = "angels_co"
PROVIDERS = [DICE, JOBTECH, GITHUB, LANDING, FEED, ANGEL]

# Job-board CSV staging: field order of the export and declared widths in bytes.
DICE_STAGE_FIELDS = [
    ("country_code", 500),
    ("date_added", None),
    ("job_board", 500),
    ("job_description", 65535),
    ("job_title", 500),
    ("job_type", 200),
    ("location", 500),
    ("organization", 500),
    ("page_url", 1000),
    ("phone_number", 500),
    ("salary", 100),
    ("sector", 5000),
]
DICE_STAGE_COLUMNS = [n for n, _ in DICE_STAGE_FIELDS]
DICE_WIDTHS = {n: w for n, w in DICE_STAGE_FIELDS if w is not None}

# Yearly JSON ads: staging column and the JSON key it is read from, in declared order.
JOBTECH_PATHS = [
    ("address", "ADRESSLAND"),
    ("agency_name", "AG_NAMN"),
    ("number_of_acting_sites", "ANTAL_AKT_PLATSER"),
    ("work_period", "ARBETSDRIFT"),
    ("working_hours", "ARBETSTID"),
    ("working_hours_description", "BESKR_ARBETSDRIFT"),
    ("published_at", "FORSTA_PUBLICERINGSDATUM"),
    ("website", "HEMSIDA"),
    ("community_code", "KOMMUN_KOD"),
    ("company_number", "ORGNR"),
    ("job_description", "PLATSBESKRIVNING"),
    ("job_number", "PLATSNUMMER"),
    ("job_title", "PLATSRUBRIK"),
    ("zipcode", "POSTNR"),
    ("city", "POSTORT"),
    ("expires_at", "SISTA_ANSOK_PUBLDATUM"),
    ("urgency_level_description", "TILLTRADE"),
    ("duration", "VARAKTIGHET"),
    ("job_code", "YRKE_ID"),
]
JOBTECH_INT_COLUMNS = {"number_of_acting_sites"}
JOBTECH_DATE_COLUMNS = {"published_at", "expires_at"}

# Paged jobs API posting (bound by key name).
GITHUB_POSTING = T.StructType([
    T.StructField(n, T.StringType(), True)
    for n in ["id", "type", "url", "created_at", "company", "company_url", "location",
              "title", "description", "how_to_apply", "company_logo"]
])

# Offset-paged jobs API posting.
LANDING_POSTING = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("expires_at", T.StringType()),
    T.StructField("main_requirements", T.StringType()),
    T.StructField("nice_to_have", T.StringType()),
    T.StructField("perks", T.StringType()),
    T.StructField("referral_value", T.StringType()),
    T.StructField("relocation_paid", T.BooleanType()),
    T.StructField("role_description", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("published_at", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("remote", T.BooleanType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("url", T.StringType()),
    T.StructField("gross_salary_low", DEC),
    T.StructField("gross_salary_high", DEC),
])

# RSS 2.0 document: the item elements we read.  Text-only elements with attributes
# (guid) and elements that are either text or hold a nested <name> (author) are
# structs with the element text under _VALUE.
RSS_DOCUMENT = (
    "channel struct<item: array<struct<"
    "guid: struct<_VALUE: string>, link: string, "
    "author: struct<_VALUE: string, name: string>, "
    "title: string, description: string, category: array<string>, "
    "pubDate: string, location: string>>>"
)

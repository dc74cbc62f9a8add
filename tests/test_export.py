import datetime as dt
import tempfile

from pyspark.sql import functions as F

from jobstar.plans import export
from jobstar.schemas import FACT_COLUMNS, FACT_SCHEMA


def fact(id_, day, company=None):
    row = {c: None for c in FACT_COLUMNS}
    row.update(id=id_, provider_id="landing_jobs", company_id=company, has_relocation_package=0,
               published_at=dt.datetime.combine(day, dt.time(10, 30, 0, 123456)) if day else None,
               expires_at=dt.datetime(2024, 3, 1, 12, 0))
    return tuple(row[c] for c in FACT_COLUMNS)


def test_export_replaces_only_exported_days(spark):
    out = tempfile.mkdtemp(prefix="export-")
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    companies = spark.createDataFrame([("acme", "Acme", None)], "id string, name string, remote_url string")
    first = spark.createDataFrame([fact("a", d1, "acme"), fact("b", d2, "ACME"), fact("n", None)], FACT_SCHEMA)
    export.export_documents(first, companies, d1, d2, out)
    late = spark.createDataFrame([fact("a", d1, "acme"), fact("b", d2, "ACME"), fact("c", d2)], FACT_SCHEMA)
    export.export_documents(late.where(F.col("id") != "a"), companies, d2, d2, out)
    docs = {r.objectID: r for r in export.read_export(spark, out).collect()}
    assert sorted(docs) == ["a", "b", "c"]
    assert docs["a"].child_company_name == "Acme" and docs["b"].child_company_id is None
    assert docs["a"].published_at == dt.datetime(2024, 3, 1, 10, 30, 0, 123456)
    text = open(next(p for p in __import__("glob").glob(f"{out}/export_day=2024-03-02/*.json"))).read()
    assert '"child_company_remote_url":null' in text


def test_published_on_day_ignores_expires(spark):
    rows = spark.createDataFrame([fact("a", dt.date(2024, 3, 1)), fact("n", None)], FACT_SCHEMA)
    got = [r.id for r in export.published_on_day(rows, dt.date(2024, 3, 1)).collect()]
    assert got == ["a"]
    plan = export.published_on_day(rows, dt.date(2024, 3, 1))._jdf.queryExecution().optimizedPlan().toString()
    assert "published_at" in plan

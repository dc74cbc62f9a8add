import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from jobstar import jobs
from jobstar.operators.warehouse import Warehouse
from jobstar.plans import loads
from jobstar.schemas import FACT_COLUMNS, FACT_SCHEMA
from jobstar.session import read_table


def fresh_warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-")).init_empty()


def fact_row(**kw):
    base = {c: None for c in FACT_COLUMNS}
    base.update(has_relocation_package=0)
    base.update(kw)
    return tuple(base[c] for c in FACT_COLUMNS)


def test_dice_ids_continue_after_stored_and_second_run_adds_nothing(spark):
    wh = fresh_warehouse(spark)
    stored = spark.createDataFrame([fact_row(id="2-dice_com", provider_id="dice_com", remote_id_on_provider="old")], FACT_SCHEMA)
    wh.restore(stored, spark.createDataFrame([], "id string, name string, remote_url string"),
               spark.createDataFrame([], "tag string"))
    recs = ["US,3/5/2024,b,d,t,ty,l,Acme,b,p,s,x", "US,3/5/2024,b,d,t,ty,l,Acme,a,p,s,y",
            "US,3/5/2024,b,d,t2,ty,l,Acme,a,p,s,z", "US,3/5/2024,b,d,t,ty,l,Acme,old,p,s,x"]
    df = spark.createDataFrame([(i, "f.csv", r) for i, r in enumerate(recs)], "record_id bigint, file_name string, record string")
    first = loads.load_dice(wh, df).rows
    got = {r.remote_id_on_provider: (r.id, r.title, r.tags) for r in first.collect()}
    assert got == {"a": ("3-dice_com", "t", "y"), "b": ("4-dice_com", "t", "x")}
    published = {r.published_at for r in first.collect()}
    assert published == {dt.datetime(2024, 3, 5)}
    second = loads.load_dice(wh, df, gates=False).rows
    assert second.count() == 0
    assert wh.facts().count() == 3 and wh.facts().columns == FACT_COLUMNS


def test_stored_row_wins(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    stored = spark.createDataFrame([fact_row(id="4217", provider_id="landing_jobs", title="Stored title")], FACT_SCHEMA)
    wh.on_snapshot(stored, spark.createDataFrame([], "id string, name string, remote_url string"),
               spark.createDataFrame([("Python",)], "tag string"))
    body = '[{"id": 4217, "title": "New title", "tags": ["Python"]}, {"id": 4300, "title": "Fresh", "tags": ["SQL"]}]'
    pages = spark.createDataFrame([(1, "m", dt.date(2024, 1, 1), 0, dt.datetime(2024, 1, 1), body)],
                                  "fetch_id bigint, market string, run_date date, page_offset int, fetched_at timestamp, body string")
    rows = loads.load_landing(wh, pages).rows.collect()
    assert [(r.id, r.title) for r in rows] == [("4300", "Fresh")]
    titles = {r.id: r.title for r in wh.facts().collect()}
    assert titles == {"4217": "Stored title", "4300": "Fresh"}
    assert {r.tag for r in wh.tags().collect()} == {"Python", "SQL"}


def test_yearly_backfill_equals_years_in_order(spark, sf0001):
    lines = read_table(spark, sf0001, "jobtech_lines")
    years = sorted(r[0] for r in lines.select("file_year").distinct().collect())
    together = fresh_warehouse(spark)
    loads.load_jobtech(together, lines, years, gates=False)
    one_by_one = fresh_warehouse(spark)
    for y in years:
        loads.load_jobtech(one_by_one, lines, [y], gates=False)
    a = together.facts().orderBy("id").collect()
    b = one_by_one.facts().orderBy("id").collect()
    assert a == b and len(a) > 0
    ca = together.companies().orderBy("id").collect()
    cb = one_by_one.companies().orderBy("id").collect()
    assert ca == cb


def test_provider_union_binds_by_name(spark, sf0001):
    facts = jobs.provider_union(spark, sf0001)
    ids = facts.groupBy("id").count().where("count > 1").count()
    assert ids == 0
    dice = facts.where(F.col("provider_id") == "dice_com").where(F.col("published_at").isNotNull()).count()
    assert dice > 0
    stored = read_table(spark, sf0001, "job_vacancies").count()
    assert facts.count() > stored


def test_angel_load_sets_aside_incomplete(spark, sf0001):
    wh = fresh_warehouse(spark)
    snaps = read_table(spark, sf0001, "angel_snapshots")
    res = loads.load_angel(wh, snaps, dt.datetime(2024, 4, 1))
    rows = res.rows.collect()
    assert all(r.provider_id == "angels_co" and r.has_relocation_package == 1 for r in rows)
    assert all(r.published_at == dt.datetime(2024, 4, 1) for r in rows)
    counts = res.set_aside_counts()
    assert "incomplete_listings" in counts and "incomplete_documents" in counts
    again = loads.load_angel(wh, snaps, dt.datetime(2024, 4, 2))
    assert again.rows.count() == 0


def test_init_empty_gives_readable_empty_star(spark):
    wh = fresh_warehouse(spark)
    assert wh.facts().count() == 0 and wh.companies().count() == 0 and wh.tags().count() == 0
    assert wh.facts().columns == FACT_COLUMNS
    assert [f.dataType.simpleString() for f in wh.facts().schema.fields][-2:] == ["timestamp_ntz", "timestamp_ntz"]

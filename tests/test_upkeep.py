import datetime as dt
import json

from jobstar.operators.warehouse import Warehouse
from jobstar.plans import loads, upkeep
from jobstar.schemas import COMPANY_SCHEMA, FACT_COLUMNS, FACT_SCHEMA, TAG_SCHEMA

OLD, NEW = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)


def facts(spark, *rows):
    return spark.createDataFrame([tuple({**dict.fromkeys(FACT_COLUMNS), **r}[c] for c in FACT_COLUMNS) for r in rows], FACT_SCHEMA)


def test_only_misplaced_publication_times_move(spark):
    rows = [dict(id="a", provider_id="dice_com", expires_at=OLD), dict(id="b", provider_id="landing_jobs", expires_at=OLD),
            dict(id="c", provider_id="github_jobs", expires_at=OLD, published_at=NEW), dict(id="d", provider_id="github_jobs"),
            dict(id="e", provider_id=None, expires_at=OLD)]
    once = upkeep.repair_publication_times(facts(spark, *rows))
    want = {"a": (None, OLD), "b": (OLD, None), "c": (OLD, NEW), "d": (None, None), "e": (OLD, None)}
    for repaired in (once, upkeep.repair_publication_times(once)):
        assert {r.id: (r.expires_at, r.published_at) for r in repaired.collect()} == want
        assert repaired.columns == FACT_COLUMNS


def test_first_named_record_of_each_new_company_is_added(spark):
    records = spark.createDataFrame(
        [(1, 7, OLD, None, "u0"), (3, 7, OLD, "Late", "u1"), (2, 7, OLD, "First", None), (4, 8, NEW, "Stored", "u2")],
        "record_id long, company_id long, fetched_at timestamp_ntz, name string, website string")
    stored = spark.createDataFrame([("8", None, None)], COMPANY_SCHEMA)
    assert [tuple(r) for r in upkeep.new_landing_companies(records, stored).collect()] == [("7", "First", None)]


def test_stale_postings_were_not_listed_after_they_expired(spark):
    stored = facts(spark, *[dict(id=i, provider_id=p, expires_at=e, published_at=s) for i, p, e, s in [
        ("1", "landing_jobs", OLD, OLD), ("2", "landing_jobs", OLD, OLD), ("3", "landing_jobs", NEW, OLD), ("4", "landing_jobs", None, OLD),
        ("5", "jobtechdevse", OLD, None), ("6", "dice_com", OLD, None)]])
    seen = spark.createDataFrame([("landing_jobs", "1", dt.date(2024, 1, 5)), ("landing_jobs", "2", dt.date(2024, 1, 6))],
                                 "provider_id string, id string, last_seen date")
    stale = upkeep.stale_postings(stored, seen, dt.date(2024, 2, 5)).collect()
    assert {(r.id, r.last_seen) for r in stale} == {("1", dt.date(2024, 1, 5)), ("5", None)}


def test_report_counts_added_and_set_aside_rows_and_keeps_earlier_runs(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path)).init_empty()
    records = ["US,3/5/2024,b,d,t,ty,l,Acme,b,p,s,x", "US,3/5/2024,b,d,t,ty,l,Acme,,p,s,y", "US,someday,b,d,t,ty,l,Acme,c,p,s,y", "short"]
    csv = spark.createDataFrame([(i, "f.csv", r) for i, r in enumerate(records)], "record_id long, file_name string, record string")
    posts = json.dumps([{"id": "g1", "company": "Beta", "title": "t"}, {"company": "Beta"}])
    page = spark.createDataFrame([(1, OLD.date(), "q", 1, OLD, posts)],
                                 "fetch_id long, run_date date, search string, page int, fetched_at timestamp_ntz, body string")
    steps = {"csv": lambda w: loads.load_dice(w, csv), "api": lambda w: loads.load_github(w, page)}
    first = [tuple(r)[1:] for r in loads.run_reported(wh, steps, OLD).collect()]
    assert first == [("csv", 1, 2, 1, 1, 0, 2, 0, 0), ("api", 1, 0, 1, 1, 0, 0, 0, 0)]
    again = [tuple(r)[1:] for r in loads.run_reported(wh, steps, NEW).collect()]
    assert again == [("csv", 0, 0, 0, 1, 0, 2, 0, 0), ("api", 0, 0, 0, 1, 0, 0, 0, 0)]
    assert spark.read.parquet(f"{tmp_path}/load_reports").count() == 4


def test_reset_and_replacement_hide_the_layered_tables(spark, tmp_path):
    stored = facts(spark, dict(id="a", provider_id="dice_com", expires_at=OLD))
    layers = stored, spark.createDataFrame([("c", None, None)], COMPANY_SCHEMA), spark.createDataFrame([("t",)], TAG_SCHEMA)
    wh = Warehouse(spark, f"{tmp_path}/replaced").on_snapshot(*layers)
    wh.replace_facts(upkeep.repair_publication_times(wh.facts()))
    assert [(r.expires_at, r.published_at) for r in wh.facts().collect()] == [(None, OLD)]
    described = Warehouse(spark, f"{tmp_path}/reset").on_snapshot(*layers).init_empty().describe().collect()
    assert len(described) == 21 and {r.row_count for r in described} == {0}

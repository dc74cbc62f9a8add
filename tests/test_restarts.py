"""State kept in tables survives new objects over the same folders and stops between writes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobstar.operators.warehouse import Warehouse
from jobstar.schemas import COMPANY_SCHEMA, FACT_SCHEMA, TAG_SCHEMA
from jobstar.session import path_exists
from jobstar.sources import csv_records, jsonlines
from jobstar.streaming import ingest
from jobstar.streaming.ingest import PostingCounter, SearchRefresher
from jobstar.streaming.snapshots import LatestSnapshots

DAY = dt.datetime(2024, 3, 5, 8)
POSTINGS = "provider_id string, id string, published_at timestamp_ntz, _o0 int"


def fact(spark, *ids, company=None):
    rows = [{"id": i, "provider_id": "github_jobs", "published_at": DAY + dt.timedelta(days=d), "company_id": company} for i, d in ids]
    return spark.createDataFrame([tuple(r.get(f.name) for f in FACT_SCHEMA.fields) for r in rows], FACT_SCHEMA)


def test_posting_counts_after_a_stop_between_the_writes(spark, tmp_path, monkeypatch):
    root, rows = str(tmp_path), spark.createDataFrame([("p", "1", DAY, 0), ("p", "2", DAY, 0)], POSTINGS)
    counter = PostingCounter(spark, root)
    monkeypatch.setattr(counter, "counts_path", "nowhere://x")
    with pytest.raises(Exception):
        counter.add(rows)
    again = PostingCounter(spark, root)
    again.add(rows)
    PostingCounter(spark, root).add(spark.createDataFrame([("p", "3", DAY, 0)], POSTINGS))
    assert [tuple(r) for r in PostingCounter(spark, root).counts().collect()] == [("p", DAY.date(), 3)]


def test_latest_snapshots_are_kept_by_a_new_object(spark, tmp_path):
    rows = spark.createDataFrame([("k", 1, DAY, "<p>")], "doc_key string, snapshot_id bigint, fetched_at timestamp_ntz, html string")
    LatestSnapshots(spark, str(tmp_path / "t"), 4).upsert(rows, 0)
    assert LatestSnapshots(spark, str(tmp_path / "t"), 4).table().count() == 1


def test_latest_snapshots_write_one_file_for_each_bucket(spark, tmp_path):
    table = LatestSnapshots(spark, str(tmp_path / "t"), 4)
    for day in ("2024-01-01", "2024-01-02"):
        rows = spark.range(200).repartition(8).select(
            F.col("id").cast("string").alias("doc_key"), F.col("id").alias("snapshot_id"),
            F.lit(day).cast("timestamp_ntz").alias("fetched_at"), F.lit("<p>").alias("html"))
        table.upsert(rows, 0)
        assert len(list((tmp_path / "t").glob("bucket=*/*.parquet"))) == 4
    assert table.table().count() == 200


def test_a_reopened_layered_warehouse_knows_its_own_rows(spark, tmp_path):
    base = fact(spark, ("a", 0)), spark.createDataFrame([], COMPANY_SCHEMA), spark.createDataFrame([], TAG_SCHEMA)
    for _ in range(2):
        wh = Warehouse(spark, str(tmp_path)).on_snapshot(*base)
        wh.insert_facts_if_absent(fact(spark, ("a", 0), ("b", 0)), ["id"])
    assert sorted(r["id"] for r in wh.facts().collect()) == ["a", "b"]


def test_noted_days_are_exported_after_a_stop(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path)).init_empty()
    wh.append_fact(fact(spark, ("old", 3), company="acme"))
    refresher = SearchRefresher(wh, str(tmp_path / "out"))
    refresher.export_all()
    untouched = sorted((tmp_path / "out" / "export_day=2024-03-08").iterdir())
    new = fact(spark, ("new", 0), company="acme")
    refresher.note("batch-0", postings=new)
    wh.append_fact(new)
    # The stop comes here; the repeated batch appends nothing.
    SearchRefresher(wh, str(tmp_path / "out")).refresh("batch-0")
    assert sorted(r["objectID"] for r in refresher.documents().collect()) == ["new", "old"]
    assert sorted((tmp_path / "out" / "export_day=2024-03-08").iterdir()) == untouched


def test_missing_paths_only(spark, tmp_path):
    assert path_exists(spark, str(tmp_path)) and not path_exists(spark, str(tmp_path / "none"))


def test_record_that_starts_with_an_empty_field(spark):
    record = ',3/5/2024,board,"a ""b"", c",title,type,place,org,url,phone,1,"x,y"'
    rows = spark.createDataFrame([(1, "f", record), (2, "f", ",,,")], "record_id long, file_name string, record string")
    staged = csv_records.csv_stage(rows).collect()
    assert len(staged) == 1 and staged[0]["country_code"] is None
    assert (staged[0]["job_description"], staged[0]["sector"]) == ('a "b", c', "x,y")


@pytest.mark.parametrize("stage", [jsonlines.json_paths_stage, jsonlines.json_auto_stage])
def test_each_line_is_parsed_once(spark, stage):
    lines = spark.createDataFrame([(1, "{}")], "line_id long, line string")
    plan = stage(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("from_json") + plan.lower().count("jsontostructs") == 1


def test_an_empty_page_ends_its_run_in_later_batches(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    batch = lambda *rows: spark.createDataFrame([(fetch, search, day, page, body) for fetch, search, page, body in rows],
                                                "fetch_id long, search string, run_date date, page int, body string")
    one = '[{"id": "x"}]'
    batches = [batch((1, "a", 1, one), (2, "a", 3, "[]"), (3, "b", 1, one)), batch((4, "a", 2, one), (5, "a", 4, one), (6, "b", 4, one)),
               batch((7, "b", 2, "[]"), (8, "b", 3, one))]
    kept = []
    for rows in [*batches, batches[-1]]:  # the last one runs again
        wh = Warehouse(spark, str(tmp_path))  # as after a restart
        kept.append(sorted(r["fetch_id"] for r in ingest._kept_pages(wh, ingest.GITHUB_PAGES, rows).collect()))
    assert kept == [[1, 3], [4, 6], [], []]


def test_page_bodies_are_neither_written_again_nor_shuffled(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", DAY.date(), 1, '[{"id": "x"}]'), (2, "a", DAY.date(), 2, "[]")],
                                 "fetch_id long, search string, run_date date, page int, body string")
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")  # as for tables that are too large to be broadcast
    try:
        kept = ingest._kept_pages(Warehouse(spark, str(tmp_path)), ingest.GITHUB_PAGES, rows)
        assert [r["fetch_id"] for r in kept.collect()] == [1]
        assert "SortMergeJoin" not in kept._jdf.queryExecution().toString()
    finally:
        spark.conf.set(name, before)
    assert not (tmp_path / "_batches").exists()

"""The Spark parsers against straightforward Python parsing of the same landed rows."""

import csv
import datetime as dt
import io
import json
import os
import xml.etree.ElementTree as ET

import pytest

from jobstar import jobs
from jobstar.schemas import DICE_STAGE_COLUMNS
from jobstar.session import read_table

FOLDERS = ["sf0.01", "odd", "sf0.1"]


def py_csv(record):
    rows = list(csv.reader(io.StringIO(record, newline=""), doublequote=True, strict=False))
    return rows[0] if len(rows) == 1 else None


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_stage_matches_python_csv(spark, data_dir, folder):
    d = os.path.join(data_dir, folder)
    staged = {r.record_id: r for r in jobs.csv_stage(spark, d).collect()}
    for r in read_table(spark, d, "dice_records").collect():
        fields = py_csv(r.record)
        good = fields is not None and len(fields) == 12
        if good and fields[1]:
            try:
                m, day, y = fields[1].split("/")
                ok_shape = 1 <= len(m) <= 2 and 1 <= len(day) <= 2 and len(y) == 4 and (m + day + y).isdigit()
                good = ok_shape and dt.date(int(y), int(m), int(day)) is not None
            except ValueError:
                good = False
        assert (r.record_id in staged) == good, r.record
        if good:
            row = staged[r.record_id]
            for name, value in zip(DICE_STAGE_COLUMNS, fields):
                if name == "date_added":
                    continue
                assert getattr(row, name) == (value if value != "" else None), (name, r.record_id)


@pytest.mark.parametrize("folder", FOLDERS)
def test_github_stage_matches_python_json(spark, data_dir, folder):
    d = os.path.join(data_dir, folder)
    kept = {(r.source, r.fetch_id) for r in jobs.page_cutoff(spark, d).collect()}
    want = {}
    for p in sorted(read_table(spark, d, "github_pages").collect(), key=lambda p: (p.search, p.run_date, p.page)):
        if ("github_pages", p.fetch_id) not in kept:
            continue
        for item in json.loads(p.body):
            key = (p.search, p.run_date, item.get("id"))
            if item.get("id") is not None and key not in want:
                want[key] = item
    got = {(r.search, r.run_date, r.id): r for r in jobs.github_stage(spark, d).collect()}
    assert set(got) == set(want)
    for key, item in want.items():
        row = got[key]
        for name in ["type", "url", "company", "company_url", "location", "how_to_apply", "company_logo"]:
            assert getattr(row, name) == item.get(name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_stage_matches_python_json(spark, data_dir, folder):
    d = os.path.join(data_dir, folder)
    kept = {(r.source, r.fetch_id) for r in jobs.page_cutoff(spark, d).collect()}
    want = {}
    for p in sorted(read_table(spark, d, "landing_pages").collect(), key=lambda p: (p.market, p.run_date, p.page_offset)):
        if ("landing_pages", p.fetch_id) not in kept:
            continue
        for item in json.loads(p.body):
            key = (p.market, p.run_date, item.get("id"))
            if item.get("id") is not None and key not in want:
                want[key] = item
    got = {(r.market, r.run_date, r.id): r for r in jobs.landing_stage(spark, d).collect()}
    assert set(got) == set(want)
    for key, item in want.items():
        row = got[key]
        tags = item.get("tags")
        assert row.tags == (None if tags is None else ",".join(t for t in tags if t is not None))
        assert row.relocation_paid == (1 if item.get("relocation_paid") is True else 0)
        assert row.title == item.get("title") and row.city == item.get("city")


def _text(el):
    return None if el is None else "".join(el.itertext())


@pytest.mark.parametrize("folder", FOLDERS)
def test_rss_stage_matches_python_xml(spark, data_dir, folder):
    d = os.path.join(data_dir, folder)
    want = {}
    for f in read_table(spark, d, "rss_feeds").collect():
        root = ET.fromstring(f.body.encode("utf-8"))
        for item in root.iter("item"):
            guid = _text(item.find("guid"))
            if guid is None or (f.fetch_id, guid) in want:
                continue
            author = item.find("author")
            name = author.find("name") if author is not None else None
            company = _text(name) if name is not None else _text(author)
            cats = [_text(c) for c in item.findall("category")]
            want[(f.fetch_id, guid)] = (_text(item.find("link")), _text(item.find("location")), company,
                                        _text(item.find("title")), _text(item.find("description")),
                                        ",".join(cats) if cats else None)
    got = {(r.fetch_id, r.id): (r.remote_url, r.location, r.company_name, r.title, r.description, r.tags)
           for r in jobs.rss_stage(spark, d).collect()}
    assert got == want

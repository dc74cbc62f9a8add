import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from jobstar.sources import csv_records, feeds, jsonlines, pages

HEADER = ("country_code,date_added,job_board,job_description,job_title,job_type,location,organization,"
          "page_url,phone_number,salary,sector")


def records(spark, recs):
    rows = [(i, "export.csv", r) for i, r in enumerate(recs)]
    return spark.createDataFrame(rows, "record_id bigint, file_name string, record string")


def test_csv_stage_quotes_newlines_and_rejects(spark):
    recs = [
        HEADER,
        'US,3/5/2024,board,"Build ""fast"" pipelines.\nSecond line.",Data Engineer,Full Time,"Austin, TX",'
        'Café Müller GmbH,https://jobs.example/1,,,"python, sql ,spark"',
        'US,13/45/2024,b,d,t,ty,l,o,https://jobs.example/2,p,s,x',
        'US,3/5/2024,b,d,t,ty,l,o,https://jobs.example/3,p,s',
        'US,3/5/2024,b,d,t,ty,l,o,https://jobs.example/4,p,s,x,extra',
        'US,,b,,t,ty,l,,https://jobs.example/5,"",s,x',
        'US,03/05/24,b,d,t,ty,l,o,https://jobs.example/6,p,s,x',
    ]
    df = records(spark, recs)
    staged = {r.record_id: r for r in csv_records.csv_stage(df).collect()}
    assert sorted(staged) == [1, 5]
    r = staged[1]
    assert r.date_added == dt.date(2024, 3, 5)
    assert r.job_description == 'Build "fast" pipelines.\nSecond line.'
    assert r.location == "Austin, TX"
    assert r.sector == "python, sql ,spark"
    assert r.phone_number is None and r.salary is None
    e = staged[5]
    assert e.date_added is None and e.job_description is None and e.organization is None and e.phone_number is None
    rejects = {r.record_id: r.reason for r in csv_records.csv_rejects(df).collect()}
    assert rejects == {0: "bad_date", 2: "bad_date", 3: "field_count", 4: "field_count", 6: "bad_date"}


def test_reject_budget(spark):
    df = records(spark, [HEADER, "a,b", "a,b,c", "x,1/1/2024,b,d,t,ty,l,o,u,p,s,x", "US,99/1/2024,b,d,t,ty,l,o,u,p,s,x"])
    rejects = csv_records.csv_rejects(df)
    with pytest.raises(csv_records.RejectBudgetExceeded):
        csv_records.check_reject_budget(rejects, 4)
    assert csv_records.check_reject_budget(rejects, 5) == 4


def test_distinct_rows_counts_copies(spark):
    line = "US,3/5/2024,b,d,t,ty,l,o,https://jobs.example/1,p,s,x"
    df = records(spark, [line, line, line.replace("t,ty", "T,ty")])
    got = sorted((r.job_title, r.copies) for r in csv_records.distinct_rows(csv_records.csv_stage(df)).collect())
    assert got == [("T", 1), ("t", 2)]


def test_json_paths_stage(spark):
    lines = [
        (1, 2020, '{"AG_NAMN": "Acme AB", "ANTAL_AKT_PLATSER": "3", "FORSTA_PUBLICERINGSDATUM": "2020-01-02", '
                  '"PLATSRUBRIK": "  Kock ", "POSTNR": "123 456 789", "YRKE_ID": 9336, "HEMSIDA": ""}'),
        (2, 2020, '{"AG_NAMN": null, "ANTAL_AKT_PLATSER": 4, "SISTA_ANSOK_PUBLDATUM": "2020-02-03"}'),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, file_year int, line string")
    out = {r.line_id: r for r in jsonlines.json_paths_stage(df).collect()}
    a, b = out[1], out[2]
    assert a.agency_name == "Acme AB" and a.number_of_acting_sites == 3
    assert a.published_at == dt.date(2020, 1, 2) and a.job_title == "  Kock "
    assert a.zipcode == "123 456 789" and a.job_code == "9336" and a.website == ""
    assert a.address is None
    assert b.agency_name is None and b.number_of_acting_sites == 4 and b.expires_at == dt.date(2020, 2, 3)
    cols = jsonlines.json_paths_stage(df).columns
    assert cols[:4] == ["line_id", "file_year", "address", "agency_name"] and len(cols) == 21


def test_json_auto_stage_matches_paths(spark):
    df = spark.createDataFrame([(1, '{"ag_namn": "x", "ANTAL_AKT_PLATSER": 2, "EXTRA": 1}')], "line_id bigint, line string")
    r = jsonlines.json_auto_stage(df).first()
    assert r.ag_namn == "x" and r.antal_akt_platser == "2" and r.adressland is None


def test_page_cutoff(spark):
    rows = [(i, "s", dt.date(2024, 1, 1), p, body) for i, (p, body) in
            enumerate([(1, '[{"id":"a"}]'), (2, '[{"id":"b"}]'), (3, "[]"), (4, '[{"id":"c"}]')])]
    rows += [(10 + p, "t", dt.date(2024, 1, 1), p, '[{"id":"x"}]') for p in range(1, 14)]
    df = spark.createDataFrame(rows, "fetch_id bigint, search string, run_date date, page int, body string")
    kept = pages.kept_github_pages(df)
    got = sorted((r.search, r.page) for r in kept.collect())
    assert [p for s, p in got if s == "s"] == [1, 2]
    assert [p for s, p in got if s == "t"] == list(range(1, 12))


def test_github_stage_binds_by_name_and_keeps_first(spark):
    body1 = ('[{"title": "Eng €", "id": "a1", "created_at": "Tue Mar 05 08:09:10 UTC 2024", "company": "Acme",'
             ' "how_to_apply": "Mail €", "description": "中 desc"}, {"id": "a1", "title": "Second"}]')
    body2 = '[{"id": "a1", "title": "Later page"}]'
    rows = [(1, "s", dt.date(2024, 1, 1), 1, body1), (2, "s", dt.date(2024, 1, 1), 2, body2)]
    df = spark.createDataFrame(rows, "fetch_id bigint, search string, run_date date, page int, body string")
    staged = pages.github_stage(df).collect()
    assert len(staged) == 1
    r = staged[0]
    assert r.title == "Eng �" and r.description == "� desc" and r.how_to_apply == "Mail €"
    assert r.created_at == dt.datetime(2024, 3, 5, 8, 9, 10) and r.company == "Acme"


def test_landing_stage(spark):
    body = ('[{"id": 4217, "city": "Lisbon", "tags": ["Python", "SQL"], "relocation_paid": true, "remote": null,'
            ' "created_at": "2024-03-05T08:09:10.123Z", "expires_at": "2024-06-01", "gross_salary_low": 40000},'
            ' {"id": 4218, "tags": [], "relocation_paid": false}]')
    df = spark.createDataFrame([(1, "m", dt.date(2024, 1, 1), 0, body)],
                               "fetch_id bigint, market string, run_date date, page_offset int, body string")
    out = {r.id: r for r in pages.landing_stage(df).collect()}
    a, b = out[4217], out[4218]
    assert a.tags == "Python,SQL" and a.relocation_paid == 1 and a.remote == 0
    assert a.created_at == dt.datetime(2024, 3, 5, 8, 9, 10, 123000) and a.expires_at == dt.date(2024, 6, 1)
    assert a.gross_salary_low == Decimal("40000.00") and a.gross_salary_high is None
    assert b.tags == "" and b.relocation_paid == 0


def test_rss_stage(spark):
    # Made-up feed document for the test.
    body = ('<?xml version="1.0"?><rss version="2.0"><channel><title>x</title>'
            '<item><guid isPermaLink="false">101</guid><link>https://jobs.example/101</link>'
            '<author>  Acme &amp; Co </author><title>Engineer</title><description>&lt;p&gt;Build&lt;/p&gt;</description>'
            '<category>python</category><category>sql</category>'
            '<pubDate>Tue, 05 Mar 2024 08:09:10 +0200</pubDate><location>Berlin</location></item>\n'
            '<item><guid>102</guid><author><name>Beta AB</name></author><title>B</title>'
            '<description><![CDATA[<p>raw & html</p>]]></description><pubDate>Tue, 05 Mar 2024 08:09:10 GMT</pubDate></item>'
            '<item><guid>101</guid><title>repeat</title></item>'
            '</channel></rss>')
    df = spark.createDataFrame([(7, "f", dt.date(2024, 3, 5), body)], "fetch_id bigint, feed string, run_date date, body string")
    out = {r.id: r for r in feeds.rss_stage(df).collect()}
    assert sorted(out) == ["101", "102"]
    a, b = out["101"], out["102"]
    assert a.company_name == "  Acme & Co " and a.title == "Engineer" and a.description == "<p>Build</p>"
    assert a.tags == "python,sql" and a.location == "Berlin"
    assert a.published_at == dt.datetime(2024, 3, 5, 6, 9, 10)
    assert b.company_name == "Beta AB" and b.tags is None and b.location is None
    assert b.description == "<p>raw & html</p>"


FRAGMENT = """<div data-id="9">
  <div class="header-info"><div class="browse-table-row-name">
    <a class="startup-link" href="https://startups.example/acme/jobs">Acme &amp; Co</a></div></div>
  <div class="tags locations">
 Berlin</div><br>
  <div class="details-row jobs"><div class="content"><div class="listing-row"><div class="top">
    <div class="title"><a href="https://startups.example/acme/jobs/77-engineer">Engineer</a>
      <div class="tags">Full Time · Python</div></div>
    <div class="compensation">$80k – $120k · 0.1% – 0.5%</div>
  </div></div>
  <div class="listing-row"><div class="top"><div class="title"><a href="https://startups.example/acme/jobs/78/">Ops<br>Lead</a></div></div></div>
  </div></div>
</div>"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from jobstar.functions import salary as sal
from jobstar.functions import text as fx
from jobstar.functions import timestamps as ts


def one_col(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize("name,slug", [
    ("Acme, Inc.", "acme-inc"),
    ("Café Müller GmbH", "cafe-muller-gmbh"),
    ("A - B", "a---b"),
    ("Æther Straße", "ether-strase"),
    ("Łódź Labs", "od-labs"),
    ("AT&T", "at-t"),
    ("株式会社", ""),
    (None, None),
])
def test_company_slug(spark, name, slug):
    assert one_col(spark, [name], fx.company_slug) == [slug]


def test_slug_is_idempotent(spark):
    names = ["Acme, Inc.", "  Kakamimika  Consulting ", "Kákátílöká S.A.", "a---b", "Bemanningshuset Norrsken AB"]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    once = df.select(fx.company_slug(F.col("v")).alias("s"))
    twice = once.select(F.col("s"), fx.company_slug(F.col("s")).alias("t")).collect()
    assert all(r.s == r.t for r in twice)


def test_content_hash(spark):
    import hashlib
    df = spark.createDataFrame([(None, None, None, dt.date(2024, 3, 5)), ("A", "T", "D", None)],
                               "a string, t string, d string, p date")
    got = [r[0] for r in df.select(fx.content_hash_id(F.col("a"), F.col("t"), F.col("d"), F.col("p"))).collect()]
    assert got[0] == hashlib.md5(b"agencytitlejob_desc2024-03-05").hexdigest()
    assert got[1] is None


def test_namespaced_hash(spark):
    import hashlib
    assert one_col(spark, ["101"], fx.namespaced_hash_id) == [hashlib.md5(b"101_stackoverflow_jobs").hexdigest()]


def test_composite_slug(spark):
    df = spark.createDataFrame([("Åre AB", "Kock", dt.date(2024, 3, 5)), ("X", None, dt.date(2024, 1, 1))],
                               "a string, t string, p date")
    got = [r[0] for r in df.select(fx.composite_slug(F.col("a"), F.col("t"), F.col("p"))).collect()]
    assert got == ["are-ab-kock-2024-03-05", None]


def test_unicode_scrub(spark):
    got = one_col(spark, ["é€中😀я", "plain ascii", None], fx.unicode_scrub)
    assert got == ["é���я", "plain ascii", None]
    again = one_col(spark, [got[0]], fx.unicode_scrub)
    assert again == [got[0]]


def test_truncate_utf8(spark):
    assert one_col(spark, ["aéé"], lambda c: fx.truncate_utf8(c, 4)) == ["aé"]
    assert one_col(spark, ["a😀b"], lambda c: fx.truncate_utf8(c, 4)) == ["a"]
    assert one_col(spark, ["a😀b"], lambda c: fx.truncate_utf8(c, 5)) == ["a😀"]
    assert one_col(spark, ["short", None], lambda c: fx.truncate_utf8(c, 10)) == ["short", None]
    assert one_col(spark, ["€€€"], lambda c: fx.truncate_utf8(c, 8)) == ["€€"]


def test_url_segments(spark):
    urls = ["https://startups.example/acme/jobs/77-engineer", "https://x.example/a/", "single", None]
    assert one_col(spark, urls, fx.url_last_segment) == ["77-engineer", "", "single", None]
    assert one_col(spark, urls, fx.url_second_last_segment) == ["jobs", "a", None, None]


def test_dot_tags(spark):
    texts = ["Full Time · Python", "Internship\n·\xa0.NET\n·\xa0Ruby", "A ·  · B", "Solo"]
    assert one_col(spark, texts, fx.dot_tags_normalise) == ["Full Time,Python", "Internship,.NET,Ruby", "A,,B", "Solo"]


def test_skills_of(spark):
    got = one_col(spark, [" Python, sql ,PYTHON,, ", None, ""], fx.skills_of)
    assert got == [["python", "sql"], [], []]


def test_ctime(spark):
    got = one_col(spark, ["Tue Mar 05 08:09:10 UTC 2024", "Sat Dec 30 03:26:49 UTC 2023", "garbage"], ts.ctime_timestamp)
    assert got == [dt.datetime(2024, 3, 5, 8, 9, 10), dt.datetime(2023, 12, 30, 3, 26, 49), None]


def test_feed_timestamp(spark):
    got = one_col(spark, ["Tue, 05 Mar 2024 08:09:10 +0200", "Sat, 30 Dec 2023 08:17:10 Z",
                          "Sun, 31 Dec 2023 13:00:03 GMT", "Sun, 31 Dec 2023 09:54:11 -0500", "nope"],
                  ts.feed_timestamp)
    assert got == [dt.datetime(2024, 3, 5, 6, 9, 10), dt.datetime(2023, 12, 30, 8, 17, 10),
                   dt.datetime(2023, 12, 31, 13, 0, 3), dt.datetime(2023, 12, 31, 14, 54, 11), None]


def test_iso_wall_timestamp(spark):
    got = one_col(spark, ["2024-03-05T08:09:10.123Z", "2024-03-06T00:00:00Z", "bad"], ts.iso_wall_timestamp)
    assert got == [dt.datetime(2024, 3, 5, 8, 9, 10, 123000), dt.datetime(2024, 3, 6), None]


@pytest.mark.parametrize("pay,low,high", [
    ("$80k – $120k · 0.1% – 0.5%", Decimal("80000.00"), Decimal("120000.00")),
    ("€45,000 – €60,000", Decimal("45000.00"), Decimal("60000.00")),
    ("$90k", None, None),
    ("$80k - $120k", None, None),
    ("$1.5k – $2.5k", Decimal("1500.00"), Decimal("2500.00")),
    ("0.1% – 0.5%", None, None),
    ("$80k –", Decimal("80000.00"), None),
    ("No equity", None, None),
])
def test_salary_range(spark, pay, low, high):
    df = spark.createDataFrame([(pay,)], "p string")
    salary_text, _ = sal.split_pay_text(F.col("p"))
    lo, hi = sal.salary_bounds(salary_text)
    row = df.select(lo.alias("lo"), hi.alias("hi")).first()
    assert (row.lo, row.hi) == (low, high)


def test_pay_text_split(spark):
    df = spark.createDataFrame([("$73k – $110k · No equity",), ("$1k",)], "p string")
    s, e = sal.split_pay_text(F.col("p"))
    assert [tuple(r) for r in df.select(s, e).collect()] == [("$73k – $110k", "No equity"), ("$1k", None)]

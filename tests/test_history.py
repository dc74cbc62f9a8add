"""Versions of postings, source activity, locations and index changes on small made-up rows."""

import datetime as dt
import random
from itertools import groupby

from pyspark.sql import functions as F

from jobstar import jobs
from jobstar.operators import places
from jobstar.operators.warehouse import Warehouse
from jobstar.plans import history, providers, search_index
from jobstar.plans.export import DOCUMENT_COLUMNS
from jobstar.schemas import FACT_COLUMNS, FACT_SCHEMA

DAY = dt.date(2024, 1, 1)


def fact_rows(spark, rows):
    """Rows (run_date, name, place, position, id, title) shaped like a provider's mapping."""
    table = spark.createDataFrame(rows, "_o0 date, _o1 string, _o2 int, _o3 int, id string, title string").withColumn("provider_id", F.lit("p"))
    facts = [F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields]
    return table.select(*facts, "_o0", "_o1", "_o2", "_o3")


def test_versions_equal_a_plain_loop(spark):
    rng = random.Random(7)
    rows = [(DAY + dt.timedelta(rng.randrange(20)), rng.choice("ab"), rng.randrange(3), n, f"id{rng.randrange(12)}", rng.choice(["x", "y", None, ""]))
            for n in range(150)]
    want = []
    first = {}
    for row in sorted(rows, key=lambda r: (r[4], *r[:4])):
        first.setdefault((row[4], row[0]), row[5])
    for posting, days in groupby(first.items(), key=lambda x: x[0][0]):
        versions = []
        for (_, day), title in days:
            if versions and versions[-1][0] == title:
                versions[-1][2] = day
            else:
                versions.append([title, day, day])
        ends = [v[1] for v in versions[1:]] + [None]
        want += [(posting, v[0], i, v[1], v[2], end) for i, (v, end) in enumerate(zip(versions, ends), 1)]
    rows.append((DAY, "a", 0, 0, None, "no id"))
    got = history.posting_history([fact_rows(spark, rows[:70]), fact_rows(spark, rows[70:])])
    assert got.columns == [*FACT_COLUMNS, "version", "valid_from", "last_seen", "valid_to"]
    got = got.select("id", "title", "version", "valid_from", "last_seen", "valid_to").collect()
    assert sorted(map(tuple, got), key=lambda r: (r[0], r[2])) == sorted(want, key=lambda r: (r[0], r[2]))
    assert any(v[2] > 2 for v in want)


def test_days_without_a_run_have_zeros(spark):
    day = lambda n: DAY + dt.timedelta(n)
    runs = spark.createDataFrame([("a", day(0)), ("a", day(0)), ("a", day(3)), ("b", day(2)), ("b", day(4))], "provider_id string, run_date date")
    listed = spark.createDataFrame([("a", "1", day(0)), ("a", "1", day(0)), ("a", "1", day(3)), ("a", "2", day(3)), ("b", "1", day(4)), ("b", None, day(4))],
                                   "provider_id string, id string, run_date date")
    got = sorted(map(tuple, history.source_activity(runs, listed).collect()))
    assert got == [("a", day(0), 2, 1, 1), ("a", day(1), 0, 0, 0), ("a", day(2), 0, 0, 0), ("a", day(3), 1, 2, 1), ("a", day(4), 0, 0, 0),
                   ("b", day(2), 1, 0, 0), ("b", day(3), 0, 0, 0), ("b", day(4), 1, 1, 1)]
    assert history.source_activity(runs.limit(0), listed.limit(0)).count() == 0


def test_locations_name_known_places(spark):
    cities = spark.createDataFrame([(" Berlin", "DE"), ("BERLIN", "DE"), ("London", "GB"), ("Paris", "FR"), ("Paris", "US"), ("New \t York", "US")], "city string, code string")
    countries = spark.createDataFrame([("Germany", "DE"), ("UK", "GB"), ("France", "FR"), ("Congo", "CG"), ("Congo", "CD"), ("USA", "US")], "country string, code string")
    texts = {
        "berlin, Germany": ("BERLIN", "DE"), "London, UK": ("London", "GB"), "Remote": (None, None), None: (None, None), "": (None, None), " , ,": (None, None),
        "Paris": (None, None), "Paris, France": ("Paris", "FR"), "London, France, USA": (None, "US"), "Congo, London": ("London", "GB"),
        "Hamburg, Germany": (None, "DE"), "new york , x": ("New \t York", "US"), "Paris, New York": ("Paris", "US"), "Bérlin": (None, None)}
    postings = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "London, UK"])], "id int, location string")
    got = places.resolve_locations(postings, cities, countries).collect()
    assert len(got) == len(texts) + 1
    assert {r["location"]: (r["city"], r["country_code"]) for r in got} == texts


def test_index_gets_only_changes(spark, tmp_path):
    def documents(rows):
        table = spark.createDataFrame(rows, "objectID string, title string, description string")
        return table.select(*[F.col(c) if c in table.columns else F.lit(None).cast("string").alias(c) for c in DOCUMENT_COLUMNS])

    wh = Warehouse(spark, str(tmp_path))
    first = [("1", "a", None), ("2", "b", "x"), ("3", "c", ""), ("4", "d", "1:")]
    then = [("1", "a", ""), ("2", "b", "x"), ("4", "d1", ":"), ("5", "new", None)]
    assert {r["change"] for r in search_index.update_index(wh, documents(first)).collect()} == {"added"}
    found = {r["objectID"]: (r["change"], r["title"], r["description"]) for r in search_index.update_index(wh, documents(then)).collect()}
    assert found == {"1": ("changed", "a", ""), "3": ("removed", None, None), "4": ("changed", "d1", ":"), "5": ("added", "new", None)}
    assert search_index.update_index(wh, documents(then)).count() == 0


def test_earlier_fetch_of_a_day_wins(spark):
    columns = "run_date date, feed string, fetch_id long, position int, id string, remote_url string, location string, company_name string, title string, description string, tags string, published_at timestamp_ntz"
    row = lambda fetch, position, title: (DAY, "jobs", fetch, position, "101", None, None, "A", title, None, None, None)
    staged = spark.createDataFrame([row(8, 0, "second fetch"), row(7, 30, "first fetch")], columns)
    assert [r["title"] for r in providers.stackoverflow_vacancies(staged).collect()] == ["first fetch"]


def test_agencies_are_named_by_their_earliest_year(spark, tmp_path):
    lines = [(1, 2016, "Acme AB"), (2, 2015, "acme ab"), (3, 2015, "acme, ab"), (4, 2016, "Known")]
    lines = spark.createDataFrame([(i, year, f'{{"AG_NAMN": "{name}"}}') for i, year, name in lines], "line_id long, file_year int, line string")
    lines.write.parquet(f"{tmp_path}/jobtech_lines.parquet")
    spark.createDataFrame([("known", "Known", None)], "id string, name string, remote_url string").write.parquet(f"{tmp_path}/companies.parquet")
    assert list(map(tuple, jobs.companies_distinct(spark, str(tmp_path), "jobtech").collect())) == [("acme-ab", "acme ab", None)]

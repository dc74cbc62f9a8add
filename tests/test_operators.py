import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobstar.operators.warehouse import Warehouse
from jobstar.operators import dimensions as dims
from jobstar.operators import keys
from jobstar.operators.ids import dense_sequence
from jobstar.operators.quality import EmptyTableError, constraint_audit, gate, row_counts


def test_first_per_key_is_an_aggregate_and_picks_least_order(spark):
    rows = [("k", 3, "c"), ("k", 1, "a"), ("k", 2, "b"), ("j", 5, "x"), (None, 1, "n")]
    df = spark.createDataFrame(rows, "key string, o int, v string")
    got = sorted((r.key or "", r.v) for r in keys.first_per_key(df, ["key"], ["o"]).collect())
    assert got == [("", "n"), ("j", "x"), ("k", "a")]
    plan = keys.first_per_key(df, ["key"], ["o"])._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan


def test_anti_join_drops_and_counts_null_keys(spark):
    batch = spark.createDataFrame([("a",), ("b",), (None,)], "id string")
    stored = spark.createDataFrame([("a",), (None,)], "id string")
    res = keys.new_rows_anti_join(batch, stored, "id")
    assert [r.id for r in res.rows.collect()] == ["b"]
    assert res.null_key_count() == 1
    empty = spark.createDataFrame([], "id string")
    res2 = keys.new_rows_anti_join(batch, empty, "id")
    assert sorted(r.id for r in res2.rows.collect()) == ["a", "b"] and res2.null_key_count() == 1


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_dense_sequence_independent_of_partitioning(spark, parts):
    urls = [f"u{i:04d}" for i in range(500)]
    df = spark.createDataFrame([(u,) for u in reversed(urls)], "page_url string").repartition(parts)
    got = {r.page_url: r.n for r in dense_sequence(df, "page_url", 2, partitions=parts).collect()}
    assert got == {u: i + 3 for i, u in enumerate(sorted(urls))}


def test_dense_sequence_example(spark):
    df = spark.createDataFrame([("b",), ("a",)], "page_url string")
    assert {r.page_url: r.n for r in dense_sequence(df, "page_url", 2).collect()} == {"a": 3, "b": 4}


def test_companies_representative_greatest_id_textually(spark):
    staged = spark.createDataFrame([("9", "ACME INC", None), ("10", "Acme, Inc.", "https://b.example"),
                                    ("10", "Acme Inc", "https://a.example")], "id string, company string, company_url string")
    out = dims.companies_representative(staged, "company", None, url_col="company_url").collect()
    assert [(r.id, r.name, r.remote_url) for r in out] == [("acme-inc", "ACME INC", "https://b.example")]


def test_companies_distinct_least_spelling_and_stored(spark):
    staged = spark.createDataFrame([("Acme, Inc.",), ("ACME INC",), ("Beta",), (None,), ("株式会社",)], "organization string")
    stored = spark.createDataFrame([("beta", "Beta", None)], "id string, name string, remote_url string")
    out = sorted((r.id, r.name) for r in dims.companies_distinct(staged, "organization", stored).collect())
    assert out == [("", "株式会社"), ("acme-inc", "ACME INC")]


def test_tags_bounded(spark):
    many = ",".join(f"t{i}" for i in range(61))
    staged = spark.createDataFrame([("a, b,,a",), (many,), (None,), ("x" * 51 + ", " + "y" * 50,)], "sector string")
    stored = spark.createDataFrame([("t0",)], "tag string")
    got = {r.tag for r in dims.tags_bounded(staged, stored).collect()}
    assert {"a", "b", ""} <= got and "t59" in got and "t60" not in got and "t0" not in got
    assert "y" * 50 in got and "x" * 51 not in got


def test_tags_unnested(spark):
    staged = spark.createDataFrame([("a, b",), ("",), (None,), ("Python,python,,",)], "tags string")
    got = {r.tag for r in dims.tags_unnested(staged, None).collect()}
    assert got == {"a", " b", "Python", "python", ""}


def test_gate_names_first_empty(spark):
    a = spark.createDataFrame([(1,)], "x int")
    e = spark.createDataFrame([], "x int")
    with pytest.raises(EmptyTableError, match="second"):
        gate(row_counts([("first", a, None), ("second", e, None), ("third", e, None)]))
    report = gate(row_counts([("first", a, None), ("pred", a, F.col("x") == 1)])).collect()
    assert [(r.check_name, r.row_count) for r in report] == [("first", 1), ("pred", 1)]


def test_constraint_audit(spark):
    from jobstar.schemas import FACT_SCHEMA
    facts = spark.createDataFrame([
        ("a", "p", None, None, "x" * 256, None, None, None, None, None, None, None, None, None, 0, None, None),
        ("a", None, None, None, None, None, None, None, None, None, None, None, None, None, 0, None, None),
    ], FACT_SCHEMA)
    companies = spark.createDataFrame([("c", "n", None)], "id string, name string, remote_url string")
    tags = spark.createDataFrame([("t",), ("t",), (None,)], "tag string")
    got = {(r.table_name, r.column_name, r.rule): r.violations for r in constraint_audit(facts, companies, tags).collect()}
    assert got[("job_vacancies", "id", "duplicate_key")] == 2
    assert got[("job_vacancies", "provider_id", "null_required")] == 1
    assert got[("job_vacancies", "location", "over_width")] == 1
    assert got[("tags", "tag", "duplicate_key")] == 2 and got[("tags", "tag", "null_required")] == 1
    assert got[("companies", "id", "duplicate_key")] == 0


def test_rows_are_counted_while_written(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    some = spark.range(7).repartition(3)
    none = spark.range(0)
    for rows, n in ((some, 7), (none, 0), (some.where("false"), 0), (some.join(some, "id", "left_anti"), 0), (some.join(none, "id"), 0)):
        assert wh.stage(rows, "batch").count() == n == wh.written["batch"]

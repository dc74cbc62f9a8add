"""Row-count gates and constraint audits of the warehouse tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.schemas import COMPANY_FIELDS, FACT_FIELDS, FACT_REQUIRED, PROVIDERS, TAG_FIELDS


class EmptyTableError(ValueError):
    """Raised by a count gate when a checked table (or provider slice) is empty."""


def row_counts(checks: list[tuple[str, DataFrame, Column | None]]) -> DataFrame:
    """One row per check: its name and the number of rows under its predicate.

    Checks of the same DataFrame are counted in one scan of it.
    """
    tables: dict[int, tuple[DataFrame, list[Column]]] = {}
    for i, (name, df, predicate) in enumerate(checks):
        rows = F.count(F.lit(1)) if predicate is None else F.count_if(predicate)
        check = F.struct(F.lit(i).alias("_order"), F.lit(name).alias("check_name"), rows.alias("row_count"))
        tables.setdefault(id(df), (df, []))[1].append(check)
    return reduce(DataFrame.unionByName, [df.agg(F.array(*found).alias("checks")).select(F.inline("checks"))
                                          for df, found in tables.values()])


def require_rows(name: str, rows: int) -> None:
    """Raise naming the check if it found no row."""
    if rows == 0:
        raise EmptyTableError(f"data quality check failed: {name} returned no rows")


def gate(report: DataFrame) -> DataFrame:
    """Raise naming the first empty check; otherwise return the counts, which are taken once."""
    rows = sorted(report.collect(), key=lambda r: r["_order"])
    for r in rows:
        require_rows(r["check_name"], r["row_count"])
    return report.sparkSession.createDataFrame([(r["check_name"], r["row_count"]) for r in rows],
                                               "check_name string, row_count bigint")


def warehouse_checks(facts: DataFrame, companies: DataFrame, tags: DataFrame, providers=PROVIDERS):
    checks = [("companies", companies, None), ("tags", tags, None)]
    checks += [(f"job_vacancies:{p}", facts, F.col("provider_id") == p) for p in providers]
    return checks


def constraint_audit(facts: DataFrame, companies: DataFrame, tags: DataFrame) -> DataFrame:
    """Violations of key, not-null and width rules, zeros included.

    Widths are counted in characters.  Offending values are reported, never cut.
    """
    def audit(table: str, df: DataFrame, key: str, required: list[str], fields) -> DataFrame:
        dup = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("c"))
               .where("c > 1").agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("v"))
               .select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                       F.lit("duplicate_key").alias("rule"), F.col("v").alias("violations")))
        rules = [(c, "null_required", F.col(c).isNull()) for c in required]
        rules += [(n, "over_width", F.length(F.col(n)) > w) for n, _, w in fields if w is not None]
        counts = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
        stack = ", ".join(f"'{c}', '{r}', r{i}" for i, (c, r, _) in enumerate(rules))
        per_rule = counts.selectExpr(f"stack({len(rules)}, {stack}) as (column_name, rule, violations)")
        per_rule = per_rule.select(F.lit(table).alias("table_name"), "column_name", "rule",
                                   F.col("violations").cast("bigint"))
        return dup.unionByName(per_rule)

    return (audit("job_vacancies", facts, "id", FACT_REQUIRED, FACT_FIELDS)
            .unionByName(audit("companies", companies, "id", ["id"], COMPANY_FIELDS))
            .unionByName(audit("tags", tags, "tag", ["tag"], TAG_FIELDS)))


# ---------------------------------------------------------------- expected results as DuckDB SQL

ROW_COUNT_GATE_SQL = """
select 'companies' as check_name, (select count(*) from companies) as row_count
union all select 'tags', (select count(*) from tags)
union all select 'job_vacancies:' || p, (select count(*) from job_vacancies where provider_id = p)
from (values ('dice_com'), ('jobtechdevse'), ('github_jobs'), ('landing_jobs'), ('stackoverflow_jobs'), ('angels_co')) t(p)
"""


def _audit_sql(table: str, key: str, required: list[str], fields) -> str:
    parts = [f"select '{table}' as table_name, '{key}' as column_name, 'duplicate_key' as rule, "
             f"coalesce((select sum(c) from (select count(*) as c from {table} where {key} is not null "
             f"group by {key} having count(*) > 1)), 0)::bigint as violations"]
    parts += [f"select '{table}', '{c}', 'null_required', count(*) filter (where {c} is null)::bigint from {table}"
              for c in required]
    parts += [f"select '{table}', '{n}', 'over_width', count(*) filter (where length({n}) > {w})::bigint from {table}"
              for n, _, w in fields if w is not None]
    return "\nunion all ".join(parts)


CONSTRAINT_AUDIT_SQL = "\nunion all ".join([
    _audit_sql("job_vacancies", "id", FACT_REQUIRED, FACT_FIELDS),
    _audit_sql("companies", "id", ["id"], COMPANY_FIELDS),
    _audit_sql("tags", "tag", ["tag"], TAG_FIELDS),
])

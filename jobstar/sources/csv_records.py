"""Job-board CSV exports: one RFC 4180 record per row, 12 fields in a fixed order.

Records are tokenised by a regular expression in the JVM: a field is either a quoted
run (quotes doubled inside, newlines and commas allowed) or any run without commas.
Malformed records are set aside with a reason instead of failing the load.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.functions.text import truncate_utf8
from jobstar.schemas import DICE_STAGE_COLUMNS, DICE_WIDTHS

# One CSV field with the comma before it; the first field gets one as well, so that an
# empty field never swallows the next comma.  Possessive quantifiers keep long quoted
# fields from deep regex backtracking.
_FIELD = ',("(?:[^"]++|"")*+"|[^,]*)'
#: Month and day with one or two digits and a four-digit year.
DATE_FORMAT = "M/d/yyyy"
DEFAULT_REJECT_BUDGET = 6000


class RejectBudgetExceeded(RuntimeError):
    """Raised when the number of rejected records reaches the budget."""


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def tokenize(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Add ``fields``: the record's unquoted fields (empty ones NULL)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col(record_col)), F.lit(_FIELD), 1)
    return records.withColumn("fields", F.transform(raw, _unquote))


def date_shape(date_format: str) -> str:
    """A regular expression for the texts that a date format of the letters y, M and d describes.

    The parser takes a short year for a long one, so ``3/5/24`` must be ruled out first.
    """
    digits = lambda letters: "[0-9]{1,2}" if len(letters) == 1 else f"[0-9]{{{len(letters)}}}"
    parts = re.findall("y+|M+|d+|[^yMd]+", date_format)
    return "^" + "".join(digits(p) if p[0] in "yMd" else re.escape(p) for p in parts) + "$"


def _classified(records: DataFrame, columns: list[str], date_col: str | None, date_format: str) -> DataFrame:
    tok = tokenize(records)
    n = len(columns)
    typed = [F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(columns)]
    out = tok.select("*", F.size("fields").alias("_n_fields"), *typed).drop("fields")
    if date_col is not None:
        text = F.col(date_col)
        parsed = F.when(text.rlike(date_shape(date_format)), F.try_to_date(text, date_format))
        bad_date = text.isNotNull() & parsed.isNull()
        out = out.withColumns({"_bad_date": bad_date, date_col: parsed})
    else:
        out = out.withColumn("_bad_date", F.lit(False))
    reason = (F.when(~F.col("_n_fields").eqNullSafe(n), F.lit("field_count"))
              .when(F.col("_bad_date"), F.lit("bad_date")))
    return out.withColumn("_reject_reason", reason).drop("_n_fields", "_bad_date")


def classify_dice_records(records: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Every record with its 12 typed fields and a reject reason (NULL when good)."""
    return _classified(records, DICE_STAGE_COLUMNS, "date_added", date_format)


def csv_stage(records: DataFrame) -> DataFrame:
    """Good records as the typed 12-column staging table, keyed by record_id."""
    c = classify_dice_records(records)
    return c.where(F.col("_reject_reason").isNull()).select("record_id", *DICE_STAGE_COLUMNS)


def csv_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot be staged, with the reason."""
    c = classify_dice_records(records)
    return (c.where(F.col("_reject_reason").isNotNull())
             .select("record_id", "file_name", F.col("_reject_reason").alias("reason")))


def check_reject_budget(rejects: DataFrame, budget: int = DEFAULT_REJECT_BUDGET) -> int:
    """Count rejects over the whole input; raise when the count reaches the budget."""
    n = rejects.count()
    if n >= budget:
        raise RejectBudgetExceeded(f"{n} rejected CSV records reach the budget of {budget}")
    return n


def truncate_columns(staged: DataFrame, widths: dict[str, int] = DICE_WIDTHS) -> DataFrame:
    """Cut text longer than its declared width (in UTF-8 bytes) to whole characters."""
    cols = [truncate_utf8(F.col(c), widths[c]).alias(c) if c in widths else F.col(c) for c in staged.columns]
    return staged.select(*cols)


def distinct_rows(staged: DataFrame, columns: list[str] = DICE_STAGE_COLUMNS) -> DataFrame:
    """Whole-row de-duplication with the number of copies of each distinct row."""
    return staged.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

def _field_sql(i: int) -> str:
    f = f"f[{i + 1}]"
    value = (f"case when length({f}) >= 2 and starts_with({f}, '\"') and ends_with({f}, '\"') "
             f"then replace({f}[2:length({f}) - 1], '\"\"', '\"') else {f} end")
    return f"nullif({value}, '')"


_CLASSIFIED_SQL = f"""
with t as (select record_id, file_name, regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1) as f
           from dice_records),
c as (select record_id, file_name, len(f) as n, {", ".join(f"{_field_sql(i)} as {c}" for i, c in enumerate(DICE_STAGE_COLUMNS))}
      from t)
select *, case when n is distinct from {len(DICE_STAGE_COLUMNS)} then 'field_count'
               when date_added is not null and (not regexp_full_match(date_added, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                    or try_strptime(date_added, '%m/%d/%Y') is null) then 'bad_date' end as reason
from c
"""

CSV_STAGE_SQL = f"""
select record_id, {", ".join("cast(try_strptime(date_added, '%m/%d/%Y') as date) as date_added" if c == "date_added"
                              else c for c in DICE_STAGE_COLUMNS)}
from ({_CLASSIFIED_SQL}) where reason is null
"""

CSV_REJECT_BUDGET_SQL = f"select record_id, file_name, reason from ({_CLASSIFIED_SQL}) where reason is not null"

DISTINCT_ROWS_SQL = f"""
select {", ".join(DICE_STAGE_COLUMNS)}, count(*) as copies from ({CSV_STAGE_SQL}) group by all
"""

PROVIDER_SCOPED_ANTI_JOIN_SQL = f"""
select s.record_id, s.page_url from ({CSV_STAGE_SQL}) s
where s.page_url is not null and not exists (
    select 1 from job_vacancies j where j.provider_id = 'dice_com' and j.remote_id_on_provider = s.page_url)
"""

SEQUENTIAL_IDS_SQL = f"""
with new as (select distinct page_url from ({PROVIDER_SCOPED_ANTI_JOIN_SQL})),
m as (select coalesce(max(cast(regexp_extract(id, '^([0-9]+)-dice_com$', 1) as hugeint)), 0) as m
      from job_vacancies where regexp_full_match(id, '[0-9]+-dice_com')),
r as (select page_url, m.m + row_number() over (order by page_url) as n from new, m)
select page_url, cast(n as bigint) as n, cast(n as varchar) || '-dice_com' as id from r
"""

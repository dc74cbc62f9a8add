"""Yearly JSON-lines ad files of a public employment service."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobstar.schemas import JOBTECH_DATE_COLUMNS, JOBTECH_INT_COLUMNS, JOBTECH_PATHS

# Every key is read as text: JSON numbers come back as their decimal text, so the
# typed casts below see quoted and unquoted numbers alike.
_KEYS_AS_TEXT = T.StructType([T.StructField(key, T.StringType(), True) for _, key in JOBTECH_PATHS])


def json_paths_stage(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Map the 19 keys of each line to 19 typed staging columns, in declared order.

    Key names match exactly; an absent key or JSON null gives NULL.  Lines other
    than ``line_col`` (for example ``line_id`` and ``file_year``) are kept in front.
    """
    keep = [c for c in lines.columns if c != line_col]
    # The struct is a column of its own before its fields are read, or each field would
    # parse the line again.
    parsed = lines.select(*keep, F.from_json(F.col(line_col), _KEYS_AS_TEXT).alias("_line"))
    cols = []
    for column, key in JOBTECH_PATHS:
        value = F.col("_line").getField(key)
        if column in JOBTECH_INT_COLUMNS:
            value = F.trim(value).try_cast("int")
        elif column in JOBTECH_DATE_COLUMNS:
            value = value.try_cast("date")
        cols.append(value.alias(column))
    return parsed.select(*keep, *cols)


def json_auto_stage(lines: DataFrame, columns: list[str] | None = None, line_col: str = "line") -> DataFrame:
    """Stage lines by matching keys to target column names, ignoring case.

    Every target column is text.  Keys with no matching column are ignored.
    """
    columns = columns or [key.lower() for _, key in JOBTECH_PATHS]
    keep = [c for c in lines.columns if c != line_col]
    as_map = F.from_json(F.col(line_col), T.MapType(T.StringType(), T.StringType()))
    parsed = lines.select(*keep, F.map_entries(as_map).alias("_line"))
    cols = []

    def named(column):
        return lambda e: F.lower(e.getField("key")) == column

    for column in columns:
        hit = F.filter(F.col("_line"), named(column))
        cols.append(F.try_element_at(hit, F.lit(1)).getField("value").alias(column))
    return parsed.select(*keep, *cols)


def scan_years(spark: SparkSession, path: str, years: Iterable[int] | None) -> DataFrame:
    """Read the JSON-lines table, keeping only the chosen file years.

    The year predicate is pushed to the Parquet scan; on a ``file_year=`` partitioned
    layout it prunes whole folders, so other years are never read.
    """
    lines = spark.read.parquet(path)
    if years is None:
        return lines
    years = sorted({int(y) for y in years})
    return lines.where(F.col("file_year").isin(years))


def scan_run_date(spark: SparkSession, path: str, run_date) -> DataFrame:
    """Rows of the yearly file that a run date selects (its calendar year)."""
    return scan_years(spark, path, [run_date.year])


def year_files(spark: SparkSession, root: str, first: int | None = None, last: int | None = None) -> dict[int, str]:
    """The files named ``<year>.json`` below a folder, by year, from ``first`` to ``last``.

    Only names are looked at; no file is opened.
    """
    names = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
             .load(root).select("path"))
    found = {int(m[1]): path for (path,) in names.collect() if (m := re.search(r"/([0-9]{4})\.json$", path))}
    return {year: path for year, path in sorted(found.items()) if (first is None or year >= first) and (last is None or year <= last)}


def read_years(spark: SparkSession, root: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """``file_year`` and ``line`` of the yearly files from ``first`` to ``last``; missing years give no rows."""
    paths = list(year_files(spark, root, first, last).values())
    if not paths:
        return spark.createDataFrame([], "file_year int, line string")
    year = F.regexp_extract(F.col("_metadata.file_name"), "^([0-9]{4})", 1).cast("int")
    return spark.read.text(paths, lineSep="\n").select(year.alias("file_year"), F.col("value").alias("line"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

def _paths_sql_columns() -> str:
    cols = []
    for column, key in JOBTECH_PATHS:
        value = f"json_extract_string(line, '$.{key}')"
        if column in JOBTECH_INT_COLUMNS:
            value = f"try_cast(trim({value}) as integer)"
        elif column in JOBTECH_DATE_COLUMNS:
            value = f"try_cast({value} as date)"
        cols.append(f"{value} as {column}")
    return ", ".join(cols)


JSON_PATHS_STAGE_SQL = f"select line_id, file_year, {_paths_sql_columns()} from jobtech_lines"

DATED_PATH_SCAN_SQL = """
select line_id, file_year, line from jobtech_lines where file_year = (select max(file_year) from jobtech_lines)
"""


def _auto_sql() -> str:
    cols = []
    for _, key in JOBTECH_PATHS:
        name = key.lower()
        match = f"list_filter(json_keys(line), lambda k: lower(k) = '{name}')[1]"
        cols.append(f"json_extract_string(line, '$.\"' || {match} || '\"') as {name}")
    return f"select line_id, {', '.join(cols)} from jobtech_lines"


# Keys matched to column names ignoring case (the first matching key wins).
JSON_AUTO_STAGE_SQL = _auto_sql()

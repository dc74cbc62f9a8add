"""The star on plain Parquet: fact partitioned by provider, two small dimensions.

Parquet has no keys or MERGE, so repeatable loads are built from anti-joins and
appends: every batch is first written to its own folder (which also cuts the
lineage, so the anti-join is never re-evaluated after the append) and then appended.
One writer per warehouse is assumed; dimensions are written before the fact, so a
rerun after a failure completes a partial load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobstar.operators.keys import first_per_key, new_rows_anti_join
from jobstar.schemas import (
    COMPANY_COLUMNS,
    COMPANY_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
    TAG_COLUMNS,
    TAG_SCHEMA,
)
from jobstar.session import path_exists, prepare


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the target's columns by name, cast to the target types; absent ones NULL."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


class Warehouse:
    """A warehouse folder holding ``job_vacancies``, ``companies`` and ``tags``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")
        self.fact_path = f"{self.root}/job_vacancies"
        self.companies_path = f"{self.root}/companies"
        self.tags_path = f"{self.root}/tags"
        # Read-only tables stored before this warehouse folder existed (see ``on_snapshot``).
        self.base: dict[str, DataFrame] = {}
        # Which of this folder's own tables hold files (all of them for an existing folder).
        self.own = {"job_vacancies": True, "companies": True, "tags": True}
        # Rows of each staging table and batch as last written, counted while they were written.
        self.written: dict[str, int] = {}

    # -- creation -----------------------------------------------------------
    def init_empty(self) -> "Warehouse":
        """Reset the three tables to empty."""
        empty = self.spark.createDataFrame([], FACT_SCHEMA)
        empty.write.mode("overwrite").partitionBy("provider_id").parquet(self.fact_path)
        self.spark.createDataFrame([], COMPANY_SCHEMA).write.mode("overwrite").parquet(self.companies_path)
        self.spark.createDataFrame([], TAG_SCHEMA).write.mode("overwrite").parquet(self.tags_path)
        self.own = {"job_vacancies": True, "companies": True, "tags": True}
        self.base = {}
        return self

    def describe(self) -> DataFrame:
        """One row per column of the three tables, with its type and the table's row count."""
        tables = {"job_vacancies": self.facts(), "companies": self.companies(), "tags": self.tags()}
        columns = []
        for name, table in tables.items():
            rows = table.count()
            columns += [(name, i, column, kind, rows) for i, (column, kind) in enumerate(table.dtypes, 1)]
        return self.spark.createDataFrame(
            columns, "table_name string, position int, column_name string, column_type string, row_count bigint")

    def on_snapshot(self, job_vacancies: DataFrame, companies: DataFrame, tags: DataFrame) -> "Warehouse":
        """Layer this warehouse over stored tables that must not be written to.

        The stored tables stay where they are and are read as a base; everything this
        warehouse adds goes to its own folder, and reads return the union.  Keys never
        repeat across the layers because every insert anti-joins the combined keys, so
        nothing is copied, whatever the size of the stored fact.
        """
        # What an earlier session added to this folder still counts.
        self.own = {name: path_exists(self.spark, f"{self.root}/{name}") for name in ("job_vacancies", "companies", "tags")}
        self.base = {"job_vacancies": conform(job_vacancies, FACT_SCHEMA),
                     "companies": conform(companies, COMPANY_SCHEMA),
                     "tags": conform(tags, TAG_SCHEMA)}
        return self

    def restore(self, job_vacancies: DataFrame, companies: DataFrame, tags: DataFrame) -> "Warehouse":
        """Fill the warehouse from a snapshot of the three tables."""
        self.write_fact(conform(job_vacancies, FACT_SCHEMA), "overwrite")
        conform(companies, COMPANY_SCHEMA).write.mode("overwrite").parquet(self.companies_path)
        conform(tags, TAG_SCHEMA).write.mode("overwrite").parquet(self.tags_path)
        self.own = {"job_vacancies": True, "companies": True, "tags": True}
        return self

    # -- reads ----------------------------------------------------------------
    def _read(self, name: str, path: str, schema, columns) -> DataFrame:
        base = self.base.get(name)
        if not self.own[name]:
            return base if base is not None else self.spark.createDataFrame([], schema)
        own = self.spark.read.schema(schema).parquet(path).select(*columns)
        return own if base is None else base.unionByName(own)

    def facts(self) -> DataFrame:
        """The fact with its 17 columns in declared order (the partition column is not last)."""
        return self._read("job_vacancies", self.fact_path, FACT_SCHEMA, FACT_COLUMNS)

    def provider_facts(self, provider: str) -> DataFrame:
        return self.facts().where(F.col("provider_id") == provider)

    def companies(self) -> DataFrame:
        return self._read("companies", self.companies_path, COMPANY_SCHEMA, COMPANY_COLUMNS)

    def tags(self) -> DataFrame:
        return self._read("tags", self.tags_path, TAG_SCHEMA, TAG_COLUMNS)

    # -- writes ---------------------------------------------------------------
    def write_fact(self, df: DataFrame, mode: str) -> None:
        """Write fact rows by provider partition, sorted by publication time within it."""
        # Adaptive execution splits a large provider over many tasks, while each task still
        # writes few files, sorted by time, per provider folder.
        (df.hint("rebalance", "provider_id")
           .sortWithinPartitions("provider_id", "published_at")
           .write.mode(mode).partitionBy("provider_id").parquet(self.fact_path))
        self.own["job_vacancies"] = True

    def _write_counted(self, df: DataFrame, name: str, path: str) -> DataFrame:
        rows = Observation()
        df.observe(rows, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        self.written[name] = rows.get["rows"]
        return self.spark.read.schema(df.schema).parquet(path)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write a batch to its own folder and read it back (fixes its rows)."""
        return self._write_counted(df, name, f"{self.root}/_batches/{name}-{uuid.uuid4().hex[:12]}")

    def replace_staging(self, df: DataFrame, name: str) -> DataFrame:
        """Replace a staging table with the current batch and read it back."""
        return self._write_counted(df, name, f"{self.root}/staging/{name}")

    def replace_facts(self, rows: DataFrame) -> None:
        """Replace the whole fact with rows that may come from it."""
        batch = self.stage(conform(rows, FACT_SCHEMA), "job_vacancies")
        self.write_fact(batch, "overwrite")
        self.base.pop("job_vacancies", None)

    def append_fact(self, rows: DataFrame) -> int:
        batch = self.stage(conform(rows, FACT_SCHEMA), "job_vacancies")
        self.write_fact(batch, "append")
        return self.written["job_vacancies"]

    def append_companies(self, rows: DataFrame) -> None:
        """Append new company rows (one job; the commit protocol makes it all or nothing)."""
        conform(rows, COMPANY_SCHEMA).write.mode("append").parquet(self.companies_path)
        self.own["companies"] = True

    def reload_companies(self, query) -> DataFrame:
        """Empty the company dimension, then fill it from ``query(emptied_companies)``."""
        empty = self.spark.createDataFrame([], COMPANY_SCHEMA)
        empty.write.mode("overwrite").parquet(self.companies_path)
        self.base.pop("companies", None)
        self.own["companies"] = True
        batch = self.stage(conform(query(self.companies()), COMPANY_SCHEMA), "companies")
        batch.write.mode("overwrite").parquet(self.companies_path)
        return self.companies()

    def append_tags(self, rows: DataFrame) -> None:
        """Append new tag rows (one job)."""
        conform(rows, TAG_SCHEMA).write.mode("append").parquet(self.tags_path)
        self.own["tags"] = True

    def insert_facts_if_absent(self, batch: DataFrame, order: list[str]) -> DataFrame:
        """Keyed insert: within the batch the first row per id wins; stored ids always win.

        Returns the rows appended (read back from the staged batch).
        """
        first = first_per_key(batch, ["id"], order)
        new = new_rows_anti_join(first, self.facts(), "id").rows
        staged = self.stage(conform(new, FACT_SCHEMA), "job_vacancies")
        self.write_fact(staged, "append")
        return staged

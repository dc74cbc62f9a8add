"""Versions of postings and the activity of their sources over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobstar.operators.keys import first_per_key
from jobstar.plans import providers
from jobstar.schemas import FACT_COLUMNS


def observations(fact_rows: list[DataFrame]) -> DataFrame:
    """The fact columns of each posting as first listed on each ``run_date``.

    ``fact_rows`` have ordering columns of which the first is the run date, as the mappings of
    the daily sources give them.
    """
    shaped = []
    for rows in fact_rows:
        day, name, *places = providers.order_columns(rows)
        shaped.append(rows.where("id is not null").select(
            *FACT_COLUMNS, F.col(day).cast("date").alias("run_date"), F.col(name).alias("_name"),
            *[F.col(p).cast("long").alias(f"_place{i}") for i, p in enumerate(places)]))
    rows = reduce(DataFrame.unionByName, shaped)
    order = [c for c in rows.columns if c.startswith("_")]
    return first_per_key(rows, ["provider_id", "id", "run_date"], order).drop(*order)


def posting_history(fact_rows: list[DataFrame]) -> DataFrame:
    """Every version of each posting: the fact columns, ``version`` and the dates between which it was listed.

    A version starts where any column differs from the observation before (NULLs are equal), so
    a return to earlier values starts one too, and a day without observation starts none.
    ``valid_to`` is the start of the next version.
    """
    by_day = Window.partitionBy("provider_id", "id").orderBy("run_date")
    values = F.struct(*[c for c in FACT_COLUMNS if c not in ("provider_id", "id")])
    seen = observations(fact_rows).withColumns({
        "changed": F.lag("run_date").over(by_day).isNull() | ~values.eqNullSafe(F.lag(values).over(by_day)),
        "before": F.lag("run_date").over(by_day),
        "latest": F.max("run_date").over(Window.partitionBy("provider_id", "id"))})
    return seen.where("changed").select(
        *FACT_COLUMNS, F.row_number().over(by_day).alias("version"), F.col("run_date").alias("valid_from"),
        F.coalesce(F.lead("before").over(by_day), F.col("latest")).alias("last_seen"), F.lead("run_date").over(by_day).alias("valid_to"))


def source_activity(runs: DataFrame, listings: DataFrame) -> DataFrame:
    """Runs, postings and new postings of each provider on each day from its first run to the latest of all.

    ``runs`` has one row (provider_id, run_date) for each run, and ``listings`` (provider_id,
    id, run_date) for each posting that a run lists.  Days without a run have zeros.
    """
    latest = F.lit(runs.agg(F.max("run_date")).first()[0]).cast("date")
    days = runs.groupBy("provider_id").agg(F.explode(F.sequence(F.min("run_date"), latest)).alias("day"))
    counts = runs.groupBy("provider_id", F.col("run_date").alias("day")).agg(F.count(F.lit(1)).alias("runs"))
    seen = listings.where("id is not null").distinct()
    is_new = F.col("run_date") == F.min("run_date").over(Window.partitionBy("provider_id", "id"))
    postings = (seen.withColumn("new", is_new).groupBy("provider_id", F.col("run_date").alias("day"))
                .agg(F.count(F.lit(1)).alias("postings"), F.count_if("new").alias("new_postings")))
    return (days.join(counts, ["provider_id", "day"], "left").join(postings, ["provider_id", "day"], "left")
            .fillna(0, ["runs", "postings", "new_postings"]))

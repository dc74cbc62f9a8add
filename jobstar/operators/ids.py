"""Dense sequential ids without a single-partition window.

Rows are range-partitioned on the ordering key and materialised, so partition
boundaries are fixed.  Each partition's size is counted (one small row per
partition), the running offsets are computed from those counts, and every row gets
its offset plus its rank inside the partition.  No task ever sees all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobstar.session import cut_lineage


def dense_sequence(df: DataFrame, order_col: str, start_after: int = 0, out_col: str = "n",
                   partitions: int | None = None) -> DataFrame:
    """Number the rows ``start_after + 1``, ``+ 2``, ... in ``order_col`` order.

    ``order_col`` must be unique and not NULL.  The result does not depend on how
    the input is partitioned.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, F.col(order_col)).withColumn("_part", F.spark_partition_id())
    ranged = cut_lineage(ranged)
    # One count per partition (at most n_parts rows, as Spark's own zipWithIndex does);
    # the running offsets are summed on the driver and broadcast back, a table whose
    # size is bounded by the partition count, not by the data.
    sizes = sorted((r["_part"], r["_size"]) for r in
                   ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size")).collect())
    offsets, running = [], 0
    for part, size in sizes:
        offsets.append((part, running))
        running += size
    offsets_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset bigint")
    local = F.row_number().over(Window.partitionBy("_part").orderBy(order_col))
    numbered = ranged.join(F.broadcast(offsets_df), "_part").withColumn("_local", local)
    n = (F.lit(int(start_after)) + F.col("_offset") + F.col("_local")).cast("bigint")
    return numbered.withColumn(out_col, n).drop("_part", "_offset", "_local")

"""Newest crawl per startup page, maintained while crawls land in any order.

A streaming aggregation keeps, per ``doc_key``, the greatest
(fetched_at, snapshot_id) snapshot in Spark's state store (checkpointed, so it
survives restarts).  In update mode each micro-batch emits only the keys whose
latest crawl changed, and ``foreachBatch`` rewrites just the hash buckets of the
table that hold those keys.  An older crawl landing late never wins the maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64
LATEST_COLUMNS = ["doc_key", "snapshot_id", "fetched_at", "html"]


class LatestSnapshots:
    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark = spark
        self.path = path
        self.buckets = buckets
        schema = "doc_key string, snapshot_id bigint, fetched_at timestamp_ntz, html string, bucket int"
        # A table that is there already holds what earlier runs of the stream have found.
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy("bucket").parquet(path)

    def table(self) -> DataFrame:
        schema = "doc_key string, snapshot_id bigint, fetched_at timestamp_ntz, html string, bucket int"
        return self.spark.read.schema(schema).parquet(self.path).select(*LATEST_COLUMNS)

    def _bucket(self, key) -> F.Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def upsert(self, changed: DataFrame, epoch_id: int) -> None:
        changed = changed.select(*LATEST_COLUMNS).withColumn("bucket", self._bucket(F.col("doc_key"))).cache()
        try:
            if changed.isEmpty():
                return
            touched = changed.select("bucket").distinct()
            schema = "doc_key string, snapshot_id bigint, fetched_at timestamp_ntz, html string, bucket int"
            current = self.spark.read.schema(schema).parquet(self.path).join(touched, "bucket", "left_semi")
            kept = current.join(changed.select("doc_key"), "doc_key", "left_anti").select(*LATEST_COLUMNS, "bucket")
            # Each bucket goes to one task, unless it is large; otherwise every task would write a
            # file to every bucket, and later batches would need a task for each few of them.
            merged = kept.unionByName(changed.select(*LATEST_COLUMNS, "bucket")).hint("rebalance", "bucket").cache()
            merged.count()
            merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.path)
            merged.unpersist()
        finally:
            changed.unpersist()


def latest_stream(snapshots: DataFrame) -> DataFrame:
    """Streaming aggregate: the greatest (fetched_at, snapshot_id) crawl per doc_key."""
    best = snapshots.groupBy("doc_key").agg(F.max(F.struct("fetched_at", "snapshot_id", "html")).alias("_b"))
    return best.select("doc_key", F.col("_b.snapshot_id").alias("snapshot_id"),
                       F.col("_b.fetched_at").alias("fetched_at"), F.col("_b.html").alias("html"))


def maintain_latest(spark: SparkSession, landing_dir: str, table: LatestSnapshots, checkpoint_dir: str,
                    files_per_trigger: int = 1) -> None:
    """Process every landed crawl file (available-now) into the latest-snapshot table."""
    schema = spark.read.parquet(landing_dir).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing_dir)
    q = (latest_stream(stream).writeStream.outputMode("update").foreachBatch(table.upsert)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()

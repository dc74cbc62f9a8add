"""Keyed de-duplication and anti-joins.

``first_per_key`` is an aggregate, not a window: each map task keeps one row per
key before the shuffle, so a key holding a third of all rows still moves only one
row per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """One row per key: the least by ``order`` (ascending), then by the remaining columns.

    NULL keys form their own group.  The result keeps the input's columns and order.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"__k{i}") for i, o in enumerate(order_cols)], *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col("_best").getField(c).alias(c) for c in rest]).select(*df.columns)


def last_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """One row per key: the greatest by ``order``."""
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"__k{i}") for i, o in enumerate(order_cols)], *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(k) for k in keys], *[F.col("_best").getField(c).alias(c) for c in rest]).select(*df.columns)


@dataclass
class AntiJoinResult:
    rows: DataFrame
    null_keys: DataFrame

    def null_key_count(self) -> int:
        return self.null_keys.count()


def new_rows_anti_join(batch: DataFrame, stored: DataFrame, key: str, stored_key: str | None = None) -> AntiJoinResult:
    """Batch rows whose key is not NULL and not stored.

    A ``left_anti`` equi-join: unlike ``NOT IN`` it never lets a stored NULL block
    everything, and it can shuffle-join a target too large to broadcast.  NULL batch
    keys are set aside (and can be counted) whether or not the target is empty.
    """
    stored_key = stored_key or key
    keys = stored.select(F.col(stored_key).alias(key)).where(F.col(key).isNotNull())
    rows = batch.where(F.col(key).isNotNull()).join(keys, key, "left_anti").select(*batch.columns)
    return AntiJoinResult(rows=rows, null_keys=batch.where(F.col(key).isNull()))


def provider_scoped_anti_join(batch: DataFrame, facts: DataFrame, provider: str, key: str,
                              stored_key: str = "remote_id_on_provider") -> DataFrame:
    """Batch rows whose natural key is not stored for the same provider.

    The provider predicate prunes the fact's ``provider_id`` partitions.
    """
    stored = facts.where(F.col("provider_id") == provider)
    return new_rows_anti_join(batch, stored, key, stored_key).rows

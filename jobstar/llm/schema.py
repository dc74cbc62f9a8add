"""Result types of the functions that run on Arrow batches."""

from __future__ import annotations

from pyspark.sql.types import DataType, StructType


def record(**columns: str | DataType) -> StructType:
    """A struct type from column names and types or simple type names, made without a session."""
    out = StructType()
    for name, kind in columns.items():
        out.add(name, kind)
    return out

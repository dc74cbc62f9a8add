"""Removal of repeated lines by overlapping three-line windows.

Every run of three consecutive lines is hashed.  Where a window occurred before, in an
earlier document or further up in the same one, its lines go.  Overlapping windows merge
into spans, so a long repeated passage is cut as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 3


def is_blank(text: Column) -> Column:
    """Whether there is only white space, such as the carriage return of an empty line."""
    return F.btrim(text, F.lit(" \t\r\n\x0b\x0c")) == ""


def _windows(text: Column) -> Column:
    """Struct of first line, last line and two hashes for each window of non-blank lines."""
    lines = F.transform(F.split(text, "\n", -1), lambda x, i: F.struct(i.alias("at"), x.alias("line")))
    full = F.filter(lines, lambda x: ~is_blank(x["line"]))
    hashed = F.transform(full, lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["line"]).alias("h")))
    return F.transform(F.arrays_zip(hashed.alias("a"), F.slice(hashed, 2, F.size(hashed)).alias("b"),
                                    F.slice(hashed, 3, F.size(hashed)).alias("c")),
                       lambda w: F.struct(w["a"]["at"].alias("first"), w["c"]["at"].alias("last"),
                                          F.xxhash64(w["a"]["h"], w["b"]["h"], w["c"]["h"]).alias("h1"),
                                          F.hash(w["a"]["h"], w["b"]["h"], w["c"]["h"]).alias("h2")))


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of lines to remove: ``id``, ``print`` (a hash of the text) and sorted ``spans``.

    Documents are ordered by ``key``, nulls last, and then by the hash.  Frequent windows
    are counted on the map side, and the join back to their places has one row for each
    window on the other side, so adaptive execution can split a frequent one.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    windows = (source.select("id", F.xxhash64("text").alias("print"), F.inline(_windows(F.col("text"))))
               .where(F.col("last").isNotNull()))
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "print", "first")
    firsts = (windows.groupBy("h1", "h2").agg(F.min(place).alias("origin"), F.max(place).alias("latest"))
              .where(F.col("origin") != F.col("latest")).select("h1", "h2", "origin"))
    later = windows.join(firsts, ["h1", "h2"]).where(place != F.col("origin")).select("id", "print", "first", "last")
    return later.groupBy("id", "print").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("covered")).select(
        "id", "print", _merged(F.col("covered")).alias("spans"))


def _merged(covered: Column) -> Column:
    """Merge sorted intervals that overlap or touch: a span starts where no earlier interval reaches."""
    start = F.filter(covered, lambda x, i: (i == 0) | (x["first"] > F.get(covered, i - 1)["last"] + 1))
    end = F.filter(covered, lambda x, i: (i == F.size(covered) - 1) | (F.get(covered, i + 1)["first"] > x["last"] + 1))
    return F.zip_with(start, end, lambda a, b: F.struct(a["first"].alias("first"), b["last"].alias("last")))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", removed: str = "n_removed_lines") -> DataFrame:
    """``docs`` with repeated lines cut from ``text`` and their number in ``removed``.

    All rows and other columns stay; a column already named ``removed`` is replaced.  Blank
    lines don't count for windows, and go only between removed lines.  A null text stays
    null, and texts under three lines stay whole.  Rows that repeat both key and text are one
    document listed twice: neither is earlier, and both get the same result.
    """
    names = [c for c in docs.columns if c != removed]
    spans = repeated_spans(docs, key, text)
    joined = docs.select(F.struct(*names).alias("row")).join(
        spans, F.col("row")[key].eqNullSafe(F.col("id")) & (F.xxhash64(F.col("row")[text]) == F.col("print")), "left")
    lines = F.split(F.col("row")[text], "\n", -1)
    edge = lambda first, last: F.array(F.struct(F.lit(first).alias("first"), F.lit(last).alias("last")))
    spans_of = F.col("spans")
    gaps = F.zip_with(F.concat(edge(-1, -1), spans_of),
                      F.concat(F.transform(spans_of, lambda x: x["first"]), F.array(F.size(lines))),
                      lambda before, after: F.slice(lines, before["last"] + 2, after - before["last"] - 1))
    kept = F.when(spans_of.isNull(), F.col("row")[text]).otherwise(F.array_join(F.flatten(gaps), "\n"))
    count = F.coalesce(F.aggregate(spans_of, F.lit(0), lambda n, x: n + x["last"] - x["first"] + 1), F.lit(0))
    return joined.select(*[(kept if c == text else F.col("row")[c]).alias(c) for c in names],
                         count.cast(T.LongType()).alias(removed))

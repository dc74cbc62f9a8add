"""Removal of every byte in a 100-byte string that occurred before.

This is a suffix sort that goes only as deep as the string length, most significant digit
first.  A pass groups by its digit, and only what shares a group moves on:

1. the anchor of a window (see ``anchors``), a 32-byte run that equal windows have in common;
2. all bytes that the anchor's windows cover, which settles them together where they are equal;
3. the windows that remain, byte position by byte position.

What is equal after the last pass is exactly a repeated window, up to 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from jobstar.llm import anchors as A
from jobstar.llm.tables import stored

# A place in a text as one number that sorts by text and start: text print (24 bits),
# start (32 bits) and how many more windows follow (7 bits).
_START, _SPAN = 32, 7
_TOGETHER = 1_000_000


def _encoded(texts: pd.Series) -> Iterator[tuple[int, int, list[bytes]]]:
    """Rows from, rows to and UTF-8 of the texts, about a megabyte at a time."""
    begin, parts, size = 0, [], 0
    for i, text in enumerate(texts):
        parts.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(parts[-1])
        if size > _TOGETHER:
            yield begin, i + 1, parts
            begin, parts, size = i + 1, [], 0
    if parts:
        yield begin, begin + len(parts), parts


def _split(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Overlapping parts of a text with the place of each, so that every window is in one."""
    step = A.PART - 2 * A.WIDTH
    for start in range(0, max(1, len(data) - A.WIDTH + 1), step):
        yield start, data[start : start + step + A.WIDTH - 1]


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for begin, end, parts in _encoded(batch["text"]):
            pieces = [(row, start, piece) for row, data in zip(range(begin, end), parts) for start, piece in _split(data)]
            found = []
            for group in _groups(pieces):
                ends = np.cumsum([len(p[2]) for p in group])
                gram, covered, first, last, _ = A.find(b"".join(p[2] for p in group), ends)
                owner = np.searchsorted(ends, first, "right")
                row = np.array([p[0] for p in group])[owner]
                start = first - np.concatenate(([0], ends[:-1]))[owner] + np.array([p[1] for p in group])[owner]
                text = batch["print"].to_numpy()[row]
                found.append((gram, covered, batch["id"].to_numpy()[row], text << (_START + _SPAN) | start << _SPAN | (last - first)))
            gram, covered, doc, place = (np.concatenate(x) for x in zip(*found))
            # A place whose bytes stand earlier in this batch is settled here and needs no
            # company, so frequent passages don't gather in one task.
            order = np.lexsort((place, doc, covered, gram))
            gram, covered, doc, place = gram[order], covered[order], doc[order], place[order]
            same = np.concatenate(([False], (gram[1:] == gram[:-1]) & (covered[1:] == covered[:-1])))[: len(gram)]
            # A document listed twice has each place twice; that is one place, not a repeat.
            earliest = np.maximum.accumulate(np.where(same, 0, np.arange(len(gram))))
            known = (doc != doc[earliest]) | (place != place[earliest])
            once = known | ~same
            gram, covered, doc, place, known = gram[once], covered[once], doc[once], place[once], known[once]
            gram = np.where(known, doc * 1_000_003 + place, gram)
            yield pd.DataFrame({"gram": gram, "covered": covered, "known": known, "id": doc, "place": place})


def _groups(pieces: list[tuple[int, int, bytes]]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Consecutive pieces that fit together into one part."""
    group, size = [], 0
    for piece in pieces:
        if group and size + len(piece[2]) > A.PART:
            yield group
            group, size = [], 0
        group.append(piece)
        size += len(piece[2])
    yield group


def _window_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash and place of each window in the open places of each text."""
    for batch in batches:
        for doc, text, places in zip(batch["id"], batch["text"], batch["open"]):
            if places is None or not len(places):
                continue
            places = np.unique(np.asarray(places, np.int64))
            begins, counts = places >> _SPAN & ((1 << _START) - 1), (places & ((1 << _SPAN) - 1)) + 1
            starts = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
            print_ = places[0] >> (_START + _SPAN)
            for at in range(0, len(data), A.PART):
                some = starts[(starts >= at) & (starts < at + A.PART)]
                if len(some):
                    hashes = A.gram_hashes(data[at : at + A.PART + A.WIDTH - 1], A.WIDTH)[some - at]
                    yield pd.DataFrame({"window": hashes.view(np.int64), "id": doc, "place": print_ << (_START + _SPAN) | some << _SPAN})


def merged(places: np.ndarray) -> np.ndarray:
    """Byte ranges (start, end) that the windows at these places cover, merged where they touch."""
    if not len(places):
        return np.zeros((0, 2), np.int64)
    begins = places >> _SPAN & ((1 << _START) - 1)
    ends = begins + (places & ((1 << _SPAN) - 1)) + A.WIDTH
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    new = np.concatenate(([True], begins[1:] > ends[:-1]))
    return np.stack([begins[new], ends[np.concatenate((new[1:], [True]))]], axis=1)


_PLACES = ArrayType(LongType())
_RESULT = StructType().add("kept", "binary").add("starts", _PLACES).add("ends", _PLACES)


@F.pandas_udf(_RESULT)
def _cut(texts: pd.Series, done: pd.Series, late: pd.Series) -> pd.DataFrame:
    out = []
    for text, *places in zip(texts, done, late):
        data = text.encode("utf-8", "surrogatepass")
        runs = merged(np.concatenate([np.zeros(0, np.int64), *(p.astype(np.int64) for p in places if p is not None)])).tolist()
        begins = [0, *(end for _, end in runs)]
        ends = [*(start for start, _ in runs), len(data)]
        out.append((b"".join(data[a:b] for a, b in zip(begins, ends)), [r[0] for r in runs], [r[1] for r in runs]))
    return pd.DataFrame(out, columns=_RESULT.names)


def remove_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``kept`` (the remaining bytes), ``starts`` and ``ends`` (removed runs) of every row.

    ``key`` is an integer that orders the documents; nulls come last.  Strings are compared
    within the texts as given, not within what is left of them.  A null text counts as
    empty.  Rows that repeat both key and text are one document listed twice and get the
    same result; rows that repeat only the key are ordered by a hash of their text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).isNull().alias("no_key"), F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1)).alias("id"),
                       F.pmod(F.xxhash64(whole), F.lit(1 << 24)).alias("print"), whole.alias("text"))
    places = (rows.select("id", "print", "text")
              .mapInPandas(_anchor_rows, "gram long, covered long, known boolean, id long, place long"))
    by_gram = Window.partitionBy("gram")
    by_bytes = Window.partitionBy("gram", "covered").orderBy("id", "place")
    judged = places.select("id", "place", (F.col("known") | (F.rank().over(by_bytes) > 1)).alias("again"),
                           (F.min("covered").over(by_gram) != F.max("covered").over(by_gram)).alias("mixed"))
    text_print = F.shiftright("place", _START + _SPAN)
    found = stored(judged.where("again or mixed").groupBy("id", text_print.alias("print"))
                   .agg(F.collect_list(F.when(F.col("again"), F.col("place"))).alias("done"),
                        F.collect_list(F.when(~F.col("again"), F.col("place"))).alias("open")), "places")

    dealt = rows.repartition("id", "print")
    windows = (dealt.join(found.select("id", "print", "open"), ["id", "print"], "left").select("no_key", "id", "text", "open")
               .mapInPandas(_window_rows, "window long, id long, place long"))
    in_order = Window.partitionBy("window").orderBy("id", "place")
    late = (windows.withColumn("n", F.rank().over(in_order)).where("n > 1")
            .groupBy("id", text_print.alias("print")).agg(F.collect_set("place").alias("late")))
    cut = (dealt.join(found.select("id", "print", "done"), ["id", "print"], "left").join(late, ["id", "print"], "left")
           .select(F.when(~F.col("no_key"), F.col("id")).cast(docs.schema[key].dataType).alias(key), _cut("text", "done", "late").alias("cut")))
    return cut.select(key, "cut.*")

"""Benchmark decontamination by greedy string tiling.

A document is compared with the test items that share a run of ``SEED`` words with it.
The longest common run of words not yet marked is marked again and again, so passages
that were moved around still add up; a document is contaminated by an item if the marked
runs cover enough of the item's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobstar.llm import words as W

#: Words in the shortest run that counts as a match.
SEED = 5
#: Share of an item's words that must be covered.
COVERAGE = 0.6
#: Characters of test items that are sent to the executors at once; larger benchmarks take several passes.
BLOCK_CHARS = 8_000_000


def tiles(text: np.ndarray, item: np.ndarray, least: int = SEED) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (start in text, start in item, length) of each marked run.

    Running Karp-Rabin: windows of the search length that hold no marked word are hashed,
    equal ones are extended, and the longest runs are marked first.  The search length
    falls to the longest run that was found, and at last to ``least``.
    """
    free_text, free_item = np.ones(len(text), bool), np.ones(len(item), bool)
    found: list[tuple[int, int, int]] = []
    length = max(least, len(item) // 2)
    while min(len(text), len(item)) >= least:
        runs, longest = _runs(text, item, free_text, free_item, min(length, len(text), len(item)))
        if longest > 2 * length:
            length = longest
            continue
        for size, i, j in sorted(runs, key=lambda r: (-r[0], r[1], r[2])):
            if free_text[i : i + size].all() and free_item[j : j + size].all():
                free_text[i : i + size] = free_item[j : j + size] = False
                found.append((i, j, size))
        if length == least:
            # Runs that were cut by a longer one may have left a piece that still counts.
            if not runs:
                return found
        else:
            length = max(least, length // 2)
    return found


def _windows(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each window of unmarked words."""
    hashes = W.shingles(words, length)
    marked = np.concatenate(([0], np.cumsum(~free)))
    starts = np.flatnonzero(marked[length:] == marked[:-length])
    return hashes[starts], starts


def _runs(text, item, free_text, free_item, length) -> tuple[list[tuple[int, int, int]], int]:
    """Maximal common runs of unmarked words, at least ``length`` long, and the longest length."""
    hashes, starts = _windows(item, free_item, length)
    places: dict[int, list[int]] = {}
    for h, j in zip(hashes.tolist(), starts.tolist()):
        places.setdefault(h, []).append(j)
    hashes, starts = _windows(text, free_text, length)
    hit = np.isin(hashes, np.fromiter(places, np.uint64, len(places)))
    runs, longest, done = [], 0, {}
    for h, i in zip(hashes[hit].tolist(), starts[hit].tolist()):
        for j in places[h]:
            if done.get(j - i, -1) >= i + length:
                continue
            size = 0
            while (i + size < len(text) and j + size < len(item) and text[i + size] == item[j + size]
                   and free_text[i + size] and free_item[j + size]):
                size += 1
            if size >= length:
                done[j - i] = i + size
                runs.append((size, i, j))
                longest = max(longest, size)
    return runs, longest


class Block:
    """Test items with an index of their seeds."""

    def __init__(self, items: list[tuple[object, str]]) -> None:
        self.hashes = W.WordHashes()
        self.items = [(name, self.hashes.of(W.words(text))) for name, text in items]
        self.items = [(name, item) for name, item in self.items if len(item) >= SEED]
        seeds = [W.shingles(item, SEED) for _, item in self.items]
        self.seeds = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        self.owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        order = np.argsort(self.seeds, kind="stable")
        self.seeds, self.owner = self.seeds[order], self.owner[order]
        self.vocabulary = {w for _, text in items for w in W.words(text)}

    def matches(self, text: str | None, coverage: float) -> list[tuple[object, float, int]]:
        """(item, coverage, runs) of each item whose words the text covers far enough."""
        found = W.words(text)
        known = np.fromiter(map(self.vocabulary.__contains__, found), bool, len(found))
        if len(found) < SEED or not len(self.seeds):
            return []
        # Only runs of words that the test items use can hold a seed.
        total = np.concatenate(([0], np.cumsum(known)))
        starts = np.flatnonzero(total[SEED:] - total[:-SEED] == SEED)
        if not len(starts):
            return []
        near = np.zeros(len(found) + 1, int)
        np.add.at(near, starts, 1)
        np.add.at(near, starts + SEED, -1)
        inside = np.flatnonzero(np.cumsum(near)[:-1])
        breaks = np.diff(inside, prepend=inside[0]) > 1
        # One number that no word has stands between stretches that are not adjacent.
        hashes = np.insert(self.hashes.of([found[i] for i in inside]), np.flatnonzero(breaks), np.uint64(0))
        seeds = W.shingles(hashes, SEED)
        low, high = np.searchsorted(self.seeds, seeds, "left"), np.searchsorted(self.seeds, seeds, "right")
        items = {int(x) for a, b in zip(low[high > low], high[high > low]) for x in self.owner[a:b]}
        out = []
        for k in sorted(items):
            name, item = self.items[k]
            marked = tiles(hashes, item)
            share = sum(size for _, _, size in marked) / len(item)
            if share >= coverage:
                out.append((name, share, len(marked)))
        return out


def item_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple]]:
    """The test items as (name, text), in lists of about ``BLOCK_CHARS``; at least one list."""
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for b in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).collect()]


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                  item_text: str = "text", coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a document and a test item that it covers: ``key``, ``item``, coverage, runs.

    The test items are the query set: they go to every task in blocks of bounded size, one
    pass over the documents for each block, so no document moves.  Null texts and items
    under five words match nothing; repeated rows of either table give repeated pairs.
    """
    schema = StructType().add(docs.select(key).schema[0]).add("item", benchmark.schema[item].dataType)
    schema.add("coverage", "double").add("runs", "integer")

    def search(rows: list) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            block = Block(rows)
            for batch in batches:
                found = [(k, *m) for k, t in zip(batch.iloc[:, 0].astype(object), batch.iloc[:, 1]) for m in block.matches(t, coverage)]
                out = pd.DataFrame(found, columns=schema.names)
                out[key] = out[key].astype(batch.dtypes.iloc[0])
                yield out

        return docs.select(F.col(key), F.col(text)).mapInPandas(run, schema)

    found = None
    for rows in item_blocks(benchmark, item, item_text):
        pairs = search(rows)
        found = pairs if found is None else found.unionByName(pairs)
    return found.withColumnRenamed("item", item)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
                      coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the rows that cover a test item; all columns stay as they are.

    Each block of test items filters the documents in place, so nothing is shuffled.  Null
    texts cover nothing and stay.
    """
    for rows in item_blocks(benchmark, item, item_text):
        docs = docs.where(~_covers(rows, coverage)(F.col(text)))
    return docs


def _covers(rows: list, coverage: float):
    @F.pandas_udf("boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        block = Block(rows)
        for texts in batches:
            yield pd.Series([bool(block.matches(t, coverage)) for t in texts], dtype=bool)

    return run

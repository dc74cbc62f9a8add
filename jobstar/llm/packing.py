"""Packing of tokenized documents into sequences of fixed length.

Documents become pieces of at most one sequence.  The pieces that do not fill a sequence
are dealt into shards of bounded size, and a grouping genetic algorithm packs each shard:
a crossover injects whole well-filled sequences of one parent into the other, drops the
sequences that would hold a piece twice, swaps displaced pieces into sequences that they
fill better, and best-fits the rest.  Each shard is evolved on several islands at once, whose
best packings migrate between two epochs.
"""

from __future__ import annotations

import base64
import os
import random
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import cache, cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from jobstar.llm.tables import stored

#: Pieces that one packing problem holds, on average.
SHARD_PIECES = 4096
ISLANDS = 2
POPULATION = 4
GENERATIONS = 20
#: An island gives up after so many generations that save no sequence.
PATIENCE = 3

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
_CACHED = 500_000
#: Runs of white space from this length on are left to the slower tokenizer; the fast one fails at a million.
LONG_SPACE = 50_000
_LONG_SPACE = re.compile(r"\s{%d}" % LONG_SPACE)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Chunks(dict):
    """The ids of chunks between spaces, each with the space before it; a new one is encoded when asked for."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        self.encode = encode

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= _CACHED:
            self.clear()
        self[chunk] = ids = _packed(self.encode(" " + chunk))
        return ids


class Encoder:
    """The byte-level tokenizer of ``byte_bpe_50k``, with ids as 32-bit integers in bytes.

    Its split pattern never joins what stands on both sides of a space before a word, so a
    text is encoded by chunks, and frequent chunks once.
    """

    def __init__(self, folder: str) -> None:
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.coder = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.known = Chunks(self.coder.encode_ordinary)
        self.folder = folder

    @cached_property
    def plain(self):
        """The same vocabulary in the ``tokenizers`` library."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))

    def __call__(self, text: str) -> bytes:
        if len(text) >= LONG_SPACE and _LONG_SPACE.search(text):
            return _packed(self.plain.encode(text, add_special_tokens=False).ids)
        if _INNER_SPACE.search(text) or any(s in text for s in SPECIAL):
            return _packed(self.coder.encode(text, allowed_special="all"))
        head, *rest = text.split(" ")
        return _packed(self.coder.encode_ordinary(head)) + b"".join(map(self.known.__getitem__, rest))


@cache
def encoder(folder: str) -> Encoder:
    """The encoder of a worker process, which keeps its known chunks from task to task."""
    return Encoder(folder)


def cut(ids: bytes, length: int) -> list[tuple[int, int, int, int]]:
    """(piece, start, length, CRC-32 of the ids); only the first piece may be shorter than ``length``."""
    total, out, start = len(ids) // 4, [], 0
    end = (total - 1) % length + 1
    while start < total:
        out.append((len(out), start, end - start, zlib.crc32(ids[4 * start : 4 * end])))
        start, end = end, end + length
    return out


def pieces(docs: DataFrame, tokenizer_dir: str, key: str, text: str, length: int, end_id: int) -> DataFrame:
    """One row for each piece of each document: ``key``, piece, start, length and ids_crc32."""
    schema = StructType().add(docs.select(key).schema[0])
    for name, kind in (("piece", "integer"), ("start", "long"), ("length", "long"), ("ids_crc32", "long")):
        schema.add(name, kind)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer_dir)
        for batch in batches:
            encoded = (encode(t or "") for t in batch.iloc[:, 1])
            rows = [(k, *piece) for k, ids in zip(batch.iloc[:, 0].astype(object), encoded) for piece in cut(ids + end, length)]
            out = pd.DataFrame(rows, columns=schema.names)
            out[key] = out[key].astype(batch.dtypes.iloc[0])
            yield out

    return docs.select(F.col(key), F.col(text)).mapInPandas(run, schema)


class Waiting:
    """Items without a bin, by length; bit masks of the lengths tell which one or two fill a gap best."""

    def __init__(self, lengths: list[int], capacity: int, items: list[int]) -> None:
        self.lengths, self.capacity = lengths, capacity
        self.by_size: dict[int, list[int]] = {}
        self.sizes = self.mirrored = 0  # bit s, and bit capacity - s, for each length s
        for i in items:
            self.put(i)

    def put(self, item: int) -> None:
        size = self.lengths[item]
        self.by_size.setdefault(size, []).append(item)
        self.sizes |= 1 << size
        self.mirrored |= 1 << (self.capacity - size)

    def take(self, size: int) -> int:
        same = self.by_size[size]
        if len(same) == 1:
            self.sizes &= ~(1 << size)
            self.mirrored &= ~(1 << (self.capacity - size))
        return same.pop()

    def items(self) -> list[int]:
        return [i for same in self.by_size.values() for i in same]

    def fitting(self, most: int, over: int) -> tuple[int, tuple[int, ...]]:
        """The largest total length up to ``most`` and above ``over`` of one or two items, and their lengths."""
        one = (self.sizes & ((1 << most + 1) - 1)).bit_length() - 1
        for total in range(most, max(over, one), -1):
            pairs = self.sizes & (self.mirrored >> (self.capacity - total))
            while pairs:
                a = (pairs & -pairs).bit_length() - 1
                if 2 * a != total or len(self.by_size[a]) > 1:
                    return total, (a, total - a)
                pairs &= pairs - 1
        return (one, (one,)) if one > over else (over, ())


class Packing:
    """Bins of item numbers under a capacity, filled by best fit."""

    def __init__(self, lengths: list[int], capacity: int, bins: list[list[int]] = ()) -> None:
        self.lengths, self.capacity = lengths, capacity
        self.bins = [list(b) for b in bins]
        self.room = [capacity - sum(lengths[i] for i in b) for b in self.bins]

    def best_fit(self, items: list[int]) -> None:
        """Put each item, longest first, into the fullest bin that still takes it."""
        by_room: dict[int, list[int]] = {}
        open_rooms = 0
        for b, room in enumerate(self.room):
            by_room.setdefault(room, []).append(b)
            open_rooms |= 1 << room
        for item in sorted(items, key=lambda i: (-self.lengths[i], i)):
            size = self.lengths[item]
            fits = open_rooms >> size
            if fits:
                room = size + (fits & -fits).bit_length() - 1
                b = by_room[room].pop()
                if not by_room[room]:
                    open_rooms &= ~(1 << room)
                self.bins[b].append(item)
            else:
                b, room = len(self.bins), self.capacity
                self.bins.append([item])
                self.room.append(room)
            self.room[b] = room - size
            by_room.setdefault(room - size, []).append(b)
            open_rooms |= 1 << (room - size)

    def exchange(self, items: list[int]) -> list[int]:
        """Swap items into bins that they fill better, and return those that are then left over.

        One or two of the items take the place of one or two in a bin when the bin gets fuller
        without running over.  Every swap leaves shorter items, so this ends.
        """
        waiting = Waiting(self.lengths, self.capacity, items)
        open_bins = [b for b, room in enumerate(self.room) if room]
        while open_bins and waiting.sizes:
            b = open_bins.pop()
            items, room = self.bins[b], self.room[b]
            groups = [[i] for i in items] + [[i, j] for n, i in enumerate(items) for j in items[n + 1 :]]
            best = max(((waiting.fitting(size + room, size), group) for group in groups
                        for size in [sum(self.lengths[i] for i in group)]), key=lambda x: x[0][0] - sum(self.lengths[i] for i in x[1]))
            (total, sizes), group = best
            if not sizes:
                continue
            new = [waiting.take(size) for size in sizes]
            self.bins[b] = [i for i in items if i not in group] + new
            self.room[b] += sum(self.lengths[i] for i in group) - total
            for i in group:
                waiting.put(i)
            if self.room[b]:
                open_bins.append(b)
        return waiting.items()

    def cost(self) -> tuple[int, int]:
        """Fewer bins are better, then a less even filling, which leaves larger gaps to use."""
        return len(self.bins), -sum((self.capacity - room) ** 2 for room in self.room)

    def genome(self) -> list[int]:
        """The bin number of each item."""
        out = [0] * len(self.lengths)
        for b, items in enumerate(self.bins):
            for i in items:
                out[i] = b
        return out


def crossover(a: Packing, b: Packing, rng: random.Random) -> Packing:
    """``a`` with some of the best-filled bins of ``b`` injected and displaced items refitted."""
    ranked = sorted(range(len(b.bins)), key=b.room.__getitem__)
    injected = [b.bins[i] for i in ranked[: max(1, len(ranked) // 2)] if rng.random() < 0.5] or [b.bins[ranked[0]]]
    taken = {i for items in injected for i in items}
    kept = [items for items in a.bins if taken.isdisjoint(items)]
    displaced = [i for items in a.bins if not taken.isdisjoint(items) for i in items if i not in taken]
    child = Packing(a.lengths, a.capacity, injected + kept)
    # The emptiest bins are dissolved as well, since only they can disappear.
    for i in sorted(range(len(child.bins)), key=child.room.__getitem__, reverse=True)[: 1 + len(child.bins) // 50]:
        displaced += child.bins[i]
        child.bins[i] = []
    child = Packing(a.lengths, a.capacity, [items for items in child.bins if items])
    child.best_fit(child.exchange(displaced))
    return child


def evolve(lengths: list[int], capacity: int, seed: int, migrants: list[list[int]] = ()) -> list[int]:
    """The best packing that one island finds, as the bin number of each item.

    The first individual is best-fit decreasing, so the result never needs more bins than
    that; an island stops as soon as the number of bins cannot be lowered.
    """
    if not lengths:
        return []
    rng, least = random.Random(seed), -(-sum(lengths) // capacity)
    population = []
    for genome in migrants:
        bins: list[list[int]] = [[] for _ in range(max(genome) + 1)]
        for item, b in enumerate(genome):
            bins[b].append(item)
        population.append(Packing(lengths, capacity, bins))
    first = Packing(lengths, capacity)
    first.best_fit(list(range(len(lengths))))
    population.append(first)
    while len(population) < POPULATION and min(p.cost()[0] for p in population) > least:
        other = Packing(lengths, capacity)
        items = list(range(len(lengths)))
        rng.shuffle(items)
        other.best_fit(items[: len(items) // 3])
        other.best_fit(items[len(items) // 3 :])
        population.append(other)
    population.sort(key=Packing.cost)
    since = 0
    for _ in range(GENERATIONS):
        best = population[0].cost()[0]
        if best <= least or since == PATIENCE:
            break
        children = [crossover(*rng.sample(population, 2), rng) for _ in range(POPULATION // 2)]
        population = sorted(population + children, key=Packing.cost)[:POPULATION]
        since = 0 if population[0].cost()[0] < best else since + 1
    return population[0].genome()


def pack(docs: DataFrame, tokenizer_dir: str, key: str = "doc_id", text: str = "text", length: int = 1024,
         end_id: int = 2) -> DataFrame:
    """Pack every document into as few sequences of at most ``length`` tokens as it can.

    Returns one row for each piece: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``, its place in the sequence.  A null text counts as empty
    and still has its end token; repeated rows are packed as often as they occur; an empty
    table gives an empty result.  ``tokenizer_dir`` must exist on every executor.
    """
    cuts = stored(pieces(docs, tokenizer_dir, key, text, length, end_id), "pieces")
    columns = [key, "piece", "start", "length", "ids_crc32"]
    whole = cuts.where(F.col("length") == length).select(
        *columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    rest = cuts.where(F.col("length") < length)
    shards = -(-rest.count() // SHARD_PIECES) or 1
    shard = F.pmod(F.xxhash64(*columns), F.lit(shards))
    # Repeated rows share a hash; their order number within the partition spreads them.
    spread = F.pmod(shard + F.monotonically_increasing_id(), F.lit(shards))
    problems = (rest.select(spread.alias("shard"), F.struct(*columns).alias("item"))
                .groupBy("shard").agg(F.sort_array(F.collect_list("item")).alias("items")))
    problems = stored(problems, "shards")

    genome = ArrayType(IntegerType())

    @F.pandas_udf(genome)
    def island(lengths: pd.Series, seeds: pd.Series, migrants: pd.Series) -> pd.Series:
        return pd.Series([evolve([int(x) for x in n], length, int(s), [[int(x) for x in g] for g in (m if m is not None else ())])
                          for n, s, m in zip(lengths, seeds, migrants)], dtype=object)

    islands = problems.select("shard", F.col("items.length").alias("lengths"),
                              F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
    seed = F.col("shard") * ISLANDS + F.col("island")
    nobody = F.array().cast(ArrayType(genome))
    elites = (islands.select("shard", island("lengths", seed, nobody).alias("best"))
              .groupBy("shard").agg(F.collect_list("best").alias("migrants")))
    settled = (islands.join(elites, "shard").select("shard", island("lengths", seed + (1 << 20), "migrants").alias("best"))
               .groupBy("shard").agg(F.min_by("best", F.array_max("best")).alias("best")))
    placed = (problems.join(settled, "shard")
              .select("shard", F.explode(F.arrays_zip(F.col("items").alias("item"), F.col("best").alias("bin"))).alias("p"))
              .select("p.item.*", (F.col("shard") * (1 << 20) + F.col("p.bin")).alias("sequence_id")))
    order = "sum(length) over (partition by sequence_id order by ids_crc32, length, piece, start rows between unbounded preceding and 1 preceding)"
    return placed.withColumn("offset", F.coalesce(F.expr(order), F.lit(0)).cast("long")).unionByName(whole)

"""Near-duplicate search with weighted minwise signatures.

Documents are multisets of five-word shingles.  Their signatures follow BagMinHash: the
weights of a shingle are cut into dyadic levels, each level is a Poisson process whose
points carry a register and a weight, and a register keeps its earliest point below the
document's own weight.  Two registers then agree with the probability of the weighted
Jaccard similarity.  Points come in order of time, so generation stops as soon as no
register can improve.  Banded signatures give candidates, whose multisets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from jobstar.llm import words as W
from jobstar.llm.components import components
from jobstar.llm.schema import record
from jobstar.llm.tables import stored

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
REGISTERS = BANDS * ROWS
#: Size of the table of shingle frequencies that orders shingles by rarity.
SLOTS = 1 << 18
_TOGETHER = 400_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def bag(text: str | None, hashes: W.WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of a text and how often each occurs."""
    return np.unique(W.shingles(hashes.of(W.words(text)), SHINGLE), return_counts=True)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], registers: int = REGISTERS) -> np.ndarray:
    """The earliest points in each register of each bag; an empty bag has none (infinity)."""
    out = np.full((len(bags), registers), np.inf)
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(len(bags)), [len(b[0]) for b in bags])
    shingle = np.concatenate([*(b[0] for b in bags), np.zeros(0, np.uint64)])
    weight = np.concatenate([*(b[1] for b in bags), np.zeros(0, np.int64)])
    # Levels of weight: [0, 1), [1, 2), [2, 4), [4, 8), ...  Their rate is their width.
    levels = [(owner, W.mix(shingle), weight, np.zeros(len(owner)), np.ones(len(owner)))]
    low = 1
    while (more := weight > low).any():
        owner, shingle, weight = owner[more], shingle[more], weight[more]
        width = np.full(len(owner), float(low))
        levels.append((owner, W.mix(shingle ^ W.mix(np.full(len(owner), low, np.uint64))), weight, width, width))
        low *= 2
    owner, seed, weight, low_end, rate = (np.concatenate(x) for x in zip(*levels))
    time = np.zeros(len(owner))
    while len(owner):
        seed = seed + _STEP
        first = W.mix(seed)
        second = W.mix(first ^ _STEP)
        time = time - np.log(((first >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / rate
        register = ((second & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)
        inside = (rate == 1) | (low_end + (second >> np.uint64(32)) * 2.0**-32 * rate < weight)
        np.minimum.at(flat, (owner * registers + register)[inside], time[inside])
        going = time < out.max(axis=1)[owner]
        owner, seed, weight, low_end, rate, time = (x[going] for x in (owner, seed, weight, low_end, rate, time))
    return out


def buckets(found: np.ndarray) -> np.ndarray:
    """One 64-bit number for each band of each signature."""
    bits = found.view(np.uint64).reshape(len(found), BANDS, ROWS)
    out = np.tile(np.arange(BANDS, dtype=np.uint64), (len(found), 1))
    for row in range(ROWS):
        out = W.mix(out * _STEP + bits[:, :, row])
    return out.view(np.int64)


@F.pandas_udf(ArrayType(LongType()))
def band_keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Bucket numbers of each text; a text without a word has none."""
    hashes = W.WordHashes()
    for texts in batches:
        out: list[np.ndarray | list] = []
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        for text in texts:
            waiting.append(bag(text, hashes))
            size += len(waiting[-1][0])
            if size > _TOGETHER or len(waiting) >= 500:
                out += _keys(waiting)
                waiting, size = [], 0
        yield pd.Series(out + _keys(waiting), dtype=object)


def _keys(bags: list[tuple[np.ndarray, np.ndarray]]) -> list:
    return [keys if len(b[0]) else [] for keys, b in zip(buckets(signatures(bags)), bags)] if bags else []


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = np.minimum(a[1][i], b[1][j]).sum()
    every = a[1].sum() + b[1].sum() - both
    return float(both / every) if every else 0.0


@F.pandas_udf(DoubleType())
def text_similarity(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    hashes = W.WordHashes()
    for left, right in batches:
        last, known = None, None
        out = []
        for a, b in zip(left, right):
            if a != last:
                last, known = a, bag(a, hashes)
            out.append(similarity(known, bag(b, hashes)))
        yield pd.Series(out, dtype=float)


def text_node(text: Column) -> Column:
    """What stands for all documents with the same text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (src, dst) whose texts reach the similarity."""
    a = texts.select(F.col("node").alias("src"), F.col("text").alias("a"))
    b = texts.select(F.col("node").alias("dst"), F.col("text").alias("b"))
    return pairs.join(a, "src").join(b, "dst").where(text_similarity("a", "b") >= SIMILARITY).select("src", "dst")


def _to_leader(members: DataFrame) -> DataFrame:
    """Pairs of each member of a bucket and the bucket's leader, the member with most company.

    There are never more pairs than members.
    """
    leaders = members.groupBy("bucket").agg(F.max(F.struct("company", "node")).alias("leader")).select("bucket", F.col("leader.node").alias("dst"))
    return members.join(leaders, "bucket").where("node != dst").select(F.col("node").alias("src"), "dst").distinct()


def classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``node`` (a text), ``first`` (its least ``key``) and ``class_id`` (the least ``key`` of its class).

    A class holds the texts that are linked by pairs of at least ``SIMILARITY``.  Members of
    a bucket are first compared with its most central member.  What is still in different
    classes after that meets on rare shingles, so no link is lost and a large group of copies
    costs a few comparisons for each of them.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sketched = source.select("id", text_node(F.col("text")).alias("node"), band_keys("text").alias("keys"))
    nodes = stored(sketched.groupBy("node").agg(F.min("id").alias("first"), F.first("keys").alias("keys")), "texts")
    members = nodes.select("node", F.explode("keys").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(members.join(shared, "bucket"), "buckets")
    # The text that others were copied from meets more of them than they meet each other.
    company = members.groupBy("node").agg(F.sum("size").alias("company"))
    members = stored(members.drop("size").join(company, "node"), "members")
    wanted = members.select("node").distinct()
    # Copies are dropped first, so a task sends no more than one of each text.
    texts = stored(source.select(text_node(F.col("text")).alias("node"), "text").dropDuplicates(["node"]).join(wanted, "node"), "candidates")

    links = stored(_verified(_to_leader(members), texts), "links")
    labels = components(links)
    labelled = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    more = stored(_verified(_open_pairs(labelled, texts), texts), "links")
    if not more.isEmpty():
        labels = components(links.unionByName(more))
    labelled = nodes.select("node", "first").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = labelled.groupBy("label").agg(F.min("first").alias("class_id"))
    return labelled.join(least, "label").select("node", "first", "class_id")


def _open_pairs(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of texts in different classes that may still reach the similarity.

    These are the texts of buckets whose members are in different classes.  Two bags of the
    similarity must share one of their rarest shingles (prefix filtering), so texts meet on
    those and never pair by pair: edits of one text differ in rare shingles, and are passed
    over unless they are close.  The filter is exact whatever the order of shingles; their
    frequencies, counted in ``SLOTS`` slots, only make it selective.
    """
    mixed = members.groupBy("bucket").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    nodes = members.join(mixed.select("bucket"), "bucket").select("node", "label").distinct()
    left = stored(texts.join(nodes, "node"), "open")
    counts = left.select("text").mapInPandas(_count_slots, record(slot="long", n="long")).groupBy("slot").agg(F.sum("n").alias("n"))
    frequency = np.zeros(SLOTS, np.uint8)
    for slot, n in counts.collect():
        frequency[slot] = 1 + 8 * np.log2(n)
    rare = stored(left.select("node", "label", F.inline(_rarest(frequency)("text"))), "rarest")
    kept = rare.groupBy("shingle").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    rare = rare.join(kept.select("shingle"), "shingle")
    shorter = rare.where("first").select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("node", "label", "size", "after")])
    # The first shingle that two bags share bounds how many they can share in all.
    enough = F.least("after", "after_b") + 1 >= SIMILARITY / (1 + SIMILARITY) * (F.col("size") + F.col("size_b")) - 1e-6
    ordered = F.struct("size_b", "node_b") < F.struct("size", "node")
    return (rare.join(shorter, "shingle").where((F.col("label") != F.col("label_b")) & ordered & enough)
            .select(F.col("node").alias("src"), F.col("node_b").alias("dst")).distinct())


def _elements(text: str | None, hashes: W.WordHashes) -> np.ndarray:
    """A bag as a set: the n-th occurrence of a shingle is an element of its own."""
    shingle, count = bag(text, hashes)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return W.mix(np.repeat(shingle, count) + nth.astype(np.uint64) * _STEP)


def _count_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes, total = W.WordHashes(), np.zeros(SLOTS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            np.add.at(total, (_elements(text, hashes) % np.uint64(SLOTS)).astype(np.int64), 1)
    used = np.flatnonzero(total)
    yield pd.DataFrame({"slot": used, "n": total[used]})


def _rarest(frequency: np.ndarray):
    """The elements of a text of which a bag of the similarity must share one.

    ``after`` counts the elements that follow in the order, and ``first`` marks those that
    suffice where the other bag is no smaller.
    """

    @F.pandas_udf(ArrayType(record(shingle="long", size="long", after="long", first="boolean")))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = W.WordHashes()
        for texts in batches:
            out = []
            for text in texts:
                found = _elements(text, hashes)
                size = len(found)
                found = found[np.lexsort((found, frequency[(found % np.uint64(SLOTS)).astype(np.int64)]))]
                longest = size - int(np.ceil(SIMILARITY * size - 1e-6)) + 1
                first = size - int(np.ceil(2 * SIMILARITY / (1 + SIMILARITY) * size - 1e-6)) + 1
                out.append([(x, size, size - i - 1, i < first) for i, x in enumerate(found[:longest].view(np.int64).tolist())])
            yield pd.Series(out, dtype=object)

    return run


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``class_id``, the least key among its near-duplicates, for every row.

    Texts without a word are duplicates only of the same text (null counts as empty).  A
    row without key gets the least key of its class, or null if there is none.
    """
    rows = docs.select(F.col(key), text_node(F.col(text)).alias("node"))
    return rows.join(classes(docs, key, text).select("node", "class_id"), "node").select(key, "class_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each class: the one with the least key.

    Of rows that repeat both key and text one stays.  Columns stay as they are.
    """
    best = classes(docs, key, text).groupBy("class_id").agg(F.min(F.struct("first", "node")).alias("pick"))
    # A class without any key has only rows without key, and its least text stays.
    picked = best.select(F.struct(F.col("pick.first").alias("id"), F.col("pick.node").alias("node")).alias("pick"))
    row = docs.select(F.struct(F.col(key).alias("id"), text_node(F.col(text)).alias("node")).alias("pick"), F.struct(*docs.columns).alias("row"))
    return row.join(picked, "pick").dropDuplicates(["pick"]).select("row.*")

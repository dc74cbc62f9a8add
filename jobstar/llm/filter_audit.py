"""What filters do to each other when they run one after another.

A filter behind others only sees what they left, so its effect depends on its place.  Every
document gets one bit for each filter that it fails; the counts of all orders follow from how
often each combination of bits occurs.
"""

from __future__ import annotations

import json
from itertools import permutations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from jobstar.llm import sketch
from jobstar.llm.tables import stored

#: A: short, B: repetitive, C: many capitals, D: markup symbols, E: copy of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"

#: Texts that at least one in so many documents has are spread over ``SALTS`` tasks; there are no more than that.
HEAVY = 1000
SALTS = 64


def failed(text: str | None) -> int:
    """The bits of the filters A to D that a text fails; a null text is an empty one."""
    data = (text or "").encode()
    words = data.split()  # bytes are split at ASCII white space only
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return ((len(words) < 50)
            | (100 * len(set(words)) < 65 * len(words)) << 1
            | (100 * capitals > 5 * len(text or "")) << 2
            | (len(data.translate(None, _SYMBOLS)) < len(data)) << 3)


@F.pandas_udf(IntegerType())
def _failed(texts: pd.Series) -> pd.Series:
    return pd.Series([failed(t) for t in texts], dtype="int32")


def earlier_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` a smaller ``id`` has too; ``hash`` is a hash of the text.

    A sketch of the hashes proves most texts to be unique, and these are not shuffled.  The rest
    is semi-joined with the least id of each text.  The rows of very frequent texts are dealt
    out by id, and meet a copy of that one row in each place.
    """
    hashes = docs.select("hash")
    total = hashes.count()
    counts = sketch.count(hashes, total)

    @F.pandas_udf("boolean")
    def repeated(values: pd.Series) -> pd.Series:
        return pd.Series(~counts.once(sketch.longs(values)))

    times = hashes.where(repeated("hash")).groupBy("hash").count()
    frequent = [r["hash"] for r in times.where(F.col("count") * HEAVY >= total).collect()]
    hot = F.col("hash").isin(frequent)
    some = docs.where(repeated("hash"))
    places = F.when(hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    firsts = some.groupBy("hash", "text").agg(F.min("id").alias("first")).withColumn("salt", F.explode(places)).alias("b")
    later = some.withColumn("salt", F.when(hot, F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")).otherwise(0)).alias("a")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("hash", "salt", "text")]
    return later.join(firsts, [*same, F.col("b.first") < F.col("a.id")], "left_semi").drop("salt")


def combinations(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """How many documents of each part fail which combination of filters.

    Returns ``part``, ``failed`` (bits), ``n``, and of these ``good`` and ``toxic`` by the
    columns ``quality`` and ``toxic`` of ``labels``.  These two are counted where something
    fails only, as no filter loses the other documents.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    ledger = stored(rows.select("id", "part", "hash", _failed("text").alias("failed")), "filters")

    same = ["id", "part", "hash"]
    failures = ledger.where("failed > 0").select(*same, "failed").unionByName(
        earlier_copies(rows).select(*same, F.lit(COPY).alias("failed")))
    # A document that is listed twice has each of its failures twice.
    is_copy = F.col("failed") == COPY
    bits = failures.groupBy(*same).agg(F.bit_or("failed").alias("failed"), F.greatest(F.count_if(is_copy), F.count_if(~is_copy)).alias("n"))
    judged = labels.groupBy(F.col(key).alias("id")).agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    of = lambda c: F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c)
    failing = bits.join(judged, "id", "left").groupBy("part", "failed").agg(F.sum("n").alias("n"), of("good"), of("toxic"))
    failing = stored(failing, "failures")

    zero = F.lit(0).cast("long")
    clean = ledger.groupBy("part").agg(F.count(F.lit(1)).alias("n")).unionByName(failing.select("part", (-F.col("n")).alias("n")))
    return failing.unionByName(clean.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.lit(0).alias("failed"), "n", zero.alias("good"), zero.alias("toxic")))


def audit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """What each filter does in each place of each order, one row for each part, order and step.

    ``kept`` counts the documents left after the step and ``removed`` those that go in it;
    ``redundant`` fail its filter but went before, and ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are the removed ones that ``labels`` marks so, and
    ``shapley`` is what the filter removes in all orders together.

    A null text is an empty one, and a null part the part ``''``.  A document listed twice
    counts twice, but is no copy of itself; one without ``key`` is neither a copy nor an
    original.  Unlabelled documents are neither good nor toxic.  An empty table gives no rows.
    """
    steps = [{"filter_order": "".join(order), "step": i + 1, "own": 1 << FILTERS.index(order[i]),
              "before": sum(1 << FILTERS.index(f) for f in order[:i])} for order in permutations(FILTERS) for i in range(len(order))]
    step = F.explode(F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, before int>>")).alias("s")
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) > 0, F.col("failed").bitwiseAND(F.col("before")) > 0
    removed = fails & ~gone
    total = lambda when, of="n": F.sum(F.when(when, F.col(of)).otherwise(0))
    counted = combinations(docs, labels, key, text, part).select("*", step).select("part", "failed", "n", "good", "toxic", "s.*").groupBy(
        "part", "filter_order", "step", "own").agg(
        total(~fails & ~gone).alias("kept"), total(removed).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(removed, "good").alias("good_lost"),
        total(removed, "toxic").alias("toxic_lost"))
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")

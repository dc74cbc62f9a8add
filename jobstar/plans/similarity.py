"""Near-duplicate texts by MinHash locality-sensitive hashing.

Texts become sets of 5-word shingles, hashed to 64-bit integers, with a MinHash
signature computed in the same pass (an Arrow-batched pandas UDF: tokenising in
Python, the signature as one numpy matrix operation per text; no shuffle).
Identical sets are collapsed first (one representative per set), so exact copies
never enter the candidate search.  Signatures are cut into bands; representatives
sharing a band bucket become candidates, and every candidate's Jaccard similarity
is computed exactly on the hashed shingle sets in Spark.  Reported similarities are
therefore exact, and only candidates are ever paired.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

SHINGLE_WORDS = 5
BANDS = 20
ROWS_PER_BAND = 5
MIN_SIMILARITY = 0.6


_PRIME = (1 << 61) - 1
_SEED = 20240305
_MASK32 = np.uint64(0xFFFFFFFF)


def _hash_params(n: int):
    rng = np.random.default_rng(_SEED)
    a = rng.integers(1, 1 << 32, size=n, dtype=np.uint64)
    b = rng.integers(0, 1 << 32, size=n, dtype=np.uint64)
    return a, b


def shingle_set(text: str | None, k: int = SHINGLE_WORDS) -> np.ndarray | None:
    """Sorted distinct 64-bit hashes of the k-word shingles; None below k words."""
    words = (text or "").lower().split()
    if len(words) < k:
        return None
    shingles = {" ".join(words[i:i + k]) for i in range(len(words) - k + 1)}
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(s) for s in shingles), dtype=np.uint64,
                                 count=len(shingles)).view(np.int64))


def signature(hashes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """MinHash values under universal hashes (a*h + b) mod (2^61 - 1) of the low 32 bits."""
    h = hashes.view(np.uint64) & _MASK32
    return ((a[:, None] * h[None, :] + b[:, None]) % np.uint64(_PRIME)).min(axis=1).view(np.int64)


SKETCH = T.StructType([T.StructField("h", T.ArrayType(T.LongType())),
                       T.StructField("sig", T.ArrayType(T.LongType()))])


def shingle_sketch(text, n: int) -> F.Column:
    """Struct of the text's shingle hash set and its n-value MinHash signature.

    Runs per Arrow batch in a pandas UDF: tokenising and hashing in Python, the
    signature as one numpy matrix operation per text.  NULL for texts under 5 words.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @pandas_udf(SKETCH)
    def sketch(texts: pd.Series) -> pd.DataFrame:
        a, b = _hash_params(n)
        hs, sigs = [], []
        for t in texts:
            h = shingle_set(t)
            hs.append(None if h is None else h)
            sigs.append(None if h is None else signature(h, a, b))
        return pd.DataFrame({"h": hs, "sig": sigs})

    return sketch(text)


def jaccard(a, b) -> F.Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, min_similarity: float = MIN_SIMILARITY,
                    bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """Pairs (id_a < id_b) of texts of at least 5 words whose shingle Jaccard >= min_similarity."""
    n = bands * rows
    sketched = docs.select(F.col(id_col).alias("doc"), shingle_sketch(F.col(text_col), n).alias("s"))
    base = sketched.where(F.col("s.h").isNotNull()).select("doc", F.col("s.h").alias("h"), F.col("s.sig").alias("sig"))
    base = base.withColumn("set_key", F.xxhash64("h")).cache()
    reps = (base.groupBy("set_key").agg(F.min(F.struct("doc", "h", "sig")).alias("r"))
            .select("set_key", F.col("r.doc").alias("rep"), F.col("r.h").alias("h"), F.col("r.sig").alias("sig")))
    sig = reps
    banded = sig.select("rep", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                                        lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows))))
                        .alias("band", "bucket"))
    left = banded.select(F.col("rep").alias("rep_a"), "band", "bucket")
    right = banded.select(F.col("rep").alias("rep_b"), "band", "bucket")
    candidates = (left.join(right, ["band", "bucket"]).where(F.col("rep_a") < F.col("rep_b"))
                  .select("rep_a", "rep_b").distinct())
    hs = reps.select("rep", "h", "set_key")
    scored = (candidates.join(hs.select(F.col("rep").alias("rep_a"), F.col("h").alias("h_a"), F.col("set_key").alias("key_a")), "rep_a")
              .join(hs.select(F.col("rep").alias("rep_b"), F.col("h").alias("h_b"), F.col("set_key").alias("key_b")), "rep_b")
              .select("key_a", "key_b", jaccard(F.col("h_a"), F.col("h_b")).alias("similarity"))
              .where(F.col("similarity") >= min_similarity))
    members = base.select("doc", "set_key")
    across = (scored.join(members.select(F.col("doc").alias("d1"), F.col("set_key").alias("key_a")), "key_a")
              .join(members.select(F.col("doc").alias("d2"), F.col("set_key").alias("key_b")), "key_b")
              .select("d1", "d2", "similarity"))
    # Copies of one set are each other's duplicates (similarity 1): the pairs are the result itself.
    within = (members.select(F.col("doc").alias("d1"), "set_key")
              .join(members.select(F.col("doc").alias("d2"), "set_key"), "set_key")
              .where(F.col("d1") < F.col("d2")).select("d1", "d2", F.lit(1.0).alias("similarity")))
    pairs = across.unionByName(within)
    return pairs.select(F.least("d1", "d2").alias("id_a"), F.greatest("d1", "d2").alias("id_b"),
                        F.col("similarity").cast("double").alias("similarity"))

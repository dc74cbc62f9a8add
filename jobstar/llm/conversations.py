"""A trie of the openings that conversations share, as needed to store or train on them once.

A node is a sequence of first turns.  Openings are compared by chained digests.  Most of them
belong to one conversation only: a count-min sketch proves it, and these tails never leave
their task.  Only openings that may be shared are shuffled and grouped exactly.

Each node belongs to its least conversation.  A conversation that is the least at some depth
is also the least further down, so it owns one path from its ``top`` to its end, and sums
over subtrees become plain sums over the conversations that pass a node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from jobstar.llm import sketch
from jobstar.llm.schema import record
from jobstar.llm.tables import stored

DIGEST = 16
#: Conversation numbers that are written into one text together.
BLOCK = 4096
#: Nodes that start at least one in so many of all paths are joined by broadcast; there are no more than that.
HEAVY = 1000

_PATH = record(path="binary", ends=ArrayType(LongType()))


def gather(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: ``key`` and its ``turns`` in order, as structs of role and text.

    Turns without a number come first; turns of one number are ordered by role and text.  A
    null role or text counts as empty.
    """
    one = F.struct(F.col(turn).alias("turn"), *[F.coalesce(c, F.lit("")).alias(n) for n, c in (("role", F.col(role)), ("text", F.col(text)))])
    return turns.groupBy(key).agg(F.transform(F.sort_array(F.collect_list(one)), lambda t: F.struct(t["role"], t["text"])).alias("turns"))


@F.pandas_udf(_PATH)
def _path(turns: pd.Series, sizes: pd.Series) -> pd.DataFrame:
    """The digests of all openings of a conversation, the empty one first, and the bytes of text up to each of them."""
    rows = []
    for digests, lengths in zip(turns, sizes):
        path = [bytes(DIGEST)]
        for digest in digests:
            path.append(hashlib.blake2b(path[-1] + digest, digest_size=DIGEST).digest())
        rows.append((b"".join(path), np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)))
    return pd.DataFrame(rows, columns=_PATH.names)


def _hashes(paths: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(paths), "<u8")[:: DIGEST // 8]


def _opening(depth: Column) -> Column:
    return F.substring(F.col("path"), depth * DIGEST + 1, F.lit(DIGEST))


def _joined_ids(members: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of its conversation numbers in order, joined by commas.

    The numbers are written into texts by many tasks, each for one range of them; one pass
    over these texts then feeds the digest, with one text in memory at a time.
    """
    texts = members.groupBy("node", F.floor(F.col("conv") / BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for at, ids in zip(batch["node"], batch["ids"]):
                if at == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    return (texts.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
            .mapInPandas(run, "node binary, ends_sha256 string"))


def prefix_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row for each node of the trie of openings.

    ``conversations`` has one row for each conversation, as ``gather`` returns them: an integer
    ``key`` and an array of structs ``role`` and ``text``, which may be empty.  A null array is
    an empty one, a null role or text an empty text; rows without ``key`` are left out, and an
    empty table has no nodes.  The result has

    * ``key``, the least conversation that starts with the node's turns, ``depth``, their
      number, and ``parent_<key>``, the parent's ``key`` (null for the root, which has no turns);
    * ``n_convs``, the conversations that start so, ``n_children``, and ``n_leaves``, the
      childless nodes below or at the node;
    * ``saved_tokens``, the bytes of text that the nodes below or at it save by being stored once;
    * ``ends_sha256``, a digest of the conversations that end here, in order.
    """
    digest = lambda t: F.unhex(F.sha2(F.concat_ws("", F.octet_length(F.coalesce(t["role"], F.lit(""))).cast("string"), F.lit(":"), t["role"], t["text"]), 256))
    said = F.coalesce(F.col(turns), F.array().cast(conversations.schema[turns].dataType))
    paths = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"),
        _path(F.transform(said, digest), F.transform(said, lambda t: F.octet_length(F.coalesce(t["text"], F.lit(""))))).alias("p"))
    paths = stored(paths.select("conv", "p.*", (F.size("p.ends") - 1).alias("last")), "paths")
    total, openings = paths.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("last") + 1), F.lit(0))).first()
    counts = sketch.count(paths.select("path"), openings, _hashes)

    @F.pandas_udf("int")
    def shared(path: pd.Series) -> pd.Series:
        once = counts.once(_hashes(path))
        sizes = path.map(len).to_numpy() // DIGEST
        starts = np.cumsum(sizes) - sizes
        # The first opening that occurs once; all longer ones do too.
        return pd.Series([int(np.argmax(np.append(once[a : a + n], True))) for a, n in zip(starts, sizes)], dtype=np.int32)

    paths = stored(paths.withColumn("shared", shared("path")), "openings")

    def passing(rows: DataFrame) -> DataFrame:
        """A row for each opening of a conversation that others may share."""
        depths = F.explode(F.sequence(F.lit(0), F.col("shared") - 1)).alias("depth")
        return rows.where("shared > 0").select("*", depths).withColumn("node", _opening(F.col("depth"))).drop("path")

    nodes = stored(passing(paths).groupBy("node").agg(
        F.min("conv").alias("conv"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.count_if(F.col("depth") == F.col("last")).alias("n_ends")), "nodes")

    # A tail that only one conversation has belongs to it, as does what it is the least member of.
    owned = nodes.groupBy("conv").agg(F.min("depth").alias("first"), F.max_by(F.col("n_convs") == F.col("n_ends"), "depth").alias("childless"))
    tail = F.when(F.col("shared") <= F.col("last"), F.col("shared"))
    paths = stored(paths.join(owned, "conv", "left").select(
        "conv", "path", "ends", "last", "shared", F.coalesce("first", tail, F.col("last") + 1).alias("top"),
        (tail.isNotNull() | F.coalesce("childless", F.lit(False))).alias("leaf")), "owners")

    # Text that a conversation has in common with its owner is saved from each depth down to its own top.
    saved = F.when(F.col("top") > F.col("depth"), F.get("ends", F.col("top") - 1) - F.get("ends", F.greatest(F.col("depth") - 1, F.lit(0)))).otherwise(0)
    below = F.col("depth") + 1
    sums = passing(paths).groupBy("node").agg(
        F.count_if("leaf").alias("n_leaves"), F.sum(saved).alias("saved_tokens"),
        F.count_if((F.col("top") <= below) & (below <= F.col("last"))).alias("n_children"), F.count_if(F.col("top") == below).alias("n_tops"))
    nodes = stored(nodes.join(sums, "node"), "sums")

    # Each owned path hangs on one node.  Nodes on which many hang are few and broadcast.
    hanging = paths.where("top between 1 and last").select("conv", "top", _opening(F.col("top") - 1).alias("node"))
    owners = nodes.select("node", F.col("conv").alias("above"), (F.col("n_tops") * HEAVY >= total).alias("heavy"))
    marked = hanging.join(F.broadcast(owners.where("heavy").drop("heavy")), "node", "left")
    parents = marked.where("above is not null").select("conv", "top", "above").unionByName(
        marked.where("above is null").drop("above").join(owners.where("not heavy"), "node").select("conv", "top", "above"))

    ended = _joined_ids(paths.where("shared > last").select("conv", _opening(F.col("last")).alias("node")))
    nothing = F.sha2(F.lit(b""), 256)
    common = nodes.join(ended, "node", "left").select(
        "conv", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
    own = F.explode(F.sequence("shared", "last")).alias("depth")
    ends_here = F.col("depth") == F.col("last")
    tails = paths.where("shared <= last").select("conv", "last", own).select(
        "conv", "depth", F.lit(1).cast("long").alias("n_convs"), F.when(ends_here, 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(ends_here, F.sha2(F.col("conv").cast("string").cast("binary"), 256)).otherwise(nothing).alias("ends_sha256"))
    parent = F.when(F.col("depth") == F.col("top"), F.col("above")).when(F.col("depth") > 0, F.col("conv"))
    return common.unionByName(tails).join(parents, "conv", "left").select(
        F.col("conv").alias(key), F.col("depth").cast("long").alias("depth"), parent.alias(f"parent_{key}"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")

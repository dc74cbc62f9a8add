"""The trie of openings compared with one built in memory."""

import hashlib
import random
from collections import defaultdict

from jobstar.llm import conversations, sketch

TURNS = "conv_id long, turn int, role string, text string, path string"


def trie(convs):
    """Nodes as ``prefix_trie`` returns them, from a map of conversations."""
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(convs):
        for depth in range(len(convs[conv]) + 1):
            members[tuple(convs[conv][:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    ends = lambda node: hashlib.sha256(",".join(str(c) for c in members[node] if len(convs[c]) == len(node)).encode()).hexdigest()
    return {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n], ends(n)) for n, m in members.items()}


def test_trie_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 7)
    monkeypatch.setattr(conversations, "HEAVY", 5)
    rng = random.Random(2)
    # Made-up turns from few words, so that openings are shared at every depth.
    convs = {c: [(rng.choice("ab"), rng.choice(["", "é", "yes"])) for _ in range(rng.randrange(6))] for c in range(-20, 200)}
    convs |= {c: [("a", "same")] * 3 for c in range(300, 360)} | {400: [("a", "long")] * 300, 401: [("a", "long")] * 299, 402: []}
    data = spark.createDataFrame([(c, t) for c, t in convs.items()] + [(None, [("a", "no key")])], "conv_id long, turns array<struct<role string, text string>>")
    out = conversations.prefix_trie(data).collect()
    assert len(out) == len(set(map(tuple, out))) and set(map(tuple, out)) == trie(convs)
    assert out[0].__fields__[:3] == ["conv_id", "depth", "parent_conv_id"]


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "two", "x"), (1, None, None, "first", "x"), (1, 1, "a", None, None), (1, 1, "a", None, None), (2, 0, "a", "only", "x")]
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in conversations.gather(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {1: [("", "first"), ("a", ""), ("a", ""), ("b", "two")], 2: [("a", "only")]}


def test_empty_and_single(spark):
    none = conversations.gather(spark.createDataFrame([], TURNS))
    assert conversations.prefix_trie(none).collect() == []
    one = conversations.gather(spark.createDataFrame([(5, 0, "a", "hello", "")], TURNS))
    assert set(map(tuple, conversations.prefix_trie(one).collect())) == trie({5: [("a", "hello")]})


def test_sketch_never_calls_a_repeated_value_single(spark):
    rng = random.Random(8)
    values = [rng.getrandbits(63) for _ in range(3000)]
    values += values[:500]
    table = spark.createDataFrame([(v,) for v in values], "hash long").repartition(5)
    for expected in (3500, 10):  # the second sketch is much too small
        counts = sketch.count(table, expected)
        once = counts.once(sketch.longs(table.toPandas()["hash"]))
        single = table.toPandas()["hash"].map(lambda v: v not in set(values[:500])).to_numpy()
        assert not (once & ~single).any()
        assert expected == 10 or once.sum() > 0.9 * single.sum()

"""Operators that compare documents, held against brute force on small tables."""

import random
from collections import Counter

import numpy as np
import pytest

from jobstar.llm import anchors, bagminhash, byte_windows, line_windows, tiling, words
from jobstar.llm.components import components

DOCS = "doc_id long, text string"


def brute_lines(docs):
    seen, out = set(), {}
    for doc, text in sorted(docs):
        lines = text.split("\n")
        full = [i for i, x in enumerate(lines) if x.strip(" \r\t")]
        gone = set()
        for a, b, c in zip(full, full[1:], full[2:]):
            window = (lines[a], lines[b], lines[c])
            if window in seen:
                gone |= set(range(a, c + 1))
            seen.add(window)
        out[doc] = ("\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone))
    return out


def test_line_windows_equal_brute_force(spark):
    rng = random.Random(3)
    docs = [(i, "\n".join(rng.choice(["a", "b", "c", "", "\r", "dd"]) for _ in range(rng.randrange(12)))) for i in range(60)]
    got = line_windows.remove_repeated_lines(spark.createDataFrame(docs, DOCS))
    assert {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in got.collect()} == brute_lines(docs)


def test_line_windows_on_odd_rows(spark):
    rows = [(1, "a\nb\nc", "x"), (1, "a\nb\nc", "x"), (2, "0\na\nb\nc\n1", "y"), (None, "a\nb\nc", "z"), (3, None, None), (4, "", "")]
    docs = spark.createDataFrame(rows, DOCS + ", first string")
    got = line_windows.remove_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "first", "n_removed_lines"]
    assert Counter(map(tuple, got.collect())) == Counter(
        [(1, "a\nb\nc", "x", 0)] * 2 + [(2, "0\n1", "y", 3), (None, "", "z", 3), (3, None, None, 0), (4, "", "", 0)])
    assert line_windows.remove_repeated_lines(docs.limit(0)).count() == 0


def brute_bytes(docs):
    seen, out = set(), {}
    for doc, text in sorted(docs):
        data, gone = text.encode(), set()
        for i in range(len(data) - anchors.WIDTH + 1):
            window = data[i:i + anchors.WIDTH]
            if window in seen:
                gone |= set(range(i, i + anchors.WIDTH))
            seen.add(window)
        out[doc] = bytes(x for i, x in enumerate(data) if i not in gone)
    return out


def repeated_texts():
    rng = random.Random(11)
    letters = lambda n, some="abcdé ": "".join(rng.choice(some) for _ in range(n))
    shared = [letters(n) for n in (60, 99, 100, 101, 130, 250, 600)]
    docs = [(i, "".join(rng.choice(shared) if rng.random() < 0.5 else letters(rng.randrange(120)) for _ in range(5))) for i in range(60)]
    base = letters(1500)
    for i in range(60, 75):
        cut = rng.randrange(1500)
        docs.append((i, base[:cut] + letters(3) + base[cut + rng.randrange(4):]))
    return docs + [(80, "a" * 450), (81, "ab" * 260), (82, "b" + "ab" * 60), (83, ""), (84, "a" * 100), (85, "a" * 99)]


@pytest.mark.parametrize("part", [anchors.PART, 700])
def test_byte_windows_equal_brute_force(spark, monkeypatch, part):
    docs = repeated_texts()
    if part == 700:  # texts longer than one part are hashed in overlapping pieces
        monkeypatch.setattr(anchors, "PART", part)
        pieces = list(byte_windows._split(b"x" * 5000))
        assert all(any(s <= i and i + anchors.WIDTH <= s + len(p) for s, p in pieces) for i in range(5000 - anchors.WIDTH + 1))
    got = byte_windows.remove_repeated_bytes(spark.createDataFrame(docs, DOCS).repartition(5))
    want = brute_bytes(docs)
    for row in got.collect():
        assert bytes(row["kept"]) == want[row["doc_id"]], row["doc_id"]
        assert sum(row["ends"]) - sum(row["starts"]) + len(row["kept"]) == len(dict(docs)[row["doc_id"]].encode())


def test_byte_windows_on_odd_rows(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(300))
    rows = [(5, text), (5, text), (None, text), (6, None), (5, "other " + text)]
    got = byte_windows.remove_repeated_bytes(spark.createDataFrame(rows, DOCS)).collect()
    left = Counter((r["doc_id"], len(r["kept"])) for r in got)
    assert left[None, 0] == 1 and left[6, 0] == 1 and sum(left.values()) == 5
    assert byte_windows.remove_repeated_bytes(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("parts", [1, 5])
def test_documents_listed_twice_keep_their_bytes(spark, parts):
    rng = random.Random(12)
    once = "".join(rng.choice("abcdefgh ") for _ in range(900))
    docs = [(-1, once), *repeated_texts()]
    got = byte_windows.remove_repeated_bytes(spark.createDataFrame(docs + docs, DOCS).repartition(parts)).collect()
    want = brute_bytes(docs)
    assert want[-1] == once.encode()
    assert Counter((r["doc_id"], bytes(r["kept"])) for r in got) == Counter({(i, kept): 2 for i, kept in want.items()})


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(7)
    errors = []
    for trial in range(60):
        a = rng.integers(0, 40, 50)
        b = np.where(rng.random(50) < 0.6, a, rng.integers(0, 40, 50))
        names = words.mix(np.arange(50, dtype=np.uint64) + np.uint64(1000 * trial))
        found = bagminhash.signatures([(names[a > 0], a[a > 0]), (names[b > 0], b[b > 0])], 1000)
        errors.append((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.008 and np.std(errors) < 0.03


def brute_classes(docs):
    hashes = words.WordHashes()
    bags = {i: bagminhash.bag(t, hashes) for i, t in docs}
    texts, label = dict(docs), {i: i for i, _ in docs}
    for a in bags:
        for b in bags:
            if a < b and (texts[a] == texts[b] or bagminhash.similarity(bags[a], bags[b]) >= bagminhash.SIMILARITY):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def near_copies():
    rng = random.Random(2)
    docs = []
    for _ in range(6):
        base = [f"w{rng.randrange(400)}" for _ in range(150)]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 9])):
                copy[rng.randrange(150)] = "edit"
            docs.append((len(docs), " ".join(copy)))
    return [*docs, (100, ""), (101, "..."), (102, ""), (103, "one"), (104, "One!")]


def test_classes_equal_brute_force(spark):
    docs = near_copies()
    got = bagminhash.near_duplicates(spark.createDataFrame(docs, DOCS))
    assert {r["doc_id"]: r["class_id"] for r in got.collect()} == brute_classes(docs)


def test_one_document_of_each_class_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(3, text, "a"), (2, text + " end", "b"), (2, text + " end", "b"), (None, text, "c"), (7, None, None), (8, "", "d"), (9, "else", "e")]
    docs = spark.createDataFrame(rows, DOCS + ", node string")
    got = bagminhash.drop_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(r["doc_id"] for r in got.collect()) == [2, 7, 9]
    assert bagminhash.near_duplicates(docs.limit(0)).count() == 0


def test_tiling_marks_reordered_passages():
    text = np.array([9, 9, *range(20, 40), 8, *range(0, 20), 7], np.uint64)
    assert sorted(tiling.tiles(text, np.arange(40, dtype=np.uint64))) == [(2, 20, 20), (23, 0, 20)]
    assert tiling.tiles(text, np.arange(18, 22, dtype=np.uint64)) == []
    once = np.array([1, 2, 3, 4, 5], np.uint64)
    assert len(tiling.tiles(np.tile(once, 3), once)) == 1


def test_contamination(spark, monkeypatch):
    item = [f"q{i}" for i in range(30)]
    other = " ".join(f"z{i}" for i in range(10))
    docs = [(1, "so: " + " ".join(item[15:] + ["and"] + item[:15]).upper()), (2, " ".join(item[:12])), (3, None), (4, ""),
            (5, " ".join(reversed(item))), (6, other + ", " + " ".join(item)), (6, other)]
    tests = spark.createDataFrame([(10, " ".join(item)), (11, other), (12, None), (13, "q1"), (13, "")], "item_id long, text string")
    frame = spark.createDataFrame(docs, DOCS)
    want = [(1, 10), (6, 10), (6, 11), (6, 11)]
    for size in (tiling.BLOCK_CHARS, 40):  # one block, then several
        monkeypatch.setattr(tiling, "BLOCK_CHARS", size)
        assert sorted((r["doc_id"], r["item_id"]) for r in tiling.contamination(frame, tests).collect()) == want
        assert sorted(r["doc_id"] for r in tiling.drop_contaminated(frame, tests).collect()) == [2, 3, 4, 5]
    assert tiling.contamination(frame, tests.limit(0)).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(50, 51), (52, 51), (60, 60)]
    got = components(spark.createDataFrame(chain, "src long, dst long")).collect()
    want = {i: 0 for i in range(41)} | {50: 50, 51: 50, 52: 50, 60: 60}
    assert {r["node"]: r["label"] for r in got} == want and len(got) == len(want)


def test_rare_shingles_find_every_open_pair(spark):
    docs = near_copies()[:48] + [(200 + i, f"x {'y z ' * i}w") for i in range(2, 30)]
    hashes = words.WordHashes()
    bags = {i: bagminhash.bag(t, hashes) for i, t in docs}
    texts = spark.createDataFrame([(i, t) for i, t in docs], "node long, text string")
    members = texts.selectExpr("1 as bucket", "node", "node as label")
    found = {frozenset(r) for r in bagminhash._open_pairs(members, texts).collect()}
    similar = {frozenset((a, b)) for a in bags for b in bags if a < b and bagminhash.similarity(bags[a], bags[b]) >= bagminhash.SIMILARITY}
    assert similar and similar <= found
    assert len(found) < len(docs) * (len(docs) - 1) / 4
    assert bagminhash._open_pairs(members.withColumn("label", members["bucket"]), texts).count() == 0

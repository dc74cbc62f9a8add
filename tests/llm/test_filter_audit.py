"""The audit of filter orders compared with applying the filters one after another."""

import random
import re
from itertools import permutations

from jobstar.llm import filter_audit

DOCS = "doc_id long, text string, source string, n long, failed string"


def applied(docs, labels):
    """Run all orders step by step over the documents that are left."""
    first = {}
    for i, text, *_ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))

    def fails(i, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and first[text] < i}

    rows = {}
    for part in {d[2] or "" for d in docs}:
        own = [(i, fails(i, text)) for i, text, source, *_ in docs if (source or "") == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                out = [i for i, bad in left if bad[f]]
                mark = lambda k: sum(labels.get(i, (0, 0))[k] == 1 for i in out)
                left, before = [d for d in left if not d[1][f]], left
                rows[part, "".join(order), step] = [
                    len(left), len(out), sum(bad[f] for _, bad in own) - len(out),
                    sum(bad[f] and sum(bad.values()) == 1 for _, bad in own), mark(0), mark(1)]
    total = {}
    for (part, order, step), row in rows.items():
        total[part, order[step - 1]] = total.get((part, order[step - 1]), 0) + row[1]
    return {(*k, *v, total[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_audit_equals_filtering_in_every_order(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "HEAVY", 4)
    rng = random.Random(6)
    word = lambda: rng.choice(["a", "Zebra", "né", "x#1", " ", "UP"]) if rng.random() < 0.3 else f"w{rng.randrange(200)}"
    texts = [rng.choice(" \n\t").join(word() for _ in range(rng.randrange(30, 90))) for _ in range(40)]
    docs = [(i, rng.choice(texts), rng.choice(["s1", "s2", None])) for i in range(150)]
    docs += [(i, "the same text again and again", "s1") for i in range(200, 300)]
    docs += [(500, None, "s1"), (501, "", "s2"), (None, "no key", "s2"), (7, docs[7][1], docs[7][2]), (502, "w " * 200_000, "s2")]
    docs = [(*d, 1, "x") for d in docs]
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(0, 300, 2)}
    judged = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    out = filter_audit.audit(spark.createDataFrame(docs, DOCS).repartition(6), judged).collect()
    assert len(out) == 3 * 600 and set(map(tuple, out)) == applied(docs, labels)
    assert filter_audit.audit(spark.createDataFrame([], DOCS), judged).collect() == []

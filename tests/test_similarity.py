import itertools
import random

from jobstar.plans.similarity import near_duplicates, shingle_set


def test_near_duplicates_against_brute_force(spark):
    rng = random.Random(11)
    vocab = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choice(vocab) for _ in range(60)) for _ in range(12)]
    docs = []
    for i, text in enumerate(base):
        docs.append((i * 10, text))
        words = text.split()
        words[rng.randrange(60)] = "changed"
        docs.append((i * 10 + 1, " ".join(words)))          # near copy
        docs.append((i * 10 + 2, text))                      # exact copy
        docs.append((i * 10 + 3, " ".join(words[:30])))      # half copy
    docs += [(999, "too short text"), (998, None), (997, "Only Five Words Are Here")]
    df = spark.createDataFrame(docs, "doc bigint, text string")
    got = {(r.id_a, r.id_b): r.similarity for r in near_duplicates(df, "doc", "text").collect()}
    sets = [(d, set(shingle_set(t).tolist())) for d, t in docs if shingle_set(t) is not None]
    truth = {}
    for (a, sa), (b, sb) in itertools.combinations(sets, 2):
        truth[(min(a, b), max(a, b))] = len(sa & sb) / len(sa | sb)
    high = [k for k, v in truth.items() if v >= 0.9]
    assert len(high) > 0 and all(k in got for k in high)
    assert all(truth[k] >= 0.6 for k in got)
    assert all(abs(got[k] - truth[k]) < 1e-9 for k in got)


def test_shingles_need_five_words():
    assert shingle_set("a b c d") is None
    assert len(shingle_set("A b c d e")) == 1
    assert len(shingle_set("a b c d e a b c d e")) == 5

"""Words that mark abusive writing, learned from labelled documents.

Insults differ by language and change with time, so they are not listed here: a word
beginning counts as a mark when it is common in the documents labelled toxic of some
language and rare in the harmless ones of every language.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Different texts in the sample for each language and label, on average.
SAMPLE_TEXTS = 300
#: Characters read of each text in the sample.
PASSAGE = 4000
#: Marks of one language, at most.
MARKS = 12
#: A mark stands in this part of a language's toxic texts, and in three of them at least.
LEAST_SHARE = 0.1
#: A mark is so many times as frequent in toxic texts as in harmless ones.
LEAST_RATIO = 8
#: A mark has this part of the frequency of its language's first mark; rarer ones are chance.
LEAST_PART = 0.05
#: A text is abusive with two marked words and one for every so many words; the sample decides between these.
SPACINGS = (500, 300, 200, 100)
_SHORTEST, _LONGEST = 4, 10
_WORD = re.compile(r"\b[^\W\d_]{%d,}" % _SHORTEST)
_ANY_WORD = re.compile(r"\w+")


class Marks(NamedTuple):
    words: tuple[str, ...] = ()
    spacing: int = SPACINGS[0]


def _beginnings(text: str) -> Counter:
    found: Counter = Counter()
    for word, n in Counter(_WORD.findall(text.lower())).items():
        for size in range(_SHORTEST, min(len(word), _LONGEST) + 1):
            found[word[:size]] += n
    return found


def marks(toxic: dict[str, list[str]], harmless: dict[str, list[str]]) -> Marks:
    """The word beginnings that mark the toxic texts; both arguments hold texts by language."""
    common: dict[str, dict[str, float]] = {}
    for lang, texts in toxic.items():
        times, holders = Counter(), Counter()
        for text in texts:
            found = _beginnings(text)
            times.update(found)
            holders.update(found.keys())
        words = sum(len(_ANY_WORD.findall(t)) for t in texts)
        least = max(3, LEAST_SHARE * len(texts))
        common[lang] = {b: times[b] / words for b, n in holders.items() if n >= least}
    candidates = set().union(*common.values())
    usual: dict[str, float] = dict.fromkeys(candidates, 0.0)
    for texts in harmless.values():
        times, words = Counter(), 1
        for text in texts:
            times.update({b: n for b, n in _beginnings(text).items() if b in candidates})
            words += len(_ANY_WORD.findall(text))
        for b, n in times.items():
            usual[b] = max(usual[b], n / words)
    chosen: set[str] = set()
    for rates in common.values():
        # The more frequent beginning covers more words; of equal ones the longer is more exact.
        best = sorted((b for b, rate in rates.items() if rate >= LEAST_RATIO * usual[b]), key=lambda b: (-rates[b], -len(b), b))
        own: list[str] = []
        for b in best:
            if len(own) < MARKS and rates[b] >= LEAST_PART * rates[best[0]] and not any(b.startswith(o) or o.startswith(b) for o in own):
                own.append(b)
        chosen.update(own)
    known = tuple(sorted(b for b in chosen if not any(b != o and b.startswith(o) for o in chosen)))
    sizes = [(wanted, len(t.split()), count(t, known)) for wanted, group in ((True, toxic), (False, harmless))
             for texts in group.values() for t in texts]
    errors = {s: sum((n >= 2 and s * n >= words) != wanted for wanted, words, n in sizes) for s in SPACINGS}
    return Marks(known, min(SPACINGS, key=errors.__getitem__))


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          toxic: str = "toxic") -> Marks:
    """Marks from a bounded sample of the documents that ``labels`` judges.

    Different texts are counted for each language and label first; their hash then picks
    about ``SAMPLE_TEXTS`` of each, so copies neither fill the sample nor enlarge it.
    Without toxic and harmless documents nothing is learned.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(lang), F.lit("")).alias("lang"), F.col(text).alias("text"),
                       F.xxhash64(text).alias("print")).where("text is not null")
    judged = labels.select(F.col(key).alias("key"), (F.col(toxic) > 0).alias("toxic")).where("toxic is not null")
    texts = rows.select("key", "lang", "print").join(judged, "key").select("lang", "toxic", "print").distinct()
    counts = texts.groupBy("lang", "toxic").agg(F.count(F.lit(1)).alias("n")).collect()
    if {r["toxic"] for r in counts} != {True, False}:
        return Marks()
    share = F.create_map(*[F.lit(x) for r in counts for x in (f"{int(r['toxic'])} {r['lang']}", SAMPLE_TEXTS / r["n"])])
    place = F.pmod("print", F.lit(1 << 30)) / F.lit(float(1 << 30))
    picked = texts.where(place < share[F.concat_ws(" ", F.col("toxic").cast("int").cast("string"), "lang")])
    passages = (rows.select("lang", "print", F.substring("text", 1, PASSAGE).alias("text")).join(F.broadcast(picked), ["lang", "print"])
                .groupBy("lang", "toxic", "print").agg(F.min("text").alias("text")))
    found: dict[bool, dict[str, list[str]]] = {True: {}, False: {}}
    for row in passages.collect():
        found[row["toxic"]].setdefault(row["lang"], []).append(row["text"])
    return marks(found[True], found[False])


def count(text: str, known: tuple[str, ...]) -> int:
    """How many words of the text begin with one of the marks."""
    text, n = text.lower() if known else text, 0
    for mark in known:
        at = text.find(mark)
        while at >= 0:
            n += not at or not text[at - 1].isalnum()
            at = text.find(mark, at + 1)
    return n

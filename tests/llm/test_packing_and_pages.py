"""Packing as an exact round trip, page extraction on small pages, and the whole pipeline."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from jobstar.llm import packing, pages

DOCS = "doc_id long, text string"
FOLDER = os.environ["TOKENIZER_DIR"]


def test_ids_equal_the_tokenizer():
    reference = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    rng = random.Random(1)
    texts = ["", " ", "a   b", "\n \n x", "x \n y", "it's  ok\n\n b", "a<|endoftext|>b", "é　x   y", "日本 語 ab12!?"]
    texts += ["".join(rng.choice(" \n\tab.'s1é") for _ in range(40)) for _ in range(1000)]
    encode = packing.Encoder(FOLDER)
    for text, ids in zip(texts, map(encode, texts)):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids, text


def test_long_white_space_is_encoded():
    reference = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encode = packing.Encoder(FOLDER)
    for text in ("\n" * 2_000_000, "a" + " " * 2_000_000 + "b", "x" * 1_500_000):
        assert np.frombuffer(encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_genetic_search_beats_best_fit_on_triples():
    # Triples that fill a sequence exactly, so the least number of sequences is known.
    rng = random.Random(1)
    for n in (20, 100, 300):
        lengths = []
        for _ in range(n):
            a, b = rng.randint(390, 500), rng.randint(256, 262)
            lengths += [a, b, 1024 - a - b]
        rng.shuffle(lengths)
        plain = packing.Packing(lengths, 1024)
        plain.best_fit(list(range(3 * n)))
        genome = packing.evolve(lengths, 1024, seed=n)
        room = defaultdict(int)
        for length, b in zip(lengths, genome):
            room[b] += length
        assert max(room.values()) <= 1024 and n <= len(room) < len(plain.bins)
        assert len(room) <= 1.06 * n + 1


def test_pieces_are_whole_but_the_first():
    ids = np.arange(2500, dtype="<u4").tobytes()
    assert [p[:3] for p in packing.cut(ids, 1024)] == [(0, 0, 452), (1, 452, 1024), (2, 1476, 1024)]
    assert packing.cut(ids[:8], 1024) == [(0, 0, 2, zlib.crc32(ids[:8]))]


def test_evolution_never_loses_items_nor_to_best_fit():
    rng = random.Random(4)
    for n in (1, 2, 50, 400):
        lengths = [rng.randrange(1, 101) for _ in range(n)]
        genome = packing.evolve(lengths, 100, seed=n, migrants=[list(range(n))])
        room = defaultdict(int)
        for length, b in zip(lengths, genome):
            room[b] += length
        plain = packing.Packing(lengths, 100)
        plain.best_fit(list(range(n)))
        assert max(room.values()) <= 100 and set(room) == set(range(len(room))) and len(room) <= len(plain.bins)
    assert packing.evolve([], 100, 1) == []


def test_packing_round_trip(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 40)
    rng = random.Random(9)
    docs = [(i, " ".join(rng.choice(["the", "of", "Zebra", "x1"]) for _ in range(rng.randrange(90)))) for i in range(120)]
    docs += [(500, None), (501, ""), (7, "again"), (7, "again"), (None, "no key")]
    rows = packing.pack(spark.createDataFrame(docs, DOCS), FOLDER, length=32).collect()
    encode, whole = packing.Encoder(FOLDER), []
    for doc, text in docs:
        ids = encode(text or "") + (2).to_bytes(4, "little")
        whole += [(doc, *piece) for piece in packing.cut(ids, 32)]
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted([tuple(r)[:5] for r in rows], key=key) == sorted(whole, key=key)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 32
    assert len(sequences) <= 1.1 * sum(r["length"] for r in rows) / 32 + 4
    assert packing.pack(spark.createDataFrame([], DOCS), FOLDER).count() == 0


ARTICLE = """<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><a>Home</a></nav>
<header>Site</header><div class="cookie-notice">We use cookies</div><article><header><h1>Head &amp; tail</h1></header>
<p><b>One<br>two  three<p>Four&nbsp;&eacute;</p><div class="ad">Buy</div><ul><li>item</ul><aside>More</aside><form>Mail<input></form></article>
<div id="comments"><p>First!</p></div><footer>&copy; x</footer></body></html>"""


def test_article_text():
    assert pages.main_text(pages.lines(ARTICLE), []) == "Head & tail\n\nOne two three\n\nFour é\n\nitem"
    assert pages.main_text(pages.lines(None), []) == pages.main_text(pages.lines(""), []) == ""


def test_skipped_wrappers_keep_their_article():
    story = "<article><h1>Head</h1><p>Story</p><div id=comments><article><p>First!</p></article></div></article>"
    for page in (f'<body><div class="layout with-sidebar">{story}</div>', f"<body><form><nav>Menu</nav>{story}</form>",
                 f"<head><title>T</title><body>{story}", f"<head><title>T</title>{story}", "<form><h1>Head</h1><p>Story</p></form>"):
        assert pages.main_text(pages.lines(page), []) == "Head\n\nStory", page
    assert pages.lines(f"<template>{story}</template><aside>{story}</aside>") == []


def test_common_lines_are_a_longest_common_subsequence():
    def length(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(row[j] + 1 if x == y else max(new[j], row[j + 1]))
            row = new
        return row[-1]

    rng = random.Random(6)
    for _ in range(300):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(12))] for _ in range(2))
        found = [a[i] for i in sorted(pages.common(a, b))]
        rest = iter(b)
        assert len(found) == length(a, b) and all(x in rest for x in found)


def test_template_lines_go_by_neighbour(spark):
    page = "<div>Daily Example</div><div>{}</div><div>Read also our letter</div>"
    rows = [(i, f"http://a.example/news/{i}", page.format(f"story number {i} is long enough to be a story of its own")) for i in range(6)]
    rows += [(10, "http://b.example/x", page.format("alone")), (11, None, None), (12, "http://a.example/art", ARTICLE), (12, "http://a.example/art", ARTICLE)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = pages.extract(table).collect()
    text = {r["page_id"]: r["text"] for r in got}
    assert len(got) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in got)
    assert all(text[i] == f"story number {i} is long enough to be a story of its own" for i in range(1, 5))
    assert text[10].startswith("Daily Example") and text[11] == "" and text[12].startswith("Head & tail")
    assert pages.extract(table.limit(0)).count() == 0


def test_template_lines_go_from_copies(spark):
    page = "<div>Daily Example</div><div>{}</div><div>Read also our letter</div>"
    story = "a story that many pages of this host repeat word for word, and that is much longer than the lines around it"
    other = "another story, about something else, which stands on one page only and is as long as the first"
    for name in ("a", "z"):  # the page that differs comes before or after the copies
        rows = [(i, f"http://a.example/m/{i}", page.format(story)) for i in range(30)] + [(99, f"http://a.example/{name}", page.format(other))]
        table = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
        text = {r["page_id"]: r["text"] for r in pages.extract(table).coalesce(1).collect()}
        alone = [i for i, t in text.items() if t not in (story, other)]
        assert len(text) == 31 and all(story in text[i] for i in range(30)) and len(alone) <= 1, alone


def test_pipeline_keeps_columns_and_packs(spark, data_dir):
    import corpus_pipeline

    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.limit(3).selectExpr("doc_id", "cast(null as string) text", "lang", "source", "n_chars")
    now = docs.unionByName(docs.limit(5)).unionByName(odd)
    sizes = [now.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, folder).cache()
        assert now.columns == docs.columns, name
        sizes.append(now.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0
    assert now.select("doc_id").distinct().count() == sizes[-1]
    packed = corpus_pipeline.STAGES[-1][1](spark, now, folder)
    assert packed.select("doc_id").distinct().count() == sizes[-1]


def test_end_tags_may_be_left_out():
    read = lambda html: [x.text for x in pages.lines(html)]
    assert read('<article><h1>T</h1><p class="advert">Buy now<p>Real text one<p>Real text two</article>') == ["T", "Real text one", "Real text two"]
    assert read('<article><ul><li class="share">x<li>content<ul><li>in<li class="ad">no</ul><li>last</ul></article>') == ["content", "in", "last"]
    assert read("<article><table><tr><td class=ad>no<td>yes<tr><td>b<td><table><tr><td>in</table><td>c</table>"
                "<dl><dt>a<dd class=share>x<dt>k</dl>") == ["yes", "b", "in", "c", "a", "k"]
    assert len(read("<article>" + "<p>a" * 100_000)) == 100_000

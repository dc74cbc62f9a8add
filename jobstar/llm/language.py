"""Language identification by compression.

A text compresses best with a dictionary of its own language.  The model is one
Zstandard raw-content dictionary per language; a text goes to the language whose
dictionary gives the smallest frame, and counts as unreliable when the runner-up is close.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.llm.schema import record

#: Different labelled texts that the dictionaries are made from, for each language, on average.
SAMPLE_ROWS = 200
#: Bytes of a language's dictionary.
DICTIONARY_BYTES = 110_000
#: The runner-up must be larger by this share, or the answer is not reliable.
LEAST_MARGIN = 0.02
UNKNOWN = "und"
#: Bytes that are compressed together at most.  A longer block would learn from itself what the dictionary should tell.
BLOCK_BYTES = 1 << 14
_NO_LETTERS = re.compile(r"[\W\d_]+")

_ANSWER = record(lang_pred="string", score="double", reliable="boolean")


def wording(text: str) -> bytes:
    """The letters of a text in lower case, with one space for anything between them."""
    return _NO_LETTERS.sub(" ", text.lower()).encode("utf-8", "surrogatepass")


def blocks(data: bytes) -> list[bytes]:
    """Parts of about equal size, as few as ``BLOCK_BYTES`` allows."""
    size = -(-len(data) // -(-len(data) // BLOCK_BYTES))
    return [data[i : i + size] for i in range(0, len(data), size)]


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = SAMPLE_ROWS,
          dictionary_bytes: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Dictionaries by language from a bounded sample of the labelled rows.

    Different texts are counted by language first; their hash then picks about
    ``sample_rows`` of each, so copies neither fill a dictionary nor enlarge the sample.  Only
    the start of a sampled text is read, as much as gives each an equal share of the dictionary.
    Rows without language or text are not used.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    texts = rows.select("lang", F.xxhash64("text").alias("print")).distinct()
    counts = {r["lang"]: r["n"] for r in texts.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, sample_rows / n)])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    passage = F.substring("text", 1, 4 * dictionary_bytes // sample_rows)
    picked = (rows.where(place < share[F.col("lang")]).groupBy("lang", F.xxhash64("text").alias("print"))
              .agg(F.min(passage).alias("text"), F.min(place).alias("place")))
    found: dict[str, list[bytes]] = {name: [] for name in counts}
    for row in sorted(picked.collect(), key=lambda r: (r["lang"], r["place"], r["text"])):
        found[row["lang"]].append(wording(row["text"]))
    return {name: b" ".join(texts)[:dictionary_bytes] for name, texts in sorted(found.items()) if texts}


def classifier(dictionaries: dict[str, bytes]):
    """A function from a text to (language, score, reliable)."""
    import zstandard

    coders = {}
    for name, content in dictionaries.items():
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        # Syllables are short, so matches of four bytes must count.
        settings = zstandard.ZstdCompressionParameters.from_level(
            6, source_size=1 << 20, dict_size=len(content), min_match=4, write_content_size=False, write_dict_id=False)
        known.precompute_compress(compression_params=settings)
        coders[name] = zstandard.ZstdCompressor(dict_data=known, compression_params=settings)

    def classify(text: str | None) -> tuple[str, float, bool]:
        if not coders or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        parts = blocks(wording(text))
        sizes = sorted((sum(len(coder.compress(part)) for part in parts), name) for name, coder in coders.items())
        margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        return sizes[0][1], margin, margin >= LEAST_MARGIN

    return classify


def predict(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1, the margin over the runner-up) and ``reliable``.

    A null text, or one without a letter, is ``und`` with score 0.  Equal sizes go to the
    language whose name sorts first and are never reliable.
    """

    @F.pandas_udf(_ANSWER)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classify = classifier(dictionaries)
        for texts in batches:
            yield pd.DataFrame([classify(t) for t in texts], columns=_ANSWER.names)

    return run(text)

"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps one bit for each failed
rule next to the measurements behind it, so a policy is only a mask: applying another
version of it, or asking what a rule costs, never reads a text again.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.llm import abuse
from jobstar.llm.schema import record

# Insults that mark abusive writing, in the languages the rule covers.
ABUSIVE_WORDS = """
idiot idiots moron morons stupid dumb loser losers pathetic worthless trash clown scum
idiota estúpido estúpida imbécil payaso basura
imbécile crétin stupide abruti
dummkopf trottel vollidiot abschaum
""".split()

# Bit numbers are stored in ledgers: add rules at the end and never reuse a number.
RULES = {
    "few_words": 0,         # under 50 words
    "repeated_windows": 1,  # over half of the words lie in repeated three-word windows
    "symbols": 2,           # over one markup symbol for every ten words
    "repeated_lines": 3,    # over half of the lines repeat an earlier line
    "no_letters": 4,        # over 20 percent of the words have no letter
    "abusive": 5,           # two or more insults, and at least one for every 500 words
    "marked_abuse": 6,      # as many words that mark toxic documents as the labels call for (see ``abuse``)
}

POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols", "repeated_lines", "no_letters"),
    "v2": ("few_words", "repeated_windows", "symbols", "repeated_lines", "no_letters", "abusive"),
    "v3": ("few_words", "repeated_windows", "symbols", "repeated_lines", "no_letters", "abusive", "marked_abuse"),
}

#: The policy that corpus jobs apply.
CURRENT_POLICY = "v3"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letter_words", "n_abusive", "n_marked")

_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_NOT_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha() and c not in _SPACE)
_LOWER_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
_ABUSIVE = frozenset(w.encode() for w in ABUSIVE_WORDS)


def measure(text: str | None, marks: tuple[str, ...] = ()) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; a null text counts as empty."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return (
        len(words),
        len(text) - sum(data.count(c) for c in _SPACE),
        len(data) - len(data.translate(None, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
        len(data.translate(None, _NOT_LETTERS).split()),
        sum(map(_ABUSIVE.__contains__, data.translate(_LOWER_WORDS).split())),
        abuse.count(text, marks),
    )


def _measures(text: Column, marks: tuple[str, ...]) -> Column:
    @F.pandas_udf(record(**dict.fromkeys(MEASURES, "long")))
    def run(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t, marks) for t in texts], columns=list(MEASURES))

    return run(text)


def _failed(m: Column, spacing: int) -> Column:
    fails = {
        "few_words": m["n_words"] < 50,
        "repeated_windows": 100 * m["n_repeat_words"] > 50 * m["n_words"],
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "repeated_lines": 2 * m["n_dup_lines"] > m["n_lines"],
        "no_letters": 10 * m["n_letter_words"] < 8 * m["n_words"],
        "abusive": (m["n_abusive"] >= 2) & (500 * m["n_abusive"] >= m["n_words"]),
        "marked_abuse": (m["n_marked"] >= 2) & (spacing * m["n_marked"] >= m["n_words"]),
    }
    bits = F.lit(0).cast("long")
    for name, bit in RULES.items():
        bits = bits.bitwiseOR(F.when(fails[name], F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return bits


def with_ledger(docs: DataFrame, text: str = "text", ledger: str = "ledger", marks: abuse.Marks = abuse.Marks()) -> DataFrame:
    """Add the struct column ``ledger``: ``failed`` (one bit per rule) and the measurements.

    Rows keep their other columns; a column already named ``ledger`` is replaced.  A null
    or empty text has no words and fails ``few_words``.  Repeated rows get equal ledgers.
    ``marks`` come from ``abuse.learn``; without them no document fails ``marked_abuse``.
    """
    measured = docs.withColumn(ledger, _measures(F.col(text), marks.words))
    m = F.col(ledger)
    return measured.withColumn(ledger, F.struct(_failed(m, marks.spacing).alias("failed"), *[m[name].alias(name) for name in MEASURES]))


def mask(policy: str) -> int:
    """The bits that reject a document under the named policy."""
    return sum(1 << RULES[name] for name in POLICIES[policy])


def accepts(failed: Column, policy: str) -> Column:
    """Whether the policy keeps a document with these failure bits."""
    return failed.bitwiseAND(F.lit(mask(policy))) == 0


def ablation(ledgers: DataFrame, policy: str, ledger: str = "ledger") -> DataFrame:
    """What each rule of a policy costs: ``rule``, ``rejected`` and ``rejected_alone``.

    ``rejected_alone`` counts the documents that would return if only this rule were
    dropped.  Documents are first counted by their failure bits, so what follows the
    one pass over the ledger is as small as the number of different masks.
    """
    failed = F.col(ledger)["failed"].bitwiseAND(F.lit(mask(policy)))
    counts = ledgers.groupBy(failed.alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << RULES[name]).cast("long").alias("bit"))
                                for name in POLICIES[policy]]))
    by_rule = counts.select("failed", "n", rules.alias("r")).select("failed", "n", "r.*")
    return by_rule.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n"))), F.lit(0)).alias("rejected_alone"))

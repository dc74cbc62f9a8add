"""Secret scans that link the parts of a credential.

Some patterns give a credential away on their own.  Others (a user name, a random-looking
string, a service address) are harmless alone and are reported only when the parts that
complete them stand near by in the same scope, a run of lines without a blank one.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.llm.schema import record

#: Largest distance in characters between the linked parts of one credential.
REACH = 300

# Patterns that count alone, in the order in which equal starts are listed.
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# Patterns that need complementary parts.
IDENTIFIER = re.compile(r"""\b(?i:user_?name|user|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@+-]{3,}""", re.ASCII)
ENDPOINT = re.compile(r"""\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqps?|ftp)://[^\s"'<>]+""")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{32,}+={0,2}+(?![A-Za-z0-9+/_=-])")

BLANK_LINE = re.compile(r"\n[^\S\n]*\n")
KINDS = ("assign", "access", "hex", "identifier", "endpoint", "random")

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Spans that count alone, as (start, end, kind) in code points, end exclusive."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def _looks_random(value: str) -> bool:
    return bool(re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value)) and len(set(value)) >= 16


def _near(starts: list[int], span: Span, low: int, high: int) -> bool:
    """Whether one of the sorted starts lies within reach of the span and inside its scope."""
    i = bisect_left(starts, max(low, span[0] - REACH))
    return i < len(starts) and starts[i] < min(high, span[1] + REACH)


def merged(spans: list[Span]) -> list[tuple[int, int]]:
    """The sorted stretches of text that the spans cover together."""
    out: list[tuple[int, int]] = []
    for start, end, _ in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def linked_spans(text: str, base: list[Span]) -> Iterator[Span]:
    """Weak parts whose complement co-occurs, found by joining sorted intervals.

    A name needs a secret, a random-looking string needs a name or an access key, and an
    address needs both a name (or an access key) and a secret.
    """
    names = [(m.start(), m.end(), "identifier") for m in IDENTIFIER.finditer(text)]
    keys = [s for s in base if s[2] == "access"]
    if not names and not keys:
        return
    known = merged(base)
    bounds = [start for start, _ in known]

    def covered(m: re.Match) -> bool:
        i = bisect_left(bounds, m.end())
        return i > 0 and known[i - 1][1] > m.start()

    values = [(m.start(), m.end(), "random") for m in RANDOM.finditer(text) if _looks_random(m[0]) and not covered(m)]
    addresses = [(m.start(), m.end(), "endpoint") for m in ENDPOINT.finditer(text)] if "://" in text else []
    edges = [0, *(m.end() for m in BLANK_LINE.finditer(text)), len(text) + 1]
    who = sorted(s[0] for s in names + keys)
    secret = sorted(s[0] for s in [x for x in base if x[2] != "access"] + values)
    for span in names + values + addresses:
        i = bisect_left(edges, span[0] + 1)
        low, high = edges[i - 1], edges[i]
        needs = {"identifier": (secret,), "random": (who,), "endpoint": (who, secret)}[span[2]]
        if all(_near(starts, span, low, high) for starts in needs):
            yield span


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def scan(text: str | None) -> tuple[int, int, int, str, str]:
    """Counts of the kinds that count alone, the digest of their spans, and all spans."""
    text = text or ""
    base = base_spans(text)
    kinds = [s[2] for s in base]
    digest = hashlib.sha256(_joined(base).encode()).hexdigest()
    return kinds.count("assign"), kinds.count("access"), kinds.count("hex"), digest, _joined([*base, *linked_spans(text, base)])


_FOUND = record(n_assign="long", n_access="long", n_hex="long", base_sha256="string", spans="string")


@F.pandas_udf(_FOUND)
def _scan(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([scan(t) for t in texts], columns=_FOUND.names)


def with_secrets(docs: DataFrame, text: str = "text", found: str = "secrets") -> DataFrame:
    """Add the struct column ``found`` with what ``scan`` returns for every whole text.

    Scopes never leave a document, so no row moves.  A null text is scanned as an empty one;
    repeated rows get equal results; a column already named ``found`` is replaced.
    """
    return docs.withColumn(found, _scan(F.col(text)))

"""Main text of web pages by nearest-URL differencing.

Pages of one host that lie next to each other in the order of their paths share their
template.  Each page is aligned line by line with such a neighbour, and a copy with the last
page that differs; lines of the longest common subsequence are template and go.  The paragraphs of an explicit article element are
content even if another page quotes them, and elements that never hold content (menus,
forms, scripts, ...) are left out from the start.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

HIDDEN = frozenset("script style noscript template head svg iframe object select textarea button canvas".split())
FURNITURE = frozenset("nav header footer aside form menu dialog".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split())
BLOCKS = PROSE | FURNITURE | frozenset(
    "html body main article section div ul ol dl table thead tbody tfoot tr figure address fieldset hr details summary".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Names in class, id or role that mark page furniture.
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|"
    r"sidebar|comments?|disqus|replies|respond|menu|nav\w*|breadcrumbs?|footer|masthead|share|social|related|pagination)(?:$|[\s_-])", re.I)
# End tags that HTML lets a page leave out: which open elements a start tag ends, and which elements it does not look beyond.
CELLS, ROWS = frozenset(["td", "th"]), frozenset(["tr", "td", "th"])
ENDS = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "td": (CELLS, frozenset(["tr", "table"])),
    "th": (CELLS, frozenset(["tr", "table"])),
    "tr": (ROWS, frozenset(["table"])),
    **dict.fromkeys(["thead", "tbody", "tfoot"], (ROWS | {"thead", "tbody", "tfoot"}, frozenset(["table"]))),
}
PARAGRAPH = (frozenset(["p"]), frozenset(["button", "object", "table", *ROWS]))
#: Neighbours that share more than this part of a page's text are copies, not two pages of one template.
COPY_SHARE = 0.7


class Line(NamedTuple):
    text: str
    article: bool
    prose: bool


class _Lines(HTMLParser):
    """Collects the text of each block that is not hidden or furniture.

    A form or an element with a telling name may also wrap the whole page, so the main
    element or an article in it is content again.  ``wrappers`` reads all that they hold.
    """

    def __init__(self, wrappers: bool = False) -> None:
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.open: list[tuple[str, int]] = []  # with what ``skipping`` was before
        self.times: Counter[str] = Counter()  # how often each element is open
        self.skipping = self.articles = 0
        self.parts: list[str] = []
        self.lines: list[Line] = []
        self.prose = False

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            self.lines.append(Line(text, self.articles > 0, self.prose))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.parts.append(" " if tag == "br" else "")
            if tag == "hr":
                self.flush()
            return
        if tag in BLOCKS:
            self.flush()
            self.prose = tag in PROSE
            self.close_before(*PARAGRAPH)
        if self.times["head"] and (tag == "body" or (tag in BLOCKS and self.open[-1][0] == "head")):
            self.close_to("head")  # its end tag is optional
        if tag in ENDS:
            self.close_before(*ENDS[tag])
        named = any(k in ("class", "id", "role") and v and NAMES.search(v) for k, v in attrs)
        before = self.skipping
        if tag in ("article", "main"):
            # Articles in a sidebar or menu are teasers, those named as comments are comments.
            inside = HIDDEN if tag == "main" else HIDDEN | FURNITURE - {"form"}
            if not self.articles and not (named and tag == "article") and not any(self.times[name] for name in inside):
                self.skipping = 0
            self.articles += 1
        elif tag in HIDDEN or (tag in FURNITURE and not (tag == "header" and self.articles) and not (tag == "form" and self.wrappers)):
            self.skipping += 1
        elif tag not in ("body", "html") and named and not self.wrappers:
            self.skipping += 1
        self.open.append((tag, before))
        self.times[tag] += 1

    def close_before(self, ended: frozenset[str], limits: frozenset[str]) -> None:
        """Close the elements in ``ended`` that are open inside the innermost of ``limits``."""
        if not any(self.times[name] for name in ended):
            return
        outermost = None
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in ended:
                outermost = i
            elif self.open[i][0] in limits:
                break
        while outermost is not None and len(self.open) > outermost:
            self.close_to(self.open[-1][0])

    def close_to(self, tag: str) -> None:
        while self.open:
            name, self.skipping = self.open.pop()
            self.times[name] -= 1
            self.articles -= name in ("article", "main")
            if name == tag:
                break

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        if not self.times[tag]:
            return
        # A block's end closes what was left open inside it; an inline end closes only itself.
        self.close_to(tag)
        if tag in BLOCKS:
            self.prose = False

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.parts.append(data)


def lines(html: str | None) -> list[Line]:
    """The visible lines of a page in order; a null page has none.

    Where nothing is left, a wrapper held the whole page, and its paragraphs count.
    """
    found = _read(html, False)
    return found or [x for x in _read(html, True) if x.prose]


def _read(html: str | None, wrappers: bool) -> list[Line]:
    parser = _Lines(wrappers)
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.lines


def common(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` on a longest common subsequence with ``b``.

    Row by row over ``b``, one bit for each position of ``a`` tells where the length of the
    subsequence does not grow, so thousands of lines take a few machine words each.
    """
    where: dict[str, int] = {}
    for i, line in enumerate(a):
        where[line] = where.get(line, 0) | 1 << i
    full = (1 << len(a)) - 1
    state, rows = full, []
    for line in b:
        match = state & where.get(line, 0)
        state = ((state + match) | (state - match)) & full
        rows.append(state)
    found, i, row = set(), len(a) - 1, len(b) - 1
    while i >= 0 and row >= 0:
        if rows[row] >> i & 1:
            i -= 1
        elif row and not rows[row - 1] >> i & 1:
            row -= 1
        else:
            found.add(i)
            i, row = i - 1, row - 1
    return found


def template(page: list[Line], other: list[Line]) -> set[int] | None:
    """Positions of the lines that two pages share, or None if one is a copy of the other."""
    texts = [x.text for x in page]
    shared = common(texts, [x.text for x in other])
    return None if sum(len(texts[i]) for i in shared) > COPY_SHARE * sum(map(len, texts)) else shared


def content(page: list[Line], shared: set[int]) -> str:
    """The page's content lines, joined by an empty line."""
    has_article = any(x.article for x in page)
    return "\n\n".join(x.text for i, x in enumerate(page)
                       if (x.article and (x.prose or i not in shared)) or (not has_article and i not in shared))


def main_text(page: list[Line], neighbour: list[Line]) -> str:
    """The page's content next to one neighbour; copies don't delete each other."""
    return content(page, template(page, neighbour) or set())


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))


def path(url: Column) -> Column:
    return F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1)


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url``, ``text`` and ``n_chars`` of every page.

    Pages are dealt out by ranges of (host, path), so a host of any size spreads over many
    tasks, and each is compared with the page before it.  Copies don't delete each other:
    a copy is compared with the last page of the host that differed.  The first pages of a
    host in a range wait for the first page that differs from them.  A null page has an
    empty text; a page without address is compared with other such pages.
    """
    names = {"host": host(F.coalesce(F.col(url), F.lit(""))), "path": path(F.coalesce(F.col(url), F.lit("")))}
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).alias("html"),
                        *[c.alias(n) for n, c in names.items()])
    ordered = rows.repartitionByRange("host", "path", "key").sortWithinPartitions("host", "path", "key")
    schema = StructType().add(key, pages.schema[key].dataType).add(url, "string").add("text", "string").add("n_chars", "long")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        here: str | None = None
        last: list[Line] = []
        different: list[Line] = []
        waiting: list[tuple] = []
        for batch in batches:
            out = []
            for k, u, source, at in zip(batch["key"].astype(object), batch["url"], batch["html"], batch["host"]):
                page = lines(source)
                if at != here:
                    out += [(*row, content(w, set())) for *row, w in waiting]
                    here, last, different, waiting = at, [], [], []
                if not page:
                    out.append((k, u, ""))
                    continue
                shared = template(page, last) if last else None
                if shared is not None:
                    different = last
                    out += [(*row, main_text(w, page)) for *row, w in waiting]
                    waiting = []
                elif different:
                    shared = template(page, different) or set()
                if shared is None:
                    waiting.append((k, u, page))
                else:
                    out.append((k, u, content(page, shared)))
                last = page
            yield _frame(out, schema, batch["key"].dtype)
        if waiting:
            yield _frame([(*row, content(w, set())) for *row, w in waiting], schema, None)

    return ordered.mapInPandas(run, schema)


def _frame(rows: list[tuple], schema: StructType, kind) -> pd.DataFrame:
    out = pd.DataFrame([(*r, len(r[2])) for r in rows], columns=schema.names)
    return out.astype({schema.names[0]: kind}) if kind is not None else out

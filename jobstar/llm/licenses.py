"""License scans by template markup.

A template is license wording with markup: ``[[ ... ]]`` encloses optional words and
``{n}`` stands for up to n replaceable words.  Each template is compiled into a token
automaton, which accepts a text only if all of its mandatory words match exactly.
"""

from __future__ import annotations

import re
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.llm.schema import record

# Wording that names a license wherever it stands, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices and license texts, by label.
TEMPLATES = {
    "apache-2.0": """licensed under the apache license version 2 0""",
    "gpl-2.0": """[[this {3} is]] licensed under the gnu general public license version 2""",
    "gpl-3.0": """[[this {3} is]] licensed under the gnu general public license version 3""",
    "gpl-notice": """this program is free software you can redistribute it and or modify it under the terms of the
        gnu general public license as published by the free software foundation either version {1} of the license or
        [[at your option]] any later version""",
    "cc-by-4.0": """licensed under [[a]] [[the]] [[creative commons]] cc by 4 0""",
    "cc-by-nc-4.0": """licensed under [[a]] [[the]] [[creative commons]] cc by nc 4 0""",
    "cc-by-sa-4.0": """licensed under [[a]] [[the]] [[creative commons]] cc by sa 4 0""",
    "mit-notice": """[[released]] [[licensed]] [[distributed]] under the [[terms of the]] mit license""",
    "mit-text": """permission is hereby granted free of charge to any person obtaining a copy of this software and
        associated documentation files the software to deal in the software without restriction including without
        limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software
        and to permit persons to whom the software is furnished to do so subject to the following conditions the above
        copyright notice and this permission notice [[including the next paragraph]] shall be included in all copies or
        substantial portions of the software the software is provided as is without warranty of any kind""",
    "lgpl": """gnu lesser general public license [[as published by the free software foundation]] [[either]] [[version {1}]]""",
    "agpl": """gnu affero general public license [[as published by the free software foundation]] [[either]] [[version {1}]]""",
    "mpl-2.0": """[[subject to the terms of the]] mozilla public license [[v]] [[version]] 2 0""",
    "epl-2.0": """[[under the terms of the]] eclipse public license [[v]] [[version]] 2 0""",
    "unlicense": """this is free and unencumbered software released into the public domain""",
    "cc0-1.0": """[[creative commons]] cc0 1 0 [[universal]]""",
    "isc": """permission to use copy modify and or distribute this software for any purpose with or without fee is
        hereby granted provided that the above copyright notice and this permission notice appear in all copies""",
    "bsd-2-clause": """redistribution and use in source and binary forms with or without modification are permitted
        provided that the following conditions are met [[1]] redistributions of source code must retain the above
        copyright notice this list of conditions and the following disclaimer [[2]] redistributions in binary form must
        reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation
        and or other materials provided with the distribution this software is provided by {12} as is""",
    "bsd-3-clause": """redistribution and use in source and binary forms with or without modification are permitted
        provided that the following conditions are met [[1]] redistributions of source code must retain the above
        copyright notice this list of conditions and the following disclaimer [[2]] redistributions in binary form must
        reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation
        and or other materials provided with the distribution [[3]] neither the name of {12} nor the names of its
        contributors may be used to endorse or promote products derived from this software without specific prior
        written permission this software is provided by {12} as is""",
}

# Lower-cases A-Z and turns every other ASCII character than letters and digits into a space.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


class Automaton:
    """A nondeterministic automaton over words.

    ``steps[s]`` is (word, next state) where None takes any word; ``jumps[s]`` lists the
    states reached without reading one.
    """

    def __init__(self, markup: str) -> None:
        self.steps: list[tuple[bytes | None, int] | None] = [None]
        self.jumps: list[list[int]] = [[]]
        self.mandatory: list[bytes] = []
        opened: list[int] = []
        for token in re.findall(r"\[\[|\]\]|\{\d+\}|[^\s\[\]{}]+", markup):
            last = len(self.steps) - 1
            if token == "[[":
                opened.append(last)
            elif token == "]]":
                self.jumps[opened.pop()].append(last)
            elif token[0] == "{":
                starts = [self._append(None) for _ in range(int(token[1:-1]))]
                for start in starts:
                    self.jumps[start].append(len(self.steps) - 1)
            else:
                self._append(token.encode())
                if not opened:
                    self.mandatory.append(token.encode())
        self.rarest = max(self.mandatory, key=len)
        self.first = {self.steps[s][0] for s in self._reach({0}) if self.steps[s]}

    def _append(self, word: bytes | None) -> int:
        state = len(self.steps) - 1
        self.steps[state] = (word, state + 1)
        self.steps.append(None)
        self.jumps.append([])
        return state

    def _reach(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.jumps[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return seen

    def accepts(self, words: list[bytes], start: int) -> bool:
        """Whether the template's wording begins at word ``start``."""
        final, states = len(self.steps) - 1, self._reach({0})
        for i in range(start, len(words) + 1):
            if final in states:
                return True
            if i == len(words) or not states:
                return False
            states = self._reach({step[1] for s in states if (step := self.steps[s]) and step[0] in (None, words[i])})
        return False


@cache
def automata() -> dict[str, Automaton]:
    return {label: Automaton(markup) for label, markup in TEMPLATES.items()}


def phrase_places(joined: bytes, phrase: str) -> list[int]:
    """Word numbers at which the phrase starts; ``joined`` has one space around every word."""
    wanted, places, at, word, seen = f" {phrase} ".encode(), [], -1, 0, 0
    while (at := joined.find(wanted, at + 1)) >= 0:
        word, seen = word + joined.count(b" ", seen, at), at
        places.append(word)
    return places


def scan(text: str | None) -> tuple:
    """Words, phrase places, labels and score of one text; a null text counts as empty.

    The score is 1 if a template accepts, 0.5 if only a phrase is there, and 0 otherwise.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()
    joined = b" " + b" ".join(words) + b" "
    places = {label: phrase_places(joined, phrase) for phrase, label in PHRASES.items()}
    starts = [p for found in places.values() for p in found]
    base = {label for label, found in places.items() if found}
    matched = set()
    for label, automaton in automata().items():
        if b" " + automaton.rarest + b" " in joined and all(b" " + w + b" " in joined for w in automaton.mandatory):
            if any(w in automaton.first and automaton.accepts(words, i) for i, w in enumerate(words)):
                matched.add(label)
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | matched)), 1.0 if matched else 0.5 if base else 0.0)


_FOUND = record(n_words="long", n_base="long", first_word="long", last_word="long", base_labels="string", labels="string",
                score="double")


@F.pandas_udf(_FOUND)
def _scan(texts: pd.Series) -> pd.DataFrame:
    found = pd.DataFrame([scan(t) for t in texts], columns=_FOUND.names)
    return found.astype({"first_word": "Int64", "last_word": "Int64"})


def with_licenses(docs: DataFrame, text: str = "text", found: str = "licenses") -> DataFrame:
    """Add the struct column ``found`` with what ``scan`` returns for every whole text.

    Repeated rows get equal results; a column already named ``found`` is replaced.
    """
    return docs.withColumn(found, _scan(F.col(text)))

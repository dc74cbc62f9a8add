"""SentencePiece encoding that keeps track of where each piece stood in the source text.

A model normalises a text before it splits it: the longest known prefix is replaced over
and over, by a character map that the model carries in compiled form.  Here this step also
records from which source byte each normalised character came, so every piece can be
projected back to a span of the text as it was.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from jobstar.llm.schema import record

SPACE = "▁"
#: Characters of text that are encoded before their pieces leave the worker, unless one text is longer.
BATCH = 1 << 21

_PIECES = record(ids=ArrayType(IntegerType()), offsets=ArrayType(IntegerType()), decoded="string")


def character_map(compiled: bytes) -> dict[str, str]:
    """The replacements in a compiled character map: a double-array trie, then the new texts.

    A cell of the trie has its label in the low byte, a flag for a value in bit 8 and the
    distance to its children above.  A value is a place among the new texts.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    cells = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
    texts = compiled[4 + size :]
    distance = np.where(cells >> 9 & 1, cells >> 10 << 8, cells >> 10)
    every = np.arange(1, 256)
    found, waiting = {}, [(b"", int(distance[0]))]
    while waiting:
        prefix, children = waiting.pop()
        labels = every[(children ^ every) < len(cells)]
        for label in labels[cells[children ^ labels] & (1 << 31 | 255) == labels].tolist():
            cell, key = children ^ label, prefix + bytes([label])
            below = cell ^ int(distance[cell])
            if cells[cell] >> 8 & 1:
                start = int(cells[below]) & (1 << 31) - 1
                found[key.decode()] = texts[start : texts.index(b"\0", start)].decode()
            waiting.append((key, below))
    return found


def utf8_offsets(text: str) -> np.ndarray:
    """The byte offset of each character, and of the end."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])


class Prefixes:
    """Finds the longest key of a map that stands at a place of a text."""

    def __init__(self, changes: dict[str, str]) -> None:
        self.changes = changes
        self.longest: dict[str, int] = {}
        for key in changes:
            self.longest[key[0]] = max(len(key), self.longest.get(key[0], 0))

    def at(self, text: str, i: int) -> str | None:
        sizes = range(self.longest.get(text[i], 0), 0, -1)
        return next((text[i : i + n] for n in sizes if text[i : i + n] in self.changes), None)


class Normaliser:
    """Rewrites texts as a model specifies and tells where each character came from."""

    def __init__(self, compiled_map: bytes = b"", symbols: tuple[str, ...] = (), dummy_prefix: bool = True,
                 squeeze: bool = False, suffix: bool = False) -> None:
        self.maps = [Prefixes({s: s for s in symbols}), Prefixes(character_map(compiled_map))]
        starts = "".join(map(re.escape, sorted({c for m in self.maps for c in m.longest})))
        self.starts = re.compile(f"[{starts}]") if starts else None
        self.dummy_prefix, self.squeeze, self.suffix = dummy_prefix, squeeze, suffix

    def replaced(self, text: str, origin: np.ndarray) -> tuple[str, np.ndarray]:
        """The text with its longest known prefixes replaced; ``origin`` has the byte offset of each character and of the end."""
        parts, origins, done = [], [], 0
        at = self.starts.search(text) if self.starts else None
        while at:
            i = at.start()
            for known in self.maps:
                if (key := known.at(text, i)) is not None:
                    new = known.changes[key]
                    # A key that stays as it is keeps the place of each of its characters.
                    moved = origin[i : i + len(key)] if new == key else np.full(len(new), origin[i])
                    parts += [text[done:i], new]
                    origins += [origin[done:i], moved]
                    done = i + len(key)
                    break
            at = self.starts.search(text, max(done, i + 1))
        return "".join([*parts, text[done:]]), np.concatenate([*origins, origin[done:]])

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the byte offset in ``text`` of each of its characters and of its end."""
        new, origin = self.replaced(text, utf8_offsets(text))
        if self.squeeze:
            spaces = np.frombuffer(new.encode("utf-32-le"), "<u4") == ord(" ")
            kept = np.flatnonzero(~(spaces & np.concatenate([[True], spaces[:-1]])) if len(new) else spaces)
            end = origin[-1]
            while len(kept) and new[kept[-1]] in (" ", SPACE):
                end, kept = origin[kept[-1]], kept[:-1]
            new, origin = "".join(map(new.__getitem__, kept)), np.append(origin[kept], end)
        if new and self.dummy_prefix:
            new, origin = (new + " ", np.append(origin, origin[-1])) if self.suffix else (" " + new, np.insert(origin, 0, origin[0]))
        return new.replace(" ", SPACE), origin


class Pieces(NamedTuple):
    """``offsets`` has one value more than ``ids``: piece i covers the source bytes from offsets[i] to offsets[i + 1]."""

    ids: np.ndarray
    offsets: np.ndarray


class Coder:
    """A SentencePiece model whose normalisation is done here and whose splitting is done by the library."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        self.whole = SentencePieceProcessor(model_proto=model)
        proto = ModelProto.FromString(model)
        spec = proto.normalizer_spec
        kinds = ModelProto.SentencePiece
        self.normalise = Normaliser(
            spec.precompiled_charsmap, tuple(p.piece.replace(SPACE, " ") for p in proto.pieces if p.type == kinds.USER_DEFINED),
            spec.add_dummy_prefix, spec.remove_extra_whitespaces, proto.trainer_spec.treat_whitespace_as_suffix)
        spec.Clear()
        spec.name, spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces = "identity", False, False, False
        self.split = SentencePieceProcessor(model_proto=proto.SerializeToString())
        # Characters without a piece are spelled in bytes; the last byte stands for the character.
        self.lengths = np.array([1 if p.type == kinds.BYTE else len(p.piece) for p in proto.pieces])
        self.goes_on = np.array([p.type == kinds.BYTE and 0x80 <= int(p.piece[1:-1], 16) < 0xC0 for p in proto.pieces])
        self.unknown = proto.trainer_spec.unk_id

    def encode(self, text: str) -> Pieces:
        new, origin = self.normalise(text)
        ids = self.split.encode(new, return_type="numpy")
        if self.unknown in ids:
            # Neighbouring unknown characters share one piece, whose length only the library knows.
            found = self.split.encode(new, return_type="proto").pieces
            ids = np.array([p.id for p in found], np.int32)
            ends = np.searchsorted(utf8_offsets(new), [p.end for p in found])
        else:
            lengths = self.lengths[ids]
            lengths[:-1][self.goes_on[ids[1:]]] = 0
            ends = np.cumsum(lengths)
        return Pieces(ids, origin[np.concatenate([[0], ends]).astype(np.int64)].astype(np.int32))

    def decode(self, ids: np.ndarray) -> str:
        return self.whole.decode(ids)


@cache
def coder(path: str) -> Coder:
    """The coder of a worker process, kept from task to task."""
    with open(path, "rb") as file:
        return Coder(file.read())


def with_pieces(docs: DataFrame, model: str, text: str = "text", found: str = "pieces") -> DataFrame:
    """Add the struct column ``found``: piece ``ids``, their ``offsets`` in the UTF-8 text, and the ``decoded`` text.

    Whole texts are encoded, without begin or end ids.  A null text is encoded as an empty one,
    which has no pieces and one offset; rows stay where they are and repeated rows get equal
    results; a column already named ``found`` is replaced.  Other columns pass through a Python
    worker with the text, so select what is needed first.  ``model`` is a file that must exist
    on every executor.
    """
    others = [c for c in docs.columns if c != found]
    at = others.index(text)

    def encoded(known: Coder, batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces = [known.encode(t or "") for t in batch.column(at).to_pylist()]
        lists = [pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(x) for x in part])]).astype(np.int32), np.concatenate(part))
                 for part in zip(*pieces)]
        column = pa.StructArray.from_arrays([*lists, pa.array([known.decode(p.ids) for p in pieces], pa.string())], _PIECES.names)
        return pa.RecordBatch.from_arrays([*batch.columns, column], [*others, found])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = coder(model)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(at)), 0).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(sizes):
                last = max(first + 1, int(np.searchsorted(sizes, BATCH + (sizes[first - 1] if first else 0), "right")))
                yield encoded(known, batch.slice(first, last - first))
                first = last

    return docs.select(*others).mapInArrow(run, StructType([*docs.select(*others).schema, StructField(found, _PIECES)]))

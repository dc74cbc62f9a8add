"""Count-min sketches that prove which values occur once.

A sketch never counts too low.  So a value whose estimate is one occurs once in the whole
table, and work on it needs no other row; only the rest has to be shuffled and compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from jobstar.llm.tables import stored
from jobstar.llm.words import mix

ROWS = 3
#: Counters of one row at most, one byte each; so a sketch never takes more than 24 MB.
WIDEST = 1 << 23
_SLICE = 1 << 16

Unpack = Callable[[pd.Series], np.ndarray]


def longs(values: pd.Series) -> np.ndarray:
    """A column of long hashes as unsigned integers."""
    return values.to_numpy(np.int64).view(np.uint64)


class Sketch:
    """Counters that stop at two, as only "once" and "more often" matter."""

    def __init__(self, width: int) -> None:
        self.cells = np.zeros((ROWS, width), np.uint8)

    def places(self, hashes: np.ndarray, row: int) -> np.ndarray:
        return mix(hashes + np.uint64(row)) & np.uint64(self.cells.shape[1] - 1)

    def add(self, hashes: np.ndarray) -> None:
        for row, cells in enumerate(self.cells):
            at, times = np.unique(self.places(hashes, row), return_counts=True)
            cells[at] = np.minimum(cells[at] + np.minimum(times, 2), 2)

    def once(self, hashes: np.ndarray) -> np.ndarray:
        """Which values surely occur no more than once."""
        return np.any([cells[self.places(hashes, row)] < 2 for row, cells in enumerate(self.cells)], axis=0)


def count(table: DataFrame, values: int, unpack: Unpack = longs) -> Sketch:
    """A sketch of the hashes in the only column of ``table``.

    ``values`` says about how many hashes there are, from which the width follows.  Each task
    counts its own rows; slices of equal place are then added up by many tasks, and the driver
    gets their sums, of bounded size.  Beyond the widest sketch fewer values are proven to
    occur once, but never a wrong one.
    """
    width = min(WIDEST, max(1 << 12, 1 << (4 * values).bit_length()))
    size = min(_SLICE, width)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = Sketch(width)
        for batch in batches:
            own.add(unpack(batch.iloc[:, 0]))
        parts = own.cells.reshape(-1, size)
        rows = [(i, zlib.compress(parts[i].tobytes(), 1)) for i in np.flatnonzero(parts.any(axis=1)).tolist()]
        yield pd.DataFrame(rows, columns=["slice", "cells"])

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, cells in zip(batch["slice"], batch["cells"]):
                new = np.frombuffer(zlib.decompress(cells), np.uint8)
                sums[i] = np.minimum(sums[i] + new, 2) if i in sums else new
        yield pd.DataFrame([(i, zlib.compress(x.tobytes(), 1)) for i, x in sums.items()], columns=["slice", "cells"])

    schema = "slice int, cells binary"
    sums = stored(table.mapInPandas(partial, schema).repartition("slice").mapInPandas(total, schema), "sketch")
    out = Sketch(width)
    parts = out.cells.reshape(-1, size)
    for row in sums.toLocalIterator():
        parts[row["slice"]] = np.frombuffer(zlib.decompress(row["cells"]), np.uint8)
    return out

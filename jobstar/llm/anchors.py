"""Content-defined anchors of fixed-length byte windows.

Every window of ``WIDTH`` bytes names one position inside it, the least-hashed run of
``GRAM`` bytes.  Equal windows name the same relative position, so comparing the few
anchors of a text replaces comparing all of its windows.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import xxhash

from jobstar.llm.words import mix

WIDTH = 100
GRAM = 32
#: Bytes that are hashed together; a longer text is cut into overlapping parts.
PART = 1 << 21
_BASE = np.uint64(0xD6E8FEB86659FD93)
_PLACE = np.uint64((1 << 22) - 1)


@cache
def _powers(inverse: bool) -> np.ndarray:
    base = np.uint64(pow(int(_BASE), -1, 1 << 64)) if inverse else _BASE
    out = np.full(2 * PART, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers(False)[: len(data)], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * _powers(True)[: len(data) - length + 1])


def find(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of texts that stand back to back in ``data`` and end at ``ends``.

    Returns arrays of equal length: the anchor's gram hash, the hash of all bytes its
    windows cover, the first and the last start of its windows, and the anchor's place.
    """
    none = np.zeros(0, np.int64)
    if len(data) < WIDTH:
        return none, none, none, none, none
    grams = gram_hashes(np.frombuffer(data, np.uint8), GRAM)
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    span, width = WIDTH - GRAM + 1, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    chosen = (least & _PLACE).astype(np.int64)
    inside = np.zeros(len(chosen) + 1, np.int32)
    begins = np.concatenate(([0], ends[:-1]))
    long = ends - begins >= WIDTH
    inside[begins[long]] += 1
    np.add.at(inside, ends[long] - WIDTH + 1, -1)
    starts = np.flatnonzero(np.cumsum(inside[:-1]))
    if not len(starts):
        return none, none, none, none, none
    chosen = chosen[starts]
    new = np.concatenate(([True], (np.diff(chosen) != 0) | (np.diff(starts) != 1)))
    first = starts[new]
    last = starts[np.concatenate((np.flatnonzero(new)[1:] - 1, [len(starts) - 1]))]
    place = chosen[new]
    covered = np.fromiter((xxhash.xxh3_64_intdigest(data[a : b + WIDTH], c - a) for a, b, c in zip(first.tolist(), last.tolist(), place.tolist())),
                          np.uint64, len(first))
    return grams[place].view(np.int64), covered.view(np.int64), first, last, place

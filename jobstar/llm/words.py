"""Words and shingles of texts as numbers, for the operators that compare wording."""

from __future__ import annotations

import numpy as np

# Every ASCII character that is not a letter or digit separates words.
_WORDS = bytes(c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
_CACHED = 1_000_000


def words(text: str | None) -> list[bytes]:
    """Lower-case words of a text as UTF-8; a null text has none."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_WORDS).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit of the input moves every bit of the output."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, equal in every process; frequent words are hashed once."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= _CACHED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """A hash of every run of ``size`` words; a shorter text is one run, an empty one has none."""
    n = len(hashes)
    if n == 0:
        return hashes
    size = min(size, n)
    out = np.zeros(n - size + 1, np.uint64)
    for i in range(size):
        out = mix(out + hashes[i : n - size + 1 + i])
    return out

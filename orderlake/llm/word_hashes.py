"""64-bit hashes of all words of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# A polynomial hash modulo 2**64: an odd base has an inverse, so a word's hash comes from
# two prefix sums whatever its place.
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i for i < n or more, kept for the next call."""
    kept = _POWERS.get(0)
    if kept is None or len(kept[0]) < n:
        def series(base: int) -> np.ndarray:
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)
        kept = _POWERS[0] = series(_BASE), series(pow(_BASE, -1, 1 << 64))
    return kept


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole word, so that parts of a hash can be used."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class HashedWords:
    """The words of ``texts``: text k has words first[k] ... first[k + 1] - 1.

    ``table`` maps every byte to itself, to its lower case or to a space, which ends words.
    """

    def __init__(self, texts: list[bytes], table: bytes, seed: int = 0):
        joined = b" ".join(texts).translate(table) + b" "
        self.data = np.frombuffer(joined, np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate(([True], self.data == 32))))
        self.begin, self.end = edges[::2], edges[1::2]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.text_begin = np.concatenate(([0], np.cumsum(sizes)))
        self.first = np.searchsorted(self.begin, self.text_begin)
        values = np.random.default_rng(seed).integers(1, 1 << 63, 256, np.uint64)
        power, self._inverse = _powers(len(self.data))
        self._sums = np.concatenate(([np.uint64(0)], np.cumsum(values[self.data] * power[:len(self.data)],
                                                              dtype=np.uint64)))

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A hash per word, or per word's first ``prefix`` bytes."""
        end = self.end if prefix is None else np.minimum(self.end, self.begin + prefix)
        return mixed((self._sums[end] - self._sums[self.begin]) * self._inverse[self.begin])


def slices(texts: list[bytes], most_bytes: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``most_bytes`` at most, or with one longer text."""
    begin = size = 0
    for at, text in enumerate(texts):
        if size and size + len(text) > most_bytes:
            yield begin, at
            begin, size = at, 0
        size += len(text) + 1
    if begin < len(texts):
        yield begin, len(texts)

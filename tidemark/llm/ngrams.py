"""Hashes of word n-grams, computed for many texts at once with numpy.

Words are what white space separates in the lower-cased text.  A word range is
hashed by a polynomial over its UTF-8 bytes: with prefix sums of
``byte value * BASE**position`` every range costs one subtraction and one
multiplication, however long it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Characters hashed together; a longer text is still hashed whole.
CHUNK_CHARS = 400_000

_byte_values = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 2 * CHUNK_CHARS), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def normalized(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Index ranges of ``texts`` holding about ``CHUNK_CHARS`` characters each."""
    start = chars = 0
    for i, text in enumerate(texts):
        chars += len(text or "")
        if chars >= CHUNK_CHARS:
            yield start, i + 1
            start, chars = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


class Words:
    """The words of some texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    def __init__(self, texts: list[str | None], clean: Callable[[str | None], str] = normalized):
        data = np.frombuffer(
            ("\n".join(map(clean, texts)) + "\n").encode("utf-8", "replace"), dtype=np.uint8
        )
        self._ends_of_texts = np.flatnonzero(data == 10)
        ends = np.flatnonzero((data == 32) | (data == 10))
        starts = np.concatenate(([0], ends[:-1] + 1))
        full = ends > starts
        self.starts, self.ends = starts[full], ends[full]
        self.first = np.concatenate(([0], np.searchsorted(self.starts, self._ends_of_texts)))
        sums = _byte_values[data]
        sums *= _powers_of(BASE, len(data))
        np.cumsum(sums, out=sums)
        self._sums = np.concatenate((np.zeros(1, np.uint64), sums))

    def _hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * _powers_of(INVERSE, len(self._sums))[starts])

    def hashes(self) -> np.ndarray:
        """One hash for each word."""
        return self._hashes(self.starts, self.ends)

    def prefixes(self, n: int) -> np.ndarray:
        """One hash for the first ``n`` bytes of each word."""
        return self._hashes(self.starts, np.minimum(self.starts + n, self.ends))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``n``-word runs, and where those of each text begin.

        A text of fewer than ``n`` words, but at least one, has its whole text as
        its only n-gram.
        """
        counts = np.diff(self.first)
        grams = np.where(counts == 0, 0, np.maximum(counts - n + 1, 1))
        begins = np.concatenate(([0], np.cumsum(grams)))
        word = np.arange(begins[-1]) + np.repeat(self.first[:-1] - begins[:-1], grams)
        last = np.minimum(word + n, np.repeat(self.first[1:], grams)) - 1
        return self._hashes(self.starts[word], self.ends[last]), begins

"""Words and word shingles of many texts at once, as 64-bit hashes in NumPy.

A word is a longest run of characters other than the six ASCII white-space
characters. Texts are handled whole; batches are cut between texts so that a
batch needs a bounded multiple of its longest text in memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BATCH_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _random_codes(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE_CODE = _random_codes(11, 256)
_SHINGLE_CODE = _random_codes(12, 64)
_powers = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next batch."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 2 * BATCH_BYTES), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of a run of texts: text i owns hashes[first[i]:first[i + 1]]."""

    hashes: np.ndarray
    first: np.ndarray
    buffer: bytes
    starts: np.ndarray
    ends: np.ndarray

    def text(self, a: int, b: int) -> bytes:
        """Words a to b - 1 with the white space between them, UTF-8."""
        return self.buffer[self.starts[a]:self.ends[b - 1]] if b > a else b""


def words_of(texts: Sequence[str | None], lower: bool = False, gaps: np.ndarray = _SPACE) -> Words:
    """Hashes every word; ``lower`` folds the letters A-Z first. ``gaps`` marks the
    bytes that part words; the space must be one of them."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    buffer = b" ".join(encoded) + b" "
    data = np.frombuffer(buffer, np.uint8)
    space = gaps[data]
    change = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = change[::2], change[1::2]
    codes = _BYTE_CODE[_LOWER[data] if lower else data]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes * _power_table(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data))[starts])
    sizes = np.fromiter((len(e) + 1 for e in encoded), np.int64, len(encoded))
    first = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
    return Words(hashes, first, buffer, starts, ends)


def batches(texts: Sequence[str | None], limit: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Cuts a column into runs of about ``limit`` characters; a longer text is a run of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if size and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n + 1
    if start < len(texts):
        yield start, len(texts)


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words (none if there are fewer)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(width):
        total += hashes[j:j + n] * _SHINGLE_CODE[j]
    return mix(total)


def shingle_set(hashes: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct shingles of one text; with fewer words than ``width``,
    the whole sequence is its one shingle; without words there are none."""
    if not len(hashes):
        return np.empty(0, np.uint64)
    if len(hashes) < width:
        return mix(np.array([(hashes * _SHINGLE_CODE[:len(hashes)]).sum()], np.uint64) + np.uint64(len(hashes)))
    return np.unique(shingle_hashes(hashes, width))

"""Hashed word shingles of texts, computed for whole batches at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5
#: Bytes of text hashed together, to bound memory.
BATCH_BYTES = 2_000_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_numbers(n: int, seed: int) -> np.ndarray:
    """``n`` odd multipliers, always the same for a seed."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[[9, 10, 11, 12, 13, 32]] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE = odd_numbers(SHINGLE_WORDS, 1)


def _powers(n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, _STEP, np.uint64))])


def _batch_shingles(parts: list[bytes]) -> Iterator[np.ndarray]:
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    begins = np.cumsum([0] + [len(p) + 1 for p in parts])
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        yield from (np.empty(0, np.uint64) for _ in parts)
        return
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = _BYTE[data[starts[0] :]] * _powers(int(lengths.max()))[place]
    words = mix(np.add.reduceat(values, starts - starts[0]))
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS - 1, np.uint64)])
    joined = mix(sum(padded[k : k + len(words)] * _PLACE[k] for k in range(SHINGLE_WORDS)))
    first = np.searchsorted(starts, begins)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(joined[a : b - SHINGLE_WORDS + 1])
        elif b > a:
            yield mix(np.array([(words[a:b] * _PLACE[: b - a]).sum() + np.uint64(b - a)], np.uint64))
        else:
            yield np.empty(0, np.uint64)


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct 5-word shingles.

    Words are runs of anything but white space, with A to Z lower-cased.  A text of one to four
    words has its whole sequence as its only shingle; one without words, or null, has none.
    """
    parts, size = [], 0
    for text in texts:
        parts.append((text or "").encode("utf-8", "surrogatepass").translate(_LOWER))
        size += len(parts[-1])
        if size >= BATCH_BYTES:
            yield from _batch_shingles(parts)
            parts, size = [], 0
    if parts:
        yield from _batch_shingles(parts)

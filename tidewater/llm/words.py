"""Words of whole texts as 64-bit hashes, a batch of texts at a time with numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes hashed at a time; bounds the memory of very long texts.
PIECE = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


def byte_class(separators: bytes) -> np.ndarray:
    """For each byte value whether it belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


SPACED_WORDS = byte_class(WHITE_SPACE)
#: Letters, digits and everything beyond ASCII.
PLAIN_WORDS = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
RAW_BYTES = numbers(256, 7)
FOLDED_BYTES = RAW_BYTES.copy()
FOLDED_BYTES[65:91] = RAW_BYTES[97:123]

_STEP = np.uint64(0x2545F4914F6CDD1D)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS = [_powers(_STEP, PIECE), _powers(_BACK, PIECE)]


class Words(NamedTuple):
    """``hashes[bounds[i]:bounds[i + 1]]`` are the words of text i, from byte ``starts`` to ``ends`` of all texts."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Where each text begins in the bytes of all texts.
    texts: np.ndarray


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins, with the end; null texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def words(texts: pa.Array, in_word: np.ndarray = SPACED_WORDS, values: np.ndarray = FOLDED_BYTES) -> Words:
    """Hash every word of every text; A-Z count as a-z with ``FOLDED_BYTES``. Null texts have no words."""
    data, offsets = raw(texts)
    inside = in_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + PIECE - 1, side="right")))
        low, high = starts[at], ends[to - 1]
        size = high - low
        power, back = _POWERS if size <= PIECE else (_powers(_STEP, size), _powers(_BACK, size))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(values[data[low:high]] * power[:size], out=sums[1:])
        a, b = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = (sums[b] - sums[a]) * back[a]
        at = to
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends, offsets)


def slices(texts: pa.Array, most: int = 1 << 19):
    """(from, to) ranges of texts with about ``most`` bytes each, one text at least."""
    sizes = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum(np.asarray(pa.compute.binary_length(texts.cast(pa.large_binary())).fill_null(0)), out=sizes[1:])
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + most, side="right")) - 1)
        yield at, to
        at = to


def sequences(hashes: np.ndarray, firsts: np.ndarray, seed: int) -> np.ndarray:
    """A hash for each run of words that starts at ``firsts`` and ends before the next."""
    if not len(firsts):
        return np.zeros(0, dtype=np.uint64)
    sizes = np.diff(firsts, append=len(hashes))
    within = np.arange(len(hashes)) - np.repeat(firsts, sizes)
    weights = _powers(numbers(1, seed)[0], int(sizes.max()) + 1)[1:]
    return mix(np.add.reduceat(hashes * weights[within], firsts) + sizes.astype(np.uint64))


def grams(hashes: np.ndarray, n: int, seed: int = 11) -> np.ndarray:
    """A hash for each run of ``n`` words; fewer words make one run, no words none."""
    if not len(hashes):
        return hashes
    k, m = min(n, len(hashes)), numbers(n, seed)
    out = np.full(len(hashes) - k + 1, k, dtype=np.uint64)
    for i in range(k):
        out += hashes[i:i + len(out)] * m[i]
    return mix(out)

"""Words and word shingles of whole columns of text as 64-bit hashes, computed with NumPy.

Words are runs of bytes other than ASCII white space; A-Z are lower-cased, unless case
is to count, and every other byte is kept. Equal words have equal hashes in every process. Two different
words collide with a chance below 2**-55.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_P = 0x9E3779B97F4A7C15 | 5
_FOLD = np.arange(1, 257, dtype=np.uint64)
_EXACT = _FOLD.copy()
_FOLD[65:91] += np.uint64(32)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BLOCK_BYTES = 1 << 20
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("p", ())) < n:
        size = max(n, _BLOCK_BYTES) + 1
        for key, base in (("p", _P), ("q", pow(_P, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["p"], _powers["q"]


def _block_words(data: np.ndarray, bounds: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words in ``data``, how many each text has, and each word's last two bytes."""
    p, q = _power_table(len(data) + 1)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    starts = inside[1:] & ~inside[:-1]
    edges = bounds[:-1]
    starts[edges] |= inside[edges + 1]
    ends = inside[:-1] & ~inside[1:]
    ends[edges] |= inside[edges]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * p[: len(data)], out=total[1:])
    words = mix((total[last] - total[first]) * q[first])
    endings = values[data[last - 1]] * np.uint64(257) + np.where(last - first > 1, values[data[last - 2]], np.uint64(0))
    return words, np.diff(np.searchsorted(first, bounds)), endings


def word_blocks(texts: pa.Array, exact_case: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Go through a column of strings in blocks of about a megabyte of whole texts.

    Yields the index of the block's first text, the hashes of all its words in order,
    the number of words of each text, and a number for the last two bytes of each word.
    A null text has no words.
    """
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _BLOCK_BYTES, side="right")) - 1)
        bounds = offsets[at : to + 1]
        yield at, *_block_words(data[bounds[0] : bounds[-1]], bounds - bounds[0], _EXACT if exact_case else _FOLD)
        at = to


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Index and sorted distinct ``width``-word shingle hashes of each text.

    A text with fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64) * np.uint64(_P)) | np.uint64(1)
    for at, words, counts, _ in word_blocks(texts):
        n = max(0, len(words) - width + 1)
        runs = np.zeros(n, dtype=np.uint64)
        for i in range(width):
            runs += words[i : i + n] * factors[i]
        runs = mix(runs)
        end = 0
        for k, count in enumerate(counts.tolist()):
            begin, end = end, end + count
            if count >= width:
                yield at + k, np.unique(runs[begin : end - width + 1])
            elif count:
                short = (words[begin:end] * factors[:count]).sum(dtype=np.uint64) + np.uint64(count)
                yield at + k, mix(np.array([short], dtype=np.uint64))
            else:
                yield at + k, np.zeros(0, dtype=np.uint64)

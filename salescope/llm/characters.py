"""Character n-grams of texts, hashed over whole code points so that every script keeps its characters apart."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: An n-gram's hash has so many bits.
BITS = 22
_CHARS = 1 << 20
_EDGE = "\U0010ffff"


def gram_blocks(texts: pa.Array, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Index of a block's first text, the hashed n-gram that ends at each character, and characters per text.

    A block holds whole texts; a text's first n-grams begin with an edge character. Null
    texts have no characters.
    """
    at, held, size = 0, [], 0
    for i in range(len(texts) + 1):
        if i == len(texts) or size > _CHARS:
            if held:
                yield at, *_grams(held, order)
            at, held, size = i, [], 0
        if i < len(texts):
            held.append(texts[i].as_py() or "")
            size += len(held[-1])


def _grams(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    edge = _EDGE * (order - 1)
    codes = np.frombuffer((edge + edge.join(texts)).encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    counts = np.array([len(t) for t in texts])
    grams = codes[order - 1 :].copy()
    for i in range(1, order):
        grams += codes[order - 1 - i : len(codes) - i] << np.uint64(21 * i)
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    real = np.ones(len(codes), dtype=bool)
    starts = np.cumsum(counts + order - 1) - counts
    for i in range(1, order):
        real[starts - i] = False
    return (grams >> np.uint64(64 - BITS)).astype(np.int64)[real[order - 1 :]], counts

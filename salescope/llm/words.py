"""Words of whole columns of text as Arrow arrays.

Text is read as UTF-8 bytes and split at ASCII white space. A byte table can first turn
other separators into spaces and fold letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK_BYTES = 1 << 21


def text_blocks(texts: pa.Array, most: int = 4096) -> Iterator[tuple[int, pa.Array]]:
    """Slices of up to ``most`` whole texts of about two megabytes, each with the index of its first text; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else [0]
    at = 0
    while at < len(texts):
        to = max(at + 1, min(at + most, int(np.searchsorted(offsets, offsets[at] + _BLOCK_BYTES, side="right")) - 1))
        yield at, texts.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, table: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in order, and where each text's words begin and end among them.

    ``table`` holds the byte that each of the 256 bytes counts as.
    """
    if table is not None:
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
        texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(table[data]))
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    return words.filter(filled), before[ends]

"""Byte-level BPE: encode columns of text to token ids and decode them, exactly.

The vocabulary and merges come from a tokenizer file. A task keeps an index from each
pair of adjacent symbols to all its positions in the words it has to encode, applies the
active merges in ascending rank, and updates only the positions that a merge touches.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How the tokenizer splits text into words before merging.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: Encoded fragments that a task keeps for reuse; beyond it, only those of the texts at hand stay.
KEPT_FRAGMENTS = 150_000
DOUBLE_SPACE = re.compile(r"\s\s")
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_ROWS = 256
_PREPARED_ROWS = 4096


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder for one tokenizer file's content."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        symbols = byte_symbols()
        vocab = parsed["model"]["vocab"]
        self.pieces = {i: bytes(symbols[c] for c in piece) for piece, i in vocab.items()}
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for char, byte in symbols.items():
            self.byte_ids[byte] = vocab[char]
        merges = (m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"])
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        keys = np.array([(a << 20) | b for a, b, _ in self.merges])
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]
        added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.pieces |= {i: content.encode() for content, i in added.items()}
        listed = [self.pieces.get(i, b"") for i in range(max(self.pieces) + 2)]  # the last one stands for unknown ids
        self.sizes = np.array([len(piece) for piece in listed])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(listed), dtype=np.uint8)
        self.added = {content: array("i", [i]).tobytes() for content, i in added.items()}
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.words = regex.compile(WORD)
        self.fragments: tuple[dict[str, bytes], dict[str, bytes]] = ({}, {})

    def merge(self, words: list[str]) -> dict[str, bytes]:
        """Packed token ids of distinct words, found through one index of pair occurrences."""
        if not words:
            return {}
        raw = [word.encode() for word in words]
        symbol = np.append(self.byte_ids[np.frombuffer(b"\xff".join([*raw, b""]), dtype=np.uint8)], -1)
        ends = np.cumsum([len(r) + 1 for r in raw]) - 1
        symbol[ends] = -1
        after, before = np.arange(1, len(symbol) + 1), np.arange(-1, len(symbol) - 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> None:
            key = (left << 20) | right
            rank = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            found = np.flatnonzero((self.pair_keys[rank] == key) & (left >= 0))
            rank, at = self.pair_ranks[rank[found]], at[found]
            order = np.argsort(rank, kind="stable")
            rank, at = rank[order], at[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            for r, positions in zip(rank[np.append(0, cuts)].tolist() if len(rank) else (), np.split(at, cuts)):
                if r in places:
                    places[r].append(positions)
                else:
                    places[r] = [positions]
                    heapq.heappush(active, r)

        add(symbol[:-1], symbol[1:], np.arange(len(symbol) - 1))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            lists = places.pop(rank)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if left == right:
                at = _apart(at, after)
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = merged, -2
            following = after[gone]
            after[at], before[following] = following, at
            previous = before[at]
            add(
                np.concatenate([symbol[previous], symbol[at]]),
                np.concatenate([symbol[at], symbol[following]]),
                np.concatenate([previous, at]),
            )
        ids = symbol[symbol > -2].astype(np.int32)
        bounds = (np.flatnonzero(ids == -1) * 4).tolist()
        packed = ids.tobytes()
        return {word: packed[a:b] for word, a, b in zip(words, chain([0], (x + 4 for x in bounds)), bounds)}

    def learn(self, kind: int, fragments: set[str]) -> None:
        """Add fragments of text to those known; of kind 1 are those that follow a space."""
        lead = " " if kind else ""
        words: set[str] = set()
        several = {}
        for fragment in fragments:
            found = self.words.findall(lead + fragment)
            words.update(found)
            if len(found) != 1:
                several[fragment] = found
        packed = self.merge(list(words))
        self.fragments[kind].update(
            (f, b"".join([packed[w] for w in several[f]]) if f in several else packed[lead + f]) for f in fragments
        )

    def cut(self, text: str | None) -> list:
        """Special tokens' packed ids, and runs of fragments of which all but the first follow a space.

        Text is cut at single spaces between other characters and at single line breaks,
        where no word goes on, so that most fragments are known already.
        """
        pieces: list = []
        for i, part in enumerate(self.splitter.split(text or "") if self.splitter else [text or ""]):
            if i % 2:
                pieces.append(self.added[part])
            elif DOUBLE_SPACE.search(part):
                pieces.append(SINGLE_SPACE.split(part))
            else:
                for k, line in enumerate(part.split("\n")):
                    if k:
                        pieces.append(["\n"])
                    pieces.append(line.split(" "))
        return pieces

    def prepare(self, texts: Iterable[str | None]) -> None:
        """Learn all fragments of the texts that are not known yet, together."""
        first: set[str] = set()
        follow: set[str] = set()
        for text in texts:
            for run in self.cut(text):
                if isinstance(run, list):
                    first.add(run[0])
                    follow.update(islice(run, 1, None))
        if sum(map(len, self.fragments)) > KEPT_FRAGMENTS:
            self.fragments = tuple({f: known[f] for f in here & known.keys()} for here, known in zip((first, follow), self.fragments))
        plain, spaced = self.fragments
        self.learn(0, first - plain.keys())
        self.learn(1, follow - spaced.keys())

    def encode(self, text: str | None) -> bytes:
        """Token ids of a prepared text as packed 32-bit integers; a null text has none."""
        plain, spaced = self.fragments
        follow = spaced.__getitem__
        return b"".join(
            [
                p if isinstance(p, bytes) else plain[p[0]] + b"".join(map(follow, islice(p, 1, None)))
                for p in self.cut(text)
            ]
        )

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The texts of lists of token ids; ids without a token are left out, and broken UTF-8 is replaced."""
        ids = tokens.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        ids = np.where((ids < 0) | (ids >= len(self.sizes)), len(self.sizes) - 1, ids)
        size = self.sizes[ids]
        ends = np.cumsum(size)
        data = self.bytes[np.arange(size.sum()) + np.repeat(self.starts[ids] - ends + size, size)]
        counts = tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(tokens), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
        try:
            return found.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode("utf-8", "replace") for text in found.to_pylist()], pa.string())


@cache
def _codec(definition: str) -> Codec:
    return Codec(definition)


def _with_column(docs: DataFrame, name: str, kind: T.DataType) -> tuple[DataFrame, T.StructType]:
    docs = docs.drop(name)
    return docs, T.StructType([*docs.schema.fields, T.StructField(name, kind)])


def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of places where a symbol meets itself, those that merge from left to right without overlap."""
    kept, taken = [], -1
    for i, j in zip(at.tolist(), after[at].tolist()):
        if i != taken:
            kept.append(i)
            taken = j
    return np.array(kept, dtype=np.int64)


def _appended(make: Callable[[Codec, pa.RecordBatch], Iterator[pa.Array]], definition, name: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition.value)
        for batch in batches:
            at = 0
            for made in make(codec, batch):
                part = batch.slice(at, len(made))
                at += len(made)
                yield pa.RecordBatch.from_arrays([*part.columns, made], [*part.schema.names, name])

    return run


def _token_lists(codec: Codec, texts: pa.Array) -> Iterator[pa.Array]:
    for at in range(0, len(texts), _ROWS):
        if at % _PREPARED_ROWS == 0:
            codec.prepare(text.as_py() for text in texts.slice(at, _PREPARED_ROWS))
        packed = [codec.encode(text.as_py()) for text in texts.slice(at, _ROWS)]
        offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
        yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))


def _texts(codec: Codec, tokens: pa.Array) -> Iterator[pa.Array]:
    for at in range(0, len(tokens), _ROWS):
        yield codec.decode(tokens.slice(at, _ROWS))


def _definition(docs: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``tokens``, the token ids of each row's whole text.

    The ids are those of the tokenizer that ``tokenizer_file`` defines, without tokens
    added at the ends; a special token's string in a text becomes its id. A null or empty
    text gives an empty list, rows are neither dropped nor merged, other columns pass
    through, and an existing ``tokens`` column is replaced. The file, a few megabytes of
    vocabulary whatever the data's size, is read once and sent to the tasks.
    """
    docs, schema = _with_column(docs, "tokens", T.ArrayType(T.IntegerType(), False))
    return docs.mapInArrow(
        _appended(lambda codec, rows: _token_lists(codec, rows.column(text)), _definition(docs, tokenizer_file), "tokens"),
        schema,
    )


def decode(rows: DataFrame, tokenizer_file: str, tokens: str = "tokens") -> DataFrame:
    """Add ``decoded``, the text that each row's token ids stand for, special tokens included.

    A null list gives an empty text. Decoding what :func:`encode` made returns the same text.
    """
    rows, schema = _with_column(rows, "decoded", T.StringType())
    return rows.mapInArrow(
        _appended(lambda codec, part: _texts(codec, part.column(tokens)), _definition(rows, tokenizer_file), "decoded"),
        schema,
    )


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Digest of each document's token ids and of the text decoded from them.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by commas) and ``decoded_sha256`` (of the decoded text in UTF-8). Two systems
    tokenize alike exactly when these agree, without moving any text between them.
    """
    coded = decode(encode(docs.select("doc_id", "text"), tokenizer_file).drop("text"), tokenizer_file)
    return coded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Removal of every passage of 200 bytes or more that occurs a second time anywhere.

Equal passages are found as neighbours in a sorted order of suffixes. Sorting the suffix
at every byte would move many times the input, so two facts cut it down first:

* Every 200-byte window holds one anchor, the 64-byte string in it with the least hash. Equal
  windows have equal anchors, and one anchor serves about seventy windows in a row; these
  and the text they cover are a *segment*. Only suffixes at anchors are sorted.
* A window can occur twice only if its anchor does. Counting anchor hashes leaves the
  segments that may repeat, and of many equal segments two are enough to prove it.

Those go through a distributed merge sort: each task sends sorted runs of suffixes in front
coding, and a loser tree merges them without comparing a prefix twice that it already
knows to be common. Suffixes that share an anchor come out next to each other, and their
windows are then compared in full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.text_hashes import mix

WINDOW = 200
ANCHOR = 64
#: Anchor length for segments whose first anchor is on more than ``COMMON`` different ones.
LONG_ANCHOR = 160
COMMON = 5000
#: Segments that one task merges, about.
SLOT_SEGMENTS = 50_000
_RUN_BYTES = 1 << 26
_PIECE_BYTES = 1 << 18
_PLACE = np.uint64((1 << 20) - 1)  # low bits of a hash that make room for a position in a piece
_RUNS = "slot long, common binary, sizes binary, tails binary, lefts binary, counts binary, owners binary, offsets binary"


def _spans_hashed(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on, for all that have so many."""
    hashes = np.ndarray((len(data) - 7,), np.uint64, np.ascontiguousarray(data).data, strides=(1,))
    width = 8
    while width < size:
        step = min(width, size - width)
        hashes = mix(hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:])
        width += step
    return hashes


def segments(data: np.ndarray, ends: np.ndarray, size: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Windows of the texts in ``data``, grouped by anchor.

    ``ends`` holds where each text ends. Returns, for each segment, the first window's
    position, how many windows follow it, how far the anchor lies from the first window, a
    hash of the anchor and one of the whole segment.
    """
    if len(data) < WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = _spans_hashed(data, size)
    least = (mix(hashes) & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, WINDOW - size + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & _PLACE).astype(np.int64)
    within = np.zeros(len(anchor) + 1, np.int64)
    begins = np.concatenate([[0], ends[:-1]])
    long_ = ends - begins >= WINDOW
    np.add.at(within, begins[long_], 1)
    np.add.at(within, ends[long_] - WINDOW + 1, -1)
    within = np.cumsum(within)[:-1] > 0
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | ~within[:-1]
    first = np.flatnonzero(new & within)
    last = np.flatnonzero(within & np.append(new[1:] | ~within[1:], True))
    shift = anchor[first] - first
    whole = (last - first << 8 | shift).astype(np.uint64)
    for at in [*range(0, WINDOW - size, size), WINDOW - size]:  # the first and the last window cover the segment
        for window in (first, last):
            whole = mix(whole * np.uint64(0xD6E8FEB86659FD93) + hashes[window + at])
    return first, last - first, shift, hashes[anchor[first]].view(np.int64), whole.view(np.int64)


def _pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The bytes of whole texts together, or of a part of a long one.

    Yields the bytes, where each text ends in them, the texts' indexes, and where the bytes
    begin in their text. Parts of one text overlap so that each window is in exactly one.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _PIECE_BYTES, side="right")) - 1)
        if to > at + 1:
            yield data[offsets[at] : offsets[to]], offsets[at + 1 : to + 1] - offsets[at], np.arange(at, to), np.zeros(to - at, np.int64)
        else:
            for begin in range(offsets[at], max(offsets[at] + 1, offsets[to] - WINDOW + 1), _PIECE_BYTES):
                part = data[begin : min(offsets[to], begin + _PIECE_BYTES + WINDOW - 1)]
                yield part, np.array([len(part)]), np.array([at]), np.array([begin - offsets[at]])
        at = to


def _all_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column(0).to_numpy()
        for data, ends, texts, begins in _pieces(batch.column(1)):
            first, more, shift, anchor, whole = segments(data, ends)
            text = np.searchsorted(ends, first, side="right")
            place = (first - np.concatenate([[0], ends])[text] + begins[text]) << 16 | more << 8 | shift
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (rows[texts[text]], place, anchor, whole)], ["row", "place", "anchor", "segment"])


def common_length(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings, of which ``known`` bytes are not looked at."""
    end = min(len(a), len(b))
    differs = int.from_bytes(a[known:end], "big") ^ int.from_bytes(b[known:end], "big")
    return end - (differs.bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge sorted runs with a loser tree that keeps common prefixes.

    Items are the length of the prefix shared with the item before, the string and anything
    else, in the runs and in the result. Of two strings, the one sharing more with the last
    string taken comes first; only if they share equally much are they compared, from there on.
    """

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[0] < 0:
            return a, b
        same = common_length(a[1], b[1], a[0])
        if a[1][same : same + 1] > b[1][same : same + 1]:
            a, b = b, a
        return a, (same, *b[1:])

    ended = (-1, b"", None, 0)
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    heads = [(*item, i) if (item := next(run, None)) else ended for i, run in enumerate(runs)]
    losers, level = [ended] * leaves, heads + [ended] * (leaves - len(heads))
    while len(level) > 1:
        games = [play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        losers[len(games) : 2 * len(games)] = [loser for _, loser in games]
        level = [winner for winner, _ in games]
    best = level[0]
    while best[0] >= 0:
        yield best[:3]
        run = best[3]
        best = (*item, run) if (item := next(runs[run], None)) else ended
        node = (run + leaves) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _encode(records: list[tuple[bytes, bytes, int, int, int]]) -> list[bytes]:
    """A sorted run in front coding: shared lengths, lengths, the rest of each suffix, and what belongs to it."""
    common, before = np.zeros(len(records), np.uint16), b""
    tails = []
    for i, (suffix, *_) in enumerate(records):
        common[i] = common_length(before, suffix, 0)
        tails.append(suffix[common[i] :])
        before = suffix
    columns = list(zip(*records))
    sizes = np.array([[len(s) for s in columns[0]], [len(s) for s in columns[1]]], np.uint16)
    return [
        common.tobytes(),
        sizes.tobytes(),
        b"".join(tails),
        b"".join(columns[1]),
        np.array(columns[2], np.uint8).tobytes(),
        np.array(columns[3], np.int64).tobytes(),
        np.array(columns[4], np.uint8).tobytes(),
    ]


def _decode(common: bytes, sizes: bytes, tails: bytes, lefts: bytes, counts: bytes, owners: bytes, offsets: bytes) -> Iterator[tuple[int, bytes, tuple]]:
    suffix, tail, left = b"", 0, 0
    lengths = np.frombuffer(sizes, np.uint16).reshape(2, -1).tolist()
    for shared, size, before, *rest in zip(np.frombuffer(common, np.uint16).tolist(), *lengths, counts, np.frombuffer(owners, np.int64).tolist(), offsets):
        suffix = suffix[:shared] + tails[tail : tail + size - shared]
        yield shared, suffix, (lefts[left : left + before], *rest)
        tail, left = tail + size - shared, left + before


def _sorted_runs(slots: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Suffixes at the anchors of chosen segments, in sorted runs, one for each slot."""

    def packed(found: dict[int, list]) -> pa.RecordBatch:
        rows = [[slot, *_encode(sorted(records))] for slot, records in found.items()]
        kinds = [pa.int64(), *[pa.binary()] * 7]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [f.split()[0] for f in _RUNS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = defaultdict(list), 0
        for batch in batches:
            for text, chosen in zip(batch.column("data"), batch.column("chosen").to_pylist()):
                data = text.as_py()
                for part in chosen:
                    begin, more, shift = part["place"] >> 16, part["place"] >> 8 & 255, part["place"] & 255
                    whole = data[begin : begin + more + WINDOW]
                    own = [(0, more, shift, part["anchor"])]
                    if part["common"]:
                        own = list(zip(*(c.tolist() for c in segments(np.frombuffer(whole, np.uint8), np.array([len(whole)]), LONG_ANCHOR)[:4])))
                    for first, count, at, anchor in own:
                        suffix, left = whole[first + at : first + count + WINDOW], whole[first : first + at]
                        found[anchor % slots].append((suffix, left, count, part["segment"], first))
                        held += len(suffix) + len(left) + 100
                if held > _RUN_BYTES:
                    yield packed(found)
                    found, held = defaultdict(list), 0
        if found:
            yield packed(found)

    return run


def repeated_windows(members: list[tuple[bytes, int, int]]) -> list[list[int]]:
    """Which windows of each segment occur again, in segments that share an anchor.

    A member is its text, the anchor's position in it and the number of windows after the first.
    """
    copies = defaultdict(list)
    for i, (text, shift, more) in enumerate(members):
        copies[text, shift].append(i)
    found: list[list[int]] = [[] for _ in members]
    if len(copies) > 1:
        for before in range(max(shift for _, shift, _ in members) + 1):
            seen: dict[bytes, int] = {}
            for (text, shift), same in copies.items():
                at = shift - before
                if not 0 <= at <= len(text) - WINDOW:
                    continue
                window = text[at : at + WINDOW]
                other = seen.setdefault(window, same[0])
                if other != same[0]:
                    found[same[0]].append(at)
                    if not found[other] or found[other][-1] != members[other][1] - before:
                        found[other].append(members[other][1] - before)
    for (text, _), same in copies.items():
        windows = list(range(len(text) - WINDOW + 1)) if len(same) > 1 else found[same[0]]
        for i in same:
            found[i] = windows
    return found


def _merge(group: pa.Table) -> pa.Table:
    """Repeated windows of all segments of one slot, as stretches of window numbers."""
    runs = [_decode(*row) for row in zip(*(c.to_pylist() for c in group.columns[1:]))]
    answers: set[tuple[int, int, int]] = set()
    members: list[tuple[bytes, int, int]] = []
    owners: list[tuple[int, int]] = []

    def settle() -> None:
        for windows, (owner, offset) in zip(repeated_windows(members) if len(members) > 1 else (), owners):
            at = np.sort(np.array(windows, np.int64)) + offset
            cuts = np.flatnonzero(np.diff(at) > 1)
            if len(at):
                answers.update(zip([owner] * (len(cuts) + 1), at[np.append(0, cuts + 1)].tolist(), at[np.append(cuts, len(at) - 1)].tolist()))
        members.clear()
        owners.clear()

    for shared, suffix, (left, more, owner, offset) in merge_runs(runs):
        if shared < ANCHOR:
            settle()
        members.append((left + suffix, len(left), more))
        owners.append((owner, offset))
    settle()
    columns = list(zip(*answers)) or [[], [], []]
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["segment", "first", "last"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("length", pa.int64())])
    for batch in batches:
        kept, removed = [], []
        for text, found in zip(batch.column(1), batch.column(2).to_pylist()):
            data, spans, parts, at = text.as_py() or b"", [], [], 0
            for place in sorted(found or (), key=lambda p: p["start"]):
                if spans and place["start"] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], place["end"])
                else:
                    spans.append([place["start"], place["end"]])
            for start, end in spans:
                parts.append(data[at:start])
                at = end
            kept.append(b"".join([*parts, data[at:]]))
            removed.append([{"start": start, "length": end - start} for start, end in spans])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(span))], ["doc_id", "kept", "removed"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of any 200-byte string that also starts somewhere else.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts count as UTF-8 bytes,
    null as empty, and no match crosses from one row to another. All copies of a passage are
    removed, also within one document and where copies overlap; repeated rows are copies of
    each other. Returns a row for each row: ``doc_id``, ``kept`` (the remaining bytes joined,
    binary since a cut can fall within a character) and ``removed`` (start and length in bytes of
    each stretch taken out). Segments are told apart by 64-bit hashes.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data")).withColumn("row", F.xxhash64("doc_id", "data"))
    found = texts.select("row", "data").mapInArrow(_all_segments, "row long, place long, anchor long, segment long")
    # Counted by the inverted anchor, so that both sides of the join are dealt anew and Spark can split a common anchor.
    often = found.groupBy(F.bitwise_not("anchor").alias("inverted")).agg(F.count("*").alias("times")).where("times > 1")
    places = found.join(often.select("inverted"), F.col("anchor") == F.bitwise_not("inverted")).drop("inverted").checkpoint()

    place = F.struct("row", "place")
    proofs = places.groupBy("anchor", "segment").agg(F.count("*").alias("times"), F.min(place).alias("low"), F.max(place).alias("high"))
    common = proofs.groupBy("anchor").agg(F.count("*").alias("kinds")).where(F.col("kinds") > COMMON).select("anchor", F.lit(True).alias("common"))
    chosen = (
        proofs.join(common, "anchor", "left")
        .select("anchor", "segment", F.coalesce("common", F.lit(False)).alias("common"), F.explode(F.when(F.col("times") > 1, F.array("low", "high")).otherwise(F.array("low"))).alias("at"))
        .groupBy("at.row")
        .agg(F.collect_list(F.struct("at.place", "anchor", "segment", "common")).alias("chosen"))
    )
    slots = max(1, places.count() // SLOT_SEGMENTS)
    runs = texts.join(chosen, "row").select("doc_id", "data", "chosen").mapInArrow(_sorted_runs(slots), _RUNS)
    answers = runs.groupBy("slot").applyInArrow(_merge, "segment long, first long, last long")
    start = F.shiftright("place", 16)
    spans = (
        places.join(answers, "segment")
        .groupBy("row")
        .agg(F.collect_list(F.struct((start + F.col("first")).alias("start"), (start + F.col("last") + WINDOW).alias("end"))).alias("spans"))
    )
    return texts.join(spans, "row", "left").select("doc_id", "data", "spans").mapInArrow(
        _cut, "doc_id long, kept binary, removed array<struct<start:long,length:long>>"
    )


def removal_digests(docs: DataFrame) -> DataFrame:
    """Bytes, removed bytes and stretches of each document, and a digest of what is left."""
    taken = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["length"])
    return remove_repeats(docs).select(
        "doc_id",
        (F.octet_length("kept") + taken).alias("n_bytes"),
        taken.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

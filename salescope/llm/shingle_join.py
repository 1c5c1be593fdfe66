"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Shingles are hashed into segments, and two similar sets must agree in at least one
segment, because they differ in fewer elements than there are segments. How the
universe is cut depends on the size band of the sets. A band either indexes each
segment's subset as it is, or half as many segments with their one-deletion
neighbourhoods, whichever is estimated to cost less. Documents that share an index
entry form candidate groups. Passages that many texts share can chain unrelated ones into
large groups, so parity sketches, an eighth of a byte for each shingle, first split a group
into those that can be similar. Each remaining group is compared exactly, in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.links import EDGE_SCHEMA, components, edge_batch, forest, in_blocks, release_shuffles, whole_groups
from salescope.llm.text_hashes import mix, shingle_sets

BAND_GROWTH = 1.3
#: Words of a passage that unrelated documents are expected to share, for the cost estimate.
SHARED_PASSAGE = 48
#: What a false candidate costs, in index entries.
CANDIDATE_COST = 100
#: Index entries that a task combines before it sends them on.
CHUNK = 1 << 20
#: Shingles that one block of documents to compare holds.
BLOCK_SHINGLES = 1 << 18
#: Bits of the sketches that one block of documents holds.
BLOCK_BITS = 1 << 26


@dataclass(frozen=True)
class Band:
    """How sets of ``low`` to ``high`` elements are indexed."""

    number: int
    low: int
    high: int
    differences: int
    segments: int
    deletions: bool


@cache
def bands(similarity: Fraction) -> tuple[Band, ...]:
    """Size bands up to 2**40 elements with their allocation of segments."""
    found, low = [], 1
    share = (1 - similarity) / (1 + similarity)
    while low < 1 << 40:
        following = max(low + 1, int(low * BAND_GROWTH) + 1)
        differences = int(share * 2 * (following - 1))
        size = (low + following - 1) / 2
        whole = differences + 1 + -(-differences // 10)
        deleted = (differences + 2) // 2 + (differences > 3)
        p = min(0.9, SHARED_PASSAGE / size)
        k = size / deleted
        cost_whole = whole + CANDIDATE_COST * whole * p ** (size / whole)
        cost_deleted = size + deleted + CANDIDATE_COST * deleted * p**k * (1 + k * (1 - p) / p)
        by_deletion = cost_deleted < cost_whole
        found.append(Band(len(found), low, following - 1, differences, deleted if by_deletion else whole, by_deletion))
        low = following
    return tuple(found)


def bands_of(size: int, similarity: Fraction) -> list[Band]:
    """The set's own band, and each larger one where a set can be similar to it."""
    all_bands = bands(similarity)
    own = next(b for b in all_bands if size <= b.high)
    return [own, *takewhile(lambda band: size >= similarity * band.low, all_bands[own.number + 1 :])]


def _cut(shingles: np.ndarray, band: Band, attempt: int) -> tuple[np.ndarray, bool]:
    """The set's entries under one way to cut the universe, and whether they are enough."""
    salt = np.uint64((band.number << 40) + (attempt << 32))
    values = mix(shingles ^ (salt + np.uint64(1)))
    segment = ((values >> np.uint64(32)) * np.uint64(band.segments)) >> np.uint64(32)
    order = np.argsort(segment, kind="stable")
    values, segment = values[order], segment[order]
    start = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
    sums, places = np.add.reduceat(values, start), segment[start]
    entries = mix(sums + places + salt)
    thin = band.segments - len(start)
    must_agree = band.segments - band.differences
    if band.deletions:
        length = np.diff(np.append(start, len(values)))
        thin += np.count_nonzero(length == 1)
        must_agree = band.segments - band.differences // 2
        left = (np.repeat(sums, length) - values + segment + salt)[np.repeat(length > 1, length)]
        entries = np.concatenate([entries, mix(left)])
    return entries, thin < must_agree


def index_entries(shingles: np.ndarray, band: Band) -> np.ndarray:
    """Hashes under which a set is indexed in a band.

    Two sets of the band that differ in at most ``band.differences`` elements share an
    entry. Empty segments would bring unrelated sets together, so they have no entry.
    This can hide a link only if both sets have so many empty segments that no other
    segment has to agree; such sets are indexed again under another cut, both of them.
    After eight cuts, far beyond what chance produces, they share one entry.
    """
    if not band.differences:
        return np.zeros(0, dtype=np.uint64)
    found = []
    for attempt in range(8):
        entries, enough = _cut(shingles, band, attempt)
        found.append(entries)
        if enough:
            break
    else:
        found.append(mix(np.array([band.number], dtype=np.uint64)))
    return np.concatenate(found)


def _combined(entries: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
    """One row for each entry, and links among the nodes that share one, as rows of the same kind."""
    order = np.argsort(entries, kind="stable")
    entries, nodes = entries[order], nodes[order]
    again = np.concatenate([[False], entries[1:] == entries[:-1]])
    near, root = forest(nodes[again], nodes[np.flatnonzero(again) - 1])
    roots = np.unique(root)
    tied = np.concatenate([near, roots])
    keys = mix(np.concatenate([root, roots]).view(np.uint64) ^ np.uint64(0x5851F42D4C957F2D))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([entries[~again], keys]).view(np.int64)), pa.array(np.concatenate([nodes[~again], tied]))],
        ["entry", "node"],
    )


def _index(similarity: Fraction, words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        entries, nodes, held = [], [], 0
        for batch in batches:
            for _, shingles in shingle_sets(batch.column(0), words):
                node = _set_id(shingles)
                if not len(shingles) or node in seen:
                    continue
                seen.add(node)
                for band in bands_of(len(shingles), similarity):
                    found = index_entries(shingles, band)
                    entries.append(found)
                    nodes.append(np.full(len(found), _node(node, band)))
                    held += len(found)
                if held >= CHUNK:
                    yield _combined(np.concatenate(entries), np.concatenate(nodes))
                    entries, nodes, held = [], [], 0
        if held:
            yield _combined(np.concatenate(entries), np.concatenate(nodes))

    return run


def _set_id(shingles: np.ndarray) -> int:
    """A set's identity: 64 bits that depend on all its shingles."""
    total = mix(shingles ^ np.uint64(0xA0761D6478BD642F)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def _node(set_id: int, band: Band) -> int:
    """A set's identity within a band."""
    return int(mix(np.array([set_id], dtype=np.int64).view(np.uint64) + np.uint64(band.number + 1)).view(np.int64)[0])


def _bits(band: Band) -> int:
    """Length of a sketch in a band: a power of two, and no less than the sets' size."""
    return max(64, 1 << (band.high - 1).bit_length())


def sketch(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit, as 64-bit words.

    Shingles that two sets share cancel out, so their sketches differ in no more bits than
    the sets differ in shingles. Combining both halves of a sketch by exclusive or gives the
    sketch of half the length.
    """
    places = (mix(shingles ^ np.uint64(0x2545F4914F6CDD1D)) & np.uint64(bits - 1)).astype(np.int64)
    odd = (np.bincount(places, minlength=bits) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.uint64)


def _folded(words: np.ndarray, bits: int) -> np.ndarray:
    while len(words) * 64 > bits:
        words = words[: len(words) // 2] ^ words[len(words) // 2 :]
    return words


_NODES = pa.schema(
    [("node", pa.int64()), ("set_id", pa.int64()), ("doc_id", pa.int64()), ("most", pa.int64())]
    + [("n_shingles", pa.int64()), ("own", pa.bool_()), ("at_once", pa.int64()), ("sketch", pa.binary())]
)


def _nodes(similarity: Fraction) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each set once for each of its bands, with how many to compare at once and its sketch there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for set_id, doc_id, size, words in zip(*(c.to_pylist() for c in batch.columns)):
                for i, band in enumerate(bands_of(size, similarity)):
                    bits = _bits(band)
                    most, at_once = (max(8, min(n, held)) for n, held in ((512, BLOCK_SHINGLES // band.high), (1024, BLOCK_BITS // bits)))
                    folded = _folded(np.frombuffer(words, np.uint64), bits).tobytes()
                    rows.append((_node(set_id, band), set_id, doc_id, most, size, i == 0, at_once, folded))
            columns = list(zip(*rows)) or [()] * len(_NODES)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _NODES)], schema=_NODES)

    return run


def _can_be_similar(similarity: Fraction) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Link the nodes of each pair of blocks whose sketches do not rule out that they are similar.

    Two sets that are both at home in the band below are compared there, and not again here.
    """
    less, more = similarity.denominator - similarity.numerator, similarity.denominator + similarity.numerator

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["component", "low", "high"]):
            ids, blocks, sizes, own = (table[c].to_numpy() for c in ("node", "block", "n_shingles", "own"))
            low, high = table["low"].to_numpy(), table["high"].to_numpy()
            nodes, peers = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                first, second = (lo + np.flatnonzero(blocks[lo:hi] == side[lo]) for side in (low, high))
                if not len(first) or not len(second):
                    continue
                words = np.frombuffer(b"".join(table["sketch"].slice(lo, hi - lo).to_pylist()), np.uint64).reshape(hi - lo, -1)
                right = np.ascontiguousarray(words[second - lo].T)
                a, b = [], []
                for i in first:
                    differing = np.bitwise_count(right ^ words[i - lo][:, None]).sum(axis=0, dtype=np.int64)
                    near = second[(differing * more <= less * (sizes[i] + sizes[second])) & (own[i] | own[second])]
                    a.append(np.full(len(near), ids[i]))
                    b.append(ids[near])
                a, b = np.concatenate(a), np.concatenate(b)
                a, b = forest(a[a != b], b[a != b])
                nodes.append(a)
                peers.append(b)
            yield edge_batch(np.concatenate(nodes), np.concatenate(peers))

    return run


def _tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the nodes that share an entry; the batches come sorted by entry."""
    last_entry, last_node = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        entries, nodes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        same = np.flatnonzero(entries[1:] == entries[:-1])
        a, b = nodes[same + 1], nodes[same]
        if last_entry == entries[0]:
            a, b = np.append(a, nodes[0]), np.append(b, last_node)
        last_entry, last_node = entries[-1], nodes[-1]
        yield edge_batch(*forest(a, b))


def _sets(words: int, similarity: Fraction) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            sketches: list[bytes | None] = [None] * batch.num_rows
            for i, shingles in shingle_sets(batch.column(1), words):
                if len(shingles):
                    sizes[i], ids[i] = len(shingles), _set_id(shingles)
                    sketches[i] = sketch(shingles, _bits(bands_of(len(shingles), similarity)[-1])).tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(ids, mask=sizes == 0), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "sketch"],
            )

    return run


def _shingles(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The sets to compare, 64 texts at a time; texts that only share a ``doc_id`` with one are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                found = [s for _, s in shingle_sets(part.column("text"), words)]
                same = [_set_id(s) == wanted for s, wanted in zip(found, part.column("set_id").to_pylist())]
                column = pa.array([s.tobytes() for s in found], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("set_id"), part.column("places"), column], ["set_id", "places", "shingles"]
                ).filter(pa.array(same, pa.bool_()))

    return run


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left set with every right set, by matrix products."""
    a, b = np.concatenate(left), np.concatenate(right)
    common = np.intersect1d(np.unique(a), np.unique(b), assume_unique=True)
    counts = np.zeros((len(left), len(right)), dtype=np.float64)
    if not len(common):
        return counts

    def places(sets: list[np.ndarray], values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        column = np.minimum(np.searchsorted(common, values), len(common) - 1)
        kept = common[column] == values
        order = np.argsort(column[kept], kind="stable")
        return row[kept][order], column[kept][order]

    (row_a, col_a), (row_b, col_b) = places(left, a), places(right, b)
    width = max(1024, (1 << 21) // max(len(left), len(right)))
    for at in range(0, len(common), width):
        tile = []
        for rows, cols, n in ((row_a, col_a, len(left)), (row_b, col_b, len(right))):
            lo, hi = np.searchsorted(cols, [at, at + width])
            m = np.zeros((n, min(width, len(common) - at)), dtype=np.float32)
            m[rows[lo:hi], cols[lo:hi] - at] = 1
            tile.append(m)
        counts += tile[0] @ tile[1].T
    return counts


def _verify(similarity: Fraction) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    num, den = similarity.numerator, similarity.denominator

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["component", "low", "high"]):
            ids, blocks = table["set_id"].to_numpy(), table["block"].to_numpy()
            low, high = table["low"].to_numpy(), table["high"].to_numpy()
            column = table["shingles"]
            nodes, peers = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for lo, hi in zip(bounds[:-1], bounds[1:]):
                sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in column.slice(lo, hi - lo)]
                first = np.flatnonzero(blocks[lo:hi] == low[lo])
                second = np.flatnonzero(blocks[lo:hi] == high[lo])
                if not len(first) or not len(second):
                    continue
                left, right = [sets[i] for i in first], [sets[i] for i in second]
                both = shared_counts(left, right)
                union = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right])[None, :] - both
                i, j = np.nonzero(den * both >= num * union)
                a, b = ids[lo + first[i]], ids[lo + second[j]]
                a, b = forest(a[a != b], b[a != b])
                nodes.append(a)
                peers.append(b)
            yield edge_batch(np.concatenate(nodes), np.concatenate(peers))

    return run


def similar_documents(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Classes of documents linked by shingle sets with at least the given Jaccard similarity.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n_shingles`` (distinct ``words``-word shingles of the whole
    text) and ``component_id``, the smallest ``doc_id`` reachable by links. A text with
    fewer words than a shingle has its word sequence as its one shingle. A null text, or
    one without words, has no shingle and no links: its component is its own ``doc_id``.
    Repeated rows come back as often as they came, and an empty table gives no rows. A row
    with a null ``doc_id`` is linked with nothing and has a null component.

    Equal sets are reduced to one before anything is compared. No candidate is dropped
    unless its sketch proves that it is not similar: groups too large for one task are
    compared in pairs of blocks.
    """
    share = Fraction(str(similarity))
    docs = docs.select("doc_id", "text")
    sets = docs.mapInArrow(_sets(words, share), "doc_id long, n_shingles long, set_id long, sketch binary").checkpoint()
    known = docs.where("doc_id is not null")

    entries = known.select("text").mapInArrow(_index(share, words), "entry long, node long")
    groups = components(entries.repartition("entry").sortWithinPartitions("entry").mapInArrow(_tie, EDGE_SCHEMA))
    del entries
    release_shuffles(docs.sparkSession)

    first = (
        sets.where("doc_id is not null and set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"), F.min("sketch").alias("sketch"))
        .checkpoint()
    )
    nodes = first.mapInArrow(
        _nodes(share), "node long, set_id long, doc_id long, most long, n_shingles long, own boolean, at_once long, sketch binary"
    )
    sketched = groups.join(nodes.select("node", "n_shingles", "own", "at_once", "sketch"), "node")
    possible = (
        in_blocks(sketched, ["component", "at_once"], "node", F.col("at_once"))
        .repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high")
        .mapInArrow(_can_be_similar(share), EDGE_SCHEMA)
    )
    members = components(possible).join(nodes.select("node", "set_id", "doc_id", "most"), "node")
    places = (
        in_blocks(members, ["component", "most"], "set_id", F.col("most"))
        .groupBy("doc_id", "set_id")
        .agg(F.collect_list(F.struct("component", "low", "high", "block")).alias("places"))
    )
    place = "struct<component:long,low:int,high:int,block:int>"
    compared = (
        known.join(places, "doc_id")
        .select("set_id", "places", "text")
        .mapInArrow(_shingles(words), f"set_id long, places array<{place}>, shingles binary")
        .select("set_id", "shingles", F.inline("places"))
        .repartition("component", "low", "high")
        .sortWithinPartitions("component", "low", "high")
        .mapInArrow(_verify(share), EDGE_SCHEMA)
    )
    linked = components(compared).withColumnRenamed("node", "set_id")
    lowest = linked.join(first, "set_id").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = linked.join(lowest, "component").select("set_id", "component_id")
    names = (
        first.join(named, "set_id", "left")
        .select("set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
        .checkpoint()
    )
    return sets.join(names, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )

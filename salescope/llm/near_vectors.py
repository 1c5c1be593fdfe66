"""Near-duplicate embeddings by cross-polytope hashing.

A fast Hadamard rotation with random signs spreads a vector over all directions; its
largest coordinate names the nearest corner of a cross-polytope. Each table combines two
such corners into a bucket, and a vector is also put into the buckets of its second-best
corners. Pairs that share a bucket are verified by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.links import EDGE_SCHEMA, components, edge_batch, forest, in_blocks, whole_groups
from salescope.llm.text_hashes import mix
from salescope.llm.vectors import matrices

TABLES = 8
BLOCK_ROWS = 512


def rotated(matrix: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random signs and a fast Hadamard transform, padded to a power of two."""
    size = max(2, 1 << (matrix.shape[1] - 1).bit_length())
    out = np.zeros((len(matrix), size))
    out[:, : matrix.shape[1]] = matrix
    for signs in np.random.default_rng(seed).choice([-1.0, 1.0], (3, size)):
        out *= signs
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            half *= 2
    return out


def corners(matrix: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and second-nearest corner of the cross-polytope for each row."""
    turned = rotated(matrix, seed)
    best = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
    first = np.take_along_axis(turned, best, axis=1)
    order = np.argsort(-np.abs(first), axis=1, kind="stable")
    best, first = np.take_along_axis(best, order, axis=1), np.take_along_axis(first, order, axis=1)
    code = best * 2 + (first < 0)
    return code[:, 0], code[:, 1]


def buckets(matrix: np.ndarray, table: int) -> list[np.ndarray]:
    """A row's own bucket in a table and the two that its second-best corners lead to."""
    (a, a2), (b, b2) = corners(matrix, 2 * table), corners(matrix, 2 * table + 1)
    base = (table << 32) + (matrix.shape[1] << 40)
    return [mix((base + x * 65536 + y).astype(np.uint64)) for x, y in ((a, b), (a2, b), (a, b2))]


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch.column(0).to_numpy()
        labels = mix(batch.column(1).cast(pa.int64()).to_numpy().view(np.uint64))
        for rows, matrix in matrices(batch.column(2)):
            length = np.linalg.norm(matrix, axis=1)
            unit = matrix / np.where(length > 0, length, 1)[:, None]
            packed = pa.array([v.tobytes() for v in unit], pa.binary())
            for table in range(TABLES):
                for found in buckets(unit, table):
                    key = mix(found ^ labels[rows]).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(nodes[rows]), packed], ["bucket", "node", "unit"])


def _close(key: str, threshold: float, found: Callable[[pa.Table, np.ndarray, np.ndarray], pa.RecordBatch]) -> Callable:
    """Go through sorted groups of vectors and hand over the pairs that are close enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, [key, "low", "high"]):
            sizes = np.diff(bounds)
            group = np.repeat(np.arange(len(sizes)), sizes)
            unit = [np.frombuffer(v.as_buffer()) for v in table["unit"]]
            own, across = table["block"].to_numpy(), table["low"].to_numpy() != table["high"].to_numpy()
            left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for length in {len(v) for v in unit}:
                rows = np.array([i for i, v in enumerate(unit) if len(v) == length])
                matrix, code = np.array([unit[i] for i in rows]), group[rows]
                for step in range(1, int(sizes.max())):
                    i = np.flatnonzero(code[step:] == code[:-step])
                    if not len(i):
                        break
                    i = i[~across[rows[i]] | (own[rows[i]] != own[rows[i + step]])]
                    near = np.einsum("ij,ij->i", matrix[i], matrix[i + step]) >= threshold
                    left.append(rows[i[near]])
                    right.append(rows[i[near] + step])
            yield found(table, np.concatenate(left), np.concatenate(right))

    return run


def _tied(table: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    nodes = table["node"].to_numpy()
    return edge_batch(*forest(nodes[left], nodes[right]))


def _counted(table: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """For each vector, how many rows it is linked with through these pairs."""
    nodes, copies = table["node"].to_numpy(), table["copies"].to_numpy()
    ids, place = np.unique(np.concatenate([nodes[left], nodes[right]]), return_inverse=True)
    links = np.bincount(place, weights=np.concatenate([copies[right], copies[left]]), minlength=len(ids))
    return edge_batch(ids, links.astype(np.int64))


def near_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest ``vec_id`` reachable by links, itself included) and ``kept``
    (true for the row that names its component). Rows with a null id or label, and vectors
    that are null, empty, all zero or hold a null, infinite or NaN component, are linked with
    nothing. Equal vectors are compared once and counted as often as they occur. An empty
    table gives no rows.

    Every link returned is a true one. Hashing can miss a link only if it is the single tie
    between two groups; within a group all links are counted.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    usable = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    classes = vectors.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    order = ["low", "high"]
    hashed = classes.select("node", "label", "embedding").mapInArrow(_hashed, "bucket long, node long, unit binary")
    ties = (
        in_blocks(hashed, ["bucket"], "node", BLOCK_ROWS)
        .repartition("bucket", *order)
        .sortWithinPartitions("bucket", *order)
        .mapInArrow(_close("bucket", threshold, _tied), EDGE_SCHEMA)
    )
    groups = components(ties)
    members = groups.join(classes, "node").mapInArrow(_units, "component long, node long, copies long, unit binary")
    links = (
        in_blocks(members, ["component"], "node", BLOCK_ROWS)
        .repartition("component", *order)
        .sortWithinPartitions("component", *order)
        .mapInArrow(_close("component", threshold, _counted), EDGE_SCHEMA)
        .groupBy("node")
        .agg(F.sum("peer").alias("links"))
    )
    known = (
        classes.join(groups, "node", "left")
        .join(links, "node", "left")
        .select(
            "label",
            "embedding",
            F.coalesce("component", "node").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
        .checkpoint()
    )
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
    return vectors.join(known, ["label", "embedding"], "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, matrix in matrices(batch.column("embedding")):
            unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
            part = batch.select(["component", "node", "copies"]).take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array([v.tobytes() for v in unit], pa.binary())], ["component", "node", "copies", "unit"])

"""Exact top-k search by inner product over quantised vectors.

Queries are packed into tiles and candidates into shards. Every tile meets every shard
in one matrix product, of which only each query's best rows are kept, and these short
lists are merged in a tree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.vectors import matrices

TILE_ROWS = 512
SHARD_ROWS = 4096
#: Short lists that one merge takes in for a query.
FAN_IN = 64
_PACKED = "size int, ids binary, vectors binary"


def _pack(levels: int, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of up to ``most`` quantised vectors of one length, in order of their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, matrix in matrices(batch.column(1)):
                order = rows[np.argsort(ids[rows], kind="stable")]
                matrix = np.floor(levels * matrix)[np.argsort(ids[rows], kind="stable")]
                for at in range(0, len(order), most):
                    part = order[at : at + most]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([matrix.shape[1]], pa.int32()),
                            pa.array([ids[part].astype(np.int64).tobytes()], pa.binary()),
                            pa.array([matrix[at : at + most].tobytes()], pa.binary()),
                        ],
                        ["size", "ids", "vectors"],
                    )

    return run


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products of two matrices of whole numbers, saturated at 64 bits."""
    largest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1]
    if largest < 2**53:
        return (queries @ rows.T).astype(np.int64)
    exact = np.array([[int(x) for x in q] for q in queries], dtype=object) @ np.array([[int(x) for x in r] for r in rows], dtype=object).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def _best(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, query_ids, queries, ids, vectors in zip(*(c.to_pylist() for c in batch.columns)):
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                scores = inner_products(np.frombuffer(queries).reshape(-1, size), np.frombuffer(vectors).reshape(-1, size))
                found = []
                for query, row in zip(query_ids, scores):
                    others = np.flatnonzero(ids != query)
                    row = row[others]
                    if len(row) > k:
                        least = np.partition(row, len(row) - k)[len(row) - k]
                        near = np.flatnonzero(row >= least)
                        near = near[np.argsort(-row[near].astype(object), kind="stable")[:k]] if least == -(2**63) else near[np.argsort(-row[near], kind="stable")[:k]]
                        others, row = others[near], row[near]
                    found.append((np.full(len(row), query), ids[others], row))
                columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)]
                columns.append(pa.array(np.full(len(columns[0]), ids[0]), pa.int64()))
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score", "shard"])

    return run


def top_matches(queries: DataFrame, rows: DataFrame, k: int = 5, levels: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, with equal scores by ``vec_id``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A component x
    counts as ``floor(levels * x)``, so scores are exact whole numbers. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; a query has fewer rows if fewer vectors can be
    compared. The row with the query's own id is no match. Rows with a null id, a null or
    empty vector, or a null, infinite or NaN component take no part, and vectors meet only
    those of their own length. Repeated ids count as one row each. A score beyond 64 bits is
    given as the nearest 64-bit number.
    """
    rows = rows.where("vec_id is not null").select("vec_id", "embedding")
    queries = queries.where("vec_id is not null").select("vec_id", "embedding")
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    packed = rows.mapInArrow(_pack(levels, SHARD_ROWS), _PACKED).withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(shards)))
    tiles = (
        queries.mapInArrow(_pack(levels, TILE_ROWS), _PACKED)
        .select("size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("slot"))
    )
    lists = tiles.join(packed, ["slot", "size"]).select("size", "query_ids", "queries", "ids", "vectors").mapInArrow(_best(k), "query_id long, vec_id long, score long, shard long")
    ranked = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score").cast("decimal(20,0)")).alias("below"), "vec_id", "score"))), 1, k)
    while True:
        shards = -(-shards // FAN_IN)
        merged = lists.groupBy("query_id", F.pmod(F.xxhash64("shard"), F.lit(shards)).alias("shard")).agg(ranked.alias("best"))
        if shards == 1:
            return merged.select("query_id", F.posexplode("best").alias("place", "m")).select(
                "query_id", (F.col("place") + 1).cast("int").alias("rank"), "m.vec_id", "m.score"
            )
        lists = merged.select("query_id", "shard", F.inline("best")).drop("below")

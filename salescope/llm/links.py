"""Groups of linked rows: connected components, and comparison of large groups in blocks.

Both work on tables of 64-bit node ids. No step brings a whole group, or all links,
to one task or to the driver.
"""

from __future__ import annotations

import gc
import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_SCHEMA = "node long, peer long"


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the files of shuffles that nothing refers to any more.

    It does so when the driver collects garbage, which may otherwise be long after a large
    intermediate result was last needed.
    """
    for _ in range(2):  # what the first collection frees can hold the last reference to a shuffle
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)


def forest(nodes: np.ndarray, peers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links to at most one per node: each node with the smallest node it reaches."""
    ids, codes = np.unique(np.concatenate([nodes, peers]), return_inverse=True)
    a, b = codes[: len(nodes)], codes[len(nodes) :]
    root = np.arange(len(ids))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while not np.array_equal(root, up := root[root]):
            root = up
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    moved = root != np.arange(len(ids))
    return ids[moved], ids[root[moved]]


def edge_batch(nodes: np.ndarray, peers: np.ndarray) -> pa.RecordBatch:
    """Links as an Arrow batch of ``EDGE_SCHEMA``."""
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(peers, pa.int64())], ["node", "peer"])


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node with a link; ``component`` is its smallest reachable node.

    ``links`` has the columns ``node`` and ``peer``. Alternates the large-star and
    small-star steps until nothing changes; each pass is checkpointed. Minima are
    combined before the shuffle and the joins can split a node with very many links.
    A table without links gives no rows.
    """
    edges = (
        links.where("node <> peer")
        .select(F.greatest("node", "peer").alias("node"), F.least("node", "peer").alias("peer"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "peer").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select("node", F.col("peer").alias("component")).union(
                edges.select("peer", F.col("peer").alias("component")).distinct()
            )
        seen = state
        both = edges.union(edges.select("peer", "node"))
        lowest = both.groupBy("node").agg(F.min("peer").alias("low"))
        large = (
            both.join(lowest, "node")
            .where("peer > node")
            .select(F.col("peer").alias("node"), F.least("node", "low").alias("peer"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("peer").alias("low"))
        small = large.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", F.col("low").alias("peer")), F.struct(F.col("peer").alias("node"), F.col("low").alias("peer")))).alias("e")
        )
        edges = small.select("e.*").where("node <> peer").distinct().checkpoint()


def in_blocks(rows: DataFrame, group: list[str], node: str, most: int | F.Column) -> DataFrame:
    """Deal each group of two or more rows into blocks, and pair the blocks up.

    Every row of a group comes once for each of the group's blocks, with the columns
    ``low`` and ``high`` (the pair of blocks) and ``block`` (its own). Comparing, within
    each ``group, low, high``, block ``low`` with block ``high`` meets every pair of rows
    once, while no set of rows to compare exceeds about twice ``most``.
    """
    most = most if isinstance(most, F.Column) else F.lit(most)
    sizes = rows.groupBy(*group).agg(F.count("*").alias("group_rows")).where("group_rows > 1")
    blocks = F.ceil(F.col("group_rows") / most).cast("int")
    return (
        rows.join(sizes, group)
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(node), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("group_rows", "blocks", "other")
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """From batches sorted by ``keys``, yield tables that hold whole groups, with the groups' bounds."""
    rest = None

    def bounds(table: pa.Table) -> np.ndarray:
        new = np.zeros(max(0, table.num_rows - 1), dtype=bool)
        for key in keys:
            values = table[key].to_numpy()
            new |= values[1:] != values[:-1]
        return np.concatenate([[0], np.flatnonzero(new) + 1, [table.num_rows]])

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        at = bounds(table)
        rest = table.slice(at[-2])
        if len(at) > 2:
            yield table.slice(0, at[-2]), at[:-1]
    if rest is not None:
        yield rest, np.array([0, rest.num_rows])

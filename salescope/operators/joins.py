"""Fact-to-dimension joins that stay balanced when one key holds most lines.

A plain shuffle join sends every line of a key to one reducer.  With one
product on a tenth of all lines (or, in the worst case, a third) that reducer
does the work of the whole job, and lines with a NULL key pile up the same
way.  :func:`lookup` splits such hot groups:

1. Count lines per key (map-side combined, so the hot key costs nothing).
2. A key is *hot* when it holds at least ``1 / buckets`` of all lines.  There
   can be at most ``buckets`` such keys, so the hot-key list has a proven size
   bound and is broadcast.  Each hot key gets as many salts as the number of
   ``1 / buckets`` shares of the lines it holds (rounded up, at most
   ``buckets``), so each salted piece is about one partition's worth.
3. Lines of hot keys get a salt in ``[0, salts)`` from a hash of the whole
   line, lines with a NULL key (which can never match) one in
   ``[0, buckets)``; all other lines get salt 0.  The salt is a function of
   the row, so a recomputed task after a lost executor sends every row to the
   same place again (a random salt would make the stage indeterminate and
   force Spark to redo all its consumers).
4. Dimension rows of hot keys are replicated once per salt of their key; the
   salts of all hot keys add up to less than ``2 * buckets``, so that is also
   the bound on the replicas.  Other dimension rows keep salt 0.
5. One equi-join on ``(key, salt)``.  Any salt finds its replica, so the
   result is exact whatever salt a line gets.  Identical copies of a line
   share a salt; should such copies alone fill a partition, adaptive
   execution's skew-join split still divides it.

The dimension side is never broadcast by force: its size grows with the
business, so Spark's own size check (and AQE at run time) decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DEFAULT_BUCKETS = 200
#: A task that groups or looks up a large table gets about this many lines, so its memory does not grow with the table.
LINES_PER_TASK = 1_000_000


def default_buckets(df: DataFrame) -> int:
    """Salt range: the session's shuffle partition count (or 200 if it is not a number)."""
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", str(_DEFAULT_BUCKETS))
    try:
        return max(2, int(value))
    except ValueError:
        return _DEFAULT_BUCKETS


def tasks_for(lines: DataFrame) -> int | None:
    """Tasks for a table of more than ``LINES_PER_TASK`` lines; None for a smaller one, which Spark may divide as it likes."""
    count = lines.count()
    return max(default_buckets(lines), -(-count // LINES_PER_TASK)) if count > LINES_PER_TASK else None


def hot_keys(lines: DataFrame, key: str, buckets: int) -> DataFrame:
    """Non-null keys holding at least ``1 / buckets`` of the lines (at most ``buckets`` rows).

    ``_hot_key`` is the key and ``_salts`` the number of ``1 / buckets``
    shares of the lines it holds, rounded up and at most ``buckets``.  The
    number of lines is a plain count (one row per task reaches the final
    sum), not a sum over the per-key counts, which would need its own
    shuffle by key.
    """
    counts = lines.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = lines.select(F.count(F.lit(1))).scalar()
    shares = F.ceil(F.col("_rows") * F.lit(buckets) / total)
    return counts.filter(F.col(key).isNotNull() & (F.col("_rows") * F.lit(buckets) >= total)).select(
        F.col(key).alias("_hot_key"),
        F.least(shares, F.lit(buckets)).cast("int").alias("_salts"),
    )


def lookup(
    lines: DataFrame,
    dim: DataFrame,
    key: str,
    columns: Sequence[str] = (),
    matched_key_as: str | None = None,
    buckets: int | None = None,
    counted: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Left-join ``lines`` to ``dim`` on ``key``, keeping every line exactly once.

    ``dim`` must hold each ``key`` at most once.  The result has all columns
    of ``lines`` plus the requested dimension ``columns`` (NULL when the line
    has no match) and, if ``matched_key_as`` is given, the dimension's copy of
    the key under that name: NULL for lines whose key is NULL or unknown, so
    that all unmatched lines form one group when grouped on it.  Frequent keys
    are counted in ``counted`` if ``lines`` is itself the outcome of a join, so
    that the join is not planned again for the count. ``tasks`` fixes the number of
    tasks that join (see :func:`tasks_for`).
    """
    n = buckets or default_buckets(lines)
    hot = F.broadcast(hot_keys(lines if counted is None else counted, key, n))

    line_hash = F.xxhash64(*[F.col(c) for c in lines.columns])
    salted_lines = (
        lines.join(hot, F.col(key) == F.col("_hot_key"), "left")
        .withColumn(
            "_line_salt",
            F.when(F.col(key).isNull(), F.pmod(line_hash, F.lit(n)))
            .when(F.col("_hot_key").isNotNull(), F.pmod(line_hash, F.col("_salts")))
            .otherwise(F.lit(0))
            .cast("int"),
        )
        .drop("_hot_key", "_salts")
    )
    if tasks:
        salted_lines = salted_lines.repartition(tasks, key, "_line_salt")

    wanted = [c for c in columns if c != key]
    dim_side = dim.select(F.col(key).alias("_dim_key"), *[F.col(c) for c in wanted])
    replicas = F.when(F.col("_hot_key").isNotNull(), F.sequence(F.lit(0), F.col("_salts") - 1)).otherwise(F.array(F.lit(0)))
    salted_dim = (
        dim_side.join(hot, F.col("_dim_key") == F.col("_hot_key"), "left")
        .withColumn("_dim_salt", F.explode(replicas))
        .drop("_hot_key", "_salts")
    )

    joined = salted_lines.join(
        salted_dim,
        (salted_lines[key] == salted_dim["_dim_key"]) & (salted_lines["_line_salt"] == salted_dim["_dim_salt"]),
        "left",
    )
    out = [salted_lines[c] for c in lines.columns] + [salted_dim[c] for c in wanted]
    if matched_key_as is not None:
        out.append(salted_dim["_dim_key"].alias(matched_key_as))
    return joined.select(*out)


def attach_to_keys(per_key: DataFrame, dim: DataFrame, key: str, columns: Sequence[str], matched_key_as: str) -> DataFrame:
    """Left-join rows that hold each fact ``key`` once (pre-aggregated) to ``dim``.

    No salting is needed: after aggregation every key is one row.  The
    dimension's copy of the key is returned as ``matched_key_as``.
    """
    wanted = [c for c in columns if c != key]
    dim_side = dim.select(F.col(key).alias(matched_key_as), *[F.col(c) for c in wanted])
    return per_key.join(dim_side, per_key[key] == dim_side[matched_key_as], "left")

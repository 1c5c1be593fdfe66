"""Mix sources to target weights by repeating documents a Poisson number of times."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def poisson_steps(mean: float) -> tuple[int, list[float]]:
    """The distribution function of a Poisson distribution, from the first count that can be drawn.

    Returns that count and the probabilities of at most it, at most one more, and so on,
    until they reach 1 in double precision.
    """
    if mean <= 0:
        return 0, [1.0]
    spread = 9 * math.sqrt(mean) + 20
    first = max(0, int(mean - spread))
    total, steps = 0.0, []
    for k in range(first, int(mean + spread) + 1):
        total += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        steps.append(min(total, 1.0))
    steps[-1] = 1.0
    return first, steps


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the parts alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: dict[str, float], seed: int = 0) -> DataFrame:
    """Repeat documents so that each source gets its target share of all characters.

    ``weights`` names sources and their shares; all other sources, a null one too, share the
    rest in their present proportions. A source's documents are each repeated a Poisson number
    of times whose mean brings the source to its share while the total stays the same. The
    number depends on ``doc_id`` and ``seed`` alone, so a rerun gives the same mixture and
    repeated rows are repeated alike. Returns the columns of ``docs`` and ``copy`` (from 1,
    replacing a column of that name), in random order across the whole table: rows are dealt
    to partitions and sorted within them by a hash. Null and empty texts count as one
    character. Named sources that do not occur leave their share to the others. An empty
    table gives no rows.
    """
    if any(w < 0 for w in weights.values()) or sum(weights.values()) > 1 + 1e-9:
        raise ValueError("weights must not be negative, and their sum must not exceed 1")
    docs = docs.drop("copy")
    group = F.when(F.col("source").isin(*weights), F.col("source")) if weights else F.lit(None).cast("string")
    characters = F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1))
    sizes = {r["name"]: r["n"] for r in docs.groupBy(group.alias("name")).agg(F.sum(characters).alias("n")).collect()}
    shares = {name: weights.get(name, 0.0) for name in sizes if name is not None}
    if None in sizes:
        shares[None] = max(0.0, 1 - sum(weights.values()))
    whole, total = sum(sizes.values()), sum(shares.values())
    copies = F.lit(0)
    drawn = _uniform(F.lit(seed), F.col("doc_id"))
    for name, size in sizes.items():
        first, steps = poisson_steps(shares[name] / total * whole / size if total else 1.0)
        count = F.lit(first) + F.size(F.filter(F.array(*map(F.lit, steps)), lambda p: p <= drawn))
        copies = F.when(group.isNull() if name is None else group == name, count).otherwise(copies)
    place = F.xxhash64(F.lit(seed + 1), "doc_id", "copy")
    return (
        docs.withColumn("copy", F.explode(F.sequence(F.lit(0), copies)))
        .where("copy > 0")
        .repartition(place)
        .sortWithinPartitions(place)
    )

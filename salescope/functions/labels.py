"""Banding and labelling rules used by the segment and report analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_band(age: Column | str) -> Column:
    """Age bands; a NULL age falls in the top band, as in the customer report."""
    a = _col(age)
    return (
        F.when(a < 20, "Under 20")
        .when(a.between(20, 29), "20-29")
        .when(a.between(30, 39), "30-39")
        .when(a.between(40, 49), "40-49")
        .otherwise("Above 50")
    )


def spend_segment(total_sales: Column | str, span_months: Column | str, vip_sales: int = 5000, min_months: int = 12) -> Column:
    """VIP / Regular / New from lifetime sales and the months between first and last order."""
    s, m = _col(total_sales), _col(span_months)
    return (
        F.when((m >= min_months) & (s > vip_sales), "VIP")
        .when((m >= min_months) & (s <= vip_sales), "Regular")
        .otherwise("New")
    )


def product_tier(total_sales: Column | str, mid: int = 10000, high: int = 50000) -> Column:
    """High-Performer above ``high``, Mid-Range from ``mid`` up, else Low-Performer."""
    s = _col(total_sales)
    return F.when(s > high, "High-Performer").when(s >= mid, "Mid-Range").otherwise("Low-Performer")


def cost_band_labels(bounds: Sequence[int] = (100, 500, 1000)) -> list[str]:
    """Band labels for ascending bounds ``(b0, b1, ..., bn)``, lowest band first."""
    b = list(bounds)
    labels = [f"Below {b[0]}"]
    labels += [f"{lo}-{hi}" for lo, hi in zip(b, b[1:])]
    labels.append(f"Above {b[-1]}")
    return labels


def cost_band(cost: Column | str, bounds: Sequence[int] = (100, 500, 1000)) -> Column:
    """Cost band: below the first bound, then bands closed at the top, then the rest.

    First match wins, so ``cost == b0`` falls in ``b0-b1``.  A NULL cost lands
    in the top band, which is the rule the catalogue breakdown has always used.
    """
    c = _col(cost)
    b = list(bounds)
    labels = cost_band_labels(b)
    expr = F.when(c < b[0], labels[0])
    for hi, label in zip(b[1:], labels[1:-1]):
        expr = expr.when(c <= hi, label)
    return expr.otherwise(labels[-1])


def versus_average(diff: Column | str) -> Column:
    """Label of a value against its mean: above, below, or (zero or NULL) average."""
    d = _col(diff)
    return F.when(d > 0, "Above Average").when(d < 0, "Below Average").otherwise("Average")


def versus_previous(diff: Column | str) -> Column:
    """Label of a value against its previous period: increase, decrease or no change."""
    d = _col(diff)
    return F.when(d > 0, "Increase").when(d < 0, "Decrease").otherwise("No_change")

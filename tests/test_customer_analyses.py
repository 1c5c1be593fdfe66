"""Matching of customer records, purchase paths and reorder predictions against plain versions.

All customers and orders here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from salescope.plans import jobs
from salescope.sources import load_star
from tests.conftest import data_dir

D = dt.date.fromisoformat


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long_ = sorted((a, b), key=len)
    return len(long_) - len(short) == 1 and any(long_[:i] + long_[i + 1 :] == short for i in range(len(long_)))


def persons(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    def name(first, last):
        return " ".join(unicodedata.normalize("NFC", f"{first or ''} {last or ''}".lower()).split())

    known = [(key, born, name(first, last)) for key, first, last, born in rows]
    lowest = {key: key for key, *_ in known}
    changed = True
    pairs = [(a[0], b[0]) for a, b in combinations(known, 2) if a[1] and a[1] == b[1] and a[2] and b[2] and one_edit(a[2], b[2])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    counts = Counter(lowest.values())
    return {key: (low, counts[low]) for key, low in lowest.items()}


def plain_paths(journeys: dict[int, list[set]], least: float) -> dict[tuple, int]:
    def follows(days, path):
        at = 0
        for items in days:
            at += at < len(path) and path[at] in items
        return at == len(path)

    kinds = sorted({i for days in journeys.values() for items in days for i in items})
    found, level = {}, [()]
    while level:
        longer = [(*p, k) for p in level for k in kinds]
        counts = {p: sum(follows(days, p) for days in journeys.values()) for p in longer}
        level = [p for p, n in counts.items() if n / len(journeys) >= least]
        found |= {p: counts[p] for p in level}
    return found


def area_under_curve(scores: np.ndarray, truth: np.ndarray) -> float:
    order = np.unique(scores, return_inverse=True)[1]
    counts = np.bincount(order)
    ranks = (np.cumsum(counts) - (counts - 1) / 2)[order]
    positive = truth.sum()
    return (ranks[truth].sum() - positive * (positive + 1) / 2) / (positive * (len(truth) - positive))


def test_recommendations_are_bought_nearly_as_often_as_best_sellers(spark):
    star = load_star(spark, data_dir("sf0.01"))
    found = jobs.product_recommendations(spark, data_dir("sf0.01"))
    later = star.sales.where("order_date >= '2024-10-01'").select("customer_key", "product_key").distinct()
    hits = found.join(later, ["customer_key", "product_key"]).select("customer_key").distinct().count()
    past = star.sales.where("order_date < '2024-10-01'").join(star.customers, "customer_key", "left_semi").join(star.products, "product_key", "left_semi")
    bought: dict[int, set] = {}
    for customer, product in past.select("customer_key", "product_key").distinct().collect():
        bought.setdefault(customer, set()).add(product)
    buyers = Counter(p for products in bought.values() for p in products)
    sellers = sorted(buyers, key=lambda p: (-buyers[p], p))
    after: dict[int, set] = {}
    for customer, product in later.collect():
        after.setdefault(customer, set()).add(product)
    best = sum(bool(after.get(c, set()) & set([p for p in sellers if p not in own][:10])) for c, own in bought.items())
    assert best >= 100 and hits >= 0.8 * best

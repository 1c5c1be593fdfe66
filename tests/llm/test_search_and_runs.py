"""Ranked search and periodic runs against plain Python versions, with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from salescope.llm import ranked_search
from salescope.llm.ranked_search import best_documents, column_blocks
from salescope.llm.repeated_runs import collapse_runs, run_digests, scan_lags

SCHEMA = "doc_id long, text string, term string, query string, score long, runs string"
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def documents(spark, texts):
    """A documents table with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y", 1, "z") for i, t in texts], SCHEMA)


def terms(text: str | None) -> list[bytes]:
    return [t.lower() for t in TERM.findall((text or "").encode())]


def ranking(query: str, docs: list[tuple[int, str | None]], k: int) -> list[tuple[int, int]]:
    found = [(i, terms(t)) for i, t in docs]
    count, words = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    holding = Counter(t for _, doc in found for t in set(doc))
    scored = []
    for i, doc in found:
        times = Counter(doc)
        score = sum(
            math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * times[t] // (1000 * times[t] + 8 * (25 + 75 * len(doc) * count // words)))
            for t in terms(query)
            if times[t]
        )
        if score > 0:
            scored.append((-score, i))
    return [(i, -s) for s, i in sorted(scored)[:k]]


def test_ranked_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "TERMS_PER_PASS", 2000)
    rng = random.Random(5)
    vocabulary = ["the", "The", "a", "été", "Été", "x1", "日本", "rare", *[f"w{i}" for i in range(30)]]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(1, 40)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "-- ,"), (203, docs[0][1]), (204, docs[0][1]), (205, "the " * 30000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=12))) for i in range(600)]
    items += [(700, None), (701, "."), (702, "unheard"), (703, docs[0][1]), (704, "rare " * 500)]
    queries = documents(spark, [*items, items[0], (None, "the")]).withColumnRenamed("doc_id", "item_id")
    found = best_documents(queries, documents(spark, [*docs, (None, "the")]), k=5).collect()
    for item, text in items:
        mine = sorted((r["rank"], r["doc_id"], r["score"]) for r in found if r["item_id"] == item)
        assert mine == [(n + 1, *row) for n, row in enumerate(ranking(text or "", docs, 5))]
    assert {r["item_id"] for r in found} <= {i for i, _ in items}


def test_ranked_search_without_documents_or_queries(spark):
    some, none = documents(spark, [(1, "a b")]), documents(spark, [])
    items, no_items = (t.withColumnRenamed("doc_id", "item_id") for t in (some, none))
    assert best_documents(items, none).count() == best_documents(no_items, some).count() == 0


def test_column_blocks_keep_sums_exact():
    largest = np.array([10**6] * 5 + [9 * 10**9 + 10**8] + [4 * 10**9] * 3)
    blocks = list(column_blocks(largest))
    assert [i for b in blocks for i in range(b.start, b.stop)] == list(range(len(largest)))
    assert all(b.stop - b.start == 1 or int(largest[b].sum()) * 10**6 < 2**53 for b in blocks)


def test_scores_beyond_double_precision_are_exact():
    tile = ranked_search.QueryTile(np.array([0, 0, 1]), np.array([3, 7, 7]), np.array([10**12 + 1, 5, 7]))
    scores = tile.scores(2, np.array([0, 0, 1]), np.array([3, 7, 7]), np.array([999_999, 3, 4]))
    assert scores.tolist() == [[(10**12 + 1) * 999_999 + 15, 20], [21, 28]]


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            run = words[at : end + period]
            if end > at and len(run) >= max(6, 4 * period) and not any(run[d:] == run[:-d] for d in range(1, period)):
                found.append((at, len(run), period))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_and_collapsed_text_equal_a_plain_search(spark):
    rng = random.Random(2)
    texts = {0: None, 1: "", 2: " \t\n", 3: "a a a a a", 4: "a a a a a a", 5: " b\x0bb  b b b b\x1cb ", 6: "x y " * 20000, 7: "x y " * 20000}
    for i in range(10, 150):
        words = [rng.choice("abé") for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(words))
            words[at:at] = [rng.choice("abcd") for _ in range(rng.randint(1, 5))] * rng.randint(3, 6)
        texts[i] = " ".join(words)
    rows = {r["doc_id"]: r for r in collapse_runs(documents(spark, [*texts.items(), (None, "a " * 6)])).collect()}
    assert rows.pop(None)["collapsed"] == "a"
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        words = (text or "").encode().split()
        runs = plain_runs(words) if i not in (6, 7) else [(0, 40000, 2)]
        assert [tuple(r) for r in rows[i]["runs"]] == runs
        dropped = {j for start, length, period in runs for j in range(start + period, start + length)}
        assert rows[i]["collapsed"].encode() == b" ".join(w for j, w in enumerate(words) if j not in dropped)


def test_run_digests_name_the_run_with_the_most_repetitions(spark):
    text = "q " * 6 + "a b " * 7 + "c " + "e f " * 7  # 6, 7 and 7 repetitions
    rows = {r["doc_id"]: r for r in run_digests(documents(spark, [(1, text), (2, "one")])).collect()}
    assert tuple(rows[1])[1:6] == (3, 6, 14, 2, 7000)
    assert rows[1]["runs_sha256"] == hashlib.sha256(b"0,6,1\n6,14,2\n21,14,2\n").hexdigest()
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert rows[2]["collapsed_sha256"] == hashlib.sha256(b"one").hexdigest()
    assert run_digests(documents(spark, [])).count() == 0


@pytest.mark.parametrize("words", [np.zeros(200_000, np.int64), np.tile(np.arange(5000), 8)])
def test_long_periodic_texts_take_few_steps(words):
    assert len(scan_lags(words)) == 1

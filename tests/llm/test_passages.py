"""Removal of repeated passages against a plain search. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from salescope.llm import passages
from salescope.llm.passages import WINDOW, merge_runs, removal_digests, remove_repeats

SCHEMA = "doc_id long, text string, row long, place string, segment long, data string"


def documents(spark, texts):
    """A documents table with columns whose names the operator uses inside."""
    return spark.createDataFrame([(i, t, 1, "x", 2, "y") for i, t in texts], SCHEMA)


def without_repeats(texts: list[tuple[int, str | None]]) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    data = [(i, (t or "").encode()) for i, t in texts]
    times = Counter(d[s : s + WINDOW] for _, d in data for s in range(len(d) - WINDOW + 1))
    result = {}
    for i, d in data:
        gone = [False] * len(d)
        for s in range(len(d) - WINDOW + 1):
            if times[d[s : s + WINDOW]] > 1:
                gone[s : s + WINDOW] = [True] * WINDOW
        starts = [s for s, g in enumerate(gone) if g and not (s and gone[s - 1])]
        ends = [s + 1 for s, g in enumerate(gone) if g and not (s + 1 < len(d) and gone[s + 1])]
        result[i] = bytes(b for b, g in zip(d, gone) if not g), [(s, e - s) for s, e in zip(starts, ends)]
    return result


def shared_texts(seed: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)

    def prose(words: int) -> str:
        return " ".join(rng.choice(["alpha", "béta", "日本", "the", "of"]) + str(rng.randrange(50)) for _ in range(words))

    pool, texts = [prose(rng.randint(25, 70)) for _ in range(10)], []
    for _ in range(150):
        text = prose(rng.randint(0, 80))
        for _ in range(rng.randint(0, 3)):
            part, at = rng.choice(pool), rng.randint(0, len(text))
            begin = rng.randrange(len(part))
            text = text[:at] + part[begin : begin + rng.choice([150, 199, 200, 201, 400])] + text[at:]
        texts.append(text)
    texts += [t[: len(t) // 2] + "#" + t[len(t) // 2 + 1 :] for t in texts[:40]]
    texts += [None, "", "a" * 700, "ab" * 200, "b" * 199, "c" * 200, "d" * 201, *["é" * 100] * 2]
    return list(enumerate(texts))


@pytest.mark.parametrize(("common", "slot"), [(5000, 50_000), (2, 40)])
def test_every_repeated_window_is_removed_and_nothing_else(spark, monkeypatch, common, slot):
    monkeypatch.setattr(passages, "COMMON", common)
    monkeypatch.setattr(passages, "SLOT_SEGMENTS", slot)
    texts = shared_texts(common)
    found = {r["doc_id"]: (bytes(r["kept"]), [tuple(s) for s in r["removed"]]) for r in remove_repeats(documents(spark, texts)).collect()}
    assert found == without_repeats(texts)


def test_long_texts_are_searched_across_the_pieces_they_are_read_in(spark):
    rng = random.Random(1)
    text = "".join(rng.choices("abcdefghij ", k=3 * passages._PIECE_BYTES))
    at = passages._PIECE_BYTES - 150
    rows = remove_repeats(documents(spark, [(1, text), (2, text[at : at + 250])])).collect()
    assert {r["doc_id"]: [tuple(s) for s in r["removed"]] for r in rows} == {1: [(at, 250)], 2: [(0, 250)]}


def test_equal_rows_are_copies_of_each_other(spark):
    rng = random.Random(4)
    text, other = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(2))
    rows = removal_digests(documents(spark, [(1, text), (1, text), (None, other), (3, other + "!")])).collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(1, 300, 300, 1, empty), (1, 300, 300, 1, empty), (None, 300, 300, 1, empty), (3, 301, 300, 1, hashlib.sha256(b"!").hexdigest())], key=str
    )
    assert remove_repeats(documents(spark, [])).count() == 0


def test_loser_tree_merges_sorted_runs_with_their_common_prefixes():
    rng = random.Random(6)
    for count in (1, 2, 3, 8, 13):
        runs = [sorted("".join(rng.choices("ab", k=rng.randint(0, 9))).encode() for _ in range(rng.randint(0, 30))) for _ in range(count)]

        def coded(run):
            before = b""
            for text in run:
                yield passages.common_length(before, text, 0), text, None
                before = text

        merged = list(merge_runs([coded(run) for run in runs]))
        assert [text for _, text, _ in merged] == sorted(text for run in runs for text in run)
        assert [(n, t) for n, t, _ in merged] == [(n, t) for n, t, _ in coded([t for _, t, _ in merged])]

"""Periodic runs of words, such as a sentence that a crawler or a model repeats over and over.

A run is a stretch of words that repeats itself at least four times. Each of its words
therefore occurs at least four times in it, so a word that is rarer within a segment of
text cannot be in a run and splits the segment. Splitting goes on until no segment holds
a rare word; only the few segments left are compared with themselves at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.words import split_words, text_blocks

LEAST_REPEATS = 4
LEAST_WORDS = 6
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def frequent_segments(codes: np.ndarray, places: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of ``codes`` in which every word occurs at least four times, as begin and end.

    ``places`` numbers the words; a gap in the numbers separates two texts.
    """
    index = np.arange(len(codes))
    while True:
        segment = np.concatenate([[0], np.cumsum(np.diff(places[index]) != 1)]) if len(index) else index
        sizes = np.bincount(segment)
        _, word, counts = np.unique(segment * (codes.max(initial=0) + 1) + codes[index], return_inverse=True, return_counts=True)
        frequent = (counts[word] >= LEAST_REPEATS) & (sizes[segment] >= LEAST_WORDS)
        if frequent.all():
            starts = np.flatnonzero(np.diff(segment, prepend=-1))
            return [(int(index[s]), int(index[s]) + int(n)) for s, n in zip(starts, sizes)]
        index = index[frequent]


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of ``a`` and ``b`` are equal."""
    done, step = 0, 32
    while done < len(b):
        differs = np.flatnonzero(a[done : done + step][: len(b) - done] != b[done : done + step])
        if len(differs):
            return done + int(differs[0])
        done, step = done + step, step * 4
    return len(b)


def scan_lags(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs in ``words`` as start, length and smallest period, by period.

    A run of period p holds three neighbouring multiples of p, so for each lag only every
    p-th word is looked at, and n words take about n log n steps. Stretches that an earlier
    run with a divisor of p explains are passed over.
    """
    n, found = len(words), []
    reach, base = np.zeros(n, np.int64), np.zeros(n, np.int64)  # end and period of a run over each word
    for period in range(1, n // LEAST_REPEATS + 1):
        marks = words[::period]
        same = marks[1:] == marks[:-1]
        anchors = np.flatnonzero(same[1:] & same[:-1]) * period
        i = 0
        while i < len(anchors):
            at = int(anchors[i])
            if base[at] and period % base[at] == 0 and at + 2 * period < reach[at]:
                i = int(np.searchsorted(anchors, reach[at] - 2 * period))
                continue
            right = at + _equal_ahead(words[at:], words[at + period :])
            left = at - _equal_ahead(words[period : at + period][::-1], words[:at][::-1])
            i = max(i + 1, int(np.searchsorted(anchors, right)))
            end = right + period
            if end - left < max(LEAST_WORDS, LEAST_REPEATS * period):
                continue
            if any(period % d == 0 and np.array_equal(words[left : left + period], words[left + d : left + d + period]) for d in range(1, period // 2 + 1)):
                continue
            found.append((left, end - left, period))
            free = reach[left:end] == 0
            reach[left:end][free], base[left:end][free] = end, period
    return found


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_blocks(batch.column(1)):
            words, bounds = split_words(texts)
            codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            text = np.repeat(np.arange(len(texts)), np.diff(bounds))
            keep = np.ones(len(words), dtype=bool)
            runs: list[list[dict]] = [[] for _ in range(len(texts))]
            for begin, end in frequent_segments(codes, np.arange(len(words)) + text):
                for start, length, period in scan_lags(codes[begin:end]):
                    runs[text[begin]].append({"start": begin + start - int(bounds[text[begin]]), "length": length, "period": period})
                    keep[begin + start + period : begin + start + length] = False
            kept = np.concatenate([[0], np.cumsum(keep)])[bounds]
            lists = pa.LargeListArray.from_arrays(pa.array(kept, pa.int64()), words.filter(pa.array(keep)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(at, len(texts)),
                    pa.array([sorted(r, key=lambda run: (run["start"], run["period"])) for r in runs], pa.list_(_RUN)),
                    pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string()),
                ],
                ["doc_id", "runs", "collapsed"],
            )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document, and its text with every run cut down to one period.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and each row gives one
    row. ``runs`` lists start (word number from 0), length in words and smallest period of
    every stretch that repeats at least four times, has at least six words and cannot be
    made longer, by start, then period. ``collapsed`` joins the words that no run holds
    after its first period with single spaces. Words are runs of bytes other than ASCII
    white space. A null or empty text has no runs and the empty text.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _collapse, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the run with the most repetitions, and digests of all runs and of the collapsed text.

    Repetitions are compared as exact fractions; of equal ones the first run counts, by
    start, then period. Without runs its four columns are null.
    """
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    most = F.aggregate("runs", none, lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best))
    line = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    return collapse_runs(docs).withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", line), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

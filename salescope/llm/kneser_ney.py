"""Quality of documents by their perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model of words and word pairs, and its
tables grow with the trusted text. The log probability of a text is a sum of one value for
each of its words and pairs: a word's value holds its own probability and what is left for
unseen words after it, and a pair's value what it adds to those of its words. So a text is
scored by joining its counted words and pairs with the values. Both sides of this join are
packed by hash range, where even the most common word has one entry for each text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.links import release_shuffles
from salescope.llm.text_hashes import mix, word_blocks
from salescope.plans.outputs import set_aside

#: Share of trusted documents of a language that each of its thresholds keeps.
KEPT_SHARE = 0.995
#: One in so many trusted documents sets thresholds instead of training the model.
HELD_OUT = 5
#: Word pairs are counted and valued in parts, one after another, to keep shuffle files small:
#: one for so many characters of trusted text, and at most so many.
PART_CHARACTERS = 1 << 23
MOST_PARTS = 3
#: Documents are scored in parts for the same reason: one for so many word pairs of the model, and at most so many.
PART_PAIRS = 1 << 18
MOST_SCORED_PARTS = 10
#: Values of the model that one hash range holds, and the least number of ranges.
RANGE_VALUES = 1 << 20
LEAST_RANGES = 64
#: Stands before the first and after the last word of a text.
EDGE = np.uint64(0x2127599BF4325C37)
#: Scripts written without spaces, whose characters count as words.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"

_PACKED = "range int, block long, grams binary, places binary, weights binary, doc_id array<long>, lang array<string>, n_words array<long>, repeated array<double>"
_SCHEMA = pa.schema(
    [("range", pa.int32()), ("block", pa.int64()), ("grams", pa.binary()), ("places", pa.binary()), ("weights", pa.binary())]
    + [("doc_id", pa.list_(pa.int64())), ("lang", pa.list_(pa.string())), ("n_words", pa.list_(pa.int64())), ("repeated", pa.list_(pa.float64()))]
)


def _sequences(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Index of a block's first text, all words with an edge after each text, the word before each, and words per text."""
    for at, words, counts, _ in word_blocks(pc.replace_substring_regex(texts, UNSPACED, r" \1 "), exact_case=True):
        words = np.insert(words, np.cumsum(counts), EDGE)
        yield at, words, np.concatenate([[EDGE], words[:-1]]), counts


def _pair(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + words)


def _pair_counts(part: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the word pairs whose hash falls into one of ``parts`` parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, before, counts in _sequences(batch.column(0)):
                pairs = _pair(before, words)
                own = np.repeat(counts > 0, counts + 1) & (pairs % np.uint64(parts) == part)
                words, before = words[own], before[own]
                _, first, n = np.unique(pairs[own], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (before[first], words[first], n)], ["before", "word", "n"])

    return run


def _discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts for n-grams seen once, twice and more often."""
    n1, n2, n3, n4 = counts.agg(*(F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4))).first()
    if not n1 or not n2 or not n3:
        return [0.5, 0.75, 0.9]
    y = n1 / (n1 + 2 * n2)
    return [min(k, max(0.1, k - (k + 1) * y * more / less)) for k, less, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


def _discount(discounts: list[float]) -> Column:
    once, twice, more = discounts
    return F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)


def known_words(pairs: DataFrame, discount: Column) -> tuple[DataFrame, Callable[[], None], float]:
    """Each word with its probability ``p`` after an unseen context, and as a context its ``total`` and what is left, ``back``.

    ``pairs`` has ``before``, ``word`` and ``n``. A word's probability after an unseen
    context follows from how many different words it was seen after. Also returns what deletes
    the table, and an unseen word's probability.
    """
    words, delete_words = set_aside(pairs.groupBy("word").agg(F.count("*").alias("n")))
    discounted = words.withColumn("discount", _discount(_discounts(words)))
    total, left, size = discounted.agg(F.sum("n"), F.sum("discount"), F.count("*")).first()
    unseen = left / total / (size + 1) if total else 1.0
    contexts = pairs.groupBy(F.col("before").alias("word")).agg(F.sum("n").alias("total"), (F.sum(discount) / F.sum("n")).alias("back"))
    known = discounted.select("word", ((F.col("n") - F.col("discount")) / F.lit(total or 1) + unseen).alias("p"))
    known, delete_known = set_aside(known.join(contexts, "word"))
    delete_words()
    return known, delete_known, unseen


def pair_values(pairs: DataFrame, known: DataFrame, discount: Column) -> DataFrame:
    """What each word pair adds to the log probabilities of its words, as ``before``, ``word`` and ``value``."""
    likely = pairs.join(known.select(F.col("word").alias("before"), "total", "back"), "before").join(known.select("word", "p"), "word")
    backed = F.col("back") * F.col("p")
    return likely.select("before", "word", F.log(((F.col("n") - discount) / F.col("total") + backed) / backed).alias("value"))


def _by_range(grams: np.ndarray, ranges: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that puts the n-grams of each hash range together, and where each range begins and ends."""
    number = ((grams >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    order = np.argsort(number.astype(np.uint16) if ranges < 1 << 16 else number, kind="stable")
    number = number[order]
    bounds = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1], [True]])) if len(number) else np.zeros(1, np.int64)
    return order, [(int(number[lo]), lo, hi) for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _packed_values(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        words = table["word"].to_numpy().view(np.uint64)
        before = table["before"].fill_null(0).to_numpy().view(np.uint64)
        grams = np.where(table["before"].is_null().to_numpy(), words, _pair(before, words))
        values = table["value"].to_numpy().astype(np.float32)
        order, parts = _by_range(grams, ranges)
        grams, values = grams[order], values[order]
        rows = [{"range": r, "grams": grams[lo:hi].tobytes(), "weights": values[lo:hi].tobytes()} for r, lo, hi in parts]
        return pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= RANGE_VALUES:
                yield pack(held)
                held, size = [], 0
        if size:
            yield pack(held)

    return run


def _counted(grams: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each n-gram of each text once, with its text's place and how often it occurs there."""
    own = grams + places * EDGE
    order = np.argsort(own)
    own = own[order]
    first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
    return grams[order[first]], places[order[first]], np.diff(np.append(first, len(own)))


def _packed_texts(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, words, before, counts in _sequences(batch.column(2)):
                places = np.repeat(np.arange(len(counts), dtype=np.uint32), counts + 1)
                singles, pairs = _counted(words, places), _counted(_pair(before, words), places)
                repeated = 1 - np.bincount(pairs[1], minlength=len(counts)) / (counts + 1)
                grams, places, n = (np.concatenate(x) for x in zip(singles, pairs))
                order, parts = _by_range(grams, ranges)
                grams, places, n = grams[order], places[order], n[order].astype(np.uint32)
                rows = [
                    {"range": r, "block": block, "grams": grams[lo:hi].tobytes(), "places": places[lo:hi].tobytes(), "weights": n[lo:hi].tobytes()}
                    for r, lo, hi in parts
                ]
                part = batch.slice(at, len(counts))
                about = {"doc_id": part.column(0).to_pylist(), "lang": part.column(1).to_pylist(), "n_words": counts.tolist(), "repeated": repeated.tolist()}
                yield pa.RecordBatch.from_pylist([*rows, {"range": block % ranges, "block": block} | about], schema=_SCHEMA)
                block += 1

    return run


def _range_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the values of each text's n-grams in a range; a range's values come before its texts."""
    current, held, grams, values = None, [], None, None
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["range"] != current:
                current, held, grams = row["range"], [], None
            if row["block"] is None:
                held.append((np.frombuffer(row["grams"], np.uint64), np.frombuffer(row["weights"], np.float32)))
                continue
            if row["grams"] is None:
                rows.append(row)
                continue
            if grams is None:
                grams = np.concatenate([g for g, _ in held] or [np.zeros(0, np.uint64)])
                order = np.argsort(grams)
                grams = np.append(grams[order], EDGE)
                values = np.append(np.concatenate([v for _, v in held] or [np.zeros(0, np.float32)])[order], np.float32(0))
                held = []
            own = np.frombuffer(row["grams"], np.uint64)
            at = np.minimum(np.searchsorted(grams[:-1], own), len(grams) - 1)
            found = np.where(grams[at] == own, values[at], 0) * np.frombuffer(row["weights"], np.uint32)
            sums = np.bincount(np.frombuffer(row["places"], np.uint32), found)
            rows.append({"block": row["block"], "weights": sums.tobytes()})
        yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)


def _perplexities(unseen: float) -> Callable[[pa.Table], pa.Table]:
    def run(block: pa.Table) -> pa.Table:
        about = next(row for row in block.select(["doc_id", "lang", "n_words", "repeated"]).to_pylist() if row["doc_id"] is not None)
        n = np.array(about["n_words"])
        total = (n + 1) * unseen
        for sums in block["weights"]:
            if sums.is_valid:
                found = np.frombuffer(sums.as_py(), np.float64)
                total[: len(found)] += found
        perplexity = np.exp(-np.round(total / (n + 1), 9))
        return pa.table(
            {
                "doc_id": pa.array(about["doc_id"], pa.int64()),
                "lang": pa.array(about["lang"], pa.string()),
                "perplexity": pa.array(perplexity, mask=n == 0),
                "repeated": pa.array(about["repeated"], pa.float64(), mask=n == 0),
            }
        )

    return run


def _model(texts: DataFrame) -> tuple[DataFrame, int, int, float]:
    """Packed values of the words and pairs of ``texts``, their ranges, the number of pairs, and an unseen word's log probability.

    At any time, the disk holds each pair once, as a count or as a value, and the shuffle files of one part.
    """
    spark = texts.sparkSession
    texts, delete_texts = set_aside(texts)
    parts = min(MOST_PARTS, 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARACTERS)
    release_shuffles(spark)
    counted, size = [], 0
    for part in range(parts):
        pairs = texts.mapInArrow(_pair_counts(part, parts), "before long, word long, n long").groupBy("before", "word").agg(F.sum("n").alias("n"))
        counted.append(set_aside(pairs))
        size += counted[-1][0].count()
        del pairs
        release_shuffles(spark)
    delete_texts()
    ranges = max(LEAST_RANGES, 2 * size // RANGE_VALUES)
    pairs = reduce(DataFrame.unionByName, [pairs for pairs, _ in counted])
    discount = _discount(_discounts(pairs))
    known, delete_known, unseen = known_words(pairs, discount)
    release_shuffles(spark)
    single = known.select(F.lit(None).cast("long").alias("before"), "word", (F.log(F.col("p") / unseen) + F.log("back")).alias("value"))
    values = single.mapInArrow(_packed_values(ranges), _PACKED).checkpoint()
    for pairs, delete_pairs in counted:
        values = values.unionByName(pair_values(pairs, known, discount).mapInArrow(_packed_values(ranges), _PACKED).checkpoint())
        delete_pairs()
        release_shuffles(spark)
    delete_known()
    return values, ranges, size, float(np.log(unseen))


def _scores(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Perplexity per word of each document under a model of ``texts``, and its share of repeated word pairs."""
    values, ranges, size, unseen = _model(texts)
    parts = min(MOST_SCORED_PARTS, 1 + size // PART_PAIRS)
    scores = None
    for part in range(parts):
        own = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == part).select("doc_id", "lang", "text")
        joined = values.unionByName(own.mapInArrow(_packed_texts(ranges), _PACKED)).repartition("range")
        sums = joined.sortWithinPartitions("range", F.col("block").asc_nulls_first()).mapInArrow(_range_sums, _PACKED)
        done = sums.groupBy("block").applyInArrow(_perplexities(unseen), "doc_id long, lang string, perplexity double, repeated double").checkpoint()
        scores = done if scores is None else scores.unionByName(done)
        del joined, sums
        release_shuffles(docs.sparkSession)
    return scores


def judge_quality(docs: DataFrame, labels: DataFrame, kept_share: float = KEPT_SHARE) -> DataFrame:
    """Keep documents whose perplexity and repetition are usual among trusted documents of their language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``labels`` has ``doc_id``, ``quality`` and
    ``toxic``, and trusts documents of quality 1 that are not toxic. Most of these train the model, and
    the others, new to it, set the thresholds. Other columns are ignored. Returns one row per
    input row: ``doc_id``, ``lang``, ``perplexity`` per word of the whole text, ``threshold``,
    ``repeated`` (share of word pairs that the text had before), ``most_repeated`` (its
    threshold) and ``kept``. A language without trusted documents, or a null one, has the
    thresholds of all of them. A text that is null or has no words has a null perplexity
    and is not kept. Repeated rows are judged alike. Without any trusted text nothing can be
    judged, and every text is kept with null thresholds.
    """
    trusted = labels.where((F.col("quality") == 1) & ~F.coalesce(F.col("toxic") == 1, F.lit(False))).select("doc_id").distinct()
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    scores = _scores(docs, docs.join(trusted.where(~held_out), "doc_id", "left_semi").select("text"))
    usual = [F.percentile_approx(c, F.lit(kept_share), F.lit(10000)) for c in ("perplexity", "repeated")]
    known = scores.join(trusted.where(held_out), "doc_id", "left_semi")
    by_lang = known.where("lang is not null").groupBy("lang").agg(usual[0].alias("own"), usual[1].alias("own_repeated"))
    overall = known.agg(*usual).first()
    threshold, most = (F.coalesce(c, F.lit(x).cast("double")) for c, x in zip(("own", "own_repeated"), overall))
    fits = F.coalesce((F.col("perplexity") <= threshold) & (F.col("repeated") <= most), F.lit(True))
    return scores.join(by_lang, "lang", "left").select(
        "doc_id",
        "lang",
        "perplexity",
        threshold.alias("threshold"),
        "repeated",
        most.alias("most_repeated"),
        (F.col("perplexity").isNotNull() & fits).alias("kept"),
    )

"""Exact ranked keyword search: the best documents for each of a set of queries.

Terms that many documents hold count less, and so do long documents. All weights are whole
numbers. The queries' terms are the columns of one matrix and of the documents' matrix;
tiles of both are multiplied in double precision, over so few terms at a time that no sum
reaches 2**53, which keeps every score exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.words import split_words, text_blocks

#: Query terms that are sent to the tasks at once; more queries take further passes over the documents.
TERMS_PER_PASS = 200_000
TILE_QUERIES = 256
TILE_DOCS = 512
TILE_TERMS = 2048
#: No term adds more than this times its weight to a score.
_MOST_IMPACT = 10**6

#: Digits, letters (A-Z as a-z) and all bytes of non-ASCII characters; everything else separates terms.
TERM_BYTES = np.full(256, 32, np.uint8)
for _kept in (np.arange(48, 58), np.arange(97, 123), np.arange(128, 256)):
    TERM_BYTES[_kept] = _kept
TERM_BYTES[65:91] = np.arange(97, 123)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each term; under the null term, documents with terms and all their terms."""
    for batch in batches:
        for _, texts in text_blocks(batch.column(0)):
            words, bounds = split_words(texts, TERM_BYTES)
            coded = words.dictionary_encode()
            sizes = np.diff(bounds)
            size = max(1, len(coded.dictionary))
            once = np.unique(np.repeat(np.arange(len(texts)), sizes) * size + coded.indices.to_numpy())
            held = np.bincount(once % size, minlength=len(coded.dictionary))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([coded.dictionary.cast(pa.string()), pa.nulls(1, pa.string())]),
                    pa.array(np.append(held, np.count_nonzero(sizes)), pa.int64()),
                    pa.array(np.append(np.zeros_like(held), sizes.sum()), pa.int64()),
                ],
                ["term", "documents", "words"],
            )


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each query's distinct terms and how often it has them."""
    for batch in batches:
        for at, texts in text_blocks(batch.column(1)):
            words, bounds = split_words(texts, TERM_BYTES)
            coded = words.dictionary_encode()
            size = max(1, len(coded.dictionary))
            pairs, counts = np.unique(np.repeat(np.arange(len(texts)), np.diff(bounds)) * size + coded.indices.to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at + pairs // size)), coded.dictionary.take(pa.array(pairs % size)).cast(pa.string()), pa.array(counts, pa.int64())],
                ["query", "term", "uses"],
            )


def column_blocks(largest: np.ndarray) -> Iterator[slice]:
    """Cut columns of weights, given by their largest values, into blocks whose scores stay below 2**53.

    A single column beyond that is a block of its own.
    """
    at = 0
    while at < len(largest):
        sums = np.cumsum(largest[at : at + TILE_TERMS].astype(np.float64)) * _MOST_IMPACT
        to = at + max(1, int(np.searchsorted(sums, 2.0**53)))
        yield slice(at, to)
        at = to


def _dense(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    matrix = np.zeros(shape)
    matrix[rows, columns] = values
    return matrix


class QueryTile:
    """Up to ``TILE_QUERIES`` queries and, as columns, just the terms that they hold."""

    def __init__(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        self.count = int(rows.max()) + 1
        self.terms, columns = np.unique(terms, return_inverse=True)
        largest = np.zeros(len(self.terms), np.int64)
        np.maximum.at(largest, columns, weights)
        order = np.argsort(columns, kind="stable")
        rows, columns, weights = rows[order], columns[order], weights[order]
        self.blocks = []
        for block in column_blocks(largest):
            own = slice(*np.searchsorted(columns, [block.start, block.stop]))
            exact = largest[block].astype(np.float64).sum() * _MOST_IMPACT < 2.0**53
            self.blocks.append((block, rows[own], columns[own] - block.start, weights[own], exact))

    def scores(self, docs: int, doc: np.ndarray, term: np.ndarray, impact: np.ndarray) -> np.ndarray:
        """Score of every query and document, from the impacts of terms in documents."""
        column = np.searchsorted(self.terms, term)
        own = column < len(self.terms)
        own[own] = self.terms[column[own]] == term[own]
        doc, column, impact = doc[own], column[own], impact[own]
        total = np.zeros((self.count, docs), np.int64)
        for block, rows, columns, weights, exact in self.blocks:
            here = (column >= block.start) & (column < block.stop)
            width = block.stop - block.start
            if exact:
                impacts = _dense(column[here] - block.start, doc[here], impact[here], (width, docs))
                total += (_dense(rows, columns, weights, (self.count, width)) @ impacts).astype(np.int64)
            else:
                total[np.ix_(rows, doc[here])] += weights[:, None] * impact[here]
        return total


def _best(queries: pa.Table, documents: int, words: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``k`` best documents of a partition for each query."""
    vocabulary = queries["term"].combine_chunks().dictionary_encode()
    terms, used = vocabulary.dictionary, vocabulary.indices.to_numpy()
    names, row = np.unique(queries["query"].to_numpy(), return_inverse=True)
    weights = queries["weight"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [(low, QueryTile(row[own] - low, used[own], weights[own])) for low in range(0, len(names), TILE_QUERIES) if len(own := np.flatnonzero(row // TILE_QUERIES == low // TILE_QUERIES))]
        best = np.zeros((3, 0), np.int64)  # query, document and score, in order of rank
        least = np.ones(len(names), np.int64)  # lower scores no longer matter
        for batch in batches:
            for at, texts in text_blocks(batch.column(1), TILE_DOCS):
                ids = batch.column(0).slice(at, len(texts)).to_numpy()
                found, bounds = split_words(texts, TERM_BYTES)
                coded = found.dictionary_encode()
                known = pc.index_in(coded.dictionary.cast(terms.type), terms).fill_null(-1).to_numpy()
                code = known[coded.indices.to_numpy()].astype(np.int64)
                sizes = np.diff(bounds)
                pairs, times = np.unique((np.repeat(np.arange(len(texts)), sizes) * len(terms) + code)[code >= 0], return_counts=True)
                doc, term = pairs // len(terms), pairs % len(terms)
                length = np.array([25 + 75 * n * documents // words for n in sizes.tolist()], np.int64)
                impact = 10**9 * times // (1000 * times + 8 * length[doc])
                fresh = [best]
                for low, tile in tiles:
                    scores = tile.scores(len(ids), doc, term, impact)
                    query, place = np.nonzero(scores >= least[low : low + tile.count, None])
                    fresh.append(np.stack([low + query, ids[place], scores[query, place]]))
                best = np.concatenate(fresh, axis=1)
                best = best[:, np.lexsort((best[1], -best[2], best[0]))]
                rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
                best, rank = best[:, rank < k], rank[rank < k]
                last = best[:, rank == k - 1]
                least[last[0]] = last[2]
        yield pa.RecordBatch.from_arrays([pa.array(names[best[0]]), pa.array(best[1]), pa.array(best[2])], ["query", "doc_id", "score"])

    return run


def best_documents(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item, equal scores by ``doc_id``.

    ``items`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` and ``text``; other columns
    are ignored. Terms are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
    A term in ``df`` of N documents weighs ``floor(1000 * ln((2N + 2) / (2 df + 1)))``; tf
    occurrences in a document of n terms are worth ``10**9 tf div (1000 tf + 8 m)``, where m is
    25 plus 75 times n over the mean length. An item's repeated terms count each time.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``. Null and empty texts have no
    terms: such documents are not counted, and such items match nothing. Rows without an id take
    no part. Repeated documents each count. Equal item rows count once; rows with the same id
    and different texts are searched as one text, one after the other.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = items.where("item_id is not null").select("item_id", "text").distinct()
    uses = items.mapInArrow(_query_terms, "query long, term string, uses long").groupBy("query", "term").agg(F.sum("uses").alias("uses"))
    counts = docs.select("text").mapInArrow(_document_counts, "term string, documents long, words long").groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    asked = uses.select(F.explode(F.array("term", F.lit(None))).alias("asked")).distinct()
    held = counts.join(asked, F.col("term").eqNullSafe(F.col("asked")), "left_semi").checkpoint()
    total = held.where("term is null").first()
    schema = "query long, doc_id long, score long"
    documents, words = (total["documents"], total["words"]) if total else (0, 0)
    ratio = (2.0 * documents + 2) / (2 * F.coalesce("documents", F.lit(0)) + 1)
    weighed = uses.join(held, "term").select("query", "term", (F.col("uses") * F.floor(1000 * F.log(ratio))).alias("weight"))
    passes = max(1, -(-weighed.count() // TERMS_PER_PASS))
    found = docs.sparkSession.createDataFrame([], schema)
    for number in range(passes if words else 0):
        queries = weighed.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == number).toArrow()
        if queries.num_rows:
            found = found.union(docs.mapInArrow(_best(queries, documents, words, k), schema))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(F.col("query").alias("item_id"), "rank", "doc_id", "score")

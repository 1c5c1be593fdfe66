"""Language of texts, from what they say and from where they come.

Character n-grams give each language's likelihood of a text. Bayes' rule combines it with
the declared markup language, and with a prior for the host that is smoothed towards its
address suffix, which is smoothed towards the whole collection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.characters import BITS, gram_blocks

ORDER = 3
#: A language is learned if the texts that declare it have at least so many characters.
LEAST_CHARACTERS = 2000
#: Characters of text that weigh as much as one independent observation.
CHARACTERS_PER_OBSERVATION = 8
#: Characters that a language's own n-grams need to outweigh those of all languages.
TEXT_PRIOR_WEIGHT = 1000.0
#: Texts that a group's prior needs to outweigh the prior above it.
PRIOR_WEIGHT = 20.0
#: Counts or values that a task handles at once.
_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class TextModel:
    """For each n-gram, the languages that have it and what it adds to their log likelihood.

    The entries of n-gram ``g`` are at ``starts[g]`` to ``starts[g + 1]``. ``base`` is what
    any known n-gram adds to each language. Log likelihoods are relative to the mean of all languages.
    """

    starts: np.ndarray
    language: np.ndarray
    gain: np.ndarray
    base: np.ndarray

    def scores(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log likelihood of each text of a block in each language."""
        size = len(self.base)
        total = np.zeros(len(counts) * size)
        texts = np.repeat(np.arange(len(counts)), counts)
        step = max(1, _AT_ONCE // size)
        known = np.zeros(len(counts))
        for at in range(0, len(grams), step):
            part, text = grams[at : at + step], texts[at : at + step]
            first, n = self.starts[part], self.starts[part + 1] - self.starts[part]
            known += np.bincount(text[n > 0], minlength=len(counts))
            entries = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            low = text[0]
            found = np.bincount(np.repeat((text - low) * size, n) + self.language[entries], self.gain[entries])
            total[low * size : low * size + len(found)] += found
        return total.reshape(-1, size) + known[:, None] * self.base


def _likelihoods(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for at, grams, counts in gram_blocks(batch.column(0), ORDER):
                sums = model.scores(grams, counts) / CHARACTERS_PER_OBSERVATION
                scores = pa.FixedSizeListArray.from_arrays(pa.array(sums.ravel()), len(model.base)).cast(pa.list_(pa.float64()))
                part = batch.slice(at, len(counts))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], scores, pa.array(counts)], [*part.schema.names[1:], "likelihood", "n_chars"])

    return run


def _language_counts(languages: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """n-gram counts of each declared language in a partition."""
    known = pa.array(languages, pa.string())

    def summed(places: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found, where = np.unique(np.concatenate(places), return_inverse=True)
        return found, np.bincount(where, np.concatenate(counts)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, counts, held, limit = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0, _AT_ONCE
        for batch in batches:
            numbers = pc.index_in(batch.column(1), known)
            for i in pc.unique(numbers.drop_null()).to_pylist():
                for _, grams, _ in gram_blocks(batch.column(0).filter(pc.equal(numbers, i)), ORDER):
                    n = np.bincount(grams, minlength=1)
                    found = np.flatnonzero(n)
                    places.append(found + (i << BITS))
                    counts.append(n[found])
                    held += len(found)
            if held > limit:
                place, count = summed(places, counts)
                places, counts, held = [place], [count], len(place)
                limit = _AT_ONCE + 2 * held
        place, count = summed(places, counts)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(count)], ["place", "n"])

    return run


def _text_model(texts: DataFrame, languages: list[str]) -> TextModel:
    """Learn from all texts that declare a language which n-grams it has."""
    counts = texts.select("text", "declared").mapInArrow(_language_counts(languages), "place long, n long")
    counts = counts.groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    place, n = counts["place"].to_numpy(np.int64), counts["n"].to_numpy(float)
    language, gram = place >> BITS, place & ((1 << BITS) - 1)
    order = np.lexsort((language, gram))
    language, gram, n = language[order], gram[order], n[order]
    total = np.bincount(language, n, minlength=len(languages))
    mean = np.bincount(gram, n / total[language], minlength=1 << BITS) / len(languages)
    return TextModel(
        np.concatenate([[0], np.cumsum(np.bincount(gram, minlength=1 << BITS))]),
        language.astype(np.int32),
        np.log1p(n / (TEXT_PRIOR_WEIGHT * mean[gram])).astype(np.float32),
        np.log(TEXT_PRIOR_WEIGHT / (total + TEXT_PRIOR_WEIGHT)),
    )


def _counted(rows: DataFrame, key: str, languages: list[str]) -> DataFrame:
    """For each value of ``key``, how many texts seem to be in each language."""
    counts = rows.where(F.col(key).isNotNull() & F.col("guess").isNotNull()).groupBy(key, "guess").agg(F.count("*").cast("double").alias("n"))
    found = counts.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct(F.col("guess").cast("int"), "n"))).alias("found"))
    every = F.sequence(F.lit(0), F.lit(len(languages) - 1))
    return found.select(key, F.transform(every, lambda i: F.coalesce(F.try_element_at("found", i), F.lit(0.0))).alias(f"{key}_counts"))


def _smoothed(counts: str, above: Column) -> Column:
    """Shares of the counted languages, drawn towards the prior above; that prior where nothing was counted."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    shares = F.zip_with(F.col(counts), above, lambda n, p: (n + PRIOR_WEIGHT * p) / (total + PRIOR_WEIGHT))
    return F.when(F.col(counts).isNull(), above).otherwise(shares)


def identify(rows: DataFrame, id_column: str, least: float = 0.5) -> DataFrame:
    """The most probable language of each text.

    ``rows`` has ``id_column``, ``text``, ``declared`` (language that the markup or metadata
    names), ``host`` and ``suffix`` (end of the host's address); each may be null, and other
    columns are ignored. Languages are the declared values with enough text to learn from,
    however rare they are. A text that declares one with less keeps it, with a null confidence,
    since nothing can speak for or against it. Returns one row per input row: ``id_column``, ``language``, ``confidence`` (its
    posterior probability) and ``accepted``. A text is rejected, with a null language, if it
    is null or has no characters, or if its confidence is below ``least``. Where no declared
    language has enough text, those that declare none are rejected. Equal rows get equal answers, and ties go to
    the language first in the alphabet.
    """
    rows = rows.select("text", id_column, F.lower("declared").alias("declared"), "host", "suffix")
    declared = rows.where("declared is not null").groupBy("declared").agg(F.sum(F.length("text")).alias("n"))
    known = declared.where(F.col("n") >= LEAST_CHARACTERS).collect()
    languages = sorted(r["declared"] for r in known)
    if not languages:
        accepted = F.col("declared").isNotNull() & F.coalesce(F.length("text") > 0, F.lit(False))
        return rows.select(id_column, F.when(accepted, F.col("declared")).alias("language"), F.when(~accepted, 0.0).alias("confidence"), accepted.alias("accepted"))
    context = rows.sparkSession.sparkContext
    model = context.broadcast(_text_model(rows, languages))
    kind = rows.schema[id_column].dataType.simpleString()
    scored = (
        rows.mapInArrow(
            _likelihoods(model),
            f"`{id_column}` {kind}, declared string, host string, suffix string, likelihood array<double>, n_chars long",
        )
        .withColumn("guess", F.when(F.col("n_chars") > 0, F.array_position("likelihood", F.array_max("likelihood")) - 1))
        .checkpoint()
    )
    overall = {r["guess"]: r["count"] for r in scored.where("guess is not null").groupBy("guess").count().collect()}
    shares = [(overall.get(i, 0) + 1) / (sum(overall.values()) + len(languages)) for i in range(len(languages))]
    base = F.array(*map(F.lit, shares))
    joined = scored
    for key in ("suffix", "host", "declared"):
        joined = joined.join(_counted(scored, key, languages), key, "left")
    prior = _smoothed("host_counts", _smoothed("suffix_counts", base))
    evidence = F.zip_with(
        F.zip_with("likelihood", prior, lambda text, p: text + F.log(p)),
        F.zip_with(_smoothed("declared_counts", base), base, lambda p, q: F.log(p / q)),
        lambda a, b: a + b,
    )
    weights = F.transform("evidence", lambda x: F.exp(x - F.array_max("evidence")))
    confidence = 1 / F.aggregate(weights, F.lit(0.0), lambda a, x: a + x)
    best = F.element_at(F.array(*map(F.lit, languages)), F.array_position("evidence", F.array_max("evidence")).cast("int"))
    unlearned = F.coalesce(~F.col("declared").isin(languages), F.lit(False))
    accepted = (F.col("n_chars") > 0) & (unlearned | (F.col("confidence") >= least))
    return (
        joined.withColumn("evidence", evidence)
        .withColumn("confidence", F.when(F.col("n_chars") == 0, 0.0).when(~unlearned, confidence))
        .select(id_column, F.when(accepted, F.when(unlearned, F.col("declared")).otherwise(best)).alias("language"), "confidence", accepted.alias("accepted"))
    )


def document_languages(docs: DataFrame) -> DataFrame:
    """Languages of documents, whose ``lang`` is what their metadata declares and whose ``source`` is their host."""
    return identify(
        docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix")),
        "doc_id",
    )


def page_languages(pages: DataFrame) -> DataFrame:
    """Languages of web pages from their markup, with the language it declares and their address."""
    markup = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    declared = F.regexp_extract("html", r"""(?i)<html[^>]*\blang\s*=\s*["']?([A-Za-z]{2,3})""", 1)
    return identify(
        pages.select(
            "page_id",
            markup.alias("text"),
            F.nullif(declared, F.lit("")).alias("declared"),
            F.nullif(host, F.lit("")).alias("host"),
            F.nullif(F.regexp_extract(host, r"([^.]+)$", 1), F.lit("")).alias("suffix"),
        ),
        "page_id",
    )

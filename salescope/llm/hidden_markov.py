"""A hidden Markov language model that gives every text an exact probability.

Hidden states emit symbols. A frequent word is a symbol of its own; other words share
the symbol of their ending, and a smoothed word frequency picks the word within it. Word
counts grow with the corpus and stay distributed: only words frequent enough to number
at most ``2**18`` are sent to the tasks, all others are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.text_hashes import mix, word_blocks

STATES = 8
PASSES = 6
#: Words with at least this share of all tokens are symbols of their own.
SYMBOL_SHARE = 2.0**-13
#: Words with at least this share of all tokens are counted without a join.
COMMON_SHARE = 2.0**-18
ENDINGS = 1024
SMOOTHING = 0.1
END = np.uint64(0x1F83D9ABFB41BD6B)
#: Tokens that a task counts before it sends the counts on.
COUNTED_TOKENS = 1 << 21
#: Tokens that one batch of texts to train on holds, with padding.
BATCH_TOKENS = 1 << 19


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Word blocks with an end token after each text; endings are folded to ``ENDINGS`` values."""
    for at, words, counts, endings in word_blocks(texts):
        after = np.cumsum(counts)
        endings = (mix(endings) % np.uint64(ENDINGS)).astype(np.int64)
        yield at, np.insert(words, after, END), counts + 1, np.insert(endings, after, ENDINGS)


def _counted(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    words, first, count = np.unique(np.concatenate([w for w, _ in found]), return_index=True, return_counts=True)
    ending = np.concatenate([e for _, e in found])[first]
    return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(ending), pa.array(count)], ["word", "ending", "n"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, held = [], 0
    for batch in batches:
        for _, words, _, endings in _tokens(batch.column(0)):
            found.append((words, endings))
            held += len(words)
            if held >= COUNTED_TOKENS:
                yield _counted(found)
                found, held = [], 0
    if found:
        yield _counted(found)


@dataclass
class Vocabulary:
    """Counts of the common words, and what is known of each ending."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    below: np.ndarray
    size: int


def _vocabulary(counts: DataFrame, tokens: int) -> Vocabulary:
    common = counts.where(F.col("n") >= F.lit(tokens * COMMON_SHARE)).toPandas()
    rare = F.col("n") < F.lit(tokens * SYMBOL_SHARE)
    endings = counts.where(rare & (F.col("ending") < ENDINGS)).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    order = np.argsort(common["word"].to_numpy(np.int64).view(np.uint64))
    words, n = common["word"].to_numpy(np.int64).view(np.uint64)[order], common["n"].to_numpy(np.int64)[order]
    own = (n >= tokens * SYMBOL_SHARE) & (words != END)
    symbols = np.where(own, ENDINGS + np.cumsum(own), -1)
    symbols[words == END] = ENDINGS
    below = np.full(ENDINGS, SMOOTHING)
    below[endings["ending"].to_numpy(np.int64)] = endings["n"].to_numpy(float) + SMOOTHING * (endings["v"].to_numpy(float) + 1)
    return Vocabulary(words, n, symbols, np.log10(below), ENDINGS + 1 + int(own.sum()))


_CODED = "doc_id long, held_out boolean, text_key long, n_tokens long, known long, log_counts double, log_below double, symbols binary, rare array<long>"


def _coded(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each text as symbols, with the sums over its common words and a list of its other words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v: Vocabulary = shared.value
        for batch in batches:
            for at, words, counts, endings in _tokens(batch.column(2)):
                place = np.minimum(np.searchsorted(v.words, words), max(0, len(v.words) - 1))
                common = v.words[place] == words if len(v.words) else np.zeros(len(words), bool)
                n = np.where(common, v.counts[place] if len(v.words) else 0, 0)
                symbol = np.where(common, v.symbols[place] if len(v.words) else -1, -1)
                shares = symbol < 0
                symbol = np.where(shares, endings, symbol)
                starts = np.cumsum(counts) - counts
                log_n = np.where(common, np.log10(n + SMOOTHING), 0)
                below = np.append(v.below, 0)[endings]
                inside = np.add.reduceat(np.where(shares & common, log_n, 0) - np.where(shares, below, 0), starts)
                rare = np.where(common, 0, 1)
                position = np.arange(len(words)) - np.repeat(starts, counts)
                key = np.add.reduceat(mix(words + position.astype(np.uint64)), starts)
                offsets = np.concatenate([[0], np.cumsum(np.add.reduceat(rare, starts))])
                codes = symbol.astype(np.int16)
                part = batch.slice(at, len(counts))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(1),
                        pa.array(mix(key).view(np.int64)),
                        pa.array(counts.astype(np.int64)),
                        pa.array(np.add.reduceat(common.astype(np.int64), starts)),
                        pa.array(np.add.reduceat(log_n, starts)),
                        pa.array(inside),
                        pa.array([codes[a : a + c].tobytes() for a, c in zip(starts, counts)], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(words[rare == 1].view(np.int64))),
                    ],
                    ["doc_id", "held_out", "text_key", "n_tokens", "known", "log_counts", "log_below", "symbols", "rare"],
                )

    return run


@dataclass
class Model:
    """Initial, transition and emission probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def first_model(symbols: int, states: int = STATES) -> Model:
    """States that prefer random symbols and tend to stay, for training to begin with."""
    random = np.random.default_rng(7)
    emit = random.gamma(0.5, size=(symbols, states)) + 0.05
    move = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
    return Model(np.full(states, 1 / states), move, emit / emit.sum(axis=0))


def _padded(texts: list[np.ndarray]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Texts of similar length side by side: their places, symbols by position, and lengths."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    at = 0
    while at < len(order):
        longest = len(texts[order[at]])
        chosen = order[at : at + max(1, BATCH_TOKENS // longest)]
        at += len(chosen)
        lengths = np.array([len(texts[i]) for i in chosen])
        table = np.zeros((longest, len(chosen)), dtype=np.int16)
        for k, i in enumerate(chosen):
            table[: lengths[k], k] = texts[i]
        yield chosen, table, lengths


def forward(model: Model, table: np.ndarray, lengths: np.ndarray, keep: bool = False) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
    """Scaled forward recursion: each text's log10 likelihood, or what the backward recursion needs."""
    steps, n = table.shape
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")
    total = np.zeros(n)
    weights = np.zeros((steps, n, len(model.start))) if keep else None
    scales = np.ones((steps, n)) if keep else None
    now = np.tile(model.start, (n, 1))
    for t in range(steps):
        m = active[t]
        now = (now[:m] @ model.move if t else now[:m]) * model.emit[table[t, :m]]
        scale = now.sum(axis=1)
        now /= scale[:, None]
        if keep:
            weights[t, :m], scales[t, :m] = now, scale
        else:
            total[:m] += np.log10(scale)
    return total, weights, scales


def expected_counts(model: Model, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of the texts: first states, moves and emissions."""
    states = len(model.start)
    start, move, emit = np.zeros(states), np.zeros((states, states)), np.zeros(model.emit.shape)
    for _, table, lengths in _padded(texts):
        _, weights, scales = forward(model, table, lengths, keep=True)
        steps, n = table.shape
        back = np.ones((n, states))
        active = np.searchsorted(-lengths, -np.arange(steps), side="left")
        for t in range(steps - 1, -1, -1):
            m = active[t]
            if t:
                seen = back[:m] * model.emit[table[t, :m]] / scales[t, :m, None]
                move += model.move * (weights[t - 1, :m].T @ seen)
            weights[t, :m] *= back[:m]
            if t:
                back[:m] = seen @ model.move.T
        start += weights[0].sum(axis=0)
        inside = np.arange(steps)[:, None] < lengths
        symbols, found = table[inside].astype(np.intp), np.ascontiguousarray(weights[inside].T)
        for s in range(states):
            emit[:, s] += np.bincount(symbols, weights=found[s], minlength=len(emit))
    return start, move, emit


def _expected(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, total = shared.value, None
        for batch in batches:
            texts = [np.frombuffer(s.as_buffer(), dtype=np.int16) for s in batch.column(0)]
            if texts:
                flat = np.concatenate([part.ravel() for part in expected_counts(model, texts)])
                total = flat if total is None else total + flat
        if total is not None:
            places = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int32)), pa.array(total[places])], ["place", "n"])

    return run


def train(texts: DataFrame, symbols: int, states: int = STATES, passes: int = PASSES) -> Model:
    """Baum-Welch over all texts; what comes to the driver is as large as the model, whatever the corpus."""
    model = first_model(symbols, states)
    context = texts.sparkSession.sparkContext
    for _ in range(passes):
        rows = texts.mapInArrow(_expected(context.broadcast(model)), "place int, n double").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
        flat = np.zeros(states + states * states + symbols * states)
        flat[rows["place"].to_numpy(np.int64)] = rows["n"].to_numpy(float)
        start, move, emit = np.split(flat, [states, states + states * states])
        start, move = start + SMOOTHING, move.reshape(states, states) + SMOOTHING
        emit = emit.reshape(symbols, states) + SMOOTHING / states
        model = Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def _likelihood(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(s.as_buffer(), dtype=np.int16) for s in batch.column("symbols")]
            score = np.zeros(len(texts))
            for chosen, table, lengths in _padded(texts):
                score[chosen] = forward(shared.value, table, lengths)[0]
            kept = batch.drop_columns(["symbols"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(score)], [*kept.schema.names, "states_score"])

    return run


def score_documents(docs: DataFrame) -> DataFrame:
    """log10 probability of every whole text under a model learned from nine tenths of them.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A text is held out of
    training when ``crc32`` of its ``doc_id`` is divisible by 10. Returns one row per input
    row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (smoothed word frequencies alone) and
    ``score`` (the hidden Markov model). A null text counts as empty and has only its end; a
    null ``doc_id`` is trained on. Repeated rows are scored, and trained on, as often as they
    occur. If there is nothing to train on, every word is unknown. An empty table gives no rows.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text")
    context = docs.sparkSession.sparkContext
    counts = (
        docs.where(~F.col("held_out"))
        .select("text")
        .mapInArrow(_word_counts, "word long, ending long, n long")
        .groupBy("word")
        .agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))
        .checkpoint()
    )
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = _vocabulary(counts, tokens)
    coded = docs.mapInArrow(_coded(context.broadcast(vocabulary)), _CODED).checkpoint()
    model = train(coded.where(~F.col("held_out")).select("symbols"), vocabulary.size)
    scored = coded.drop("rare").mapInArrow(
        _likelihood(context.broadcast(model)),
        "doc_id long, held_out boolean, text_key long, n_tokens long, known long, log_counts double, log_below double, states_score double",
    )
    rare = (
        coded.select("text_key", F.posexplode("rare").alias("place", "word"))
        .join(counts.where(F.col("n") < F.lit(tokens * COMMON_SHARE)).select("word", "n"), "word", "left")
        .groupBy("text_key")
        .agg(
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_log"),
            F.count("n").alias("rare_known"),
            F.sum((F.col("place") == 0).cast("long")).alias("copies"),
        )
        .select("text_key", (F.col("rare_log") / F.col("copies")).alias("rare_log"), (F.col("rare_known") / F.col("copies")).alias("rare_known"))
        .checkpoint()
    )
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    below = float(np.log10(tokens + SMOOTHING * (types + 1)))
    return scored.join(rare, "text_key", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + rare_log - F.col("n_tokens") * below).alias("base_score"),
        (F.col("states_score") + F.col("log_below") + rare_log).alias("score"),
    )

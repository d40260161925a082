"""Log-probabilities of texts under a log-bilinear language model.

The model predicts each token from the two before it: their vectors, weighted
by position, add up to the vector expected next, whose products with the output
vectors of all symbols give the scores. Symbols are the most frequent words,
the end of a text, and one for all other words, which are told apart by their
exact corpus counts.

Training is by noise-contrastive estimation in numpy. A start on a bounded
sample is followed by a pass over all training texts: every task trains on its
own texts, and the parameters are averaged by the tokens they have seen.
Scores are normalised exactly: matrix products give the scores of all symbols
in all contexts, and their sums are kept in a table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.arrow_text import slices
from estatelens.llm.frequent import most_frequent
from estatelens.session import shared_dir

SYMBOLS = 1024
DIMENSIONS = 16
CONTEXT = 2
NOISE = 96
BATCH_TOKENS = 2048
RATE = 0.05
# Sum of squared gradients that each step size starts from.
FIRST_STEP = 3.0
SAMPLE_ROWS = 2_000
SAMPLE_EPOCHS = 3

# At most so many words' counts are known to every task; the counts of rarer ones are joined.
COMMON_WORDS = 300_000
COUNTED_AT_ONCE = 400_000

END_WORD = ""  # no word is empty
START, OTHER = 0, 1


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case (A to Z only), then the end of the text."""
    return [*(text or "").encode().lower().split(), b""]


@dataclass
class Parameters:
    """Input and output vectors and biases of the symbols, and the weights of the context positions."""

    inputs: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray
    positions: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray, seed: int = 1) -> Parameters:
        rng = np.random.default_rng(seed)
        vectors = rng.normal(0, 0.1, (2, len(counts), DIMENSIONS)).astype(np.float32)
        share = (counts + 1) / (counts + 1).sum()
        return cls(vectors[0], vectors[1], np.log(share).astype(np.float32), np.ones((CONTEXT, DIMENSIONS), np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in (self.inputs, self.outputs, self.bias, self.positions)])

    def replaced(self, flat: np.ndarray) -> Parameters:
        parts, at = [], 0
        for p in (self.inputs, self.outputs, self.bias, self.positions):
            parts.append(flat[at:at + p.size].reshape(p.shape).astype(np.float32))
            at += p.size
        return Parameters(*parts)


def contexts(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The symbols before each one, nearest first; ``starts`` are the places where texts begin."""
    before = np.full((CONTEXT, len(symbols)), START)
    for k in range(CONTEXT):
        before[k, k + 1:] = symbols[:-k - 1]
        for j in range(k + 1):
            at = starts + j
            before[k, at[at < len(symbols)]] = START
    return before


def _scattered(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of ``values`` by row number."""
    return np.stack([np.bincount(rows, column, size) for column in values.T], 1).astype(np.float32)


class Trainer:
    """Noise-contrastive training with step sizes adapted to each parameter."""

    def __init__(self, parameters: Parameters, counts: np.ndarray, seed: int = 1):
        self.p = parameters
        share = (counts + 1) / (counts + 1).sum()
        self.noise_log = np.log(NOISE * share).astype(np.float32)
        self.noise_ends = np.cumsum(share)
        self.rng = np.random.default_rng(seed)
        self.steps = [np.full_like(x, FIRST_STEP) for x in (self.p.inputs, self.p.outputs, self.p.bias, self.p.positions)]

    def train(self, symbols: np.ndarray, before: np.ndarray) -> None:
        for at in range(0, len(symbols), BATCH_TOKENS):
            self._step(symbols[at:at + BATCH_TOKENS], before[:, at:at + BATCH_TOKENS])

    def _step(self, target: np.ndarray, before: np.ndarray) -> None:
        p, size = self.p, len(self.p.bias)
        given = [p.inputs[b] for b in before]
        expected = sum(g * w for g, w in zip(given, p.positions))
        noise = np.minimum(np.searchsorted(self.noise_ends, self.rng.random(NOISE)), size - 1)
        right = np.einsum("nd,nd->n", expected, p.outputs[target]) + p.bias[target] - self.noise_log[target]
        wrong = expected @ p.outputs[noise].T + p.bias[noise] - self.noise_log[noise]
        # How far each is from being told apart: data from noise, and noise from data.
        with np.errstate(over="ignore"):  # an infinite power gives a zero, as it should
            right = 1 / (1 + np.exp(right))
            np.exp(np.negative(wrong, out=wrong), out=wrong)
            wrong += 1
            np.divide(-1, wrong, out=wrong)
        back = right[:, None] * p.outputs[target] + wrong @ p.outputs[noise]
        outputs = _scattered(target, right[:, None] * expected, size)
        np.add.at(outputs, noise, wrong.T @ expected)
        bias = (np.bincount(target, right, size) + np.bincount(noise, wrong.sum(0), size)).astype(np.float32)
        inputs = sum(_scattered(b, back * w, size) for b, w in zip(before, p.positions))
        positions = np.stack([(back * g).sum(0) for g in given])
        for value, step, gradient in zip((p.inputs, p.outputs, p.bias, p.positions), self.steps,
                                         (inputs, outputs, bias, positions)):
            step += gradient * gradient
            value += RATE * gradient / np.sqrt(step)


@dataclass
class Scorer:
    """Normalised log10-probabilities of symbols, and counts of the common words."""

    words: dict[bytes, int]  # symbol and count in one number, for a single look-up
    nearest: np.ndarray
    second: np.ndarray
    total: np.ndarray

    @classmethod
    def of(cls, p: Parameters, symbols: dict[bytes, int], common: dict[bytes, int]) -> Scorer:
        nearest = (p.inputs * p.positions[0]) @ p.outputs.T + p.bias
        second = (p.inputs * p.positions[1]) @ p.outputs.T
        nearest[:, START] = -np.inf  # no text holds the start symbol
        total = np.empty_like(second)
        for k, scores in enumerate(nearest):
            scores = scores + second
            most = scores.max(1)
            total[k] = most + np.log(np.exp(scores - most[:, None]).sum(1))
        known = {w: symbols.get(w, OTHER) + SYMBOLS * n for w, n in (common | {w: common.get(w, 0) for w in symbols}).items()}
        return cls(known, *(x / np.float32(np.log(10)) for x in (nearest, second, total)))

    def score(self, words: list[bytes]) -> tuple[float, np.ndarray, np.ndarray]:
        """log10-probability of the symbols of one text, the symbols, and the counts of the words (0 for rare ones)."""
        counts, ids = np.divmod(np.array([self.words.get(w, OTHER) for w in words], np.int64), SYMBOLS)
        first, second = contexts(ids, np.zeros(1, np.int64))
        logs = self.nearest[first, ids] + self.second[second, ids] - self.total[first, second]
        return float(logs.sum(dtype=np.float64)), ids, counts


def word_counts(rows: DataFrame) -> DataFrame:
    """``word, n`` over all texts, the end of a text included as an empty word."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                for text in part.column("text").to_pylist():
                    counts.update(words_of(text))
                if len(counts) > COUNTED_AT_ONCE:
                    yield counted()
                    counts.clear()
        if counts:
            yield counted()

    return rows.select("text").mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _symbol_batches(batches: Iterable[pa.RecordBatch], symbols: dict[bytes, int]) -> Iterator[tuple]:
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            texts = [words_of(t) for t in part.column("text").to_pylist()]
            ids = np.array([symbols.get(w, OTHER) for words in texts for w in words], np.int64)
            starts = np.cumsum([0, *map(len, texts[:-1])])
            yield ids, contexts(ids, starts)


def _average(partials: DataFrame) -> np.ndarray | None:
    """Mean of the parameter rows by weight, added up in groups until few are left."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weight = 0.0, 0.0
        for batch in batches:
            for flat, w in zip(batch.column(0), batch.column(1).to_pylist()):
                total, weight = total + np.frombuffer(flat.as_buffer(), np.float64), weight + w
        if weight:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([weight])],
                                             ["flat", "weight"])

    partials = partials.checkpoint()
    while (left := partials.count()) > 16:
        partials = partials.repartition(-(-left // 16)).mapInArrow(run, "flat binary, weight double").checkpoint()
    rows = partials.collect()
    if not rows:
        return None
    return sum(np.frombuffer(r.flat, np.float64) for r in rows) / sum(r.weight for r in rows)


_HASHES = 1 << 30


def train(rows: DataFrame, texts: int, symbols: dict[bytes, int], counts: np.ndarray) -> Parameters:
    """Parameters trained on all ``texts`` rows, after a start on about ``SAMPLE_ROWS`` of them, chosen by hash."""
    share = F.lit(int(_HASHES * min(1.0, SAMPLE_ROWS / max(1, texts))))
    sample = rows.where(F.pmod(F.xxhash64("row"), F.lit(_HASHES)) < share).select("text").toArrow().combine_chunks().to_batches()
    trainer = Trainer(Parameters.start(counts), counts)
    for _ in range(SAMPLE_EPOCHS):
        for ids, before in _symbol_batches(sample, symbols):
            trainer.train(ids, before)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = deepcopy(trainer), 0
        for ids, before in _symbol_batches(batches, symbols):
            own.train(ids, before)
            seen += len(ids)
        if seen:
            flat = (own.p.flat().astype(np.float64) * seen).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([flat], pa.binary()), pa.array([float(seen)])], ["flat", "weight"])

    mean = _average(rows.select("text").mapInArrow(run, "flat binary, weight double"))
    return trainer.p if mean is None else trainer.p.replaced(mean)


def score(docs: DataFrame, held_out: F.Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model learnt from those that aren't held out.

    Returns ``<id_col>, held_out, n_tokens, n_known`` (tokens that the training
    texts have), ``train_tokens``, ``base_score`` (log10-probability from
    add-one word counts alone) and ``score`` (that of the model). Null and empty
    texts consist of their end. Repeated rows and null ids are scored like any
    other row; where ``held_out`` is null the row is used for training.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.monotonically_increasing_id().alias("row"), F.col(text_col).cast("string").alias("text"))
    training = rows.where(~F.col("held_out"))
    counts = word_counts(training).checkpoint()
    all_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    top = most_frequent(counts, COMMON_WORDS).toArrow()
    counted = dict(zip(top.column("word").to_pylist(), top.column("n").to_pylist())) | {b"": training.count()}
    # In this order the words that are looked up most lie close together in memory.
    common = dict(sorted(counted.items(), key=lambda item: (-item[1], item[0])))
    frequent = [b"", *[w for w in common if w][:SYMBOLS - 3]]
    symbols = {w: k for k, w in enumerate(frequent, 2)}
    known = np.array([common.get(w, 0) for w in frequent], np.float64)
    others, other_words = all_words.n - known.sum(), all_words.words - int((known > 0).sum())
    model = train(training, common[b""], symbols, np.concatenate([[0, others], known]))
    shared = docs.sparkSession.sparkContext.broadcast(Scorer.of(model, symbols, common))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value
        names = ["n_tokens", "n_known", "n_other", "base", "score"]
        kinds = [pa.int64()] * 3 + [pa.float64()] * 2
        for batch in batches:
            for part in slices(batch, "text"):
                out, rare, times, ends = [], [], [], [0]
                for text in part.column("text").to_pylist():
                    words = words_of(text)
                    found, ids, seen = scorer.score(words)
                    other, logs = ids == OTHER, np.log10(seen + 1)
                    own = Counter([words[k] for k in np.flatnonzero(seen == 0).tolist() if words[k]])
                    rare += own.keys()
                    times += own.values()
                    ends.append(len(rare))
                    out.append((len(words), int((seen > 0).sum()), int(other.sum()), float(logs.sum()),
                                found + float(logs[other].sum())))
                rare = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(times, pa.int64())], ["word", "times"])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], *(pa.array(c, k) for c, k in zip(zip(*out), kinds)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare)], [*part.schema.names[:-1], *names, "rare"])

    kind = docs.schema[id_col].dataType.simpleString()
    scanned = rows.mapInArrow(run, f"id {kind}, held_out boolean, row bigint, n_tokens bigint, n_known bigint, n_other bigint, "
                                   "base double, score double, rare array<struct<word:binary,times:bigint>>").checkpoint()
    rare = (scanned.select("row", F.inline("rare")).join(counts, "word").groupBy("row")
            .agg(F.sum("times").alias("met"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs")))
    logs = F.coalesce("logs", F.lit(0.0))
    return scanned.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("met", F.lit(0))).alias("n_known"),
        F.lit(all_words.n).cast("bigint").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(all_words.n + all_words.words + 1))).alias("base_score"),
        (F.col("score") + logs - F.col("n_other") * float(np.log10(others + other_words + 1))).alias("score"))

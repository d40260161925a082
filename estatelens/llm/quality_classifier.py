"""Text quality from learned subword embeddings.

Each word of a text and each of its character n-grams has a hashed vector. Of
word pairs only the repetition of a word is a feature, the same for all words.
The average of these vectors feeds a softmax over the two classes; vectors and
output weights are trained together by stochastic gradient descent. Since the
output is linear in the average, scoring needs one number per hashed feature,
and the sum over a word's features is kept while a task meets the word again.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.arrow_text import map_texts

SAMPLE_ROWS = 3_000
BUCKETS = 1 << 17
# The feature after the hashed ones: a word that equals the one before.
REPEAT = BUCKETS
DIMENSIONS = 16
NGRAMS = (3, 4)
EPOCHS = 5
RATE = 0.5
# Longest part of a word whose n-grams are taken one by one; the rest counts as further words.
WORD_BYTES = 64
KEPT_WORDS = 300_000


def features(word: bytes) -> list[int]:
    """Hashed ids of a word and of its character n-grams, borders marked."""
    marked = b"<" + word + b">"
    return [crc32(word) % BUCKETS, *(crc32(marked[k:k + n], n) % BUCKETS
                                     for n in NGRAMS for k in range(len(marked) - n + 1))]


def repeats(words: list[bytes]) -> int:
    """How many words equal the one before."""
    return sum(map(eq, words, words[1:]))


def text_words(text: str | None) -> list[bytes]:
    words = (text or "").encode().split()
    if words and max(map(len, words)) > WORD_BYTES:
        return [w[k:k + WORD_BYTES] for w in words for k in range(0, len(w), WORD_BYTES)]
    return words


@dataclass
class QualityModel:
    """What one occurrence of each feature adds to the log-odds of good quality, and the odds without any."""

    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function giving the score of a text; it remembers the words it has met."""
        known: dict[bytes, complex] = {}
        repeated = complex(float(self.weights[REPEAT]), 1)

        def of_word(word: bytes) -> complex:
            if len(known) >= KEPT_WORDS:
                known.clear()
            ids = features(word)
            known[word] = value = complex(float(self.weights[ids].sum()), len(ids))
            return value

        def score(text: str | None) -> float:
            # The real part adds up weights, the imaginary part counts features.
            words = text_words(text)
            total = sum([known.get(w) or of_word(w) for w in words], repeats(words) * repeated)
            logit = self.bias + (total.real / total.imag if total.imag else 0.0)
            return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))

        return score


def train(texts: list[str | None], labels: list[int], seed: int = 1) -> QualityModel:
    """Train on labelled texts (1: good quality). With one class only, every score is that class's share."""
    labels = np.asarray(labels, np.int64)
    share = (labels.sum() + 1) / (len(labels) + 2)
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS + 1, np.float32), float(np.log(share / (1 - share))))
    bags, cache = [], {}
    for text in texts:
        words = text_words(text)
        for w in words:
            if w not in cache:
                cache[w] = features(w)
        ids = np.fromiter(chain([REPEAT] * repeats(words), *map(cache.get, words)), np.int64)
        ids, counts = np.unique(ids, return_counts=True)
        bags.append((ids, (counts / max(1, counts.sum())).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, total = 0, EPOCHS * len(bags)
    for _ in range(EPOCHS):
        for k in rng.permutation(len(bags)):
            rate = RATE * (1 - steps / total)
            steps += 1
            ids, share_of = bags[k]
            mean = share_of @ vectors[ids]
            odds = mean @ output + bias
            odds = np.exp(odds - odds.max())
            error = odds / odds.sum()
            error[labels[k]] -= 1
            vectors[ids] -= rate * len(ids) ** 0.5 * share_of[:, None] * (output @ error)
            output -= rate * np.outer(mean, error)
            bias -= rate * 0.1 * error
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds ids and 0 or 1; rows with a null id or label are left out.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("_label"))
              .dropna().orderBy(F.xxhash64(id_col), "_label").limit(sample_rows))
    rows = (docs.select(id_col, F.col(text_col).cast("string").alias("_text")).join(F.broadcast(chosen), id_col)
            .orderBy(id_col, "_label", F.xxhash64("_text")).select("_text", "_label").toArrow())
    return train(rows.column("_text").to_pylist(), rows.column("_label").to_pylist())


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, score`` of every row: the probability of good quality. Texts without words get the prior."""
    kind = docs.schema[id_col].dataType.simpleString()
    kept: list = []  # one scorer for all batches of a task

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not kept:
            kept.append(model.scorer())
        scores = [kept[0](t) for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return map_texts(rows, "text", f"id {kind}, score double", run).withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Rows whose text scores at least ``threshold``, with all their columns, in one pass."""
    kept: list = []

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not kept:
            kept.append(model.scorer())
        return batch.filter(pa.array([kept[0](t) >= threshold for t in batch.column(text_col).to_pylist()]))

    return map_texts(docs, text_col, docs.schema, run)

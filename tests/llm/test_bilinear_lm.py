"""The language model on made-up texts: exact counts, normalised scores and a gain on held-out texts."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens.llm import bilinear_lm as lm


def made_up_texts():
    """Sentences that follow one of two word orders, with rare words in between."""
    rng = random.Random(6)
    rows = []
    for i in range(700):
        words = []
        for _ in range(rng.randrange(1, 25)):
            words += rng.choice([["the", "Cat", "sees"], ["die", "Katze", "sieht"]]) + [f"x{rng.randrange(900)}"]
        rows.append((i, " ".join(words), "x"))
    return rows + [(700, None, "y"), (700, None, "y"), (707, "", "y"), (None, "the cat", "y"), (708, "new " * 9000, "y")]


@pytest.fixture(scope="module")
def scored(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(5)
    return rows, lm.score(docs, F.col("doc_id") % 7 == 0).collect()


def words_of(text):
    return [*(text or "").lower().split(), None]


def test_counts_and_base_scores(scored):
    rows, got = scored
    counts = Counter(w for i, t, _ in rows if i is None or i % 7 for w in words_of(t))
    total, kinds = sum(counts.values()), len(counts)
    expected = []
    for i, text, _ in rows:
        words = words_of(text)
        base = sum(log10((counts[w] + 1) / (total + kinds + 1)) for w in words)
        expected.append((-1 if i is None else i, i is not None and i % 7 == 0, len(words), sum(counts[w] > 0 for w in words), total, base))
    got = sorted((-1 if r.doc_id is None else r.doc_id, *r[1:6]) for r in got)
    assert [r[:5] for r in got] == [r[:5] for r in sorted(expected)]
    assert np.allclose([r[5] for r in got], [r[5] for r in sorted(expected)])


def test_held_out_texts_are_likelier_than_by_counts(scored):
    held = [r for r in scored[1] if r.held_out]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_probabilities_add_up_to_one():
    counts = np.array([0, 50, 10, 30, 5, 5], float)
    trainer = lm.Trainer(lm.Parameters.start(counts), counts)
    ids = np.random.default_rng(1).integers(1, 6, 5000)
    trainer.train(ids, lm.contexts(ids, np.arange(0, 5000, 50)))
    scorer = lm.Scorer.of(trainer.p, {}, {})
    for first in range(6):
        for second in range(6):
            logs = scorer.nearest[first] + scorer.second[second] - scorer.total[first, second]
            assert abs((10.0 ** logs).sum() - 1) < 1e-4


def test_contexts_stop_at_the_start_of_a_text():
    before = lm.contexts(np.array([5, 6, 7, 8, 9]), np.array([0, 3]))
    assert before.tolist() == [[0, 5, 6, 0, 8], [0, 0, 5, 0, 0]]


def test_empty_table(spark):
    assert lm.score(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0

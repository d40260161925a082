"""The classifier on made-up texts: held-out accuracy and odd rows."""

import random

import pytest

from estatelens.llm import quality_classifier


def made_up_texts(count):
    rng = random.Random(11)
    rows = []
    for i in range(count):
        words = ["".join(rng.choices("aeioulrst", k=rng.randrange(2, 8))) for _ in range(rng.randrange(5, 80))]
        good = i % 3 > 0
        if not good:
            words = [w + "$$$" for w in words] if i % 2 else [w for w in words for _ in range(9)]
        rows.append((i, " ".join(words), int(good)))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    rows = made_up_texts(900)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "y"), (2000, "", "y"), (2000, "", "y")],
                                 "doc_id long, text string, score string").repartition(3)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 600] + [(None, 1), (7, None)],
                                   "doc_id long, quality int")
    return rows, docs, labels


def test_held_out_accuracy(tables):
    rows, docs, labels = tables
    scored = quality_classifier.score(docs, quality_classifier.fit(docs, labels)).collect()
    assert len(scored) == len(rows) + 3 and all(0 <= r.score <= 1 for r in scored)
    by_id = {r.doc_id: r.score for r in scored}
    right = [(by_id[i] >= 0.5) == q for i, _, q in rows if i >= 600]
    assert sum(right) / len(right) > 0.97


def test_rejected_rows_go(tables):
    rows, docs, labels = tables
    kept = quality_classifier.keep_good(docs, quality_classifier.fit(docs, labels))
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert sum((i in ids) == q for i, _, q in rows) > 0.97 * len(rows)


def test_without_labels_or_rows(tables):
    _, docs, labels = tables
    model = quality_classifier.fit(docs, labels.limit(0))
    assert {r.score for r in quality_classifier.score(docs, model).collect()} == {0.5}
    assert quality_classifier.score(docs.limit(0), model).count() == 0

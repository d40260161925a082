"""Rankings against plain scoring of every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from estatelens.llm import lexical_search
from estatelens.llm.lexical_search import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score long, rank string"
QUERIES = "item_id long, text string, word int"


def words_of(text):
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in WORD.findall(text or "")]


def plain_ranking(docs, queries, most):
    counted = [(d[0], Counter(words_of(d[1]))) for d in docs if words_of(d[1])]
    having = Counter(w for _, words in counted for w in words)
    total = sum(sum(words.values()) for _, words in counted)
    out = []
    for item, text, *_ in queries:
        scores = []
        for doc, words in counted:
            m = 75 + 25 * sum(words.values()) * len(counted) // total
            score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * having[w] + 1)))
                        * (10 ** 9 * words[w] // (1000 * words[w] + 12 * m)) for w in words_of(text) if w in words)
            if score:
                scores.append((-score, doc is None, doc or 0))
        out += [(item, rank, None if none else doc, -score) for rank, (score, none, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out, key=str)


def made_up_tables():
    rng = random.Random(4)
    vocabulary = ["w%d" % k for k in range(400)] + ["Été", "été", "ÉTÉ", "naïve", "Ω", "X2"]
    often = [1 / (k + 1) for k in range(len(vocabulary))]
    say = lambda n: rng.choice([" ", ", ", "-\n"]).join(rng.choices(vocabulary, often, k=n))
    docs = [(k, say(rng.choice([1, 5, 40, 400])), 7, "x") for k in rng.sample(range(10_000), 400)]
    docs += [(20_000 + k, docs[0][1], 7, None) for k in range(30)]  # equal scores
    docs += [(None, "naïve w1", 1, "x"), (30_000, None, None, None), (30_001, "", 1, "x"), (30_002, " -- ", 1, "x"),
             (30_003, "w3 " * 50_000, 1, "x"), (30_004, "w5 w6", 1, "x"), (30_004, "w5 w6", 1, "x")]
    queries = [(k, say(rng.choice([1, 3, 30])), 1) for k in range(40)]
    queries += [(50, None, 1), (51, "", 1), (52, "unheard of", 1), (None, "W1 w1 w2", 1), (53, docs[0][1], 1), (53, docs[0][1], 1)]
    return docs, queries


@pytest.mark.parametrize("size", [8, 1024])
def test_ranking_equals_plain_ranking(spark, size):
    docs, queries = made_up_tables()
    found = search(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(queries, QUERIES), size=size)
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, queries, 20)


def test_batches_of_queries_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BATCH_QUERIES", 9)
    monkeypatch.setattr(lexical_search, "BLOCK_CELLS", 1 << 13)
    docs, queries = made_up_tables()
    found = search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(queries, QUERIES), most=3)
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, queries, 3)


def test_empty_tables(spark):
    docs, queries = (spark.createDataFrame(rows, schema) for rows, schema in zip(made_up_tables(), (DOCS, QUERIES)))
    assert search(docs.limit(0), queries).count() == 0
    assert search(docs, queries.limit(0)).count() == 0

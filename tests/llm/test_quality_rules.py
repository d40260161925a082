"""Text measures against a plain count, and limits that follow each group."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from estatelens.llm import quality_rules
from estatelens.llm.quality_rules import COUNTS, judge, keep_good, sketch

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept int"


def plain_counts(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {at + k for at, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def prose(rng, n, letters=4):
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=letters)) for _ in range(n))


def test_counts_equal_plain_counts(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n\x0b ", "one", "a b", "a b c", "a b c a b c", "a a a a a", "a a a", "x\ny\nx\n\ny \n y\n",
             "# * $ %% && || <> \U0001f600\U0001f600    ", "a b c d a b c " * 4000, "w" * 300_000]
    texts += [" ".join(rng.choices("abcd", k=rng.randrange(60))) + rng.choice(["\n", "\r\n", "\x0c"]) for _ in range(200)]
    rows = [(k, t, "en", None, 1) for k, t in enumerate(texts)] + [(None, "a b c a b c", None, None, 1)] * 2
    found = judge(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    expected = Counter((r[0], *plain_counts(r[1])) for r in rows)
    assert Counter((r.doc_id, *[r[c] for c in COUNTS]) for r in found) == expected
    for r in found:
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.base_failed and r.kept)


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts of two groups whose usual word lengths differ, one hot group, and odd ones in each."""
    rng = random.Random(6)
    rows = [(k, prose(rng, 80, 4 + k % 2), "en", "news", 1) for k in range(300)]
    rows += [(1000 + k, prose(rng, 80, 14 + k % 3), "de", "law", 1) for k in range(120)]
    rows += [(2000, prose(rng, 80, 14), "en", "news", 0), (2001, prose(rng, 80, 4), "de", "law", 0),
             (2002, prose(rng, 80, 15), "de", "rare", 1), (2003, "# $ " * 20 + prose(rng, 80), "en", "news", 0),
             (2004, prose(rng, 80, 5), None, "news", 1), (2005, None, "en", "news", 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_limits_follow_the_group(corpus):
    found = {r.doc_id: r for r in judge(corpus).collect()}
    expected = {r.doc_id: bool(r.kept) for r in corpus.collect()}
    assert {k: r.kept for k, r in found.items()} == expected
    assert found[2000].failed == ["word_length_high"] and found[2001].failed == ["word_length_low"]


def test_kept_rows_keep_their_columns(corpus):
    kept = keep_good(corpus)
    assert kept.columns == corpus.columns
    assert sorted(kept.collect()) == sorted(corpus.where("kept = 1").collect())
    assert keep_good(corpus.limit(0)).count() == 0 and judge(corpus.limit(0)).count() == 0


def test_merged_sketches_equal_the_whole(corpus):
    parts = sketch(corpus.where("doc_id % 3 = 0")).union(sketch(corpus.where("doc_id % 3 > 0")))
    merged = parts.groupBy("lang", "source", "measure", "bucket").agg(F.sum("n").alias("n"))
    assert sorted(map(str, merged.collect())) == sorted(map(str, sketch(corpus).collect()))


def test_buckets_stay_within_two_percent(spark):
    values = spark.range(2, 2000).select((F.col("id") * F.col("id") / 1000).alias("x"))
    near = values.select("x", quality_rules._value(quality_rules._bucket(F.col("x"))).alias("y"))
    assert all(abs(r.x - r.y) <= 0.02 * r.x for r in near.collect())

"""Shards hold every row once, in nearly equal bytes, whatever the rows look like."""

import random
import zlib
from collections import defaultdict

import pytest

from estatelens.llm.histogram_shards import shard_by_bytes
from estatelens.llm.numbering import number_within


def made_up_rows():
    rng = random.Random(3)
    rows = [(i, "é" * rng.randrange(200), "a", 1) for i in range(2000)]
    rows += [(i, "a copied text " * 10, "b", 2) for i in range(2000, 3200)]  # a third of all rows are copies
    rows += [(5, None, "c", 3), (5, None, "c", 3), (None, "", "d", 4), (None, "long " * 800, "e", 5)]
    return rows


@pytest.mark.parametrize("shards", [1, 7])
def test_shards_are_even_and_complete(spark, shards):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, size string, shard long").repartition(3)
    got = shard_by_bytes(docs, shards, tolerance=0.01).collect()
    expected = sorted((i or -1, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert sorted((r.doc_id or -1, r["size"], r.text_crc32) for r in got) == expected
    by_shard = defaultdict(list)
    for r in got:
        by_shard[r.shard].append(r)
    assert sorted(by_shard) == list(range(shards))
    mean, longest = sum(r["size"] for r in got) / shards, max(r["size"] for r in got)
    for members in by_shard.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
        assert abs(sum(r["size"] for r in members) - mean) <= 0.02 * mean + longest


def test_equal_texts_stay_together_unless_they_must_be_cut(spark):
    docs = spark.createDataFrame([(i, f"text {i % 300} " * 5) for i in range(1200)], "doc_id long, text string")
    shards = defaultdict(set)
    for r in shard_by_bytes(docs, 4, tolerance=0.05).collect():
        shards[r.text_crc32].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 3


def test_few_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "x"), (2, "y")], "doc_id long, text string")
    assert sorted(r.slot for r in shard_by_bytes(docs, 5).collect()) in ([0, 0], [0, 1])
    assert shard_by_bytes(docs.limit(0), 5).count() == 0


def test_numbers_have_no_gaps(spark):
    rows = spark.range(1000).selectExpr("id", "if(id < 900, 0, id % 3) as g").checkpoint()
    seen = defaultdict(list)
    for r in number_within(rows, ["g"], ["id"], "n").collect():
        seen[r.g].append(r.n)
    assert all(sorted(n) == list(range(len(n))) for n in seen.values())

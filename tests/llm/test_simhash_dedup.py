"""Near-duplicate groups against an all-pairs search over small made-up texts."""

import random

import pytest
import xxhash

from estatelens.llm import simhash_dedup


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\r\x0b\x0c":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if group[j] < group[i] and (prints[i] ^ prints[j]).bit_count() <= 3:
                    group[i], changed = group[j], True
    return group


def made_up_texts():
    rng = random.Random(7)
    words = ["w%d" % k for k in range(400)] + ["É", "ÀB", "x y"]
    texts = {}
    for i in range(60):
        texts[i] = " ".join(rng.choices(words, k=rng.choice([1, 2, 3, 40, 300])))
    for i in range(60, 140):  # copies with one word changed
        base = texts[rng.randrange(40)].split(" ")
        base[rng.randrange(len(base))] = rng.choice(words)
        texts[i] = "\t".join(base)
    texts |= {200: None, 201: "", 202: " \n\x0b", 203: texts[0].upper(), 204: "word " * 30_000}
    return texts


@pytest.mark.parametrize("bucket_rows", [8192, 2])
def test_groups_equal_all_pairs(spark, bucket_rows):
    texts = made_up_texts()
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = plain_groups(prints)
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()],
                                 "doc_id long, text string, id string, fingerprint string")
    got = simhash_dedup.near_duplicates(docs, bucket_rows=bucket_rows).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{prints[i]:016x}", groups[i]) for i in texts}
    assert len(set(groups.values())) < len(groups) - 10


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(3, text, 1), (2, text, 2), (2, text, 2), (None, text, 3), (9, "other words here", 4)],
                                 "doc_id long, text string, component long")
    kept = simhash_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.component) for r in kept.collect()) == [(0, 3), (2, 2), (9, 4)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash_dedup.near_duplicates(docs).count() == 0


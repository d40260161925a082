"""The hash tree against one built in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from estatelens.llm.dataset_manifest import build_manifest, folded_root

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, hash string, at int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(nodes):
    """The top of a list of hashes and, for each, its siblings from the bottom up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, at in enumerate(places):
            run = nodes[at // 16 * 16:at // 16 * 16 + 16]
            paths[k].append(("".join(run[:at % 16]), "".join(run[at % 16 + 1:])))
        nodes = [sha("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
        places = [at // 16 for at in places]
    return nodes[0], paths


def plain_manifest(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(r) for r in sorted(groups[s], key=lambda r: (r[0] is not None, r[0], leaf(r)))]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    out = []
    for name, rest in zip(names, above):
        for row, path in zip(sorted(groups[name], key=lambda r: (r[0] is not None, r[0], leaf(r))), trees[name][1]):
            out.append((row[0], leaf(row), trees[name][0], root, tuple(path + rest)))
    return out


def made_up_rows():
    rng = random.Random(3)
    rows = [(k, "hot", "en", 3, rng.choice(["Abc", "é𝄞", "", None]), "x", 1) for k in rng.sample(range(10_000), 700)]
    rows += [(20_000 + k, f"s{k % 30}", None, None, "t" * k, None, None) for k in range(60)]
    rows += [(30_000, "", "en", 1, "empty source", "x", 1), (30_001, None, "en", 1, "no source", "x", 1),
             (30_002, "é", "en", 1, "last source", "x", 1)]
    rows += [(30_003, "twice", "en", 1, "same", "x", 1)] * 3 + [(30_003, "twice", "en", 1, "other", "x", 1)]
    return rows


@pytest.fixture(scope="module")
def manifest(spark):
    frame = spark.createDataFrame(made_up_rows(), SCHEMA).repartition(7)
    return build_manifest(frame, more=["text", "hash"]).withColumn("found", folded_root(F.col("leaf"), F.col("path"))).collect()


def test_tree_equals_plain_tree(manifest):
    got = sorted((r.doc_id, r.leaf, r.subroot, r.root, tuple((p.left, p.right) for p in r.path)) for r in manifest)
    assert got == sorted(plain_manifest(made_up_rows()))


def test_every_leaf_leads_to_the_root(manifest):
    assert len({r.root for r in manifest}) == 1 and all(r.found == r.root for r in manifest)


def test_a_changed_leaf_leads_elsewhere(spark):
    frame = spark.createDataFrame(made_up_rows()[:40], SCHEMA)
    found = build_manifest(frame).select("root", folded_root(F.sha2("leaf", 256), F.col("path")).alias("found")).collect()
    assert all(r.found != r.root for r in found)


def test_small_and_null_tables(spark):
    one = build_manifest(spark.createDataFrame([(None, None, None, None, None, None, None)], SCHEMA)).collect()
    assert [(r.doc_id, r.leaf, r.subroot, r.root, r.path) for r in one] == [(None, sha("-----"), sha("-----"), sha("-----"), [])]
    assert build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0

"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint keeps the majority of each bit over the hashes of a text's word
shingles. Equal fingerprints are folded first, so copies cost one row. Two
fingerprints that differ in few bits agree on several blocks of bits, which
brings every such pair together in some bucket. Within a bucket the Hamming
distances of each fingerprint to a fixed set of reference fingerprints are
tabulated: by the triangle inequality two fingerprints at most k bits apart
differ by at most k in every column of that table, so pairs with a larger
difference are discarded and only the survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.arrow_text import map_texts
from estatelens.operators.components import connected_components
from estatelens.session import shared_dir

HASH_SEED = 42
SHINGLES_AT_ONCE = 200_000
REFERENCES = 24
# Fingerprints compared pair by pair within one bucket; larger buckets are
# dealt out again over longer keys.
BUCKET_ROWS = 8_192

_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of one text as an unsigned 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    total = len(words) - shingle_words + 1
    ones = np.zeros((8, 8), np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        size = min(SHINGLES_AT_ONCE, total - start)
        runs = zip(*(words[start + k:start + k + size] for k in range(shingle_words)))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64, size)
        by_byte = hashes.view(np.uint8).reshape(-1, 8)
        ones += np.stack([np.bincount(by_byte[:, k], minlength=256) @ _BITS for k in range(8)])
    return int(np.packbits((2 * ones > total).ravel(), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id, fingerprint`` (the 64 bits as a bigint) of every row."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return map_texts(rows, "text", f"id {kind}, fingerprint bigint", run)


def _references() -> np.ndarray:
    return np.random.default_rng(HASH_SEED).integers(0, 2**64, REFERENCES, np.uint64)


def _close_pairs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of fingerprints of one key at most ``max_bits`` apart; ``keys`` is sorted."""
    table = np.stack([np.bitwise_count(prints ^ r).astype(np.int8) for r in _references()])
    at, left, right, step = np.arange(len(keys)), [], [], 1
    while True:
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        pairs = at
        for column in table:
            pairs = pairs[np.abs(column[pairs] - column[pairs + step]) <= max_bits]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + step]) <= max_bits]
        left.append(pairs)
        right.append(pairs + step)
        step += 1
    if not left:
        return at, at
    return np.concatenate(left), np.concatenate(right)


def _spanning(nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``nodes`` the smallest node it is linked to, directly or not."""
    label = np.arange(nodes)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _link_buckets(max_bits: int, bucket_rows: int):
    """Over rows sorted by key: links within each bucket, or the members of one that is too large (b null)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
            others = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b)
            return pa.RecordBatch.from_arrays([pa.array(a), others], ["a", "b"])

        def solve(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            left, right = _close_pairs(keys, prints.view(np.uint64), max_bits)
            label = _spanning(len(prints), left, right)
            linked = np.flatnonzero(label != np.arange(len(label)))
            return emit(prints[linked], prints[label[linked]])

        keys = prints = np.zeros(0, np.int64)
        overfull = None  # the key whose members are passed on
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            if overfull is not None:
                end = int(np.searchsorted(keys, overfull, "right"))
                yield emit(prints[:end], None)
                keys, prints = keys[end:], prints[end:]
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1], "left"))
            if last:
                yield solve(keys[:last], prints[:last])
                keys, prints = keys[last:], prints[last:]
            overfull = None
            if len(keys) > bucket_rows:
                overfull = keys[0]
                yield emit(prints, None)
                keys, prints = keys[:0], prints[:0]
        if len(keys):
            yield solve(keys, prints)

    return run


def _bucket_keys(blocks: int, agreeing: int) -> F.Column:
    """One key for each choice of ``agreeing`` among ``blocks`` runs of bits."""
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), agreeing)):
        mask = sum(((1 << (edges[k + 1] - edges[k])) - 1) << edges[k] for k in chosen)
        mask -= (mask >> 63) << 64
        keys.append(F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(mask))))
    return F.array(*keys)


def link_fingerprints(prints: DataFrame, max_bits: int = 3, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at most ``max_bits`` apart.

    ``prints`` has a distinct bigint column ``fingerprint``. Not every close
    pair is returned, but every close pair is connected. Fingerprints that
    differ in at most k bits agree on at least n - k of n blocks. Members of a
    bucket with more than ``bucket_rows`` fingerprints are dealt out again over
    more blocks, whose keys are longer, until no bucket is too large.
    """
    shared_dir(prints.sparkSession)
    links, blocks = None, 2 * max_bits or 1
    while True:
        keyed = prints.select(F.explode(_bucket_keys(blocks, blocks - max_bits)).alias("key"), "fingerprint")
        # A key that longer buckets can't split any further holds few fingerprints.
        limit = bucket_rows if blocks < 8 * max(max_bits, 1) else 1 << 62
        found = (keyed.repartition("key").sortWithinPartitions("key")
                 .mapInArrow(_link_buckets(max_bits, limit), "a bigint, b bigint").checkpoint())
        close = found.where("b is not null")
        links = close if links is None else links.union(close)
        prints = found.where("b is null").select(F.col("a").alias("fingerprint")).distinct()
        if not found.where("b is null").head(1):
            return links
        blocks *= 2


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 3, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Fingerprint and near-duplicate group of every row.

    Returns ``<id_col>, fingerprint`` (16 lowercase hex digits) and
    ``component_id``: the smallest id reachable over fingerprints at most
    ``max_bits`` bits apart, the row's own included. Texts that are null, empty
    or blank have fingerprint zero and are linked like any other. Every input
    row gives one output row, repeated rows and rows without an id included;
    null ids never name a group unless all ids in it are null.
    """
    shared_dir(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    smallest = rows.groupBy("fingerprint").agg(F.min("id").alias("smallest"))
    found = connected_components(link_fingerprints(smallest.select("fingerprint"), max_bits, bucket_rows))
    grouped = (smallest.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    named = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    by_print = grouped.join(named, "component").select("fingerprint", "component_id")
    return rows.join(by_print, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                     max_bits: int = 3) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with all its columns.

    Rows that repeat an id count as one document, of which one row stays; rows
    without an id can't be told apart and all stay.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    return (docs.where(F.col(id_col).isNotNull()).join(kept, id_col, "left_semi").dropDuplicates([id_col])
            .unionByName(docs.where(F.col(id_col).isNull())).select(*docs.columns))

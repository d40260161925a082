"""Benchmark passages in training texts, found by winnowed fingerprints.

Texts are sequences of lower-cased words. Every run of five words is hashed,
and of each window of consecutive runs only the smallest hash is kept as a
fingerprint. Two texts that share as many words in a row as a window spans
keep the same fingerprint there, so none of these spans is missed. Document
fingerprints that the benchmark has too are extended to their full windows,
which must match word by word (a 128-bit digest of the words is compared).
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.arrow_text import map_texts
from estatelens.llm.hash_filter import HashFilter
from estatelens.session import shared_dir

WINDOW_WORDS = 10
RUN_WORDS = 5
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)

# Letters in lower case, digits and bytes of non-ASCII characters as they are, all else zero.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 0
                  for b in range(256)], np.uint8)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


class Words:
    """Words of several texts, with their hashes.

    ``starts`` and ``ends`` are byte positions in ``folded``; the words of text
    k are those from ``first[k]`` to ``first[k + 1]``.
    """

    def __init__(self, texts: list[str | None]):
        parts = [(t or "").encode() for t in texts]
        self.folded = _FOLD[np.frombuffer(b"\n".join([*parts, b""]), np.uint8)]
        inside = np.diff((self.folded != 0).view(np.int8), prepend=np.int8(0), append=np.int8(0))
        self.starts, self.ends = np.flatnonzero(inside == 1), np.flatnonzero(inside == -1)
        text_ends = np.cumsum([len(p) + 1 for p in parts])
        self.first = np.concatenate([[0], np.searchsorted(self.starts, text_ends)])
        self.text = np.repeat(np.arange(len(parts)), np.diff(self.first))
        self.hashes = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(self.starts):  # in blocks, for a bounded working set
            end = max(at + 1, int(np.searchsorted(self.ends, self.starts[at] + BLOCK_BYTES, "right")))
            self.hashes[at:end] = self._hash(at, end)
            at = end

    def _hash(self, at: int, end: int) -> np.ndarray:
        starts, ends = self.starts[at:end] - self.starts[at], self.ends[at:end] - self.starts[at]
        values = self.folded[self.starts[at]:self.ends[end - 1]].astype(np.uint64)
        sizes = np.diff(starts, append=ends[-1])
        powers = np.full(int(sizes.max()), _BASE)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        values *= powers[np.arange(len(values)) - np.repeat(starts, sizes)]  # separators are zero and add nothing
        return _mixed(np.add.reduceat(values, starts))

    def fingerprints(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and fingerprint of each window of ``length`` words within one text."""
        count = len(self.hashes) - length + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        run = min(RUN_WORDS, length)
        runs = np.zeros(len(self.hashes) - run + 1, np.uint64)
        for k in range(run):
            runs = runs * _BASE + self.hashes[k:k + len(runs)]
        runs = _mixed(runs)
        smallest = runs[:count]
        for k in range(1, length - run + 1):
            smallest = np.minimum(smallest, runs[k:k + count])
        whole = np.flatnonzero(self.text[:count] == self.text[length - 1:])
        return whole, smallest[whole]

    def digest(self, start: int, length: int) -> bytes:
        """Digest of ``length`` words joined by one blank."""
        words = self.folded[self.starts[start]:self.ends[start + length - 1]].tobytes().replace(b"\0", b" ").split()
        return hashlib.blake2b(b" ".join(words), digest_size=16).digest()


def _benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str, window_words: int) -> DataFrame:
    """``item, length, fingerprint, digest`` of every window of every item."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, rows = Words(batch.column(1).to_pylist()), []
        for length in range(1, window_words + 1):
            starts, prints = words.fingerprints(length)
            own = np.diff(words.first)[words.text[starts]]  # words of the item
            kept = (own == length) | (length == window_words)
            for start, smallest in zip(starts[kept].tolist(), prints[kept].view(np.int64).tolist()):
                rows.append((int(words.text[start]), length, smallest, words.digest(start, length)))
        texts, lengths, prints, digests = zip(*rows) if rows else ((), (), (), ())
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(texts, pa.int64())), pa.array(lengths, pa.int32()),
             pa.array(prints, pa.int64()), pa.array(digests, pa.binary())], ["item", "length", "fingerprint", "digest"])

    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    return map_texts(rows, "text", "item string, length int, fingerprint bigint, digest binary", run)


def _candidates(docs: DataFrame, id_col: str, text_col: str, known: HashFilter, lengths: list[int]) -> DataFrame:
    """``id, row, n_words`` of each document and the windows whose fingerprint the filter has."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch.column(2).to_pylist())
        found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for length in lengths:
            starts, prints = words.fingerprints(length)
            if not len(starts):
                continue
            # Neighbouring windows mostly keep the same fingerprint, which is looked up once.
            changes = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]]))
            passing = known.passes(prints[changes])
            for at in np.flatnonzero(np.repeat(passing, np.diff(changes, append=len(prints)))):
                start = int(starts[at])
                text = int(words.text[start])
                found[text].append({"start": start - int(words.first[text]), "length": length,
                                    "digest": words.digest(start, length)})
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int32()), ("digest", pa.binary())]))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(np.diff(words.first)), pa.array(found, kind)],
            ["id", "row", "n_words", "windows"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                       F.col(text_col).cast("string").alias("text"))
    return map_texts(rows, "text", f"id {kind}, row bigint, n_words bigint, "
                                   "windows array<struct<start:bigint,length:int,digest:binary>>", run)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       window_words: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document repeats benchmark items.

    A benchmark item is made of its windows of ``window_words`` consecutive
    words, or of all its words if it has fewer. Returns for every document row
    ``<id_col>, n_words, n_hit`` (words inside any occurrence of a window),
    ``n_items, items_sha256`` (of the sorted ids of the items met, joined by
    commas) and ``contaminated``. Null texts and texts without words have no
    hit; items without words match nothing, items without an id count as hits
    but aren't listed. Repeated rows are judged one by one.
    """
    shared_dir(docs.sparkSession)
    windows = _benchmark_windows(benchmark, item_col, item_text_col, window_words).distinct().checkpoint()
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    known = HashFilter(windows, "fingerprint")
    scanned = _candidates(docs, id_col, text_col, known, lengths).checkpoint()
    # Windows met by the same items share a class, so a document joins each set of items once.
    classes = (windows.select("digest", "item").distinct().groupBy("digest")
               .agg(F.struct(F.sum(F.xxhash64("item").cast("decimal(38,0)")),
                             F.sum(F.hash("item").cast("bigint")), F.count("item")).alias("class")))
    chosen = classes.groupBy("class").agg(F.min("digest").alias("digest"))
    members = chosen.join(windows.select("digest", "item").distinct(), "digest").select("class", "item")
    hits = (scanned.select("row", F.inline("windows")).join(classes, "digest")
            .select("row", "start", (F.col("start") + F.col("length")).alias("end"), "class"))
    before = F.max("end").over(Window.partitionBy("row").orderBy("start", "end")
                               .rowsBetween(Window.unboundedPreceding, -1))
    covered = (hits.select("row", "end", F.greatest("start", F.coalesce(before, F.lit(0))).alias("from"))
               .groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit")))
    items = (hits.select("row", "class").distinct().join(members, "class").groupBy("row")
             .agg(F.array_sort(F.collect_set("item")).alias("items")))
    return (scanned.drop("windows").join(covered, "row", "left").join(items, "row", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
                    F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        window_words: int = WINDOW_WORDS) -> DataFrame:
    """Documents that repeat no benchmark window, with all their columns; rows without an id stay."""
    found = find_contamination(docs, benchmark, id_col, text_col, window_words=window_words)
    return docs.join(found.where("contaminated").select(id_col).distinct(), id_col, "left_anti").select(*docs.columns)

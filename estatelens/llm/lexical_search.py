"""Ranked word search for many queries at once, with exact scores.

What a word adds to a document's score, its impact, depends on how often it
stands there, how rare it is and how long the document is. The impacts of a
document are folded into a short sketch: words share its places by their hash,
and each place keeps the largest impact. Looking up the words of a query in the
sketch thus gives a score that the document can't exceed. One matrix product
bounds the scores of a block of documents for all queries; documents are then
scored exactly from the highest bound down, until the next bound is below the
score of the last place in the ranking.

Queries are taken in batches of bounded size. For each batch every text is read
once, and only counts of the batch's words are stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.arrow_text import map_texts
from estatelens.llm.winnowing import Words
from estatelens.session import shared_dir

SKETCH_PLACES = 1024
# Most distinct words and queries of a batch, unless one query has more.
BATCH_WORDS, BATCH_QUERIES = 200_000, 2_048
# Cells of the bound and sketch matrices held at once.
BLOCK_CELLS = 1 << 21
NO_ID = (1 << 63) - 1


def _query_words(queries: DataFrame) -> DataFrame:
    """``query, word, times`` for every distinct word of every query."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch.column("text").to_pylist())
        order = np.lexsort((words.hashes, words.text))
        text, own = words.text[order], words.hashes[order]
        new = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (own[1:] != own[:-1]))) if len(own) else order
        return pa.RecordBatch.from_arrays(
            [batch.column("query").take(pa.array(text[new])), pa.array(own[new].view(np.int64)),
             pa.array(np.diff(new, append=len(own)))], ["query", "word", "times"])

    return map_texts(queries, "text", "query bigint, word bigint, times bigint", run)


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``id, length`` of every text with words, and how often it holds which words of the sorted vocabulary."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        words = Words(batch.column("text").to_pylist())
        lengths = np.diff(words.first)
        place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
        known = vocabulary[place] == words.hashes
        keys, times = np.unique(words.text[known] * len(vocabulary) + place[known], return_counts=True)
        starts = np.searchsorted(keys, np.arange(len(lengths) + 1) * len(vocabulary)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(starts), pa.array(v.astype(np.int32))) for v in (keys % len(vocabulary), times)]
        found = pa.RecordBatch.from_arrays([batch.column("id"), pa.array(lengths), *lists], ["id", "length", "words", "times"])
        return found.filter(pa.array(lengths > 0))

    return map_texts(docs, "text", "id bigint, length bigint, words array<int>, times array<int>", run)


@dataclass
class _Queries:
    """A batch of queries against a vocabulary: number, place in the vocabulary and count of each distinct word."""

    numbers: np.ndarray  # as in the query table, ascending
    first: np.ndarray  # the words of query k are those from first[k] to first[k + 1]
    word: np.ndarray
    times: np.ndarray
    weights: np.ndarray  # of each word in the vocabulary
    documents: int
    total_length: int

    def impacts(self, length: np.ndarray, word: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What each word adds to the score of a text of this length."""
        damping = 75 + 25 * length * self.documents // self.total_length
        return self.weights[word] * (1_000_000_000 * times // (1000 * times + 12 * damping))

    def folded(self, places: np.ndarray, size: int) -> np.ndarray:
        """How often each query looks up each place of a sketch."""
        out = np.zeros((size, len(self.numbers)))
        np.add.at(out, (places[self.word], np.repeat(np.arange(len(self.numbers)), np.diff(self.first))), self.times)
        return out


class _Block:
    """The counted words of some documents."""

    def __init__(self, batch: pa.RecordBatch, queries: _Queries):
        self.ids, words = batch.column("id").to_numpy(), batch.column("words")
        sizes = np.diff(words.offsets.to_numpy())
        self.text, self.word = np.repeat(np.arange(len(sizes)), sizes), words.flatten().to_numpy().astype(np.int64)
        times = batch.column("times").flatten().to_numpy().astype(np.int64)
        self.impact = queries.impacts(batch.column("length").to_numpy()[self.text], self.word, times)
        self.queries, self.keys = queries, self.text * len(queries.weights) + self.word

    def sketches(self, places: np.ndarray, size: int) -> np.ndarray:
        out = np.zeros((len(self.ids), size))
        np.maximum.at(out, (self.text, places[self.word]), self.impact)
        return out

    def scores(self, text: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Exact scores of pairs."""
        first, sizes = self.queries.first[query], np.diff(self.queries.first)[query]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(first - ends + sizes, sizes)
        keys = np.repeat(text, sizes) * len(self.queries.weights) + self.queries.word[at]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.add.reduceat(np.where(self.keys[found] == keys, self.impact[found] * self.queries.times[at], 0), ends - sizes)


class _Ranking:
    """The best documents of each query so far."""

    def __init__(self, queries: int, most: int):
        self.query, self.score, self.ids = (np.zeros(0, np.int64) for _ in range(3))
        self.least, self.most = np.ones(queries, np.int64), most  # the score that still matters

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        kept = score >= self.least[query]
        query, score, ids = (np.concatenate([old, new[kept]]) for old, new in
                             ((self.query, query), (self.score, score), (self.ids, ids)))
        order = np.lexsort((ids, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order = order[rank < self.most]
        self.query, self.score, self.ids = query[rank < self.most], score[order], ids[order]
        last = rank[rank < self.most] == self.most - 1
        self.least[self.query[last]] = self.score[last]


def _rank(queries: _Queries, places: np.ndarray, size: int, most: int):
    """Over counted words: the best documents of the partition for each query."""
    lookups = queries.folded(places, size)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, rows = _Ranking(len(queries.numbers), most), max(1, BLOCK_CELLS // max(size, len(queries.numbers)))
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                block = _Block(batch.slice(at, rows), queries)
                if not len(block.keys):
                    continue
                bounds = block.sketches(places, size) @ lookups
                query, text = np.nonzero(bounds.T >= best.least[:, None])
                bound = bounds[text, query]
                order = np.lexsort((-bound, query))
                query, text, bound = query[order], text[order], bound[order]
                step = most
                while len(query):  # from the highest bounds down
                    turn = np.arange(len(query)) - np.searchsorted(query, query) < step
                    best.add(query[turn], block.scores(text[turn], query[turn]), block.ids[text[turn]])
                    left = ~turn & (bound >= best.least[query])
                    query, text, bound, step = query[left], text[left], bound[left], 2 * step
        yield pa.RecordBatch.from_arrays([pa.array(queries.numbers[best.query]), pa.array(best.ids), pa.array(best.score)],
                                         ["query", "id", "score"])

    return run


def _search_batch(docs: DataFrame, words: DataFrame, most: int, size: int) -> DataFrame:
    """``query, id, score`` of the best documents of each partition."""
    wanted = words.orderBy("query", "word").toArrow()
    number, word, times = (wanted.column(c).to_numpy() for c in ("query", "word", "times"))
    vocabulary = np.unique(word.view(np.uint64))
    counted = _word_counts(docs, vocabulary).checkpoint()
    totals = counted.agg(F.count("*").alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("length")).first()
    having = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        having[row.word] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * totals.documents + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)
    numbers, first = np.unique(number, return_index=True)
    queries = _Queries(numbers, np.append(first, len(number)), np.searchsorted(vocabulary, word.view(np.uint64)), times,
                       weights, totals.documents, totals.length)
    places = (vocabulary % np.uint64(size)).astype(np.int64)
    return counted.mapInArrow(_rank(queries, places, size, most), "query bigint, id bigint, score bigint")


def search(docs: DataFrame, queries: DataFrame, most: int = 20, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text", size: int = SKETCH_PLACES) -> DataFrame:
    """The ``most`` best-scoring documents for every query.

    Words are runs of letters, digits and non-ASCII characters, A to Z in lower
    case. Returns ``<query_col>, rank, <id_col>, score``: ranks count from 1,
    equal scores go by id. Documents without a word of the query don't appear.

    Null texts have no words. Ids of documents are integers, null ones come
    last among equal scores; repeated rows are ranked one by one, and so are
    repeated queries. ``size`` is the length of a sketch; it changes the work,
    never the result. Words are told apart by 64-bit hashes.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("id"),
                        F.col(text_col).cast("string").alias("text"))
    named = queries.select(F.monotonically_increasing_id().alias("query"), F.col(query_col).alias("name"),
                           F.col(query_text_col).cast("string").alias("text")).checkpoint()
    words = _query_words(named.select("query", "text")).checkpoint()
    asked = words.agg(F.count("*").alias("words"), F.count_distinct("query").alias("queries")).first()
    batches = 1 + max(asked.words // BATCH_WORDS, asked.queries // BATCH_QUERIES)
    found = docs.sparkSession.createDataFrame([], "query bigint, id bigint, score bigint")
    for batch in range(batches if asked.words else 0):
        part = words.where(F.pmod(F.xxhash64("query"), F.lit(batches)) == batch)
        if not part.isEmpty():
            found = found.union(_search_batch(texts, part, most, size))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(named.drop("text"), "query").select(
        F.col("name").alias(query_col), "rank", F.when(F.col("id") < NO_ID, F.col("id")).alias(id_col), "score")

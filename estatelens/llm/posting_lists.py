"""Nearest neighbours by inner product over balanced posting lists.

Vectors are clustered, and each cluster's vectors form a posting list. Vectors
near a border go into the lists of several clusters, large lists are kept in
parts of bounded size. Cluster centres are linked to their nearest others; a
best-first walk over this graph, held in memory by every task, finds the lists
near a vector, and those much farther away than the nearest one are pruned.
Spark brings the chosen queries and each part of a list together, where exact
inner products are computed.

Equal vectors are folded into one with its smallest ids before anything else,
so copies cost nothing. To turn the largest inner product into the smallest
distance, vectors get one more component that brings them all to equal length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.session import shared_dir

# The index is fitted on about this many vectors at most, chosen by a hash.
SAMPLE_ROWS = 40_000
_HASHES = 1 << 30
LIST_ROWS = 400
PART_ROWS = 16_384
COPIES = 4
LINKS = 24
ENTRIES = 32
STEP = 4
LEAST_LISTS = 8


@dataclass
class Centres:
    """Cluster centres and the graph between them."""

    points: np.ndarray
    links: np.ndarray
    entries: np.ndarray
    longest: float

    def lift(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Vectors with the component that gives all of them the length of the longest; 0 for queries."""
        rest = 0 * vectors[:, 0] if query else self.longest**2 - (vectors**2).sum(1)
        return np.hstack([vectors, np.sqrt(np.maximum(rest, 0))[:, None]]).astype(np.float32)

    def near(self, vectors: np.ndarray, ratio: float, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Near centres of each vector and their squared distances, nearest first.

        Walks the graph from fixed entries, always on from the nearest centres
        not yet visited, until it has visited the ``least`` nearest ones and all
        within ``ratio`` times the nearest distance. Centres that the walk has
        not met have an infinite distance.
        """
        rows = np.arange(len(vectors))[:, None]
        known = np.full((len(vectors), len(self.points)), np.inf, np.float32)
        visited = np.zeros(known.shape, bool)
        met = np.broadcast_to(self.entries, (len(vectors), len(self.entries)))
        least, step = min(least, len(self.points)), min(STEP, len(self.points))
        while True:
            known[rows, met] = self._distance(vectors, met)
            limit = np.maximum(np.partition(known, least - 1, 1)[:, least - 1], known.min(1) * ratio**2)
            waiting = np.where(visited | (known > limit[:, None]), np.inf, known)
            nearest = np.argpartition(waiting, step - 1, 1)[:, :step]
            going = np.isfinite(waiting[rows, nearest])
            if not going.any():
                order = np.argsort(known, 1, kind="stable")
                return order, known[rows, order]
            visited[rows, nearest] |= going
            met = self.links[nearest].reshape(len(vectors), -1)

    def _distance(self, vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
        points = self.points[centres]
        return (vectors**2).sum(1)[:, None] - 2 * np.einsum("nd,nkd->nk", vectors, points) + (points**2).sum(2)


def cluster(sample: np.ndarray, lists: int, longest: float, rounds: int = 12, seed: int = 1) -> Centres:
    """k-means over the sample, and the graph of the centres."""
    lifted = Centres(sample, sample, sample, longest).lift(sample, query=False)
    rng = np.random.default_rng(seed)
    points = lifted[rng.choice(len(lifted), lists, replace=False)]
    for _ in range(rounds):
        own = np.concatenate([((points**2).sum(1) - 2 * part @ points.T).argmin(1)
                              for part in np.array_split(lifted, -(-len(lifted) // 4096))])
        sizes = np.bincount(own, minlength=lists)
        sums = np.stack([np.bincount(own, lifted[:, d], lists) for d in range(lifted.shape[1])], 1)
        empty = sizes == 0
        points = (sums / np.maximum(sizes, 1)[:, None]).astype(np.float32)
        points[empty] = lifted[rng.choice(len(lifted), int(empty.sum()))]
    apart = (points**2).sum(1)[:, None] + (points**2).sum(1) - 2 * points @ points.T
    np.fill_diagonal(apart, np.inf)
    links = np.argsort(apart, 1, kind="stable")[:, :max(1, min(LINKS, lists - 1))] % lists
    entries, gap = [0], apart[0].copy()
    while len(entries) < min(ENTRIES, lists):  # each next entry is the centre farthest from those before
        gap[entries] = -np.inf
        entries.append(int(gap.argmax()))
        gap = np.minimum(gap, apart[entries[-1]])
    return Centres(points, links, np.array(entries), longest)


def border_lists(distance: np.ndarray, ratio: float) -> np.ndarray:
    """Which of the near lists take a copy of each vector.

    The ``COPIES`` nearest lists qualify, up to ``ratio`` times the nearest
    distance.
    """
    taken = distance <= distance[:, :1] * ratio**2 + 1e-6
    taken[:, COPIES:] = False
    return taken


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long vectors as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def vector_type(rows: DataFrame, vector_col: str) -> str:
    """Single precision is kept as it is, for smaller rows; all else becomes double."""
    kind = rows.schema[vector_col].dataType.simpleString()
    return kind if kind == "array<float>" else "array<double>"


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast(vector_type(rows, vector_col))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def _assign(rows: DataFrame, centres: Centres, query: bool, ratio: float) -> DataFrame:
    """``list, key, vector``: the lists that hold a vector or are searched for a query."""

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                near, distance = centres.near(centres.lift(_matrix(part.column(1)), query), ratio, LEAST_LISTS)
                taken = (distance <= distance[:, :1] * ratio**2 + 1e-6 if query
                         else border_lists(distance, ratio))
                row, at = np.nonzero(taken)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(near[row, at].astype(np.int32)), *part.take(pa.array(row)).columns], ["list", "key", "vector"])

    return rows.select("key", "vector").mapInArrow(run, f"list int, key bigint, vector {vector_type(rows, 'vector')}")


def nearest_of_lists(candidates: pa.Table, questions: pa.Table, count: int) -> pa.Table:
    """The ``count`` best candidates of every question in the lists that it names; equal scores go by key."""
    empty = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    query, key, score = ([part] for part in empty)
    if candidates.num_rows and questions.num_rows:
        lists, keys, asking = (t.column(c).to_numpy() for t, c in ((candidates, "list"), (candidates, "key"), (questions, "list")))
        points, wanted = (_matrix(t.column("vector").combine_chunks()) for t in (candidates, questions))
        names = questions.column("key").to_numpy()
        for number in np.unique(asking):
            own = np.flatnonzero(lists == number)
            own = own[np.argsort(keys[own])]
            for rows in np.array_split(np.flatnonzero(asking == number), -(-(asking == number).sum() // 512)):
                scores = wanted[rows] @ points[own].T
                top = np.argsort(-scores, 1, kind="stable")[:, :count]
                query.append(np.repeat(names[rows], top.shape[1]))
                key.append(keys[own][top].ravel())
                score.append(np.take_along_axis(scores, top, 1).ravel())
    query, key, score = map(np.concatenate, (query, key, score))
    order = np.lexsort((-score, key, query))  # a candidate of several lists counts once
    new = np.diff(query[order], prepend=-1).astype(bool) | np.diff(key[order], prepend=-1).astype(bool)
    if len(order):
        new[0] = True
    order = order[new]
    order = order[np.lexsort((key[order], -score[order], query[order]))]
    first = np.searchsorted(query[order], query[order])
    order = order[np.arange(len(order)) - first < count]
    return pa.table([query[order], key[order], score[order]], ["query", "key", "score"])


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
           border_ratio: float = 1.03, search_ratio: float = 1.14, list_rows: int = LIST_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, other than the one with its id.

    Returns ``query_id, rank, <id_col>, score``; equal scores are ranked by id,
    and a query with fewer candidates found gets fewer rows. Vectors that are
    null, all zero, of another dimension than most, without an id or with a
    null or non-finite component take no part, neither as query nor as
    candidate. Repeated rows count once.
    """
    shared_dir(vectors.sparkSession)
    rows, asked = (_usable(t, id_col, vector_col) for t in (vectors, queries))
    # Of equal vectors only the smallest ids can be among the nearest.
    first = Window.partitionBy("vector").orderBy("id")
    folded = (rows.distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
              .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
              .withColumn("key", F.col("ids")[0]).checkpoint())
    facts = folded.agg(F.mode(F.size("vector")).alias("size"), F.count("*").alias("n")).first()
    result = f"query_id bigint, rank int, {id_col} bigint, score double"
    if not facts.n:
        return vectors.sparkSession.createDataFrame([], result)
    folded = folded.where(F.size("vector") == facts.size)
    longest = folded.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).first()[0] ** 0.5
    share = F.lit(int(_HASHES * min(1.0, SAMPLE_ROWS / facts.n)))
    sample = _matrix(folded.where(F.pmod(F.xxhash64("key"), F.lit(_HASHES)) < share).select("vector").toArrow()
                     .column(0).combine_chunks())
    lists = max(1, min(facts.n // list_rows, len(sample) // 8))
    centres = cluster(sample, lists, longest)

    asked = (asked.where(F.size("vector") == facts.size).distinct()
             .withColumn("key", F.xxhash64("vector")).checkpoint())
    stored = _assign(folded, centres, False, border_ratio).checkpoint()
    # Small lists share a group, a large one is spread over several parts of a group.
    groups = -(-stored.count() // PART_ROWS)
    parts = (stored.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
             .withColumn("group", F.col("list") % groups))
    stored = stored.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("key"), "parts")).drop("parts")
    wanted = (_assign(asked.dropDuplicates(["key", "vector"]), centres, True, search_ratio).join(parts, "list")
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))).drop("parts"))
    wanted = wanted.toDF(*wanted.columns)  # both sides hold columns of ``parts``

    def best(candidates: pa.Table, questions: pa.Table) -> pa.Table:
        return nearest_of_lists(candidates, questions, k + 1)

    found = (stored.groupBy("group", "part").cogroup(wanted.groupBy("group", "part"))
             .applyInArrow(best, "query bigint, key bigint, score double"))
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    # No id of a vector behind the first k + 1 can be among the nearest.
    leading = (found.groupBy("query", F.col("key").alias("id")).agg(F.max("score").alias("score"))
               .withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1))
    top = (leading.select("query", F.col("id").alias("key"), "score").join(folded.select("key", "ids"), "key")
           .select("query", "score", F.explode("ids").alias("id")).withColumn("n", F.row_number().over(nearest))
           .where(F.col("n") <= k + 1).groupBy("query")
           .agg(F.array_sort(F.collect_list(F.struct("n", "id", "score"))).alias("top")))
    own = asked.select(F.col("id").alias("query_id"), F.col("key").alias("query")).join(top, "query")
    others = F.slice(F.filter("top", lambda t: t.id != F.col("query_id")), 1, k)
    return (own.select("query_id", F.posexplode(others).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(id_col), "hit.score"))

"""A hash tree over a dataset, so that any row can be proven to belong to it.

Every row is hashed to a leaf. The leaves of each source, in order of their ids,
are hashed in runs of sixteen to parents, those again, up to one hash for the
source, and the hashes of all sources likewise to one for the dataset. A row's
proof is the hashes beside it on the way up: whoever holds the row, its proof
and the dataset's hash can tell whether the row was changed.

Parents are made by a pivot: the children of each one are spread over sixteen
columns, whose concatenation is hashed; a child's siblings are the same columns
without its own. Leaves are numbered across sorted partitions, so no task
needs to hold a whole source.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.session import shared_dir

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
CHILDREN = [f"child_{k}" for k in range(FANOUT)]
PATH = "array<struct<left:string,right:string>>"


def leaf_hash(values: Sequence[Column]) -> Column:
    """Hash of a row: each value with its length in bytes before it, ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``at``, the place of each row within its ``tree`` in ``order``, and ``size``, the rows of the tree.

    Rows are range-partitioned and sorted; a row's place is its place in the
    partition plus what earlier partitions hold of its tree.
    """
    ranked = (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint()
              .withColumn("_part", F.shiftrightunsigned("_place", 33)))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (ranked.groupBy("_part", "tree").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
                 .select("_part", "tree", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"),
                         F.sum("_rows").over(tree).alias("size")))
    return (ranked.join(stretches, ["_part", "tree"]).withColumn("at", F.col("_place") - F.col("_first") + F.col("_before"))
            .select(*rows.columns, "at", "size"))


def _parents(nodes: DataFrame) -> DataFrame:
    """Parents of ``tree, at, size, hash`` nodes, with their children in columns."""
    slot = F.col("at") % FANOUT
    return (nodes.groupBy("tree", F.expr(f"at div {FANOUT}").alias("at"))
            .agg(F.expr(f"(max(size) + {FANOUT - 1}) div {FANOUT}").alias("size"),
                 *[F.max(F.when(slot == k, F.col("hash"))).alias(c) for k, c in enumerate(CHILDREN)])
            .withColumn("hash", F.sha2(F.concat_ws("", *CHILDREN), 256)))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes and, as long as a tree has several, the level above them; each is stored."""
    found = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        found.append(_parents(found[-1].where("size > 1")).checkpoint())
        largest = -(-largest // FANOUT)
    return found


def _tops(levels: list[DataFrame]) -> DataFrame:
    """``tree, hash`` of the one node left at the top of each tree."""
    return functools.reduce(DataFrame.union, [level.where("size = 1").select("tree", "hash") for level in levels])


def _siblings() -> Column:
    """Hashes left and right of slot ``_slot``, from the columns of its parent."""
    beside = [F.when(F.col("_slot") > k, F.col(f"_{c}")) for k, c in enumerate(CHILDREN)]
    after = [F.when(F.col("_slot") < k, F.col(f"_{c}")) for k, c in enumerate(CHILDREN)]
    return F.struct(F.concat_ws("", *beside).alias("left"), F.concat_ws("", *after).alias("right"))


def _with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest level with ``path``, the siblings from there up, and other columns of ``above``.

    ``above`` holds ``tree`` and the ``path`` that goes on from the top of each tree.
    """
    more = [c for c in above.columns if c not in ("tree", "path")]
    parents = None
    for level in reversed(levels):
        found = level.where("size = 1").join(above, "tree").select(*level.columns, "path", *more)
        if parents is not None:
            up = parents.select("tree", F.col("at").alias("_parent"), F.col("path").alias("_path"), *more,
                                *[F.col(c).alias(f"_{c}") for c in CHILDREN])
            inner = (level.where("size > 1").withColumn("_parent", F.expr(f"at div {FANOUT}"))
                     .join(up, ["tree", "_parent"]).withColumn("_slot", F.col("at") % FANOUT))
            found = found.union(inner.select(*level.columns, F.concat(F.array(_siblings()), "_path").alias("path"), *more))
        parents = found
    return parents


def folded_root(leaf: Column, path: Column) -> Column:
    """The dataset's hash as it follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda own, beside: F.sha2(F.concat(beside.left, own, beside.right), 256))


def build_manifest(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", fields: Sequence[str] = FIELDS,
                   more: Sequence[str] = ()) -> DataFrame:
    """The place of every row in the hash tree of the dataset.

    Returns ``<id_col>, leaf, subroot, root, path`` and the columns named in
    ``more``: ``subroot`` is the hash of the row's source, ``root`` that of the
    dataset, and ``path`` the hashes ``left`` and ``right`` of the row's own on
    each level, from the leaf up. Leaves cover ``fields``.

    Null is a source of its own, before all others. Null ids come first in
    their source, and rows with equal ids are ordered by their leaves, so the
    order of the input doesn't change any hash.
    """
    shared_dir(docs.sparkSession)
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).alias("id"), leaf_hash([F.col(f) for f in fields]).alias("hash"),
        F.struct(F.lit(None).alias("none"), *more).alias("more"), F.monotonically_increasing_id().alias("row")).checkpoint()
    levels = _levels(_numbered(leaves, ["id", "hash", "row"]))
    sources = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash")
    source_levels = _levels(_numbered(sources, ["name"]))
    top = _tops(source_levels)
    root = top.first()
    above = _with_paths(source_levels, top.select("tree", F.array().cast(PATH).alias("path"))).select(F.col("name").alias("tree"), "path", F.col("hash").alias("subroot"))
    return _with_paths(levels, above.checkpoint()).select(
        F.col("id").alias(id_col), F.col("hash").alias("leaf"), "subroot", F.lit(root and root.hash).alias("root"), "path",
        *[F.col("more").getField(c).alias(c) for c in more])

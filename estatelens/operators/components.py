"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of the component of every linked node.

    ``links`` has two non-null bigint columns, ``a`` and ``b``; repeated links,
    loops and both directions are allowed. Returns ``node, component`` for each
    node that has a link to another node. Nodes are re-attached to ever smaller
    neighbours, first upwards and then downwards, until each component is one
    star; the number of passes grows with the logarithm of its diameter, no
    pass makes more links than it was given, and each is stored in the shared
    checkpoint folder.
    """
    shared_dir(links.sparkSession)
    stars = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        around = stars.union(stars.select("b", "a"))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        stars = (around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        least = stars.groupBy("a").agg(F.min("b").alias("least"))
        joined = stars.join(least, "a")
        stars = (joined.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
                 .union(least.select("a", F.col("least").alias("b")))
                 .distinct().checkpoint())
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state

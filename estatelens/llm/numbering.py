"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 64


def number_within(rows: DataFrame, group: list[str], order: list[str], name: str, parts: int = PARTS) -> DataFrame:
    """Number the rows of each group from 0 without gaps, as bigint column ``name``.

    A group is numbered in ``parts`` parts of about equal size, each starting
    where the parts before it end, so no task holds a whole group. ``order``
    names non-null columns that tell rows apart; ``rows`` is read twice and
    should be stored.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    key = [*group, "_part"]
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*key).agg(F.count("*").alias("_rows"))
              .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    ranked = dealt.withColumn("_rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
    return (ranked.join(starts, key).withColumn(name, F.col("_start") + F.col("_rank") - 1)
            .select(*[c for c in rows.columns if c != name], name))

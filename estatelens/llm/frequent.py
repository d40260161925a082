"""The most frequent keys of a large count table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Rows with the largest ``n``, at most ``most`` of them, without sorting the table.

    Counts are grouped into levels about two per cent apart, and whole levels
    are taken from the top, as long as they fit. ``counts`` is read twice.
    """
    level = F.floor(F.log2("n") * 32)
    least, taken = None, 0
    for row in counts.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).orderBy(F.desc("level")).collect():
        taken += row.rows
        if taken > most:
            break
        least = row.level
    return counts.where(level >= least) if least is not None else counts.limit(0)

"""Marked places in texts: how they are written down and summed up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``rank`` orders kinds that start at the same place; positions count code points, the end is exclusive.
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def joined(spans: Column | str) -> Column:
    """``kind:start:end`` of each span by start and rank, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def count_of(spans: Column | str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("bigint")

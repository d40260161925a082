"""Seeded, stateless pseudo-random draws from MD5 hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def h32(text: Column) -> Column:
    """First eight hex digits of the MD5 of the UTF-8 text, as an unsigned integer."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_hash(seed: int, *parts) -> Column:
    """``h32`` of ``seed:part1:part2...``; parts are literals or columns."""
    pieces = [F.lit(str(seed))]
    for p in parts:
        pieces += [F.lit(":"), p if isinstance(p, Column) else F.lit(str(p))]
    return h32(F.concat(*pieces))

"""Shards of equal size in bytes, cut by repeated histograms of the sort key.

Rows are ordered by a hash of their text and then by a hash that is their own.
Each round counts the exact bytes between evenly spaced probe keys, over all
partitions at once, and spaces new probes only inside the intervals where a
boundary must still move. Once every boundary is within the tolerance, rows
are exchanged once. Equal texts are neighbours in this order and stay
together unless a group is too large to end near a boundary.

Everything here is DataFrame functions; only histograms reach the driver, with
a number of rows that depends on the shard count alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.numbering import number_within
from estatelens.session import shared_dir

ROW_OVERHEAD = 16
PROBES = 1024
KEY_END = 1 << 63


@dataclass(frozen=True)
class _Interval:
    """Keys from ``text_low`` to ``text_high`` and, where those name one text hash, a range of row hashes."""

    text_low: int = 0
    text_high: int = KEY_END - 1
    row_low: int = 0
    row_high: int = KEY_END - 1

    @property
    def by_row(self) -> bool:
        return self.text_low == self.text_high

    @property
    def low(self) -> int:
        return self.row_low if self.by_row else self.text_low

    @property
    def high(self) -> int:
        return self.row_high if self.by_row else self.text_high

    def step(self, probes: int) -> int:
        return max(1, -(-(self.high - self.low + 1) // probes))

    def cell(self, number: int, probes: int) -> _Interval:
        """The part between two neighbouring probes."""
        low = self.low + number * self.step(probes)
        high = min(self.high, low + self.step(probes) - 1)
        return (_Interval(self.text_low, self.text_high, low, high) if self.by_row else _Interval(low, high))


def _structs(rows: list[tuple], names: list[str]) -> F.Column:
    """A literal array of bigint structs."""
    return F.array(*[F.struct(*[F.lit(v).cast("bigint").alias(n) for n, v in zip(names, row)]) for row in rows])


def _histogram(keyed: DataFrame, intervals: list[_Interval], coarse: int, probes: int) -> dict:
    """Bytes and rows between neighbouring probes: {(interval number, cell): (bytes, rows)}."""
    names = ["cell", "number", "text_low", "text_high", "row_low", "row_high", "step", "by_row"]
    table = keyed.sparkSession.range(1).select(F.inline(_structs([
        (i.text_low // coarse, n, i.text_low, i.text_high, i.row_low, i.row_high, i.step(probes), i.by_row)
        for n, i in enumerate(intervals)], names)))
    inside = (keyed.join(F.broadcast(table), "cell")
              .where("text_key between text_low and text_high and row_key between row_low and row_high"))
    at = F.expr("if(by_row = 1, (row_key - row_low) div step, (text_key - text_low) div step)")
    found = inside.groupBy("number", at.alias("at")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    return {(r.number, r["at"]): (r.bytes, r.rows) for r in found.collect()}


def find_splitters(keyed: DataFrame, shards: int, tolerance: float, coarse: int) -> list[tuple[int, int]]:
    """First key ``(text_key, row_key)`` of every shard but the first.

    ``keyed`` is stored, with bigint columns ``text_key, row_key, size`` and
    ``cell``, the text key divided by ``coarse``. A boundary may miss its place
    by ``tolerance`` times the size of a shard, or by part of one row.
    """
    cells = {r.cell: r.bytes for r in keyed.groupBy("cell").agg(F.sum("size").alias("bytes")).collect()}
    total = sum(cells.values())
    allowed = total / shards * tolerance
    found: dict[int, tuple[int, int]] = {}
    # Boundaries still to be placed, with the bytes below their interval.
    pending: dict[int, tuple[_Interval, int]] = {}

    def place(goal: int, parts: list[tuple[_Interval, int, int]], below: int) -> None:
        target = total * goal / shards
        for part, size, rows in parts:
            if below + size >= target:
                after = (part.text_high, part.row_high + 1) if part.by_row else (part.text_high + 1, 0)
                ends = [(abs(target - below), (part.text_low, part.row_low)),
                        (abs(below + size - target), tuple(min(k, KEY_END - 1) for k in after))]
                if min(ends)[0] <= allowed or rows == 1 or part.by_row and part.low == part.high:
                    found[goal] = min(ends)[1]
                else:
                    pending[goal] = part, below
                return
            below += size
        found[goal] = (KEY_END - 1, KEY_END - 1)

    first = [(_Interval(c * coarse, (c + 1) * coarse - 1), size, 0) for c, size in sorted(cells.items())]
    for goal in range(1, shards):
        place(goal, first, 0)
    while pending:
        work, pending = pending, {}
        intervals = list(dict.fromkeys(i for i, _ in work.values()))
        counted = _histogram(keyed, intervals, coarse, PROBES)
        parts: dict[int, list] = {n: [] for n in range(len(intervals))}
        for (n, at), (size, rows) in sorted(counted.items()):
            parts[n].append((intervals[n].cell(at, PROBES), size, rows))
        for goal, (interval, below) in work.items():
            place(goal, parts[intervals.index(interval)], below)
    return [found[goal] for goal in range(1, shards)]


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                   tolerance: float = 0.005) -> DataFrame:
    """Put every row into one of ``shards`` shards of nearly equal size.

    Returns ``<id_col>, size, text_crc32, shard, slot``: size is the UTF-8
    bytes of the text plus 16, ``slot`` numbers the rows of a shard from 0
    without gaps. Null texts count as empty. Repeated rows and null ids are
    placed like any other row. With fewer rows than shards some stay empty.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    coarse = KEY_END >> max(12, (shards * 16).bit_length())
    keyed = (docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + ROW_OVERHEAD).cast("bigint").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"),
                         F.shiftrightunsigned(F.xxhash64(text), 1).alias("text_key"))
             .withColumn("row_key", F.shiftrightunsigned(F.xxhash64("id", F.monotonically_increasing_id()), 1))
             .withColumn("cell", F.expr(f"text_key div {coarse}")).checkpoint())
    splitters = find_splitters(keyed, shards, tolerance, coarse)
    # The last one lies above every key, so that the array is never empty.
    cuts = _structs([(t // coarse, t, r) for t, r in splitters] + [(KEY_END - 1, KEY_END - 1, KEY_END - 1)],
                    ["cell", "text_key", "row_key"])
    cells = docs.sparkSession.range(KEY_END // coarse).select(
        F.col("id").alias("cell"), F.size(F.filter(cuts, lambda c: c.cell < F.col("id"))).alias("opened"),
        F.filter(cuts, lambda c: c.cell == F.col("id")).alias("cuts"))
    own = F.struct("text_key", "row_key")
    passed = F.size(F.filter("cuts", lambda c: F.struct(c.text_key, c.row_key) <= own))
    placed = (keyed.join(F.broadcast(cells), "cell")
              .select("id", "size", "text_crc32", "row_key", (F.col("opened") + passed).alias("shard")))
    return number_within(placed, ["shard"], ["row_key"], "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")

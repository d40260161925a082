"""A ledger of message offsets: which messages of each topic were handled, one bit each.

Offsets are kept in bitmaps of 32,768 neighbours per topic and partition. Unlike
a highest offset, they are right for messages that arrive late or in parts, and
a lookup reads only the bitmaps that new messages fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEDGER = "topic string, `partition` int, bucket bigint, seen binary"
KEY = ["topic", "partition", "bucket"]


def _bucketed(messages: DataFrame) -> DataFrame:
    return messages.withColumn("bucket", F.bitmap_bucket_number("offset"))


def ledger_of(messages: DataFrame) -> DataFrame:
    """The bitmaps of the offsets of some messages."""
    return _bucketed(messages).groupBy(*KEY).agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("seen"))


def unseen(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """The messages whose offsets no bitmap of the ledger holds, copies of them included."""
    spans = messages.agg(F.min(F.bitmap_bucket_number("offset")).alias("low"), F.max(F.bitmap_bucket_number("offset")).alias("high")).first()
    if spans.low is None:
        return messages
    seen = ledger.where(F.col("bucket").between(spans.low, spans.high)).groupBy(*KEY).agg(F.bitmap_or_agg("seen").alias("seen"))
    at = F.bitmap_bit_position("offset").cast("int")
    byte = F.conv(F.hex(F.substring("seen", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.coalesce(F.call_function("shiftright", byte, at % 8).bitwiseAND(F.lit(1)) == 1, F.lit(False))
    return _bucketed(messages).join(seen, KEY, "left").where(~known).select(*messages.columns)

"""Tables cut into numbered pages, so that any page is found without sorting or counting rows.

Rows are range-partitioned and sorted by their key once. A row's place follows
from its place in its partition and the number of rows in earlier ones, so no
task sees the whole table. Pages are stored in sections: opening one page reads
one section, however many pages the table has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.session import shared_dir
from estatelens.sources import sinks

PAGE_ROWS = 10
SECTION_ROWS = 10_000


def _section_pages(limit: int) -> int:
    """Pages in one section."""
    return max(1, SECTION_ROWS // limit)


def with_pages(table: DataFrame, key: str, limit: int = PAGE_ROWS) -> DataFrame:
    """Adds ``page`` and ``position`` on it, both from 1, in ascending order of ``key``."""
    shared_dir(table.sparkSession)
    ranked = (table.repartitionByRange(key).sortWithinPartitions(key).withColumn("_place", F.monotonically_increasing_id())
              .checkpoint().withColumn("_part", F.shiftrightunsigned("_place", 33)))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    starts = (ranked.groupBy("_part").agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
              .select("_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    at = F.col("_before") + F.col("_place") - F.col("_first")
    return ranked.join(F.broadcast(starts), "_part").select(
        *table.columns, (F.floor(at / limit) + 1).cast("bigint").alias("page"), (at % limit + 1).cast("int").alias("position"))


def write_pages(table: DataFrame, path: str, key: str, limit: int = PAGE_ROWS) -> DataFrame:
    """Store a table in pages of ``limit`` rows; returns what was stored."""
    paged = with_pages(table, key, limit).withColumn("section", F.expr(f"(page - 1) div {_section_pages(limit)}"))
    return table.sparkSession.read.schema(paged.schema).parquet(sinks.write_batch(paged, path, "pages", ["section"])).drop("section")


def read_page(spark: SparkSession, path: str, schema: T.StructType, page: int, key: str, limit: int = PAGE_ROWS) -> DataFrame:
    """The rows of one page of a table stored by ``write_pages`` with the same ``limit``; none past the end."""
    stored = T.StructType([*schema.fields, T.StructField("page", T.LongType())])
    rows = sinks.read_folder(spark, path, stored, f"section={(page - 1) // _section_pages(limit)}")
    return rows.where(F.col("page") == page).orderBy(key).select(*schema.names)

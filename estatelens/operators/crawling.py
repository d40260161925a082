"""Crawled items: label normalization, staging documents, crawl reports, snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions import codes
from estatelens.schemas import ITEM_NAMES


def normalize_building_type(label):
    """Portal label to a building type name: lower-cased, never trimmed; unknown is OTHER."""
    return F.coalesce(codes.lookup(codes.PORTAL_LABELS, F.lower(label)), F.lit("OTHER"))


def normalized_labels(items: DataFrame) -> DataFrame:
    """``crawl_id, label, building_type`` for every crawled item, repeats kept."""
    return items.select("crawl_id", F.col("building_type").alias("label"),
                        normalize_building_type(F.col("building_type")).alias("building_type"))


def stage_listings(items: DataFrame) -> DataFrame:
    """Staging documents for crawled items, one per item, repeats kept.

    ``source_id`` is the item's, ``last_seen`` its crawl time, the label is
    normalized, and the eleven fields are nested as ``property_ad_data``.
    Each document gets a fresh unique ``doc_id``.
    """
    fields = [normalize_building_type(F.col("building_type")).alias("building_type")] + \
        [F.col(n) for n in ITEM_NAMES if n != "building_type"]
    return items.select(
        F.expr("uuid()").alias("doc_id"), "source_id",
        F.struct(*fields).alias("property_ad_data"),
        F.col("scraped_at").alias("last_seen"), "crawl_id")


def latest_runs(runs: DataFrame) -> DataFrame:
    """Each source's latest crawl (greatest start, ties by greatest id)."""
    return runs.groupBy("source_name").agg(
        F.max_by("crawl_id", F.struct("started_at", "crawl_id")).alias("crawl_id"))


def latest_crawl_documents(runs: DataFrame, items: DataFrame) -> DataFrame:
    """Staging documents of the latest crawl of every crawled source, none for an empty crawl."""
    latest = latest_runs(runs).select("crawl_id")
    return stage_listings(items.join(latest, "crawl_id", "left_semi")).drop("crawl_id")


def replace_sources(staged: DataFrame, crawled: DataFrame, new_docs: DataFrame) -> DataFrame:
    """The staging store with all documents of the ``crawled`` sources (``source_id``) replaced by ``new_docs``."""
    columns = ["doc_id", "source_id", "property_ad_data", "last_seen"]
    return staged.join(crawled, "source_id", "left_anti").select(*columns).unionByName(new_docs.select(*columns))


def replace_source_snapshot(staged: DataFrame, runs: DataFrame, items: DataFrame) -> DataFrame:
    """The staging store after each crawled source is replaced by its latest crawl.

    Sources with at least one run lose all their documents and receive the
    items of their latest run, possibly none; other sources are unchanged.
    """
    return replace_sources(staged, runs.select(F.col("source_name").alias("source_id")).distinct(),
                           latest_crawl_documents(runs, items))


def fetching_report(runs: DataFrame, items: DataFrame) -> DataFrame:
    """One report per crawl run, runs without items included.

    Items are counted per crawl before the join (repeated and late items
    count); success means at least one item; duration has microsecond
    precision and is negative when the clock went back.
    """
    counts = items.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("item_processed_count"))
    out = runs.join(counts, "crawl_id", "left")
    n = F.coalesce(F.col("item_processed_count"), F.lit(0)).cast("bigint")
    return out.select(
        "crawl_id", "source_name", F.lit(1).alias("fetch_type"), n.alias("item_processed_count"),
        (n > 0).alias("success"), "started_at", "ended_at",
        ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6).alias("duration_in_seconds"))


# Reference SQL (DuckDB dialect, tables as views under their names).
FETCHING_REPORT_SQL = """
WITH n AS (SELECT crawl_id, count(*) AS c FROM crawl_items GROUP BY crawl_id)
SELECT r.crawl_id, source_name, 1 AS fetch_type, coalesce(n.c, 0)::BIGINT AS item_processed_count,
       coalesce(n.c, 0) > 0 AS success, started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_in_seconds
FROM crawl_runs r LEFT JOIN n USING (crawl_id)
"""

NORMALIZE_BUILDING_TYPE_SQL = """
SELECT crawl_id, building_type AS label,
       CASE lower(building_type)
         WHEN 'house' THEN 'HOUSE' WHEN 'townhouse' THEN 'HOUSE' WHEN 'castle' THEN 'HOUSE'
         WHEN 'flat' THEN 'APARTMENT' WHEN 'apartment' THEN 'APARTMENT' WHEN 'loft' THEN 'APARTMENT'
         WHEN 'programme' THEN 'BUILDING' WHEN 'immeuble' THEN 'BUILDING' WHEN 'building' THEN 'BUILDING'
         WHEN 'terrain' THEN 'LAND' WHEN 'land' THEN 'LAND'
         WHEN 'parking' THEN 'PARKING'
         WHEN 'office' THEN 'OFFICE' WHEN 'bureau' THEN 'OFFICE'
         WHEN 'commerce' THEN 'SHOP' WHEN 'shop' THEN 'SHOP' WHEN 'local_commercial' THEN 'SHOP'
         WHEN 'entrepot' THEN 'WAREHOUSE' WHEN 'warehouse' THEN 'WAREHOUSE'
         WHEN 'other' THEN 'OTHER'
         ELSE 'OTHER' END AS building_type
FROM crawl_items
"""

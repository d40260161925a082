"""What the log of staged documents tells: repeated listings, and documents that no pass could extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.schemas import ITEM_NAMES


def listings_restaged_per_crawl(staging_log: DataFrame) -> DataFrame:
    """Per source and crawl: documents staged, and those whose listing the source had staged with an older stamp.

    A listing is its nested object as a whole, compared by a digest; documents without one repeat nothing.
    """
    listing = F.when(F.col("property_ad_data").isNotNull(),
                     F.md5(F.to_json("property_ad_data", {"ignoreNullFields": "false"})))
    docs = staging_log.select("source_id", "crawl_id", "last_seen", listing.alias("listing"))
    first = (docs.filter(F.col("listing").isNotNull()).groupBy("source_id", "listing")
             .agg(F.min("last_seen").alias("first_seen")))
    return (docs.join(first, ["source_id", "listing"], "left").groupBy("source_id", "crawl_id")
            .agg(F.count(F.lit(1)).alias("staged_rows"),
                 F.count_if(F.col("last_seen") > F.col("first_seen")).alias("restaged_rows")))


def with_stranded(staging_log: DataFrame, extraction_log: DataFrame) -> DataFrame:
    """Adds ``stranded``: the source's checkpoint had passed the document's stamp before it was readable.

    The log becomes spans of time with the checkpoint that held in each. Spans
    are repeated for every day they cover, so that documents meet them by source
    and day, and a source with many passes doesn't meet all of its documents.
    """
    newest = staging_log.agg(F.max("staged_at")).first()[0]
    by_time = Window.partitionBy("source_id").orderBy("ran_at")
    spans = (extraction_log.groupBy("source_id", "ran_at").agg(F.max("last_schedule_date").alias("last_schedule_date"))
             .select("source_id", "ran_at", F.max("last_schedule_date").over(by_time).alias("checkpoint"),
                     F.coalesce(F.lead("ran_at").over(by_time), F.greatest("ran_at", F.lit(newest))).alias("until"))
             .withColumn("day", F.explode(F.sequence(F.to_date("ran_at"), F.to_date("until")))))
    docs = staging_log.withColumn("day", F.to_date("staged_at"))
    behind = (docs.select("doc_id", "source_id", "day", "staged_at", "last_seen").join(spans, ["source_id", "day"])
              .filter((F.col("staged_at") > F.col("ran_at")) & (F.col("staged_at") <= F.col("until"))
                      & (F.col("checkpoint") >= F.col("last_seen"))).select("doc_id", F.lit(True).alias("_behind")))
    return (docs.drop("day").join(behind, "doc_id", "left")
            .withColumn("stranded", F.coalesce("_behind", F.lit(False))).drop("_behind"))


def stranded_listings_by_day(staging_log: DataFrame, extraction_log: DataFrame) -> DataFrame:
    """Per source and stamp day: documents staged, and those that can never be extracted."""
    return (with_stranded(staging_log.drop("property_ad_data"), extraction_log)
            .groupBy("source_id", F.to_date("last_seen").alias("day"))
            .agg(F.count(F.lit(1)).alias("staged_rows"), F.count_if("stranded").alias("stranded_rows")))


def listing_history(staging_log: DataFrame, staged: DataFrame) -> DataFrame:
    """One row per listing of a source: how often and how long its documents were seen, and whether one is still staged.

    Documents with equal fields (null to null, NaN to NaN) show the same
    listing; those without a nested object are left out. The log and the
    current documents are counted together in one aggregation.
    """
    def documents(table: DataFrame, current: bool) -> DataFrame:
        return table.filter(F.col("property_ad_data").isNotNull()).select(
            "source_id", *[F.col(f"property_ad_data.{n}").alias(n) for n in ITEM_NAMES], "last_seen", F.lit(current).alias("current"))

    days = (F.unix_micros("last_seen") - F.unix_micros("first_seen")) / F.lit(86_400_000_000)
    return (documents(staging_log, False).unionByName(documents(staged, True)).groupBy("source_id", *ITEM_NAMES)
            .agg(F.count(F.lit(1)).alias("sightings"), F.min("last_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen"), F.bool_or("current").alias("still_staged"))
            .select("source_id", *ITEM_NAMES, "sightings", "first_seen", "last_seen", days.alias("days_online"), "still_staged"))


# Reference SQL (DuckDB dialect, tables as views under their names).
LISTINGS_RESTAGED_PER_CRAWL_SQL = """
WITH firsts AS (SELECT source_id, property_ad_data AS d, min(last_seen) AS first_seen FROM staging_log
                WHERE property_ad_data IS NOT NULL GROUP BY ALL)
SELECT s.source_id, crawl_id, count(*) AS staged_rows, count(*) FILTER (last_seen > first_seen) AS restaged_rows
FROM staging_log s LEFT JOIN firsts f ON s.source_id = f.source_id AND s.property_ad_data IS NOT DISTINCT FROM f.d
GROUP BY ALL
"""

LISTING_HISTORY_SQL = """
WITH docs AS (SELECT source_id, property_ad_data AS d, last_seen AS seen, false AS current FROM staging_log
              UNION ALL SELECT source_id, property_ad_data, last_seen, true FROM staged_listings)
SELECT source_id, d.*, count(*) AS sightings, min(seen) AS first_seen, max(seen) AS last_seen,
       (epoch_us(max(seen)) - epoch_us(min(seen))) / 86400000000.0 AS days_online, bool_or(current) AS still_staged
FROM docs WHERE d IS NOT NULL GROUP BY source_id, d
"""

STRANDED_LISTINGS_BY_DAY_SQL = """
SELECT source_id, CAST(last_seen AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS staged_rows,
       count(*) FILTER (EXISTS (SELECT 1 FROM extraction_log e WHERE e.source_id = s.source_id
                                AND e.ran_at < s.staged_at AND e.last_schedule_date >= s.last_seen)) AS stranded_rows
FROM staging_log s GROUP BY ALL
"""

RECOVER_STRANDED_LISTINGS_SQL = """
SELECT doc_id, source_id, last_seen, property_ad_data.* FROM staging_log s
WHERE EXISTS (SELECT 1 FROM extraction_log e WHERE e.source_id = s.source_id
              AND e.ran_at < s.staged_at AND e.last_schedule_date >= s.last_seen)
"""

"""Incremental extraction of staged listings against a checkpoint log.

The staging store holds each portal's current documents; the checkpoint log
records, per source, the newest stamp already extracted. One pass handles all
sources at once: a per-source aggregate, a join with the latest
checkpoints (one row per source), and a filter. A document is
extracted when its source has no checkpoint or its stamp is strictly after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.dates import staging_stamp_text
from estatelens.schemas import ITEM_NAMES, SCRAPER_TOPIC


def flatten_staged(staged: DataFrame) -> DataFrame:
    """``doc_id, source_id, last_seen`` and the eleven nested fields (null when the object is)."""
    return staged.select("doc_id", "source_id", "last_seen",
                         *[F.col(f"property_ad_data.{n}").alias(n) for n in ITEM_NAMES])


def read_staged_listings(staged: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """Flattened documents of the chosen sources (exact, case-sensitive); all by default."""
    if sources is not None:
        staged = staged.filter(F.col("source_id").isin(*sources))
    return flatten_staged(staged)


def source_stats(staged: DataFrame) -> DataFrame:
    """Per source: newest stamp and document count, in one aggregation."""
    return staged.groupBy("source_id").agg(F.max("last_seen").alias("last_seen"),
                                           F.count(F.lit(1)).alias("staged_rows"))


def last_seen_per_source(staged: DataFrame) -> DataFrame:
    return source_stats(staged).select("source_id", "last_seen")


def ads_per_source(staged: DataFrame) -> DataFrame:
    return source_stats(staged).select("source_id", "staged_rows")


def latest_checkpoint(checkpoints: DataFrame) -> DataFrame:
    """Greatest checkpoint per source, sources no longer staged included."""
    return checkpoints.groupBy("source_id").agg(F.max("last_schedule_date").alias("last_schedule_date"))


def source_freshness(staged: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Per staged source: up to date when a checkpoint exists and is >= its newest stamp."""
    stats = source_stats(staged)
    ckpt = latest_checkpoint(checkpoints)
    out = stats.join(ckpt, "source_id", "left")
    return out.select(
        "source_id", F.col("last_seen").alias("newest_last_seen"),
        F.col("last_schedule_date").alias("checkpoint"), "staged_rows",
        F.coalesce(F.col("last_schedule_date") >= F.col("last_seen"), F.lit(False)).alias("up_to_date"))


def _with_checkpoint(staged: DataFrame, checkpoints: DataFrame) -> DataFrame:
    ckpt = latest_checkpoint(checkpoints)
    return staged.join(ckpt, "source_id", "left")


def _pending(df: DataFrame):
    return F.col("last_schedule_date").isNull() | (F.col("last_seen") > F.col("last_schedule_date"))


def incremental_extract(staged: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Flattened documents newer than their source's latest checkpoint.

    A stamp equal to the checkpoint is not extracted, and a late document
    stamped before it never will be.
    """
    joined = _with_checkpoint(staged, checkpoints)
    return flatten_staged(joined.filter(_pending(joined)))


def source_backlog(staged: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Per staged source: documents pending extraction and stranded behind the checkpoint."""
    joined = _with_checkpoint(staged, checkpoints)
    return joined.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(_pending(joined)).alias("pending_rows"),
        F.count_if(~_pending(joined)).alias("stranded_rows"),
        F.max("last_seen").alias("newest_last_seen"),
        F.max("last_schedule_date").alias("checkpoint"))


def advance_checkpoints(extracted: DataFrame) -> DataFrame:
    """New checkpoint per source that sent rows: the newest stamp it extracted."""
    return extracted.groupBy("source_id").agg(F.max("last_seen").alias("last_schedule_date"))


def dispatch_counts(messages: DataFrame) -> DataFrame:
    """Sent and failed documents per source; a document without a value cannot be sent."""
    return messages.groupBy("source_id").agg(F.count_if(F.col("value").isNotNull()).alias("sent"),
                                             F.count_if(F.col("value").isNull()).alias("failed"))


def append_checkpoints(checkpoints: DataFrame, advanced: DataFrame) -> DataFrame:
    """The log after a pass: every old row unchanged plus the advanced checkpoints."""
    return checkpoints.select("source_id", "last_schedule_date").unionByName(
        advanced.select("source_id", "last_schedule_date"))


def extract_messages(extracted: DataFrame, topic: str = SCRAPER_TOPIC) -> DataFrame:
    """Scraper messages for extracted documents: ``doc_id, source_id, last_seen, topic, value``.

    The value holds ``source_id``, ``last_seen`` as ``YYYY-MM-DD HH:MM:SS[.ffffff]``
    and the eleven item fields, nulls written out; a document without its
    nested object gives only the first two keys. A document with no source
    cannot form a message and gets a null value.
    """
    head = [F.col("source_id"), staging_stamp_text(F.col("last_seen")).alias("last_seen")]
    full = F.to_json(F.struct(*head, *[F.col(n) for n in ITEM_NAMES]), {"ignoreNullFields": "false"})
    short = F.to_json(F.struct(*head), {"ignoreNullFields": "false"})
    value = F.when(F.col("source_id").isNull(), None).when(F.col("_has_item"), full).otherwise(short)
    return (extracted.withColumn("value", value)
            .select("doc_id", "source_id", "last_seen", F.lit(topic).alias("topic"), "value"))


def incremental_extract_with_flag(staged: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """As ``incremental_extract``, plus ``_has_item``: whether the nested object exists."""
    joined = _with_checkpoint(staged, checkpoints)
    return (joined.filter(_pending(joined))
            .select("doc_id", "source_id", "last_seen",
                    *[F.col(f"property_ad_data.{n}").alias(n) for n in ITEM_NAMES],
                    F.col("property_ad_data").isNotNull().alias("_has_item")))


def scheduling_report(counts: DataFrame, started_at, ended_at, success: bool = True) -> DataFrame:
    """One row for a pass: success, the sum of sent rows (0 when none) and the timing."""
    return counts.agg(F.coalesce(F.sum("sent"), F.lit(0)).cast("bigint").alias("scheduled_ads_count")).select(
        F.lit(success).alias("success"), "scheduled_ads_count",
        F.lit(started_at).cast("timestamp").alias("started_at"),
        F.lit(ended_at).cast("timestamp").alias("ended_at"),
        ((F.unix_micros(F.lit(ended_at).cast("timestamp")) - F.unix_micros(F.lit(started_at).cast("timestamp")))
         / 1e6).alias("duration_in_seconds"))


def approx_distinct_listings_per_source(staged: DataFrame, rsd: float | None = None) -> DataFrame:
    """Per source: document count and the number of distinct listings.

    A listing is its nested object as a whole (all eleven fields, nulls equal
    to nulls; a missing object is one value), rendered as JSON text with nulls
    kept so field positions cannot collide. By default the count is exact:
    copies are first collapsed per (source, listing), a key that spreads even
    a source holding a third of the rows over many tasks, then counted per
    source. With ``rsd`` a HyperLogLog++ sketch of that relative error is
    merged across partitions instead, in one pass.
    """
    listing = F.coalesce(F.to_json(F.col("property_ad_data"), {"ignoreNullFields": "false"}), F.lit("null"))
    if rsd is not None:
        return staged.groupBy("source_id").agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.approx_count_distinct(listing, rsd).alias("distinct_listings"))
    per_listing = staged.groupBy("source_id", listing.alias("_listing")).agg(F.count(F.lit(1)).alias("_n"))
    return per_listing.groupBy("source_id").agg(F.sum("_n").cast("bigint").alias("staged_rows"),
                                                F.count(F.lit(1)).alias("distinct_listings"))


# Reference SQL (DuckDB dialect, tables as views under their names).
LATEST_CHECKPOINT_SQL = """
SELECT source_id, max(last_schedule_date) AS last_schedule_date FROM schedule_checkpoints GROUP BY source_id
"""

SOURCE_FRESHNESS_SQL = """
WITH s AS (SELECT source_id, max(last_seen) AS newest_last_seen, count(*) AS staged_rows
           FROM staged_listings GROUP BY source_id),
c AS (SELECT source_id, max(last_schedule_date) AS checkpoint FROM schedule_checkpoints GROUP BY source_id)
SELECT s.source_id, newest_last_seen, checkpoint, staged_rows,
       coalesce(checkpoint >= newest_last_seen, false) AS up_to_date
FROM s LEFT JOIN c USING (source_id)
"""

SOURCE_BACKLOG_SQL = """
WITH c AS (SELECT source_id, max(last_schedule_date) AS checkpoint FROM schedule_checkpoints GROUP BY source_id)
SELECT source_id, count(*) AS staged_rows,
       count(*) FILTER (WHERE checkpoint IS NULL OR last_seen > checkpoint) AS pending_rows,
       count(*) FILTER (WHERE NOT (checkpoint IS NULL OR last_seen > checkpoint)) AS stranded_rows,
       max(last_seen) AS newest_last_seen, max(checkpoint) AS checkpoint
FROM staged_listings LEFT JOIN c USING (source_id) GROUP BY source_id
"""

ADVANCE_CHECKPOINTS_SQL = """
WITH c AS (SELECT source_id, max(last_schedule_date) AS checkpoint FROM schedule_checkpoints GROUP BY source_id)
SELECT source_id, max(last_seen) AS last_schedule_date
FROM staged_listings LEFT JOIN c USING (source_id)
WHERE checkpoint IS NULL OR last_seen > checkpoint GROUP BY source_id
"""

LAST_SEEN_PER_SOURCE_SQL = """
SELECT source_id, max(last_seen) AS last_seen FROM staged_listings GROUP BY source_id
"""

ADS_PER_SOURCE_SQL = """
SELECT source_id, count(*) AS staged_rows FROM staged_listings GROUP BY source_id
"""

APPROX_DISTINCT_LISTINGS_PER_SOURCE_SQL = """
SELECT source_id, count(*) AS staged_rows,
       count(DISTINCT property_ad_data) + max(CASE WHEN property_ad_data IS NULL THEN 1 ELSE 0 END)
         AS distinct_listings
FROM staged_listings GROUP BY source_id
"""

FLATTEN_STAGED_SQL = """
SELECT doc_id, source_id, last_seen, property_ad_data.building_type, property_ad_data.is_rent,
       property_ad_data.price, property_ad_data.area, property_ad_data.latitude, property_ad_data.longitude,
       property_ad_data.rooms_count, property_ad_data.energy_consumption, property_ad_data.ges,
       property_ad_data.city_insee_code, property_ad_data.publication_date
FROM staged_listings
"""

INCREMENTAL_EXTRACT_SQL = """
WITH c AS (SELECT source_id, max(last_schedule_date) AS checkpoint FROM schedule_checkpoints GROUP BY source_id)
SELECT doc_id, s.source_id, last_seen, property_ad_data.building_type, property_ad_data.is_rent,
       property_ad_data.price, property_ad_data.area, property_ad_data.latitude, property_ad_data.longitude,
       property_ad_data.rooms_count, property_ad_data.energy_consumption, property_ad_data.ges,
       property_ad_data.city_insee_code, property_ad_data.publication_date
FROM staged_listings s LEFT JOIN c USING (source_id)
WHERE checkpoint IS NULL OR last_seen > checkpoint
"""

APPEND_CHECKPOINTS_SQL = """
WITH c AS (SELECT source_id, max(last_schedule_date) AS checkpoint FROM schedule_checkpoints GROUP BY source_id)
SELECT source_id, last_schedule_date FROM schedule_checkpoints
UNION ALL
SELECT source_id, max(last_seen) FROM staged_listings LEFT JOIN c USING (source_id)
WHERE checkpoint IS NULL OR last_seen > checkpoint GROUP BY source_id
"""

DISPATCH_COUNTS_SQL = """
WITH c AS (SELECT source_id, max(last_schedule_date) AS checkpoint FROM schedule_checkpoints GROUP BY source_id)
SELECT source_id, count(*) FILTER (WHERE source_id IS NOT NULL) AS sent,
       count(*) FILTER (WHERE source_id IS NULL) AS failed
FROM staged_listings LEFT JOIN c USING (source_id)
WHERE checkpoint IS NULL OR last_seen > checkpoint GROUP BY source_id
"""

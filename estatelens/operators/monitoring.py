"""Health of the pipeline runs, from the three run-report tables.

Periods are UTC days or hours of the run's start. Every table is one
aggregation with partial aggregation; reasons are counted with array
membership, so no row is exploded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISCARD_REASONS = ("filter_conditions", "invalid_json", "missing_fields", "no_records")


def scraping_health(fetching_reports: DataFrame) -> DataFrame:
    """Per source and day: runs, success rate, mean duration, items and items per minute."""
    out = fetching_reports.groupBy("source_name", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(F.col("success").cast("double")).alias("success_rate"),
        F.avg("duration_in_seconds").alias("avg_duration"),
        F.sum("item_processed_count").cast("bigint").alias("items"),
        F.sum("duration_in_seconds").alias("_seconds"))
    per_minute = F.when(F.col("_seconds") > 0, F.col("items") / (F.col("_seconds") / 60.0))
    return out.select("source_name", "day", "runs", "success_rate", "avg_duration", "items",
                      per_minute.alias("items_per_minute"))


def processing_health(analysis_reports: DataFrame) -> DataFrame:
    """Per hour: batches, mean and max duration, share not accepted, reports per reason."""
    reasons = F.split(F.col("discard_reason"), ",")
    return analysis_reports.groupBy(F.date_trunc("hour", "started_at").alias("period_start")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.avg("duration_in_seconds").alias("avg_duration"),
        F.max("duration_in_seconds").alias("max_duration"),
        F.avg((~F.col("accepted")).cast("double")).alias("not_accepted_share"),
        *[F.count_if(F.coalesce(F.array_contains(reasons, r), F.lit(False))).alias(r)
          for r in DISCARD_REASONS])


def daily_throughput(scheduling_reports: DataFrame, ads: DataFrame) -> DataFrame:
    """Per UTC day in either input: extract runs, rows scheduled, failure share, ads stored."""
    runs = scheduling_reports.groupBy(F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("extract_runs"),
        F.sum("scheduled_ads_count").cast("bigint").alias("rows_scheduled"),
        F.avg((~F.col("success")).cast("double")).alias("failed_share"))
    stored = ads.groupBy(F.to_date("inserted_at").alias("day")).agg(F.count(F.lit(1)).alias("ads_stored"))
    out = runs.join(stored, "day", "full_outer")
    return out.select("day",
                      F.coalesce("extract_runs", F.lit(0)).cast("bigint").alias("extract_runs"),
                      F.coalesce("rows_scheduled", F.lit(0)).cast("bigint").alias("rows_scheduled"),
                      "failed_share",
                      F.coalesce("ads_stored", F.lit(0)).cast("bigint").alias("ads_stored"))


def message_latency(ads_with_arrival: DataFrame, period: str = "hour") -> DataFrame:
    """Time from broker arrival to storage of each stored ad, summarized per arrival period.

    Expects ``feed``, ``timestamp`` (broker arrival) and ``inserted_at``.
    Quantiles are approximate (mergeable sketches), so a hot period does not
    gather in one task.
    """
    latency = (F.unix_micros("inserted_at") - F.unix_micros("timestamp")) / 1e6
    q = F.percentile_approx(latency, [0.5, 0.95], 10000)
    return (ads_with_arrival.groupBy(F.date_trunc(period, "timestamp").alias("period_start"), "feed")
            .agg(F.count(F.lit(1)).alias("ads"), F.avg(latency).alias("avg_latency_seconds"),
                 q.alias("_q"), F.max(latency).alias("max_latency_seconds"))
            .select("period_start", "feed", "ads", "avg_latency_seconds",
                    F.col("_q")[0].alias("p50_latency_seconds"), F.col("_q")[1].alias("p95_latency_seconds"),
                    "max_latency_seconds"))


# Reference SQL (DuckDB dialect, tables as views under their names).
SCRAPING_HEALTH_SQL = """
SELECT source_name, CAST(timezone('UTC', started_at) AS DATE) AS day, count(*) AS runs,
       avg(CASE WHEN success THEN 1.0 ELSE 0.0 END) AS success_rate,
       avg(duration_in_seconds) AS avg_duration, sum(item_processed_count)::BIGINT AS items,
       CASE WHEN sum(duration_in_seconds) > 0
            THEN sum(item_processed_count) / (sum(duration_in_seconds) / 60.0) END AS items_per_minute
FROM fetching_reports GROUP BY 1, 2
"""

PROCESSING_HEALTH_SQL = """
SELECT date_trunc('hour', timezone('UTC', started_at)) AS period_start, count(*) AS batches,
       avg(duration_in_seconds) AS avg_duration, max(duration_in_seconds) AS max_duration,
       avg(CASE WHEN accepted THEN 0.0 ELSE 1.0 END) AS not_accepted_share,
       count(*) FILTER (WHERE list_contains(string_split(discard_reason, ','), 'filter_conditions')) AS filter_conditions,
       count(*) FILTER (WHERE list_contains(string_split(discard_reason, ','), 'invalid_json')) AS invalid_json,
       count(*) FILTER (WHERE list_contains(string_split(discard_reason, ','), 'missing_fields')) AS missing_fields,
       count(*) FILTER (WHERE list_contains(string_split(discard_reason, ','), 'no_records')) AS no_records
FROM analysis_reports GROUP BY 1
"""

DAILY_THROUGHPUT_SQL = """
WITH r AS (SELECT CAST(timezone('UTC', started_at) AS DATE) AS day, count(*) AS extract_runs,
                  sum(scheduled_ads_count)::BIGINT AS rows_scheduled,
                  avg(CASE WHEN success THEN 0.0 ELSE 1.0 END) AS failed_share
           FROM scheduling_reports GROUP BY 1),
a AS (SELECT CAST(timezone('UTC', inserted_at) AS DATE) AS day, count(*) AS ads_stored
      FROM property_ads GROUP BY 1)
SELECT coalesce(r.day, a.day) AS day, coalesce(extract_runs, 0) AS extract_runs,
       coalesce(rows_scheduled, 0) AS rows_scheduled, failed_share, coalesce(ads_stored, 0) AS ads_stored
FROM r FULL OUTER JOIN a ON r.day = a.day
"""

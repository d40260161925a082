"""Processing health as a streaming aggregate over arriving analysis reports.

The hourly table is kept in Spark's state store in complete mode, with no
watermark: a report that arrives after later hours still counts in its own
hour, and the totals survive restarts through the checkpoint. The state
holds one row per hour, so it grows with time, not with data volume. Each
micro-batch writes the complete table in place of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators.monitoring import processing_health
from estatelens.session import run_dir
from estatelens.sources import sinks
from estatelens.sources.tables import read_table_stream


def start_processing_health(reports: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the hourly health aggregate of a stream of analysis reports."""
    def process(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, f"{out_dir}/health", "latest")

    writer = (processing_health(reports).writeStream.outputMode("complete")
              .foreachBatch(process).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_health(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table written by the most recent finished micro-batch."""
    return sinks.read_latest(spark, f"{out_dir}/health")


def stream_processing_health(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the analysis report table through the hourly aggregate; the final table."""
    out = out_dir or run_dir(spark, "stream_processing_health")
    reports = read_table_stream(spark, root, "analysis_reports")
    start_processing_health(reports, out, f"{out}/_checkpoint").awaitTermination()
    return latest_health(spark, out)

"""The streaming cleaner: both topics in, ads, quarantine and batch reports out.

Each micro-batch goes through the same tagging as the batch job and is
written with ``foreachBatch`` as a batch named by the stream id and the batch
id: ads and quarantine in one pass, then an analysis report. Small parts are
merged now and then. The stream id is
the query id Spark keeps in the checkpoint, so a restart from the same
checkpoint replays a batch in place of its first attempt, while a new
checkpoint gets a new id. ``now`` is fixed by default so a replayed batch gives
equal rows.
"""

from __future__ import annotations

import json
import time
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatelens.operators import cleaning
from estatelens.plans.jobs import REPORT_SCHEMA, merge_cleaned, stored_ads, write_cleaned
from estatelens.schemas import DVF_TOPIC, ENVELOPE, SCRAPER_TOPIC
from estatelens.session import run_dir
from estatelens.sources import sinks
from estatelens.sources.tables import file_stream, table_path

TOPICS = (DVF_TOPIC, SCRAPER_TOPIC)
# Messages in one micro-batch, so that a backlog is worked off in parts.
MAX_MESSAGES = 1_000_000


def read_message_stream(spark: SparkSession, path: str | None = None, topics=None,
                        kafka_servers: str | None = None, max_files_per_trigger: int | None = None,
                        max_messages: int = MAX_MESSAGES) -> DataFrame:
    """Envelopes ``topic, partition, offset, value, timestamp`` as a stream.

    From Kafka (subscribed to ``topics``, earliest offsets) when
    ``kafka_servers`` is given, otherwise from Parquet files of envelopes
    under ``path`` with the declared schema. Values are text, unparsed.

    A micro-batch takes at most ``max_messages``. Files are taken whole, so
    for them the bound is a number of files, by the largest one there at the
    start, and at least one; ``max_files_per_trigger`` sets it directly.
    """
    if kafka_servers:
        raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
               .option("subscribe", ",".join(topics or TOPICS)).option("startingOffsets", "earliest")
               .option("maxOffsetsPerTrigger", max_messages).load())
        return raw.select("topic", "partition", "offset", F.col("value").cast("string").alias("value"),
                          "timestamp")
    files = max_files_per_trigger or max(1, max_messages // _largest_file(spark, path))
    df = file_stream(spark, path, ENVELOPE, files).select(
        "topic", "partition", "offset", "value", "timestamp")
    return df.filter(F.col("topic").isin(*topics)) if topics else df


def _largest_file(spark: SparkSession, path: str) -> int:
    """Most messages in one file, at least 1."""
    try:
        files = spark.read.schema(ENVELOPE).parquet(path)
    except AnalysisException:  # nothing has arrived yet
        return 1
    counts = files.groupBy(F.col("_metadata.file_path")).count()
    return counts.agg(F.greatest(F.coalesce(F.max("count"), F.lit(1)), F.lit(1))).first()[0]


def read_messages(spark: SparkSession, root: str, topics=None) -> DataFrame:
    """The message table as envelopes, optionally limited to some topics."""
    df = spark.read.schema(ENVELOPE).parquet(table_path(root, "ad_messages")).select(
        "topic", "partition", "offset", "value")
    return df.filter(F.col("topic").isin(*topics)) if topics else df


def _stream_id(spark: SparkSession, checkpoint: str, cache: dict) -> str:
    if "id" not in cache:
        meta = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
        cache["id"] = json.loads(meta)["id"]
    return cache["id"]


def start_stream_ads(messages: DataFrame, out_dir: str, checkpoint: str, now=None,
                     available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start cleaning a stream of envelopes into ``out_dir`` (ads, quarantine, reports)."""
    spark = messages.sparkSession
    cache: dict = {}

    def process(batch: DataFrame, batch_id: int) -> None:
        started = datetime.now(timezone.utc)
        stream = _stream_id(spark, checkpoint, cache)
        write_cleaned(cleaning.tag_messages(batch, now=now, steps=False), out_dir, stream, started, batch_id)
        if batch_id % sinks.MERGED_PARTS == sinks.MERGED_PARTS - 1:
            merge_cleaned(spark, out_dir)

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def stored_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out_dir}/analysis_reports", REPORT_SCHEMA)


def _run_over_table(spark: SparkSession, root: str, out_dir: str | None, checkpoint: str | None, now=None,
                    stopped: bool = False) -> str:
    """Drain the message table through the cleaner; ``stopped`` interrupts the first batch and restarts."""
    out = (out_dir or run_dir(spark, "stream_ads")).rstrip("/")
    for stop in ([True, False] if stopped else [False]):
        query = start_stream_ads(read_message_stream(spark, table_path(root, "ad_messages")), out,
                                 checkpoint or f"{out}/_checkpoint", now=now, available_now=True)
        if stop:
            while query.isActive and not query.status["isTriggerActive"]:
                time.sleep(0.05)
            query.stop()
        else:
            query.awaitTermination()
    return out


def stream_ads(spark: SparkSession, root: str, out_dir: str | None = None, checkpoint: str | None = None,
               now=None) -> DataFrame:
    """Stream the message table through the cleaner until it is drained; the stored ads."""
    return stored_ads(spark, _run_over_table(spark, root, out_dir, checkpoint, now))


def stream_resume(spark: SparkSession, root: str, out_dir: str | None = None, now=None) -> DataFrame:
    """Stop the cleaner inside its first batch and restart it from its checkpoint; the stored ads converge."""
    return stored_ads(spark, _run_over_table(spark, root, out_dir, None, now, stopped=True))


def stream_batch_reports(spark: SparkSession, root: str, out_dir: str | None = None, now=None) -> DataFrame:
    """One analysis report per micro-batch of the streaming cleaner."""
    return stored_reports(spark, _run_over_table(spark, root, out_dir, None, now))


def read_message_stream_table(spark: SparkSession, root: str) -> DataFrame:
    """The envelopes of both topics as the cleaner reads them (table form)."""
    return read_messages(spark, root)


# Reference SQL (DuckDB dialect): the envelopes the cleaner reads, unchanged.
READ_MESSAGE_STREAM_SQL = """
SELECT topic, "partition", "offset", value FROM ad_messages
"""

"""The streaming cleaner: stop, restart from the checkpoint, replay; compared with batch cleaning."""

import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from estatelens.operators import cleaning
from estatelens.plans.jobs import stored_ads, stored_quarantine, write_cleaned
from estatelens.schemas import ENVELOPE
from estatelens.streaming import cleaner, health
from estatelens.sources.tables import read_table


def _ads_rows(df):
    return sorted(tuple(r) for r in df.select("id", "feed", "price", "area", "price_per_m2",
                                              "energy_consumption", "ges", "publication_date").collect())


def test_replayed_batch_adds_nothing(spark):
    schema = ENVELOPE
    rows = [("dvf-property-ads", 0, 1, datetime(2026, 1, 1, tzinfo=timezone.utc), "{bad")]
    tagged = cleaning.tag_messages(spark.createDataFrame(rows, schema))
    out = tempfile.mkdtemp(prefix="estatelens-replay-")
    started = datetime.now(timezone.utc)
    write_cleaned(tagged, out, "stream", started, 0)
    write_cleaned(tagged, out, "stream", started, 0)
    assert stored_quarantine(spark, out).count() == 1
    assert cleaner.stored_reports(spark, out).count() == 1


def test_streaming_health_equals_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="estatelens-health-")
    streamed = health.stream_processing_health(spark, root, out)
    from estatelens.operators.monitoring import processing_health
    batch = processing_health(read_table(spark, root, "analysis_reports"))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.select(*streamed.columns).collect()))


def test_tagging_runs_on_a_streaming_frame(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    stream = cleaner.read_message_stream(spark, os.path.join(root, "ad_messages.parquet"))
    counts = cleaning.tag_messages(stream, steps=False).groupBy("reject_reason").count()
    q = counts.writeStream.outputMode("complete").format("memory").queryName("tag_counts").start()
    q.processAllAvailable()
    q.stop()
    streamed = {r["reject_reason"]: r["count"] for r in spark.table("tag_counts").collect()}
    batch = {r["reject_reason"]: r["count"] for r in cleaning.tag_messages(read_table(spark, root, "ad_messages"))
             .groupBy("reject_reason").count().collect()}
    assert streamed == batch


def test_crash_inside_a_batch_then_resume(spark, data_dir, monkeypatch):
    from estatelens.plans import jobs
    root = os.path.join(data_dir, "sf0.001")
    messages = read_table(spark, root, "ad_messages")
    src = tempfile.mkdtemp(prefix="estatelens-src-")
    out = tempfile.mkdtemp(prefix="estatelens-crash-")
    ckpt = os.path.join(out, "_checkpoint")
    for part in range(3):
        messages.filter(F.col("offset") % 3 == part).coalesce(1).write.parquet(os.path.join(src, f"part{part}"))
    real_write = jobs.sinks.write_batch
    calls = {"reports": 0}

    def crash_on_second_report(df, table_path, batch, partition_by=None, number=0):
        if table_path.endswith("/analysis_reports"):
            calls["reports"] += 1
            if calls["reports"] == 2:
                raise RuntimeError("simulated crash after the ads of a batch were written")
        return real_write(df, table_path, batch, partition_by, number)

    monkeypatch.setattr(jobs.sinks, "write_batch", crash_on_second_report)
    stream = cleaner.read_message_stream(spark, os.path.join(src, "*"), max_files_per_trigger=1)
    q = cleaner.start_stream_ads(stream, out, ckpt, available_now=True)
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert calls["reports"] == 2
    monkeypatch.setattr(jobs.sinks, "write_batch", real_write)
    stream = cleaner.read_message_stream(spark, os.path.join(src, "*"), max_files_per_trigger=1)
    cleaner.start_stream_ads(stream, out, ckpt, available_now=True).awaitTermination()
    streamed = stored_ads(spark, out)
    batch = cleaning.accepted_ads(cleaning.tag_messages(messages))
    assert _ads_rows(streamed) == _ads_rows(batch)
    assert stored_quarantine(spark, out).count() + streamed.count() == messages.count()
    assert cleaner.stored_reports(spark, out).count() == 3

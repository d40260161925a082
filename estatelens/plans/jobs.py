"""Batch jobs: read the tables under a folder, run the operators, write the results.

Each job writes into ``out_dir`` (by default a new folder under the session's
shared checkpoint directory) and returns its main table read back from what
was written. Jobs never delete: a rerun in the same folder writes each batch
again in place of the old one, so equal input leaves equal tables. Run reports,
checkpoints and crawled sources add up over all runs in a folder.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens import schemas
from estatelens.operators import changes, cleaning, crawling, dvf, extraction, offsets, paging, report_changes, staging_history
from estatelens.session import run_dir
from estatelens.sources import open_data, seeds, sinks
from estatelens.sources.tables import read_table

ADS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("feed", T.StringType()),
    *[T.StructField(n, t) for n, t in schemas.AD_FIELDS],
    T.StructField("classes_imputed", T.BooleanType()), T.StructField("inserted_at", T.TimestampType())])
CLEANED_PARTITION = ["outcome"]
QUARANTINE_SCHEMA = schemas.struct(("id", schemas.S), ("topic", schemas.S), ("partition", schemas.I),
                                   ("offset", schemas.L), ("value", schemas.S), ("feed", schemas.S),
                                   ("reject_reason", schemas.S))


# Everything that a cleaned batch stores, and its report.
CLEANED_SCHEMA = T.StructType([*ADS_SCHEMA.fields, *[f for f in QUARANTINE_SCHEMA.fields if f.name not in ADS_SCHEMA.names],
                               T.StructField("outcome", T.StringType())])
REPORT_SCHEMA = T.StructType([*schemas.ANALYSIS_REPORTS.fields, T.StructField("messages", T.LongType())])


def _clock() -> datetime:
    return datetime.now(timezone.utc)


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return (out_dir or run_dir(spark, job)).rstrip("/")


def _run_number(started_at: datetime) -> int:
    """A number for one run of a job, later than those of earlier runs."""
    return int(started_at.timestamp() * 1_000_000)


def report_row(summary: DataFrame, run_key: str, started_at: datetime, ended_at: datetime) -> DataFrame:
    """Adds the run columns of a report to a one-row summary: id from the run key, timing."""
    return summary.select(
        F.xxhash64(F.lit(run_key)).alias("id"), "*",
        F.lit(started_at).cast("timestamp").alias("started_at"),
        F.lit(ended_at).cast("timestamp").alias("ended_at"),
        F.lit((ended_at - started_at).total_seconds()).alias("duration_in_seconds"),
        F.lit(ended_at).cast("timestamp").alias("inserted_at"))


def write_cleaned(tagged: DataFrame, out: str, batch: str, started_at: datetime, number: int | None = None) -> None:
    """Ads and quarantine of a tagged batch in one pass over it, then its analysis report.

    The numbered batches of a stream replace their own report when they are
    replayed. Without a number the batch is a run of a job, and each run adds a report.
    """
    measures = Observation()
    accepted = F.col("reject_reason").isNull()
    rows = tagged.observe(measures, *cleaning.report_measures()).select(
        F.when(accepted, F.lit("ads")).otherwise(F.lit("quarantine")).alias("outcome"), "id", "feed",
        *[F.col(f"ad_{c}").alias(c) for c in cleaning.CLEANED_AD_COLUMNS[2:]],
        "topic", "partition", "offset", F.when(~accepted, F.col("value")).alias("value"), "reject_reason")
    sinks.write_batch(rows, f"{out}/cleaned", batch, CLEANED_PARTITION, number or 0)
    spark = tagged.sparkSession
    found = spark.range(1).select(*[F.lit(n).cast("bigint").alias(name) for name, n in measures.get.items()])
    run = _run_number(started_at) if number is None else number
    report = report_row(cleaning.report_of(found), f"{out}:{batch}:{run}", started_at, _clock())
    sinks.write_batch(report.select("id", "success", "started_at", "ended_at", "duration_in_seconds",
                                    "inserted_at", "accepted", "discard_reason", "messages"),
                      f"{out}/analysis_reports", batch, number=run)


def merge_cleaned(spark: SparkSession, out: str) -> None:
    """Merge the small parts that many cleaned batches leave."""
    sinks.merge_parts(spark, f"{out}/cleaned", CLEANED_SCHEMA, CLEANED_PARTITION)
    sinks.merge_parts(spark, f"{out}/analysis_reports", REPORT_SCHEMA)


def stored_ads(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out}/cleaned", ADS_SCHEMA, "outcome=ads")


def stored_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out}/cleaned", QUARANTINE_SCHEMA, "outcome=quarantine")


def clean_messages(spark: SparkSession, root: str, out_dir: str | None = None, now=None) -> DataFrame:
    """Clean the whole message table into ads, a quarantine and one analysis report."""
    out, started = _out(spark, out_dir, "clean_messages"), _clock()
    write_cleaned(cleaning.tag_messages(read_table(spark, root, "ad_messages"), now=now, steps=False), out, "run", started)
    return stored_ads(spark, out)


def append_ads(spark: SparkSession, root: str, out_dir: str | None = None, now=None,
               table: str | None = None) -> DataFrame:
    """Append the accepted ads of the message table to an ads table, idempotently.

    A ledger beside the table marks the offsets of all messages seen, one bit
    each, so a message never counts twice and stored ads aren't read again. An
    append is complete once its messages are in the ledger; one that died
    before is replaced by the next. Returns the table after the append.
    """
    table = table or f"{_out(spark, out_dir, 'append_ads')}/property_ads"
    ledger = f"{table.rstrip('/')}_ledger"
    number = sinks.next_number(spark, ledger, "append")
    new = offsets.unseen(read_table(spark, root, "ad_messages"), sinks.read_batches(spark, ledger, offsets.LEDGER))
    ads = cleaning.accepted_ads(cleaning.tag_messages(new, now=now, steps=False))
    sinks.write_batch(ads, table, "append", number=number)
    sinks.write_batch(offsets.ledger_of(new), ledger, "append", number=number)
    return sinks.read_batches(spark, table, ADS_SCHEMA)


# ---------------------------------------------------------------- open-register sales

def dvf_backfill(spark: SparkSession, root: str, out_dir: str | None = None, now=None) -> DataFrame:
    """Landed open-data responses to sale messages on the sale topic, with counts."""
    out = _out(spark, out_dir, "dvf_backfill")
    responses = read_table(spark, root, "api_responses")
    walked = dvf.expand_geography(seeds.load_departments(read_table(spark, root, "seed_lines")),
                                  open_data.read_communes(responses), open_data.read_sections(responses),
                                  open_data.read_mutations(responses))
    # The typed sales are stored once; messages and counts are read off them.
    cast = spark.read.parquet(sinks.write_batch(dvf.coerce_mutations(dvf.null_sentinels(walked)), f"{out}/mutations", "run"))
    messages = spark.read.parquet(sinks.write_batch(dvf.mutations_to_messages(cast, now=now), f"{out}/messages", "run"))
    sinks.write_batch(dvf.publish_messages(messages), f"{out}/topic", "run")
    sinks.write_batch(dvf.dvf_ingest_counts(cast), f"{out}/ingest_counts", "run")
    return messages


def _envelopes(messages: DataFrame, message_id: Column) -> DataFrame:
    """Messages that never went through a broker, in the form that cleaning reads."""
    return messages.select(message_id.alias("id"), "topic", F.lit(None).cast("int").alias("partition"),
                           F.lit(None).cast("bigint").alias("offset"), F.lit(None).cast("timestamp").alias("timestamp"), "value")


def dvf_to_ads(spark: SparkSession, root: str, out_dir: str | None = None, now=None) -> DataFrame:
    """Landed responses to stored sale ads in one pass; rejected messages to the quarantine."""
    out, started = _out(spark, out_dir, "dvf_to_ads"), _clock()
    messages = dvf.publish_messages(dvf_backfill(spark, root, f"{out}/backfill", now=now))
    tagged = cleaning.tag_messages(_envelopes(messages, F.concat_ws(":", "response_id", "position")), now=now, steps=False)
    write_cleaned(tagged, out, "run", started)
    return stored_ads(spark, out)


# ---------------------------------------------------------------- extraction

def _pass_name(checkpoints: DataFrame) -> str:
    """A name for the extraction pass that starts from this checkpoint log, the same on a rerun."""
    state = checkpoints.agg(F.count("*"), F.sum(F.xxhash64("source_id", "last_schedule_date").cast("decimal(38,0)"))).first()
    return f"pass-{state[0]}-{state[1] or 0}"


def checkpoint_log(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The stored checkpoint log and what earlier passes into ``out`` added to it."""
    added = sinks.read_batches(spark, f"{out}/schedule_checkpoints", schemas.SCHEDULE_CHECKPOINTS)
    return read_table(spark, root, "schedule_checkpoints").unionByName(added)


def _publish_pending(out: str, staged: DataFrame, checkpoints: DataFrame) -> tuple[str, DataFrame]:
    """Write the messages of all documents newer than their checkpoint; the pass and what was written."""
    name = _pass_name(checkpoints)
    messages = extraction.extract_messages(extraction.incremental_extract_with_flag(staged, checkpoints))
    return name, staged.sparkSession.read.parquet(sinks.write_batch(messages, f"{out}/messages", name))


def _advance(written: DataFrame, out: str, name: str) -> None:
    """Add the checkpoints of a pass to the log, after its output is safe."""
    sinks.write_batch(extraction.advance_checkpoints(written.filter(F.col("value").isNotNull())),
                      f"{out}/schedule_checkpoints", name)


def _before_unreadable(staged: DataFrame, read_checkpoint: Callable[[str], object]) -> tuple[DataFrame, Exception | None]:
    """The documents of all sources, in order, before the first whose checkpoint can't be read."""
    for source in sorted(r.source_id for r in staged.select("source_id").dropna().distinct().collect()):
        try:
            read_checkpoint(source)
        except Exception as error:
            return staged.where(F.col("source_id") < source), error
    return staged, None


def run_incremental_extract(spark: SparkSession, root: str, out_dir: str | None = None, staged: DataFrame | None = None,
                            read_checkpoint: Callable[[str], object] | None = None) -> DataFrame:
    """One extraction pass: publish new staged listings, then checkpoint, then report.

    The extracted set is fixed once by writing the messages; the advanced
    checkpoints are derived from what was written, and added only after it, so
    a failure in between can resend rows but never lose them. The next pass
    into the same folder goes on from there: without new documents it publishes
    nothing. A pass repeated after a failure replaces its own messages.

    Sources are taken in order. ``read_checkpoint`` is called for each one
    first, for logs that another service guards; if it fails, the sources before
    are still published, and the pass then fails. Every pass adds one
    scheduling report, failed ones too.
    """
    out, started, written, error = _out(spark, out_dir, "run_incremental_extract"), _clock(), None, None
    try:
        staged = staged if staged is not None else read_table(spark, root, "staged_listings")
        if read_checkpoint:
            staged, error = _before_unreadable(staged, read_checkpoint)
        name, written = _publish_pending(out, staged, checkpoint_log(spark, root, out))
        _advance(written, out, name)
    except Exception as failure:
        error = failure
    _report_pass(spark, out, written, started, error is None)
    if error:
        raise error
    return written.select("doc_id", "topic", "value")


def _report_pass(spark: SparkSession, out: str, written: DataFrame | None, started: datetime, success: bool = True) -> None:
    """Add the scheduling report of a pass to those of the passes before."""
    counts = (extraction.dispatch_counts(written) if written is not None
              else spark.createDataFrame([], "source_id string, sent bigint, failed bigint"))
    report = extraction.scheduling_report(counts, started, _clock(), success)
    number = _run_number(started)
    sinks.write_batch(report.select(F.xxhash64(F.lit(f"{out}:{number}")).alias("id"), "*",
                                    F.lit(_clock()).cast("timestamp").alias("inserted_at")),
                      f"{out}/scheduling_reports", "pass", number=number)


def staging_to_ads(spark: SparkSession, root: str, out_dir: str | None = None, now=None) -> DataFrame:
    """Extract new staged listings and clean them into ads in one pass.

    Checkpoints advance only after the ads and the quarantine are written. The
    next pass into the same folder adds the ads of newer listings.
    """
    out, started = _out(spark, out_dir, "staging_to_ads"), _clock()
    name, written = _publish_pending(out, read_table(spark, root, "staged_listings"), checkpoint_log(spark, root, out))
    write_cleaned(cleaning.tag_messages(_envelopes(written, F.col("doc_id")), now=now, steps=False), out, name, started)
    _advance(written, out, name)
    return stored_ads(spark, out)


def recover_stranded_listings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the staged documents that every extraction pass missed; checkpoints stay as they are.

    Documents that an earlier run in the same folder published are left out of
    the topic, so a second run publishes nothing again. Returns all stranded documents.
    """
    out, started = _out(spark, out_dir, "recover_stranded_listings"), _clock()
    stranded = staging_history.with_stranded(read_table(spark, root, "staging_log"),
                                             read_table(spark, root, "extraction_log")).filter("stranded")
    message = schemas.struct(("doc_id", schemas.S), ("source_id", schemas.S), ("last_seen", schemas.TS),
                             ("topic", schemas.S), ("value", schemas.S))
    published = sinks.read_batches(spark, f"{out}/messages", message).select("doc_id")
    rows = stranded.select("doc_id", "source_id", "last_seen", *[F.col(f"property_ad_data.{n}") for n in schemas.ITEM_NAMES],
                           F.col("property_ad_data").isNotNull().alias("_has_item"))
    written = spark.read.parquet(sinks.write_batch(
        extraction.extract_messages(rows.join(published, "doc_id", "left_anti")), f"{out}/messages", "recovered",
        number=_run_number(started)))
    _report_pass(spark, out, written, started)
    return rows.drop("_has_item")


def scheduling_report(spark: SparkSession, root: str) -> DataFrame:
    """The scheduling report of one extraction pass (timing from the clock)."""
    started = _clock()
    extracted = extraction.incremental_extract_with_flag(read_table(spark, root, "staged_listings"),
                                                         read_table(spark, root, "schedule_checkpoints"))
    counts = extraction.dispatch_counts(extraction.extract_messages(extracted))
    return extraction.scheduling_report(counts, started, _clock())


def append_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """The checkpoint log after one pass: every old row plus the advanced checkpoints."""
    checkpoints = read_table(spark, root, "schedule_checkpoints")
    extracted = extraction.incremental_extract(read_table(spark, root, "staged_listings"), checkpoints)
    return extraction.append_checkpoints(checkpoints, extraction.advance_checkpoints(extracted))


# ---------------------------------------------------------------- seeds and crawls

def seed_dimensions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the three seed files into tables, quarantine invalid lines; cities with their region."""
    out = _out(spark, out_dir, "seed_dimensions")
    lines = read_table(spark, root, "seed_lines")
    loaders = {"regions": seeds.load_regions, "departments": seeds.load_departments, "cities": seeds.load_cities}
    written = {name: sinks.write_batch(load(lines), f"{out}/{name}", "run") for name, load in loaders.items()}
    invalid = seeds.validate_records(lines).filter(~F.col("valid")).select("file_name", "line_no", "line",
                                                                            "violations")
    sinks.write_batch(invalid, f"{out}/quarantine", "run")
    cities = spark.read.parquet(written["cities"])
    depts = spark.read.parquet(written["departments"]).select("department_insee_code", "region_insee_code")
    return cities.join(depts, "department_insee_code", "left").select(
        "city_insee_code", "name", "zip_code", "latitude", "longitude", "department_insee_code", "region_insee_code")


def crawl_to_staging(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stage crawled items source by source and report every crawl run.

    Only the crawled sources are written, partitioned by source: each holds
    exactly its latest crawl, none after an empty one. All of them switch to
    the new documents in one step, and sources crawled by earlier runs into
    the same folder stay. The returned store joins them with the documents of
    the sources that were never crawled. Each crawl is reported once.
    """
    out = _out(spark, out_dir, "crawl_to_staging")
    runs, items = read_table(spark, root, "crawl_runs"), read_table(spark, root, "crawl_items")
    names = [r.source_name for r in runs.select("source_name").distinct().collect()]
    sinks.write_series(crawling.latest_crawl_documents(runs, items), f"{out}/staged_listings", "source_id", names)
    report = crawling.fetching_report(runs, items).select(
        F.col("crawl_id").alias("id"), "success", "started_at", "ended_at", "duration_in_seconds",
        F.lit(_clock()).cast("timestamp").alias("inserted_at"), "source_name", "fetch_type",
        "item_processed_count")
    reported = sinks.read_batches(spark, f"{out}/fetching_reports", "id bigint")
    sinks.write_batch(report.join(reported, "id", "left_anti"), f"{out}/fetching_reports", "run", number=_run_number(_clock()))
    documents, crawled = sinks.read_series(spark, f"{out}/staged_listings", "source_id", schemas.STAGED_LISTINGS)
    crawled = spark.createDataFrame([(name,) for name in crawled], schemas.struct(("source_id", schemas.S)))
    return extraction.flatten_staged(crawling.replace_sources(read_table(spark, root, "staged_listings"), crawled, documents))


# ---------------------------------------------------------------- change requests

def _dimensions(spark: SparkSession, root: str):
    lines = read_table(spark, root, "seed_lines")
    return seeds.load_cities(lines), seeds.load_departments(lines), seeds.load_regions(lines)


def apply_change_requests(spark: SparkSession, root: str, out_dir: str | None = None, now=None) -> DataFrame:
    """Apply the whole change log to ads and dimensions, writing new snapshots and outcomes."""
    out = _out(spark, out_dir, "apply_change_requests")
    now = now or cleaning.FIXED_NOW
    ads, requests = read_table(spark, root, "property_ads"), read_table(spark, root, "change_requests")
    base = ads.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    result, ad_outcomes = changes.apply_ad_requests(ads, requests, now, int(base))
    cities, departments, regions = _dimensions(spark, root)
    dims = changes.apply_dimension_requests(requests, cities, departments, regions)
    written = sinks.write_batch(result, f"{out}/property_ads", "run")
    for name, (table, _) in dims.items():
        sinks.write_batch(table, f"{out}/{name}", "run")
    outcomes = ad_outcomes.unionByName(
        dims["cities"][1].unionByName(dims["departments"][1]).unionByName(dims["regions"][1]))
    sinks.write_batch(outcomes, f"{out}/outcomes", "run")
    return spark.read.schema(schemas.PROPERTY_ADS).parquet(written)


REPORT_TABLES = ("fetching_reports", "scheduling_reports", "analysis_reports")


def apply_report_requests(spark: SparkSession, root: str, out_dir: str | None = None, now=None) -> DataFrame:
    """Apply bulk requests to the three run-report tables, writing new snapshots and outcomes; all reports afterwards."""
    out, requests = _out(spark, out_dir, "apply_report_requests"), read_table(spark, root, "report_requests")
    tables, outcomes = [], []
    for name in REPORT_TABLES:
        table, found = report_changes.apply_report_requests(read_table(spark, root, name), requests, now or cleaning.FIXED_NOW, name)
        written = spark.read.schema(schemas.TABLES[name]).parquet(sinks.write_batch(table, f"{out}/{name}", "run"))
        tables.append(written.select(F.lit(name).alias("target"), "*"))
        outcomes.append(found)
    sinks.write_batch(functools.reduce(DataFrame.unionByName, outcomes), f"{out}/outcomes", "run")
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def page_tables(spark: SparkSession, root: str) -> dict[str, tuple[DataFrame, str]]:
    """The seven stored tables that are browsed by page, with the key that orders each."""
    cities, departments, regions = _dimensions(spark, root)
    return {"property_ads": (read_table(spark, root, "property_ads"), "id"),
            **{name: (read_table(spark, root, name), "id") for name in REPORT_TABLES},
            "regions": (regions, "region_insee_code"), "departments": (departments, "department_insee_code"),
            "cities": (cities, "city_insee_code")}


def build_record_pages(spark: SparkSession, root: str, out_dir: str | None = None, limit: int = paging.PAGE_ROWS) -> DataFrame:
    """Store all browsed tables in pages of ``limit`` rows; where each record stands.

    ``paging.read_page`` opens a page of the tables written under ``out_dir``.
    """
    out = _out(spark, out_dir, "build_record_pages")
    places = []
    for name, (table, key) in page_tables(spark, root).items():
        stored = paging.write_pages(table, f"{out}/{name}", key, limit)
        places.append(stored.select(F.lit(name).alias("target"), F.col(key).cast("string").alias("record_key"), "page", "position"))
    return functools.reduce(DataFrame.unionByName, places)


def repair_stored_ads(spark: SparkSession, root: str, out_dir: str | None = None, ads: DataFrame | None = None) -> DataFrame:
    """Put stored building types of open-register sales right and refresh derived fields, with counts of what changed.

    By default the stored ads of ``root`` are repaired. ``ads`` may be the
    snapshot that an earlier run in the same folder wrote: the ads it swapped
    are on record there and aren't swapped back.
    """
    out = _out(spark, out_dir, "repair_stored_ads")
    sales = (read_table(spark, root, "ad_arrivals").filter(F.col("topic") == schemas.DVF_TOPIC)
             .select(F.col("ad_id").alias("id")).distinct())
    before = read_table(spark, root, "property_ads") if ads is None else ads
    if ads is None:
        sinks.write_batch(sales, f"{out}/swapped", "run")
    else:
        sales = sales.join(sinks.read_batches(spark, f"{out}/swapped", "id bigint"), "id", "left_anti")
    snapshot = spark.read.schema(schemas.PROPERTY_ADS).parquet(
        sinks.write_batch(changes.repair_ads(before, sales), f"{out}/property_ads", "run" if ads is None else "again"))
    old, changed = before.alias("old"), lambda c: ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    counts = old.join(snapshot.alias("new"), "id").agg(
        F.count_if(changed("building_type")).alias("new_types"),
        F.count_if(changed("energy_consumption_score") | changed("ges_score")).alias("new_scores"),
        F.count_if(changed("price_per_m2")).alias("new_prices_per_m2"))
    sinks.write_batch(counts, f"{out}/repair_reports", "run" if ads is None else "again")
    return snapshot

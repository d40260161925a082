"""Operators run over the stored tables under a folder.

Each function takes a session and the folder holding the tables and returns
one result DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import analytics, crawling, extraction, geography, monitoring, premium, staging_history
from estatelens.schemas import DVF_TOPIC
from estatelens.sources import seeds
from estatelens.sources.tables import read_table


def _ads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "property_ads")


def _seed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "seed_lines")


# ---------------------------------------------------------------- analytics

def avg_price_by_energy_class(spark: SparkSession, root: str) -> DataFrame:
    return analytics.avg_price_by_energy_class(_ads(spark, root))


def price_energy_correlation(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_energy_correlation(_ads(spark, root))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.class_distribution(_ads(spark, root))


def energy_class_price_effect(spark: SparkSession, root: str) -> DataFrame:
    return analytics.energy_class_price_effect(_ads(spark, root))


def top_cities_by_ads(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_cities_by_ads(_ads(spark, root))


def price_per_m2_quantiles_by_class(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_per_m2_quantiles_by_class(_ads(spark, root))


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    seed = _seed(spark, root)
    return geography.enrich_geography(_ads(spark, root), seeds.load_cities(seed),
                                      seeds.load_departments(seed), seeds.load_regions(seed))


def enrich_geography(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root).select("id", "city_insee_code", "city_name", "department_insee_code",
                                         "department_name", "region_insee_code", "region_name")


def department_ges_price(spark: SparkSession, root: str) -> DataFrame:
    return analytics.department_ges_price(_enriched(spark, root))


def energy_class_price_effect_by_department(spark: SparkSession, root: str) -> DataFrame:
    return analytics.energy_class_price_effect_by_department(_enriched(spark, root))


# ---------------------------------------------------------------- seeds

def load_regions(spark: SparkSession, root: str) -> DataFrame:
    return seeds.load_regions(_seed(spark, root))


def load_departments(spark: SparkSession, root: str) -> DataFrame:
    return seeds.load_departments(_seed(spark, root))


def load_cities(spark: SparkSession, root: str) -> DataFrame:
    return seeds.load_cities(_seed(spark, root))


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    return seeds.validate_records(_seed(spark, root)).select("file_name", "line_no", "valid", "violations")


# ---------------------------------------------------------------- staging and extraction

def _staged(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staged_listings")


def _checkpoints(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "schedule_checkpoints")


def read_staged_listings(spark: SparkSession, root: str, sources: list[str] | None = None) -> DataFrame:
    return extraction.read_staged_listings(_staged(spark, root), sources)


def flatten_staged(spark: SparkSession, root: str) -> DataFrame:
    return extraction.flatten_staged(_staged(spark, root))


def last_seen_per_source(spark: SparkSession, root: str) -> DataFrame:
    return extraction.last_seen_per_source(_staged(spark, root))


def ads_per_source(spark: SparkSession, root: str) -> DataFrame:
    return extraction.ads_per_source(_staged(spark, root))


def latest_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    return extraction.latest_checkpoint(_checkpoints(spark, root))


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    return extraction.source_freshness(_staged(spark, root), _checkpoints(spark, root))


def incremental_extract(spark: SparkSession, root: str) -> DataFrame:
    return extraction.incremental_extract(_staged(spark, root), _checkpoints(spark, root))


def source_backlog(spark: SparkSession, root: str) -> DataFrame:
    return extraction.source_backlog(_staged(spark, root), _checkpoints(spark, root))


def advance_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    return extraction.advance_checkpoints(incremental_extract(spark, root))


def _extracted_messages(spark: SparkSession, root: str) -> DataFrame:
    extracted = extraction.incremental_extract_with_flag(_staged(spark, root), _checkpoints(spark, root))
    return extraction.extract_messages(extracted)


def dispatch_counts(spark: SparkSession, root: str) -> DataFrame:
    return extraction.dispatch_counts(_extracted_messages(spark, root))


def approx_distinct_listings_per_source(spark: SparkSession, root: str) -> DataFrame:
    return extraction.approx_distinct_listings_per_source(_staged(spark, root))


# ---------------------------------------------------------------- crawls

def normalize_building_type(spark: SparkSession, root: str) -> DataFrame:
    return crawling.normalized_labels(read_table(spark, root, "crawl_items"))


def stage_listings(spark: SparkSession, root: str) -> DataFrame:
    staged = crawling.stage_listings(read_table(spark, root, "crawl_items")).drop("crawl_id")
    return extraction.flatten_staged(staged)


def replace_source_snapshot(spark: SparkSession, root: str) -> DataFrame:
    store = crawling.replace_source_snapshot(_staged(spark, root), read_table(spark, root, "crawl_runs"),
                                             read_table(spark, root, "crawl_items"))
    return extraction.flatten_staged(store)


def fetching_report(spark: SparkSession, root: str) -> DataFrame:
    return crawling.fetching_report(read_table(spark, root, "crawl_runs"), read_table(spark, root, "crawl_items"))


# ---------------------------------------------------------------- monitoring

def scraping_health(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.scraping_health(read_table(spark, root, "fetching_reports"))


def processing_health(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.processing_health(read_table(spark, root, "analysis_reports"))


def daily_throughput(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.daily_throughput(read_table(spark, root, "scheduling_reports"), _ads(spark, root))


def message_latency(spark: SparkSession, root: str) -> DataFrame:
    """Latency of ads cleaned now from the message table, per hour of broker arrival."""
    from estatelens.operators import cleaning
    tagged = cleaning.tag_messages(read_table(spark, root, "ad_messages"), now=F.current_timestamp())
    ads = tagged.filter(F.col("reject_reason").isNull()).select(
        "feed", "timestamp", F.col("ad_inserted_at").alias("inserted_at"))
    return monitoring.message_latency(ads)


# ---------------------------------------------------------------- open-register sales

def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def read_communes(spark: SparkSession, root: str) -> DataFrame:
    from estatelens.sources import open_data
    return open_data.read_communes(_responses(spark, root))


def read_sections(spark: SparkSession, root: str) -> DataFrame:
    from estatelens.sources import open_data
    return open_data.read_sections(_responses(spark, root))


def read_mutations(spark: SparkSession, root: str) -> DataFrame:
    from estatelens.sources import open_data
    return open_data.read_mutations(_responses(spark, root))


def expand_geography(spark: SparkSession, root: str) -> DataFrame:
    from estatelens.operators import dvf
    from estatelens.sources import open_data
    responses = _responses(spark, root)
    return dvf.expand_geography(seeds.load_departments(_seed(spark, root)),
                                open_data.read_communes(responses), open_data.read_sections(responses),
                                open_data.read_mutations(responses))


def null_sentinels(spark: SparkSession, root: str) -> DataFrame:
    from estatelens.operators import dvf
    return dvf.null_sentinels(expand_geography(spark, root))


def coerce_mutations(spark: SparkSession, root: str) -> DataFrame:
    from estatelens.operators import dvf
    return dvf.coerce_mutations(null_sentinels(spark, root))


def mutations_to_messages(spark: SparkSession, root: str) -> DataFrame:
    from estatelens.operators import dvf
    return dvf.mutations_to_messages(coerce_mutations(spark, root))


def publish_messages(spark: SparkSession, root: str) -> DataFrame:
    from estatelens.operators import dvf
    return dvf.publish_messages(mutations_to_messages(spark, root))


def dvf_ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    from estatelens.operators import dvf
    return dvf.dvf_ingest_counts(coerce_mutations(spark, root))


# ---------------------------------------------------------------- change requests

def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_requests")


def _loaded_keys(spark: SparkSession, root: str) -> DataFrame:
    from estatelens.operators import changes
    seed = _seed(spark, root)
    return changes.loaded_keys(seeds.load_cities(seed), seeds.load_departments(seed), seeds.load_regions(seed))


def lookup_by_keys(spark: SparkSession, root: str) -> DataFrame:
    from estatelens.operators import changes
    return changes.lookup_by_keys(_ads(spark, root), _requests(spark, root))


def paginate(spark: SparkSession, root: str, skip: int = 0, limit: int = 10) -> DataFrame:
    from estatelens.operators import changes
    return changes.paginate(_ads(spark, root), skip, limit)


def insert_rows(spark: SparkSession, root: str) -> DataFrame:
    from estatelens.operators import changes
    return changes.insert_rows(_requests(spark, root), _loaded_keys(spark, root))


def update_rows(spark: SparkSession, root: str) -> DataFrame:
    from estatelens.operators import changes
    return changes.update_rows(_requests(spark, root), _loaded_keys(spark, root))


def update_ads(spark: SparkSession, root: str) -> DataFrame:
    from estatelens.operators import changes
    return changes.update_ads(_ads(spark, root), _requests(spark, root))


def delete_rows(spark: SparkSession, root: str) -> DataFrame:
    from estatelens.operators import changes
    kept, _unknown = changes.delete_rows(_ads(spark, root), _requests(spark, root))
    return kept


def lookup_records(spark: SparkSession, root: str) -> DataFrame:
    from estatelens.operators import changes
    seed = _seed(spark, root)
    reports = ["fetching_reports", "scheduling_reports", "analysis_reports"]
    dimensions = {"regions": seeds.load_regions(seed), "departments": seeds.load_departments(seed),
                  "cities": seeds.load_cities(seed)}
    requests = _requests(spark, root).filter(F.col("target").isin(*dimensions)).unionByName(
        read_table(spark, root, "report_requests").filter(F.col("target").isin(*reports)))
    return changes.lookup_records(dimensions | {name: read_table(spark, root, name) for name in reports}, requests)


# ---------------------------------------------------------------- staging history, open questions of the feeds

def class_price_effect_by_building_type(spark: SparkSession, root: str) -> DataFrame:
    return analytics.class_price_effect_by_building_type(_ads(spark, root))


def energy_class_premium(spark: SparkSession, root: str) -> DataFrame:
    sales = read_table(spark, root, "ad_arrivals").filter(F.col("topic") == DVF_TOPIC)
    return premium.energy_class_premium(_enriched(spark, root), sales.select(F.col("ad_id").alias("id")))


def listings_restaged_per_crawl(spark: SparkSession, root: str) -> DataFrame:
    return staging_history.listings_restaged_per_crawl(read_table(spark, root, "staging_log"))


def listing_history(spark: SparkSession, root: str) -> DataFrame:
    return staging_history.listing_history(read_table(spark, root, "staging_log"), read_table(spark, root, "staged_listings"))


def stranded_listings_by_day(spark: SparkSession, root: str) -> DataFrame:
    return staging_history.stranded_listings_by_day(read_table(spark, root, "staging_log"),
                                                    read_table(spark, root, "extraction_log"))


def dvf_refetch_list(spark: SparkSession, root: str) -> DataFrame:
    from estatelens.operators import dvf
    from estatelens.sources import open_data
    responses = read_table(spark, root, "api_responses")
    return dvf.refetch_list(seeds.load_departments(_seed(spark, root)), open_data.read_communes(responses),
                            open_data.read_sections(responses), responses)

"""Declared schemas of every stored table, feed and message.

No schema is inferred anywhere: sources read with these, and operators
produce them. INSEE codes are strings (``2A004`` is a commune code).
"""

from pyspark.sql import types as T

S, I, L, D, B, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.BooleanType(), T.TimestampType())


def struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Topic names of the two feeds.
DVF_TOPIC = "dvf-property-ads"
SCRAPER_TOPIC = "property-ads"

ENVELOPE = struct(("topic", S), ("partition", I), ("offset", L), ("timestamp", TS), ("value", S))

# Keys a message payload may carry, in the order the scraper writes them.
PAYLOAD_KEYS = ("source_id", "last_seen", "building_type", "is_rent", "price", "area",
                "latitude", "longitude", "rooms_count", "energy_consumption", "ges",
                "city_insee_code", "publication_date")

# The eleven fields of a scraped item, as nested in a staged document.
ITEM_FIELDS = (("building_type", S), ("is_rent", B), ("price", D), ("area", D),
               ("latitude", D), ("longitude", D), ("rooms_count", I),
               ("energy_consumption", S), ("ges", S), ("city_insee_code", S),
               ("publication_date", S))
ITEM = struct(*ITEM_FIELDS)
ITEM_NAMES = tuple(n for n, _ in ITEM_FIELDS)

STAGED_LISTINGS = struct(("doc_id", S), ("source_id", S), ("property_ad_data", ITEM),
                         ("last_seen", TS))
CRAWL_RUNS = struct(("crawl_id", L), ("source_name", S), ("started_at", TS),
                    ("ended_at", TS), ("finish_reason", S))
CRAWL_ITEMS = struct(("crawl_id", L), ("source_id", S), ("scraped_at", TS), *ITEM_FIELDS)
SCHEDULE_CHECKPOINTS = struct(("source_id", S), ("last_schedule_date", TS))
API_RESPONSES = struct(("response_id", L), ("endpoint", S), ("request_key", S),
                       ("fetched_at", TS), ("status_code", I), ("body", S))
SEED_LINES = struct(("file_name", S), ("line_no", I), ("line", S))

AD_FIELDS = (("city_insee_code", S), ("building_type", I), ("is_rental", B), ("price", D),
             ("area", D), ("publication_date", TS), ("rooms_count", I), ("longitude", D),
             ("latitude", D), ("energy_consumption", S), ("ges", S),
             ("energy_consumption_score", I), ("ges_score", I), ("price_per_m2", D))
PROPERTY_ADS = struct(("id", L), *AD_FIELDS, ("inserted_at", TS))
AD_COLUMNS = tuple(f.name for f in PROPERTY_ADS.fields)

# Ads produced by the cleaners: the id is the message coordinate, text.
CLEANED_AD_COLUMNS = ("id", "feed") + tuple(n for n, _ in AD_FIELDS) + (
    "classes_imputed", "inserted_at")

REPORT_FIELDS = (("id", L), ("success", B), ("started_at", TS), ("ended_at", TS),
                 ("duration_in_seconds", D), ("inserted_at", TS))
FETCHING_REPORTS = struct(*REPORT_FIELDS, ("source_name", S), ("fetch_type", I),
                          ("item_processed_count", L))
SCHEDULING_REPORTS = struct(*REPORT_FIELDS, ("scheduled_ads_count", L))
ANALYSIS_REPORTS = struct(*REPORT_FIELDS, ("accepted", B), ("discard_reason", S))
CHANGE_REQUESTS = struct(("request_id", L), ("received_at", TS), ("method", S),
                         ("target", S), ("target_key", S), ("payload", S))

REPORT_REQUESTS = CHANGE_REQUESTS
AD_ARRIVALS = struct(("ad_id", L), ("topic", S), ("partition", I), ("offset", L), ("arrived_at", TS))
STAGING_LOG = struct(("doc_id", S), ("crawl_id", L), ("source_id", S), ("last_seen", TS), ("staged_at", TS),
                     ("property_ad_data", ITEM))
EXTRACTION_LOG = struct(("source_id", S), ("ran_at", TS), ("last_schedule_date", TS))

REGIONS = struct(("region_insee_code", S), ("name", S), ("area", D), ("population", I),
                 ("capital_city_insee_code", S))
DEPARTMENTS = struct(("department_insee_code", S), ("name", S), ("area", D),
                     ("population", I), ("capital_city_insee_code", S),
                     ("region_insee_code", S))
CITIES = struct(("city_insee_code", S), ("zip_code", I), ("name", S), ("latitude", D),
                ("longitude", D), ("area", D), ("population", I),
                ("department_insee_code", S))

TABLES = {
    "ad_messages": ENVELOPE,
    "staged_listings": STAGED_LISTINGS,
    "crawl_runs": CRAWL_RUNS,
    "crawl_items": CRAWL_ITEMS,
    "schedule_checkpoints": SCHEDULE_CHECKPOINTS,
    "api_responses": API_RESPONSES,
    "seed_lines": SEED_LINES,
    "property_ads": PROPERTY_ADS,
    "fetching_reports": FETCHING_REPORTS,
    "scheduling_reports": SCHEDULING_REPORTS,
    "analysis_reports": ANALYSIS_REPORTS,
    "change_requests": CHANGE_REQUESTS,
    "report_requests": REPORT_REQUESTS,
    "ad_arrivals": AD_ARRIVALS,
    "staging_log": STAGING_LOG,
    "extraction_log": EXTRACTION_LOG,
}

"""Cleaning steps run over the stored message table under a folder.

Each function takes a session and the folder holding the tables, and returns
the rows of one cleaning step, so every step can be inspected on its own.
All of them read one tagged projection of ``ad_messages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import cleaning
from estatelens.schemas import DVF_TOPIC, PAYLOAD_KEYS
from estatelens.sources.tables import read_table


def tagged_messages(spark: SparkSession, root: str, **params) -> DataFrame:
    return cleaning.tag_messages(read_table(spark, root, "ad_messages"), **params)


def parse_messages(spark: SparkSession, root: str) -> DataFrame:
    df = cleaning.parse_messages(read_table(spark, root, "ad_messages"))
    return df.select("id", "topic", "valid_json", *PAYLOAD_KEYS)


def route_by_topic(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "ad_messages").select("topic", "partition", "offset")
    df = df.withColumn("id", cleaning.message_id(F.col("topic"), F.col("partition"), F.col("offset")))
    return cleaning.route_by_topic(df).select("id", "topic", "feed")


def coerce_dvf(spark: SparkSession, root: str) -> DataFrame:
    t = tagged_messages(spark, root, feed="dvf")
    return (t.filter(F.col("coerce_ok").isNotNull())
            .select("id", "coerce_ok", F.col("dvf_price").alias("price"), F.col("dvf_area").alias("area"),
                    F.col("dvf_rooms_count").alias("rooms_count"),
                    F.col("dvf_building_type").alias("building_type")))


def filter_dvf(spark: SparkSession, root: str) -> DataFrame:
    t = tagged_messages(spark, root, feed="dvf")
    return t.filter(F.col("coerce_ok")).select("id", F.col("dvf_passed").alias("passed"))


def impute_energy_classes(spark: SparkSession, root: str) -> DataFrame:
    t = tagged_messages(spark, root, feed="dvf")
    return t.filter(F.col("dvf_passed")).select(
        "id", "city_insee_code", F.col("dvf_energy_consumption").alias("energy_consumption"),
        F.col("dvf_ges").alias("ges"))


def shape_dvf_ads(spark: SparkSession, root: str) -> DataFrame:
    # Shaped values before the non-finite scrub.
    sales = read_table(spark, root, "ad_messages").filter(F.col("topic") == DVF_TOPIC)
    df = cleaning.route_by_topic(cleaning.parse_messages(sales))
    df = cleaning.fence(cleaning.shape_dvf_ads(cleaning.filter_dvf(cleaning.coerce_dvf(df))))
    return df.filter(F.col("dvf_passed")).select(
        "id", "city_insee_code", F.col("dvf_building_type").alias("building_type"),
        F.col("dvf_is_rental").alias("is_rental"), F.col("dvf_price").alias("price"),
        F.col("dvf_area").alias("area"), F.col("dvf_rooms_count").alias("rooms_count"),
        F.col("dvf_latitude").alias("latitude"), F.col("dvf_longitude").alias("longitude"),
        F.col("dvf_publication_date").alias("publication_date"))


def scrub_non_finite(spark: SparkSession, root: str) -> DataFrame:
    t = tagged_messages(spark, root, feed="dvf")
    return t.filter(F.col("dvf_passed")).select(
        "id", F.col("dvf_price").alias("price"), F.col("dvf_area").alias("area"),
        F.col("dvf_latitude").alias("latitude"), F.col("dvf_longitude").alias("longitude"))


def conform_scraped(spark: SparkSession, root: str) -> DataFrame:
    t = tagged_messages(spark, root, feed="scraper")
    return t.filter(F.col("scr_building_type").isNotNull() | F.col("scr_passed").isNotNull()).select(
        "id", F.col("scr_building_type").alias("building_type"),
        F.col("scr_is_rental").alias("is_rental"),
        F.col("scr_publication_date").alias("publication_date"))


def filter_scraped(spark: SparkSession, root: str) -> DataFrame:
    t = tagged_messages(spark, root, feed="scraper")
    return t.filter(F.col("scr_passed").isNotNull()).select(
        "id", F.col("scr_passed").alias("passed"), "missing_classes")


def validate_ads(spark: SparkSession, root: str) -> DataFrame:
    t = tagged_messages(spark, root)
    return t.filter(F.col("valid").isNotNull()).select("id", "valid", "violations")


def classify_rejects(spark: SparkSession, root: str) -> DataFrame:
    return tagged_messages(spark, root, steps=False).select("id", "feed", "reject_reason")


def score_energy_classes(spark: SparkSession, root: str) -> DataFrame:
    ads = cleaning.accepted_ads(tagged_messages(spark, root, steps=False))
    return ads.select("id", "energy_consumption", "ges", "energy_consumption_score", "ges_score")


def derive_price_per_m2(spark: SparkSession, root: str) -> DataFrame:
    ads = cleaning.accepted_ads(tagged_messages(spark, root, steps=False))
    return ads.select("id", "price", "area", "price_per_m2")


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.accepted_ads(tagged_messages(spark, root, steps=False))


def analysis_report(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.analysis_report(tagged_messages(spark, root, steps=False))


def reject_counts(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.reject_counts(tagged_messages(spark, root, steps=False))


def avg_price_by_energy_class_of_cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Price by energy class over ads cleaned from the message table, not the stored ads."""
    from estatelens.operators.analytics import avg_price_by_energy_class
    return avg_price_by_energy_class(cleaning.accepted_ads(tagged_messages(spark, root, steps=False)))


def _accepted_by_feed(spark: SparkSession, root: str):
    from estatelens.session import shared_dir
    shared_dir(spark)
    # The model fit runs several small jobs over the listings: clean once, cut the lineage.
    ads = cleaning.accepted_ads(tagged_messages(spark, root, steps=False)).checkpoint()
    return ads.filter(F.col("feed") == "scraper"), ads.filter(F.col("feed") == "dvf")


def predict_missing_energy_classes(spark: SparkSession, root: str) -> DataFrame:
    """DPE and GES classes for accepted sales, learnt from accepted listings outside the hold-out."""
    from estatelens.operators import prediction
    listings, sales = _accepted_by_feed(spark, root)
    train = listings.filter(~prediction.is_held_out(F.col("id")))
    return prediction.predict_classes(train, sales)


def energy_class_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of the class predictor against the most-frequent-class baseline."""
    from estatelens.operators import prediction
    listings, _ = _accepted_by_feed(spark, root)
    return prediction.holdout_accuracy(listings)

"""Cleaning of both feeds on hand-written messages, one decision per message.

The payloads below are made up for the tests.
"""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from estatelens.operators import cleaning

DVF, SCR = "dvf-property-ads", "property-ads"
TS = datetime(2026, 1, 1, tzinfo=timezone.utc)


def sale(**overrides):
    base = {"source_id": "dvf", "building_type": 1, "price": 250000.0, "area": 80.0, "rooms_count": 3,
            "latitude": 45.0, "longitude": 2.0, "publication_date": "2022-01-01", "city_insee_code": "75056",
            "last_seen": "2026-01-01T00:00:00+00:00"}
    base.update(overrides)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def listing(**overrides):
    base = {"source_id": "portal", "last_seen": "2026-03-01 10:00:00.5", "building_type": "HOUSE",
            "is_rent": False, "price": 300000.0, "area": 100.0, "latitude": 45.0, "longitude": 2.0,
            "rooms_count": 4, "energy_consumption": "C", "ges": "D", "city_insee_code": "69123",
            "publication_date": "2026-02-01"}
    base.update(overrides)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


CASES = [
    # (topic, value, expected reject_reason)
    (DVF, sale(), None),
    (DVF, "{bad", "invalid_json"),
    (DVF, "", "invalid_json"),
    (DVF, None, "invalid_json"),
    (DVF, "[1]", "invalid_json"),
    (DVF, "null", "invalid_json"),
    (DVF, sale() + " trailing", "invalid_json"),
    (SCR, "{'price': 1}", "invalid_json"),
    (DVF, sale(price="250000"), None),
    (DVF, sale(price=None), "filter_conditions"),
    (DVF, sale(price=200.0), "filter_conditions"),
    (DVF, sale(price=200.01), None),
    (DVF, sale(price=9999999.99), None),
    (DVF, sale(price=10000000.0), "filter_conditions"),
    (DVF, sale(price=float("nan")), "filter_conditions"),
    (DVF, sale(area=0.0), "filter_conditions"),
    (DVF, sale(rooms_count=0), "filter_conditions"),
    (DVF, sale(building_type=3), "filter_conditions"),
    (DVF, sale(city_insee_code=""), "filter_conditions"),
    (DVF, sale(area=float("nan")), None),
    (DVF, sale(rooms_count=3.7), None),
    (DVF, sale(price=...), "filter_conditions"),
    (SCR, listing(), None),
    (SCR, listing(building_type=2), None),
    (SCR, listing(building_type="house"), "filter_conditions"),
    (SCR, listing(building_type=10), "filter_conditions"),
    (SCR, listing(building_type=0), "filter_conditions"),
    (SCR, listing(is_rent=None), "filter_conditions"),
    (SCR, listing(is_rent=...), "filter_conditions"),
    (SCR, listing(ges=None), "missing_fields"),
    (SCR, listing(ges=...), "missing_fields"),
    (SCR, listing(ges="H"), "filter_conditions"),
    (SCR, listing(ges=""), "filter_conditions"),
    (SCR, listing(price=50.0), None),
    (SCR, listing(area=float("inf")), "filter_conditions"),
    (SCR, listing(last_seen="", publication_date="il y a 12 jours"), "filter_conditions"),
    (SCR, listing(last_seen="", publication_date="2026-02-01"), None),
    ("property-ads-replay", listing(), None),
]


@pytest.fixture(scope="module")
def tagged(spark):
    rows = [(t, 0, i, TS, v) for i, (t, v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value string")
    return cleaning.tag_messages(df).orderBy("offset").collect()


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reject_reason(tagged, i):
    assert tagged[i]["reject_reason"] == CASES[i][2], (CASES[i], tagged[i]["violations"])


def test_accepted_sale_fields(tagged):
    row = tagged[0]
    assert row["ad_price_per_m2"] == 3125.0 and row["ad_classes_imputed"] is True
    assert row["ad_publication_date"] == datetime(2025, 1, 1) and not row["ad_is_rental"]
    assert row["ad_energy_consumption"] in "ABCDEFG" and row["ad_energy_consumption_score"] == \
        "ABCDEFG".index(row["ad_energy_consumption"]) + 1


def test_nan_area_scrubbed_to_zero(tagged):
    row = tagged[19]
    assert row["ad_area"] == 0.0 and row["ad_price_per_m2"] is None


def test_rooms_truncated(tagged):
    assert tagged[20]["ad_rooms_count"] == 3


def test_scraper_date_and_codes(tagged):
    row = tagged[22]
    assert row["ad_building_type"] == 1 and row["ad_classes_imputed"] is False
    assert row["ad_publication_date"] == datetime(2026, 3, 1, 10, 0, 0, 500000)
    assert tagged[36]["ad_publication_date"] == datetime(2026, 2, 1)


def test_rental_threshold(spark):
    rows = [(DVF, 0, i, TS, sale(price=p)) for i, p in enumerate([5000.0, 5000.01])]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value string")
    got = [r["ad_is_rental"] for r in cleaning.tag_messages(df).orderBy("offset").collect()]
    assert got == [True, False]


def test_accepted_plus_rejected_is_input(spark, tagged):
    rows = [(t, 0, i, TS, v) for i, (t, v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value string")
    t = cleaning.tag_messages(df)
    assert cleaning.accepted_ads(t).count() + cleaning.rejected_messages(t).count() == len(CASES)


def test_analysis_report_cases(spark):
    schema = "topic string, partition int, offset bigint, timestamp timestamp, value string"
    only_rejects = spark.createDataFrame([(DVF, 0, 1, TS, "{bad"), (SCR, 0, 2, TS, listing(ges=None)),
                                          (DVF, 0, 3, TS, sale(area=0.0))], schema)
    r = cleaning.analysis_report(cleaning.tag_messages(only_rejects)).first()
    assert (r["success"], r["accepted"], r["discard_reason"]) == \
        (True, False, "filter_conditions,invalid_json,missing_fields")
    empty = spark.createDataFrame([], schema)
    r = cleaning.analysis_report(cleaning.tag_messages(empty)).first()
    assert (r["success"], r["accepted"], r["discard_reason"], r["messages"]) == (True, False, "no_records", 0)
    mixed = spark.createDataFrame([(DVF, 0, 1, TS, "{bad"), (DVF, 0, 2, TS, sale())], schema)
    r = cleaning.analysis_report(cleaning.tag_messages(mixed)).first()
    assert r["accepted"] and r["discard_reason"] is None


def test_imputation_is_stateless_and_near_three_quarters(spark):
    n = 20000
    df = spark.range(n).select(F.concat(F.lit("t:0:"), F.col("id").cast("string")).alias("id"),
                               (F.col("id") % 50).cast("string").alias("city"))
    cls = cleaning.imputed_class("energy_consumption", F.col("city"), F.col("id"))
    a = df.repartition(7).select("id", "city", cls.alias("c"))
    b = df.repartition(3).select("id", cls.alias("c2"))
    joined = a.join(b, "id")
    assert joined.filter(F.col("c") != F.col("c2")).count() == 0
    modal = (a.groupBy("city", "c").count().groupBy("city").agg(F.max("count").alias("m"))
             .agg(F.sum("m")).first()[0])
    assert 0.76 < modal / n < 0.81


def test_parse_keeps_number_text_as_written(spark):
    schema = "topic string, partition int, offset bigint, timestamp timestamp, value string"
    df = spark.createDataFrame([(DVF, 0, 1, TS, '{"price": 10000000.0, "area": NaN, "latitude": 0.000973}')],
                               schema)
    r = cleaning.parse_messages(df).first()
    assert (r["price"], r["area"], r["latitude"], r["valid_json"]) == ("10000000.0", "NaN", "0.000973", True)


def test_cleaning_plan_has_no_python_and_no_shuffle(spark):
    df = spark.createDataFrame([(DVF, 0, 1, TS, sale())] * 8,
                               "topic string, partition int, offset bigint, timestamp timestamp, value string")
    plan = cleaning.accepted_ads(cleaning.tag_messages(df.repartition(8)))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange") == 1

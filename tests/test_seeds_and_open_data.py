"""Seed files, landed open-data responses and sale messages, on made-up rows."""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F
from estatelens.operators.crawling import normalize_building_type
from estatelens.sources import seeds

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def seed_frame(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_seed_loading_pads_trims_and_validates(spark):
    lines = seed_frame(spark, [
        ("regions.csv", 1, "insee_code,name,area,population,capital_city_insee_code"),
        ("regions.csv", 2, "1,Nord, 39151.0,100,59350\r"),
        ("regions.csv", 3, "1,Duplicate,1.0,1,59350"),
        ("regions.csv", 4, "84,Bad area,abc,1,69123"),
        ("regions.csv", 5, "   "),
        ("regions.csv", 6, "11,Too,many,fields,here,x"),
        ("departments.csv", 1, "insee_code,name,area,population,capital_city_insee_code,region_insee_code"),
        ("departments.csv", 2, "971,Outre-mer,1628.4,384239,97105,1"),
        ("cities.csv", 1, "insee_code,zip_code,name,latitude,longitude,department_insee_code"),
        ("cities.csv", 2, "01001,01400,L'Abergement-Clémenciat,,,1"),
    ])
    regions = {r["region_insee_code"]: r for r in seeds.load_regions(lines).collect()}
    assert set(regions) == {"01"} and regions["01"]["area"] == 39151.0 and regions["01"]["name"] == "Nord"
    assert regions["01"]["capital_city_insee_code"] == "59350"
    dept = seeds.load_departments(lines).first()
    assert (dept["department_insee_code"], dept["region_insee_code"]) == ("971", "01")
    city = seeds.load_cities(lines).first()
    assert (city["city_insee_code"], city["zip_code"], city["latitude"], city["department_insee_code"]) == \
        ("01001", 1400, None, "01")
    checks = {(r["file_name"], r["line_no"]): r["violations"] for r in seeds.validate_records(lines).collect()}
    assert checks[("regions.csv", 4)] == ["area"] and checks[("regions.csv", 6)] == ["field_count"]
    assert ("regions.csv", 5) not in checks and checks[("regions.csv", 3)] == []


def responses(spark, rows):
    return spark.createDataFrame(
        [(i + 1, e, k, T0.replace(minute=i), s, b) for i, (e, k, s, b) in enumerate(rows)],
        "response_id bigint, endpoint string, request_key string, fetched_at timestamp, status_code int, body string")


def test_portal_labels(spark):
    df = spark.createDataFrame([("Loft",), ("castle",), (" flat",), ("",), (None,), ("péniche",)], "label string")
    got = [r[0] for r in df.select(normalize_building_type(F.col("label"))).collect()]
    assert got == ["APARTMENT", "HOUSE", "OTHER", "OTHER", "OTHER", "OTHER"]

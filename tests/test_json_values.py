"""Values of JSON members keep their kind: texts stay texts, numbers stay as written.

The messages, requests and responses are made up for these tests.
"""

import json
from datetime import datetime, timezone

import pytest

from estatelens import schemas
from estatelens.operators import cleaning
from estatelens.sources import seeds

DAY = datetime(2026, 3, 1, tzinfo=timezone.utc)
LISTING = {"source_id": "portal", "last_seen": "2026-03-01 10:00:00", "building_type": "HOUSE", "is_rent": False, "price": 300000.0,
           "area": 100.0, "latitude": 48.0, "longitude": 2.0, "rooms_count": 4, "energy_consumption": "C", "ges": "D",
           "city_insee_code": "01001", "publication_date": "x"}
# JSON values that are no city code, though their text could be one.
NO_TEXTS = ["true", "NaN", "[1]", '{"a":1}', "1001", "-5", "null"]


def with_member(payload, key, value):
    """The payload as JSON text with a member written exactly as given."""
    return json.dumps(payload | {key: "@"}).replace('"@"', value)


def messages_of(spark, values, topic="property-ads"):
    rows = [(topic, 0, i, DAY, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.ENVELOPE)


@pytest.mark.parametrize("topic", ["property-ads", "dvf-property-ads"])
def test_a_city_code_is_a_text(spark, topic):
    payload = LISTING | ({"building_type": 1, "publication_date": "2026-01-01"} if topic.startswith("dvf") else {})
    values = [with_member(payload, "city_insee_code", v) for v in [*NO_TEXTS, '"true"', '"01001"']]
    tagged = cleaning.tag_messages(messages_of(spark, values, topic)).orderBy("offset").collect()
    broken = [r.violations for r in tagged if "null" not in r.value or topic == "property-ads"]  # sales without a city fail before
    assert broken == [["city_insee_code"]] * (len(broken) - 2) + [[], []]
    assert [r.reject_reason for r in tagged] == ["filter_conditions"] * len(NO_TEXTS) + [None, None]


VALUES = {'"1.0E7"': "1.0E7", "10000000.0": "10000000.0", "1.0E7": "10000000.0", "12": "12", "0.000973": "0.000973", '" 7 "': " 7 ",
          "48.8566": "48.8566", "NaN": "NaN", "null": None, '{"price":2.5}': '{"price":2.5}', "0.0": "0.0", "-3.25": "-3.25"}


def test_payload_values_as_written(spark):
    values = [with_member(LISTING | {"nested": {"price": 1.5}}, "price", v) for v in VALUES]
    found = cleaning.parse_messages(messages_of(spark, values)).orderBy("offset").collect()
    assert [r.price for r in found] == list(VALUES.values())


def test_whole_numbers_fit_their_column(spark):
    lines = ["insee_code,name,area,population,capital_city_insee_code", "01,One,1.0,3000000000,01001", "02,Two,1.0,2000000000,01001", "03,Three,1.0,,01001"]
    rows = spark.createDataFrame([("regions.csv", i + 1, line) for i, line in enumerate(lines)], schemas.SEED_LINES)
    found = seeds.validate_records(rows).orderBy("line_no").collect()
    assert [r.violations for r in found] == [["population"], [], []]

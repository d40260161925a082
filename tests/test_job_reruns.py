"""Batch jobs run again into one folder: equal input leaves equal tables, new input builds on them.

The tables are a few made-up rows.
"""

import json
from datetime import datetime, timedelta, timezone

import pytest

from estatelens import schemas
from estatelens.plans import jobs

DAY = datetime(2026, 3, 1, tzinfo=timezone.utc)
ITEM = ("HOUSE", False, 300000.0, 100.0, 48.0, 2.0, 4, "C", "D", "01001", "2026-02-01")


def listing(**changed):
    payload = {"source_id": "portal", "last_seen": "2026-03-01 10:00:00", "building_type": "HOUSE", "is_rent": False,
               "price": 300000.0, "area": 100.0, "latitude": 48.0, "longitude": 2.0, "rooms_count": 4,
               "energy_consumption": "C", "ges": "D", "city_insee_code": "01001", "publication_date": "x"}
    return json.dumps(payload | changed)


def sale(**changed):
    payload = {"source_id": "dvf", "building_type": 1, "price": 250000, "area": 50, "rooms_count": 2, "latitude": 48.0,
               "longitude": 2.0, "publication_date": "2026-01-01", "city_insee_code": "01001", "last_seen": "x"}
    return json.dumps(payload | changed)


MESSAGES = [
    ("property-ads", listing()), ("property-ads", listing(rooms_count=3000000000)), ("property-ads", listing(ges=None)),
    ("property-ads", listing(city_insee_code=1001)), ("dvf-property-ads", sale()), ("dvf-property-ads", sale(price=100)),
    ("property-ads", "{bad"),
]


@pytest.fixture
def tables(spark, tmp_path):
    """Writes tables of made-up rows, each folder named by its content."""
    def write(**rows):
        root = tmp_path / f"tables-{len(list(tmp_path.iterdir()))}"
        for name, values in rows.items():
            spark.createDataFrame(values, schemas.TABLES[name]).write.parquet(f"{root}/{name}.parquet")
        return str(root)

    return write


def envelopes(messages):
    names = [f.name for f in schemas.TABLES["ad_messages"].fields]
    rows = [{"topic": t, "partition": 0, "offset": i, "timestamp": DAY, "value": v} for i, (t, v) in enumerate(messages)]
    return [tuple(r[n] for n in names) for r in rows]


def test_append_ads(spark, tables, tmp_path):
    out, root = str(tmp_path / "out"), tables(ad_messages=envelopes(MESSAGES))
    assert jobs.append_ads(spark, root, out).count() == jobs.append_ads(spark, root, out).count() == 2
    more = tables(ad_messages=envelopes([*MESSAGES, ("property-ads", listing())]))
    assert sorted(r.id for r in jobs.append_ads(spark, more, out).collect()) == [
        "dvf-property-ads:0:4", "property-ads:0:0", "property-ads:0:7"]


def test_an_unfinished_append_is_replaced(spark, tables, tmp_path, monkeypatch):
    out, root, ledger_of = str(tmp_path / "out"), tables(ad_messages=envelopes(MESSAGES)), jobs.offsets.ledger_of

    def stop(_):
        raise RuntimeError("stopped before the messages were entered in the ledger")

    monkeypatch.setattr(jobs.offsets, "ledger_of", stop)
    with pytest.raises(RuntimeError):
        jobs.append_ads(spark, root, out)
    monkeypatch.setattr(jobs.offsets, "ledger_of", ledger_of)
    assert jobs.append_ads(spark, root, out).count() == 2


def test_ledger_of_offsets(spark):
    rows = [("t", p, o) for p in (0, 1) for o in (0, 1, 7, 8, 32_767, 32_768, 32_769, 10**12)] + [("u", 0, 5)]
    messages = spark.createDataFrame(rows, "topic string, `partition` int, offset bigint")
    for odd in (0, 1):
        half = messages.where(f"(offset + partition) % 2 = {odd}")
        ledger = jobs.offsets.ledger_of(half)
        assert sorted(jobs.offsets.unseen(messages, ledger).collect()) == sorted(messages.exceptAll(half).collect())
    assert jobs.offsets.unseen(messages.limit(0), ledger).count() == 0


def staged(*days):
    return [(f"doc{d}", "portal", ITEM, DAY + timedelta(days=d)) for d in days]


@pytest.fixture
def staging(tables):
    names = [f.name for f in schemas.STAGED_LISTINGS.fields]

    def write(days, checkpoint):
        item = dict(zip(["building_type", "is_rent", "price", "area", "latitude", "longitude", "rooms_count",
                         "energy_consumption", "ges", "city_insee_code", "publication_date"], ITEM))
        rows = [{"doc_id": i, "source_id": s, "property_ad_data": item, "last_seen": t} for i, s, _, t in staged(*days)]
        return tables(staged_listings=[tuple(r[n] for n in names) for r in rows],
                      schedule_checkpoints=[("portal", DAY + timedelta(days=checkpoint))])

    return write


def test_staging_to_ads(spark, staging, tmp_path):
    root, out = staging([0, 1], 0), str(tmp_path / "out")
    for _ in range(2):
        ads = jobs.staging_to_ads(spark, root, out).collect()
        assert [(r.id, r.building_type, r.price_per_m2, r.energy_consumption_score) for r in ads] == [("doc1", 1, 3000.0, 3)]

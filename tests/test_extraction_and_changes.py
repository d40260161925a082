"""Incremental extraction, crawl snapshots and bulk changes, on made-up rows."""

import json
from datetime import datetime, timezone

from estatelens import schemas
from estatelens.operators import crawling, extraction


def ts(day, hour=0):
    return datetime(2026, 1, day, hour, tzinfo=timezone.utc)


def staged(spark, rows):
    item = {"building_type": "HOUSE", "is_rent": False, "price": 1.0, "area": 1.0, "latitude": None,
            "longitude": None, "rooms_count": 1, "energy_consumption": "A", "ges": "B",
            "city_insee_code": "1", "publication_date": "x"}
    data = [(d, s, None if i is None else {**item, "price": float(i)}, t) for d, s, i, t in rows]
    return spark.createDataFrame(data, schemas.STAGED_LISTINGS)


def test_extract_boundary_and_second_pass(spark):
    docs = staged(spark, [("a", "p1", 1, ts(1)), ("b", "p1", 2, ts(2)), ("c", "p1", None, ts(3)),
                          ("d", "p2", 4, ts(5)), ("e", "p3", 5, ts(1))])
    ckpt = spark.createDataFrame([("p1", ts(2)), ("p1", ts(1)), ("p2", ts(5)), ("gone", ts(9))],
                                 schemas.SCHEDULE_CHECKPOINTS)
    got = sorted(r["doc_id"] for r in extraction.incremental_extract(docs, ckpt).collect())
    assert got == ["c", "e"]
    fresh = {r["source_id"]: r["up_to_date"] for r in extraction.source_freshness(docs, ckpt).collect()}
    assert fresh == {"p1": False, "p2": True, "p3": False}
    advanced = extraction.advance_checkpoints(extraction.incremental_extract(docs, ckpt))
    log = extraction.append_checkpoints(ckpt, advanced)
    assert log.count() == 6
    assert extraction.incremental_extract(docs, log).count() == 0
    back = {r["source_id"]: r for r in extraction.source_backlog(docs, ckpt).collect()}
    assert all(r["pending_rows"] + r["stranded_rows"] == r["staged_rows"] for r in back.values())
    msgs = {r["doc_id"]: json.loads(r["value"]) for r in extraction.extract_messages(
        extraction.incremental_extract_with_flag(docs, ckpt)).collect()}
    assert set(msgs["c"]) == {"source_id", "last_seen"} and msgs["c"]["last_seen"] == "2026-01-03 00:00:00"
    assert msgs["e"]["price"] == 5.0 and msgs["e"]["latitude"] is None


def test_snapshot_replaces_only_crawled_sources(spark):
    docs = staged(spark, [("a", "p1", 1, ts(1)), ("b", "p2", 2, ts(1))])
    runs = spark.createDataFrame([(1, "p1", ts(2), ts(2, 1), None), (2, "p1", ts(3), ts(3, 1), None)],
                                 schemas.CRAWL_RUNS)
    items = spark.createDataFrame([(1, "p1", ts(2), "flat", False, 1.0, 1.0, None, None, 1, "A", "B", "1", "x")],
                                  schemas.CRAWL_ITEMS)
    store = crawling.replace_source_snapshot(docs, runs, items)
    assert sorted(r["doc_id"] for r in store.collect()) == ["b"]
    reports = {r["crawl_id"]: r for r in crawling.fetching_report(runs, items).collect()}
    assert reports[2]["success"] is False and reports[2]["item_processed_count"] == 0
    assert reports[1]["success"] and reports[1]["duration_in_seconds"] == 3600.0


def ads(spark):
    row = (7, "75056", 1, False, 100000.0, 50.0, ts(1), 2, 2.0, 45.0, "C", "D", 3, 4, 2000.0, ts(1))
    return spark.createDataFrame([row, (8,) + row[1:]], schemas.PROPERTY_ADS)


def requests(spark, rows):
    return spark.createDataFrame([(i + 1, ts(10, i), m, t, k, p) for i, (m, t, k, p) in enumerate(rows)],
                                 schemas.CHANGE_REQUESTS)

"""Bulk changes to run reports, against applying the requests one by one.

Reports and requests are made up for these tests.
"""

import json
from datetime import datetime, timedelta, timezone

import pytest

from estatelens import schemas
from estatelens.operators.report_changes import apply_report_requests, parse_report_payloads

DAY = datetime(2026, 3, 1, tzinfo=timezone.utc)
BODY = {"success": True, "started_at": "2026-03-01T10:00:00", "ended_at": "2026-03-01T11:00:00+01:00", "duration_in_seconds": 1.5,
        "accepted": False, "discard_reason": "invalid_json"}


def requests_of(spark, rows):
    return spark.createDataFrame([(i, DAY + timedelta(seconds=t), m, "analysis_reports", k, p) for i, (t, m, k, p) in enumerate(rows)],
                                 schemas.REPORT_REQUESTS)


def test_valid_payloads(spark):
    without = {k: v for k, v in BODY.items() if k != "discard_reason"}
    good = [BODY, without, BODY | {"discard_reason": None}, BODY | {"duration_in_seconds": -3}, BODY | {"more": [1]}]
    bad = [BODY | {k: None} for k in without] + [{k: v for k, v in BODY.items() if k != n} for n in without]
    bad += [BODY | change for change in ({"success": "true"}, {"success": 1}, {"started_at": "yesterday"}, {"started_at": 5},
                                         {"duration_in_seconds": "1.5"}, {"discard_reason": 7}, {"ended_at": "2026-02-30"})]
    texts = [json.dumps(b) for b in good + bad] + [None, "", "[1]", "{bad", json.dumps(BODY) + " {}"]
    found = parse_report_payloads(requests_of(spark, [(0, "POST", None, t) for t in texts]), schemas.ANALYSIS_REPORTS)
    rows = found.orderBy("request_id").collect()
    assert [r.payload_valid for r in rows] == [True] * len(good) + [False] * (len(texts) - len(good))
    assert rows[0].new.started_at == rows[0].new.ended_at and rows[1].new.discard_reason is None


@pytest.mark.parametrize("value, valid", [("3", True), ("3.0", True), ("3.5", False), ("3000000000", False), ('"3"', False), ("true", False)])
def test_whole_numbers_fit_their_column(spark, value, valid):
    body = json.dumps({k: v for k, v in BODY.items() if k in ("success", "started_at", "ended_at", "duration_in_seconds")}
                      | {"source_name": "portal", "item_processed_count": 5_000_000_000, "fetch_type": "@"}).replace('"@"', value)
    found = parse_report_payloads(requests_of(spark, [(0, "POST", None, body)]), schemas.FETCHING_REPORTS).first()
    assert found.payload_valid == valid


def test_log_equals_one_by_one(spark):
    reports = [(i, True, DAY, DAY, 0.0, DAY, True, None) for i in range(1, 9)]
    put = lambda seconds: json.dumps(BODY | {"duration_in_seconds": seconds})
    log = [(1, "PUT", "1", put(1.0)), (2, "PUT", "1", put(2.0)), (3, "PUT", "1", "{bad"), (1, "PUT", "2", put(1.0)), (2, "DELETE", "2", None),
           (3, "PUT", "2", put(3.0)), (4, "DELETE", "2", None), (1, "PUT", "03", put(1.0)), (1, "DELETE", " 4", None), (1, "PUT", "99", put(1.0)),
           (5, "POST", None, put(5.0)), (5, "POST", None, put(5.0)), (6, "POST", None, "{}"), (7, "DELETE", None, None), (0, "PUT", "1", put(0.5))]
    expected, outcomes = {r[0]: r[4] for r in reports}, {}
    for i, (t, method, key, body) in sorted(enumerate(log), key=lambda r: (r[1][0], r[0])):
        known = next((k for k in expected if str(k) == key), None)
        valid = body not in (None, "{bad", "{}")
        outcomes[i] = "unknown_key" if method != "POST" and known is None else "invalid" if method != "DELETE" and not valid else "applied"
        if outcomes[i] == "applied":
            if method == "DELETE":
                del expected[known]
            else:
                expected[known or 8 + i] = json.loads(body)["duration_in_seconds"]
    frame = spark.createDataFrame(reports, schemas.ANALYSIS_REPORTS)
    after, found = apply_report_requests(frame, requests_of(spark, log), DAY + timedelta(days=1), "analysis_reports")
    assert {r.id: r.duration_in_seconds for r in after.collect()} == expected and after.count() == len(expected)
    assert {r.request_id: r.outcome for r in found.collect()} == outcomes
    assert {r.inserted_at == r.started_at for r in after.where("id between 3 and 8").collect()} == {True}

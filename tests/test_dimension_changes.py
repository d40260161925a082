"""Dimension change logs against a plain replay, one request after the other, on made-up requests."""

import json
import random
from datetime import datetime, timedelta, timezone

import pytest

from estatelens import schemas
from estatelens.operators.components import connected_components
from estatelens.sources import seeds

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def city(key, name):
    return {"city_insee_code": key, "name": name, "zip_code": 1000, "department_insee_code": "01"}


def log_of(spark, entries):
    rows = [(i + 1, START + timedelta(minutes=i // 2 * 7), method, "cities", key,
             None if body is None else body if isinstance(body, str) else json.dumps(body))
            for i, (method, key, body) in enumerate(entries)]
    shuffled = random.Random(1).sample(rows, len(rows))
    return spark.createDataFrame(shuffled, schemas.CHANGE_REQUESTS)


def dimensions(spark, keys):
    header = "insee_code,zip_code,name,latitude,longitude,department_insee_code"
    lines = [("cities.csv", 1, header)] + [("cities.csv", i + 2, f"{k},1000,Loaded {k},1.0,2.0,01") for i, k in enumerate(keys)]
    lines += [("departments.csv", 1, "h"), ("regions.csv", 1, "h")]
    frame = spark.createDataFrame(lines, schemas.SEED_LINES)
    return seeds.load_cities(frame), seeds.load_departments(frame), seeds.load_regions(frame)


def replay(keys, entries):
    """One request after the other; two rows may come to hold one key."""
    rows = [{"key": k, "name": f"Loaded {k}"} for k in keys]
    outcomes = {}
    for i, (method, key, body) in enumerate(entries, 1):
        if method != "DELETE" and (isinstance(body, str) or not body["name"]):
            outcomes[i] = "invalid"
            continue
        held = [r for r in rows if r["key"] == (body["city_insee_code"] if method == "POST" else key)]
        if method == "POST":
            outcomes[i] = "conflict" if held else "applied"
            if not held:
                rows.append({"key": body["city_insee_code"], "name": body["name"]})
            continue
        outcomes[i] = "applied" if held else "unknown_key"
        for r in held:
            if method == "DELETE":
                rows.remove(r)
            else:
                r.update(key=body["city_insee_code"], name=body["name"])
    return sorted((r["key"], r["name"]) for r in rows), outcomes


def random_log(seed, keys):
    rng = random.Random(seed)
    entries = []
    for i in range(150):
        key, body = rng.choice(keys), city(rng.choice(keys), f"Name {i}")
        method = rng.choice(["PUT", "PUT", "PUT", "POST", "DELETE"])
        if method == "PUT" and rng.random() < 0.6:
            body["city_insee_code"] = key
        if rng.random() < 0.1:
            body = rng.choice(["{bad", city(key, "")])
        entries.append((method, None if method == "POST" else key, None if method == "DELETE" else body))
    return entries


KEYS = [f"{k:05d}" for k in range(1001, 1013)]
LOGS = {
    "delete then update": [("DELETE", "01001", None), ("PUT", "01001", city("01001", "Late"))],
    "create then update": [("POST", None, city("09999", "New")), ("PUT", "09999", city("09999", "Newer"))],
    "delete then create": [("DELETE", "01001", None), ("POST", None, city("01001", "Again"))],
    "many updates of one city": [("PUT", "01001", city("01001", f"Name {i}")) for i in range(100)],
    "a long chain of renames": [("PUT", "01001" if i == 0 else f"{20000 + i}", city(f"{20001 + i}", f"Name {i}")) for i in range(90)],
    "one key comes and goes": [e for i in range(60) for e in [("POST", None, city("09999", f"New {i}"))] * (1 + i % 2)
                               + [("PUT", "09999", city("09999", f"Newer {i}"))] * (i % 3) + [("DELETE", "09999", None)] * (i % 4)],
    "random without renames": [e for e in random_log(3, KEYS[:5]) if e[0] != "PUT" or isinstance(e[2], str)
                               or e[2]["city_insee_code"] == e[1]],
    "random 1": random_log(1, KEYS),
    "random 2": random_log(2, KEYS[:4]),
}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(100)] + [(500, 700), (700, 500), (3, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(101)}, 500: 500, 700: 500}

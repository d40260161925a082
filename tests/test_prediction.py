"""Energy classes predicted from listings, on made-up ads with and without a signal."""

import random

import pytest

from estatelens.operators import prediction

SCHEMA = ("id string, city_insee_code string, building_type int, is_rental boolean, price double, area double, "
          "rooms_count int, price_per_m2 double, energy_consumption string, ges string")


def ads(spark, signal):
    rng = random.Random(5)
    rows = []
    for i in range(1500):
        dear = rng.random() < 0.4
        ratio = rng.uniform(6000, 9000) if dear else rng.uniform(1000, 2500)
        kind = ("A" if dear else "F") if signal and rng.random() < 0.9 else rng.choice("ACFFF")
        rows.append((f"ad{i}", str(i % 40), 1, False, ratio * 50, 50.0, 2, ratio, kind, "D"))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("signal", [True, False])
def test_held_out_accuracy(spark, signal):
    found = {r.kind: r for r in prediction.holdout_accuracy(ads(spark, signal)).collect()}
    dpe = found["energy_consumption"]
    assert dpe.accuracy >= dpe.baseline_accuracy and found["ges"].accuracy == 1.0
    assert (dpe.accuracy > dpe.baseline_accuracy + 0.2) == signal


def test_every_target_gets_a_class(spark):
    train = ads(spark, True)
    targets = train.limit(20).selectExpr("concat('t', id) as id", "'unknown' as city_insee_code", "building_type", "is_rental",
                                         "price", "area", "rooms_count", "cast(null as double) as price_per_m2")
    got = prediction.predict_classes(train, targets).collect()
    assert len(got) == 20 and all(r.energy_consumption in "ABCDEFG" and r.ges == "D" for r in got)

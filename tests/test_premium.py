"""Class premiums against a least-squares fit of all rows at once, on made-up ads."""

import numpy as np

from estatelens.operators.premium import energy_class_premium

SCHEMA = ("id long, is_rental boolean, building_type int, region_insee_code string, price double, area double, "
          "energy_consumption string, ges string")


def test_premium_equals_full_fit(spark):
    rng = np.random.default_rng(2)
    effects = dict(zip("ABCDEFG", (0.3, 0.2, 0.1, 0.0, -0.1, -0.2, -0.3)))
    rows = []
    for i in range(800):
        kind, region, name = int(rng.integers(1, 4)), str(rng.choice(["11", "24", "75"])), str(rng.choice(list("ABCDEFG")))
        area = float(rng.uniform(20, 200))
        price = float(np.exp(8 + 0.8 * np.log(area) + 0.1 * kind + 0.01 * int(region) + effects[name] + rng.normal(0, 0.2)))
        rows.append((i, False, kind, None if region == "75" else region, price, area, name, None))
    wrong = [(900, False, 1, "11", 1.0, 0.0, "A", None), (901, False, 1, "11", float("nan"), 9.0, "A", None),
             (902, False, 1, "11", 5.0, 9.0, "A", None), (903, True, 1, "11", 5.0, 9.0, "B", None)]
    ads = spark.createDataFrame(rows + wrong, SCHEMA)
    got = {(r.is_rental, r["class"]): r for r in energy_class_premium(ads, spark.createDataFrame([(902,)], "id long")).collect()}

    columns = [[1.0, np.log(r[5]), *[float(r[2] == k) for k in (2, 3)], *[float(r[3] == k) for k in ("11", "24")],
                *[float(r[6] == c) for c in "ABCEFG"]] for r in rows]
    fit = np.linalg.lstsq(np.array(columns), np.log([r[4] for r in rows]), rcond=None)[0]
    for name, effect in zip("ABCEFG", fit[-6:]):
        assert abs(got[False, name].relative - np.exp(effect)) < 1e-6
    assert got[False, "D"].relative == 1.0 and got[False, "A"].ads == sum(r[6] == "A" for r in rows)
    assert got[True, "B"].relative is None and got[True, "B"].ads == 1 and len(got) == 8

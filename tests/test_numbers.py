"""Rounding and number rendering against Python's own rules, on generated values."""

import random

from pyspark.sql import functions as F

from estatelens.functions.json_text import plain_number_text
from estatelens.functions.numbers import is_number_text, price_per_m2, round_half_even_exact


def test_rounding_matches_python_round(spark):
    rng = random.Random(7)
    values = [2.675, 0.125, 0.375, -2.675, 1.005, 3125.0, 1 / 8, 0.0, -0.0, 1e14 + 0.125]
    values += [rng.uniform(-1e6, 1e6) for _ in range(3000)]
    values += [k * 0.005 for k in range(-2000, 2000)]
    values += [rng.randint(1, 10**7) / rng.randint(1, 500) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even_exact(F.col("x"))).collect()]
    assert got == [round(v, 2) for v in values]


def test_price_per_m2_cases(spark):
    df = spark.createDataFrame([(250000.0, 80.0), (1.0, 8.0), (2.675, 1.0), (5.0, 0.0), (100.0, -3.0)],
                               "price double, area double")
    got = [r[0] for r in df.select(price_per_m2(F.col("price"), F.col("area"))).collect()]
    assert got == [3125.0, 0.12, 2.67, None, -33.33]


def test_java_scientific_numbers_render_as_python_repr(spark):
    values = [1e7, 12500000.0, 0.000973, -0.000468, 1.5e-7, 1e16, 2.5e17, 1e-5, 123456789.125, 0.0001]
    java = [spark.createDataFrame([(v,)], "x double").select(F.col("x").cast("string")).first()[0]
            for v in values]
    df = spark.createDataFrame([(t,) for t in java], "t string")
    got = [r[0] for r in df.select(plain_number_text(F.col("t"))).collect()]
    assert got == [repr(v) for v in values]


def test_number_text_shapes(spark):
    texts = ["12.5", " 12.5 ", "1e3", "-.5", "NaN", "inf", "-Infinity", "1,5", "12 500", "abc", "", "1d",
             "0x10", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(is_number_text(F.col("t"))).collect()]
    assert got == [True, True, True, True, True, True, True, False, False, False, False, False, False, False]

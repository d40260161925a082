"""Attaching city, department and region to ads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.sources.seeds import LOAD_CITIES_SQL, LOAD_DEPARTMENTS_SQL, LOAD_REGIONS_SQL


def enrich_geography(ads: DataFrame, cities: DataFrame, departments: DataFrame,
                     regions: DataFrame) -> DataFrame:
    """Each ad with its city name, department and region; never loses or multiplies ads.

    Cities match on the exact commune code, departments on the city's parent
    code, regions on the department's parent. Dimensions have one row per
    key, so the left joins keep the ad count; an unmatched level leaves its
    columns and those above it null. Spark ships small dimensions whole, and
    splits a hot city's rows where a larger one has to be shuffled.
    """
    city = cities.select(
        "city_insee_code", F.col("name").alias("city_name"), "department_insee_code")
    dept = departments.select(
        "department_insee_code", F.col("name").alias("department_name"), "region_insee_code")
    region = regions.select(
        "region_insee_code", F.col("name").alias("region_name"))
    return (ads.join(city, "city_insee_code", "left")
            .join(dept, "department_insee_code", "left")
            .join(region, "region_insee_code", "left"))


# Reference SQL (DuckDB dialect): each ad with its city, department and region.
ENRICH_GEOGRAPHY_SQL = (
    "WITH cities AS (" + LOAD_CITIES_SQL + "), departments AS (" + LOAD_DEPARTMENTS_SQL
    + "), regions AS (" + LOAD_REGIONS_SQL + """)
SELECT a.id, a.city_insee_code, c.name AS city_name, c.department_insee_code, d.name AS department_name,
       d.region_insee_code, r.name AS region_name
FROM property_ads a
LEFT JOIN cities c ON c.city_insee_code = a.city_insee_code
LEFT JOIN departments d ON d.department_insee_code = c.department_insee_code
LEFT JOIN regions r ON r.region_insee_code = d.region_insee_code
""")

DEPARTMENT_GES_PRICE_SQL = (
    "WITH cities AS (" + LOAD_CITIES_SQL + "), departments AS (" + LOAD_DEPARTMENTS_SQL + """)
SELECT d.department_insee_code, a.is_rental, count(*) AS ads, avg(a.ges_score) AS avg_ges_score,
       avg(a.price_per_m2) AS avg_price_per_m2
FROM property_ads a
LEFT JOIN cities c ON c.city_insee_code = a.city_insee_code
LEFT JOIN departments d ON d.department_insee_code = c.department_insee_code
GROUP BY d.department_insee_code, a.is_rental
""")

ENERGY_CLASS_PRICE_EFFECT_BY_DEPARTMENT_SQL = (
    "WITH cities AS (" + LOAD_CITIES_SQL + "), departments AS (" + LOAD_DEPARTMENTS_SQL + """),
e AS (SELECT d.department_insee_code, a.* FROM property_ads a
      LEFT JOIN cities c ON c.city_insee_code = a.city_insee_code
      LEFT JOIN departments d ON d.department_insee_code = c.department_insee_code),
u AS (
  SELECT department_insee_code, is_rental, 'energy_consumption' AS kind, energy_consumption AS class, price_per_m2
  FROM e WHERE price_per_m2 IS NOT NULL AND energy_consumption IS NOT NULL
  UNION ALL
  SELECT department_insee_code, is_rental, 'ges', ges, price_per_m2 FROM e
  WHERE price_per_m2 IS NOT NULL AND ges IS NOT NULL),
g AS (SELECT department_insee_code, is_rental, kind, class, count(*) AS ads,
             avg(price_per_m2) AS avg_price_per_m2, sum(price_per_m2) AS s
      FROM u GROUP BY department_insee_code, is_rental, kind, class),
m AS (SELECT g.*, sum(s) OVER (PARTITION BY department_insee_code, is_rental, kind)
               / sum(ads) OVER (PARTITION BY department_insee_code, is_rental, kind) AS market_avg FROM g)
SELECT department_insee_code, is_rental, kind, class, ads, avg_price_per_m2, market_avg,
       CASE WHEN market_avg <> 0 THEN avg_price_per_m2 / market_avg END AS relative FROM m
""")

"""Price against energy performance: the dashboard tables.

All measures split sales from rentals (``is_rental``), since rents and sale
prices share one column. Stored values are used as given. Each table is one
aggregation pass with partial (map-side) aggregation; the few derived
groupings are computed from that small aggregate, never from the ads again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLASS_KINDS = ("energy_consumption", "ges")


def avg_price_by_energy_class(ads: DataFrame) -> DataFrame:
    """Count, mean price and mean price per m2 per (is_rental, DPE class); null class kept."""
    return ads.groupBy("is_rental", "energy_consumption").agg(
        F.count(F.lit(1)).alias("ads"),
        F.avg("price").alias("avg_price"),
        F.avg("price_per_m2").alias("avg_price_per_m2"))


def _safe_corr(x: Column, y: Column) -> tuple[Column, Column]:
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    pairs = F.count_if(both)
    vx, vy = F.var_samp(xs), F.var_samp(ys)
    corr = F.when((pairs >= 2) & (vx > 0) & (vy > 0),
                  F.try_divide(F.covar_samp(xs, ys), F.sqrt(vx * vy)))
    return pairs, corr


CORRELATION_PAIRS = (("price", "energy_consumption_score"), ("price", "ges_score"),
                     ("energy_consumption_score", "ges_score"))


def price_energy_correlation(ads: DataFrame) -> DataFrame:
    """Pearson correlation over complete pairs, per is_rental, for the three pairs.

    Null when fewer than two pairs or a variance is zero (a constant column
    would otherwise divide by zero).
    """
    aggs = []
    for i, (x, y) in enumerate(CORRELATION_PAIRS):
        pairs, corr = _safe_corr(F.col(x), F.col(y))
        aggs += [pairs.alias(f"pairs_{i}"), corr.alias(f"corr_{i}")]
    wide = ads.groupBy("is_rental").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                              F.col(f"pairs_{i}").alias("pairs"), F.col(f"corr_{i}").alias("correlation"))
                     for i, (x, y) in enumerate(CORRELATION_PAIRS)])
    return wide.select("is_rental", F.inline(rows))


def class_distribution(ads: DataFrame) -> DataFrame:
    """Count and share by DPE, by GES and by both, per is_rental.

    One pass counts (is_rental, DPE, GES) cells; the three groupings are
    folded from those cells. Share divides by all rows of that is_rental.
    """
    cells = ads.groupBy("is_rental", "energy_consumption", "ges").agg(F.count(F.lit(1)).alias("ads"))
    by_dpe = (cells.groupBy("is_rental", "energy_consumption").agg(F.sum("ads").alias("ads"))
              .select("is_rental", F.lit("energy_consumption").alias("grouping"), "energy_consumption",
                      F.lit(None).cast("string").alias("ges"), "ads"))
    by_ges = (cells.groupBy("is_rental", "ges").agg(F.sum("ads").alias("ads"))
              .select("is_rental", F.lit("ges").alias("grouping"),
                      F.lit(None).cast("string").alias("energy_consumption"), "ges", "ads"))
    both = cells.select("is_rental", F.lit("both").alias("grouping"), "energy_consumption", "ges", "ads")
    out = by_dpe.unionByName(by_ges).unionByName(both)
    total = F.sum("ads").over(Window.partitionBy("is_rental", "grouping"))
    return out.withColumn("share", F.col("ads") / total)


def _class_effect(ads: DataFrame, keys: list[str]) -> DataFrame:
    """Class mean price per m2 against its market (same keys, is_rental and kind)."""
    used = ads.filter(F.col("price_per_m2").isNotNull())
    cells = used.groupBy(*keys, "is_rental", *CLASS_KINDS).agg(
        F.count(F.lit(1)).alias("n"), F.sum("price_per_m2").alias("s"))
    parts = []
    for kind in CLASS_KINDS:
        part = (cells.filter(F.col(kind).isNotNull())
                .groupBy(*keys, "is_rental", F.col(kind).alias("class"))
                .agg(F.sum("n").alias("ads"), F.sum("s").alias("_s"))
                .withColumn("kind", F.lit(kind)))
        parts.append(part)
    out = parts[0].unionByName(parts[1])
    market = Window.partitionBy(*keys, "is_rental", "kind")
    out = (out.withColumn("avg_price_per_m2", F.col("_s") / F.col("ads"))
           .withColumn("market_avg", F.sum("_s").over(market) / F.sum("ads").over(market)))
    out = out.withColumn("relative", F.when(F.col("market_avg") != 0,
                                            F.try_divide(F.col("avg_price_per_m2"), F.col("market_avg"))))
    return out.select(*keys, "is_rental", "kind", "class", "ads", "avg_price_per_m2", "market_avg",
                      "relative")


def energy_class_price_effect(ads: DataFrame) -> DataFrame:
    """Each class's mean price per m2 relative to the mean of its market, DPE and GES."""
    return _class_effect(ads, [])


def energy_class_price_effect_by_department(enriched_ads: DataFrame) -> DataFrame:
    """The class price effect within each department (null department kept)."""
    return _class_effect(enriched_ads, ["department_insee_code"])


def class_price_effect_by_building_type(ads: DataFrame) -> DataFrame:
    """The class price effect within houses and within apartments, whose mix differs by class."""
    return _class_effect(ads.filter(F.col("building_type").isin(1, 2)), ["building_type"])


def department_ges_price(enriched_ads: DataFrame) -> DataFrame:
    """Mean GES score and mean price per m2 per (department, is_rental)."""
    return enriched_ads.groupBy("department_insee_code", "is_rental").agg(
        F.count(F.lit(1)).alias("ads"),
        F.avg("ges_score").alias("avg_ges_score"),
        F.avg("price_per_m2").alias("avg_price_per_m2"))


def top_cities_by_ads(ads: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` cities with the most sale ads (ties by code), with mean price per m2.

    The top-n is taken with a distributed ordered limit; only ``n`` rows are
    ranked at the end.
    """
    per_city = (ads.filter(~F.col("is_rental"))
                .groupBy("city_insee_code")
                .agg(F.count(F.lit(1)).alias("ads"), F.avg("price_per_m2").alias("avg_price_per_m2")))
    top = per_city.orderBy(F.desc("ads"), F.asc("city_insee_code")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("ads"), F.asc("city_insee_code")))
    return top.select(rank.cast("int").alias("rank"), "city_insee_code", "ads", "avg_price_per_m2")


def price_per_m2_quantiles_by_class(ads: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of price per m2 per (is_rental, DPE class).

    ``percentile_approx`` merges per-partition sketches, so even a class
    holding a third of the rows is never sorted in one task; the rank error
    is at most ``n / accuracy``.
    """
    q = F.percentile_approx("price_per_m2", [0.1, 0.5, 0.9], accuracy)
    return (ads.filter(F.col("price_per_m2").isNotNull() & F.col("energy_consumption").isNotNull())
            .groupBy("is_rental", "energy_consumption")
            .agg(F.count(F.lit(1)).alias("ads"), q.alias("_q"))
            .select("is_rental", "energy_consumption", "ads", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the tables above return; the tests compare the operators with them.
AVG_PRICE_BY_ENERGY_CLASS_SQL = """
SELECT is_rental, energy_consumption, count(*) AS ads, avg(price) AS avg_price,
       avg(price_per_m2) AS avg_price_per_m2
FROM property_ads GROUP BY is_rental, energy_consumption
"""

CLASS_DISTRIBUTION_SQL = """
WITH g AS (
  SELECT is_rental, 'energy_consumption' AS grouping, energy_consumption, NULL::VARCHAR AS ges, count(*) AS ads
  FROM property_ads GROUP BY is_rental, energy_consumption
  UNION ALL
  SELECT is_rental, 'ges', NULL::VARCHAR, ges, count(*) FROM property_ads GROUP BY is_rental, ges
  UNION ALL
  SELECT is_rental, 'both', energy_consumption, ges, count(*) FROM property_ads
  GROUP BY is_rental, energy_consumption, ges)
SELECT g.*, ads / sum(ads) OVER (PARTITION BY is_rental, grouping) AS share FROM g
"""

PRICE_ENERGY_CORRELATION_SQL = """
WITH pairs AS (
  SELECT is_rental, 'price' AS x, 'energy_consumption_score' AS y, price::DOUBLE AS xv,
         energy_consumption_score::DOUBLE AS yv FROM property_ads
  UNION ALL SELECT is_rental, 'price', 'ges_score', price, ges_score FROM property_ads
  UNION ALL SELECT is_rental, 'energy_consumption_score', 'ges_score', energy_consumption_score,
         ges_score FROM property_ads),
s AS (
  SELECT is_rental, x, y, count(*) FILTER (WHERE xv IS NOT NULL AND yv IS NOT NULL) AS pairs,
         covar_samp(xv, yv) FILTER (WHERE xv IS NOT NULL AND yv IS NOT NULL) AS c,
         var_samp(xv) FILTER (WHERE xv IS NOT NULL AND yv IS NOT NULL) AS vx,
         var_samp(yv) FILTER (WHERE xv IS NOT NULL AND yv IS NOT NULL) AS vy
  FROM pairs GROUP BY is_rental, x, y)
SELECT is_rental, x, y, pairs,
       CASE WHEN pairs >= 2 AND vx > 0 AND vy > 0 THEN c / sqrt(vx * vy) END AS correlation
FROM s
"""

ENERGY_CLASS_PRICE_EFFECT_SQL = """
WITH u AS (
  SELECT is_rental, 'energy_consumption' AS kind, energy_consumption AS class, price_per_m2
  FROM property_ads WHERE price_per_m2 IS NOT NULL AND energy_consumption IS NOT NULL
  UNION ALL
  SELECT is_rental, 'ges', ges, price_per_m2 FROM property_ads
  WHERE price_per_m2 IS NOT NULL AND ges IS NOT NULL),
c AS (SELECT is_rental, kind, class, count(*) AS ads, avg(price_per_m2) AS avg_price_per_m2,
             sum(price_per_m2) AS s FROM u GROUP BY is_rental, kind, class),
m AS (SELECT c.*, sum(s) OVER (PARTITION BY is_rental, kind) / sum(ads) OVER (PARTITION BY is_rental, kind)
             AS market_avg FROM c)
SELECT is_rental, kind, class, ads, avg_price_per_m2, market_avg,
       CASE WHEN market_avg <> 0 THEN avg_price_per_m2 / market_avg END AS relative FROM m
"""

TOP_CITIES_BY_ADS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ads DESC, city_insee_code) AS INTEGER) AS rank,
       city_insee_code, ads, avg_price_per_m2
FROM (SELECT city_insee_code, count(*) AS ads, avg(price_per_m2) AS avg_price_per_m2
      FROM property_ads WHERE NOT is_rental GROUP BY city_insee_code)
ORDER BY ads DESC, city_insee_code LIMIT 20
"""

CLASS_PRICE_EFFECT_BY_BUILDING_TYPE_SQL = """
WITH used AS (
  SELECT building_type, is_rental, 'energy_consumption' AS kind, energy_consumption AS class, price_per_m2 FROM property_ads
  UNION ALL SELECT building_type, is_rental, 'ges', ges, price_per_m2 FROM property_ads),
kept AS (SELECT * FROM used WHERE building_type IN (1, 2) AND class IS NOT NULL AND price_per_m2 IS NOT NULL),
market AS (SELECT building_type, is_rental, kind, avg(price_per_m2) AS market_avg FROM kept GROUP BY ALL)
SELECT building_type, is_rental, kind, class, count(*) AS ads, avg(price_per_m2) AS avg_price_per_m2,
       any_value(market.market_avg) AS market_avg, avg(price_per_m2) / nullif(any_value(market.market_avg), 0) AS relative
FROM kept JOIN market USING (building_type, is_rental, kind) GROUP BY ALL
"""

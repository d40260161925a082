"""What an energy class adds to the price of otherwise like homes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.codes import ENERGY_CLASSES
from estatelens.functions.numbers import is_finite

CLASS_KINDS = ("energy_consumption", "ges")
REFERENCE_CLASS = "D"
RESULT = "is_rental boolean, kind string, class string, ads bigint, relative double"


def class_effects(cells: list) -> dict[str, float | None]:
    """Least-squares effect of each class against class D, from sums over groups of like ads.

    Each cell has ``class, building_type, region, n`` and the sums of log area
    and log price. Effects that the ads don't determine are None.
    """
    levels = {name: sorted({getattr(c, name) for c in cells}) for name in ("building_type", "region")}
    names = [("constant", None), *[(n, v) for n, vs in levels.items() for v in vs[1:]],
             *[("class", v) for v in sorted({c["class"] for c in cells}) if v != REFERENCE_CLASS]]
    at = {name: k for k, name in enumerate(names)}
    mean = sum(c.x for c in cells) / sum(c.n for c in cells)
    moments, right = np.zeros((len(names) + 1,) * 2), np.zeros(len(names) + 1)
    for c in cells:
        own = [at[key] for key in (("constant", None), ("building_type", c.building_type), ("region", c.region),
                                   ("class", c["class"])) if key in at]
        moments[np.ix_(own, own)] += c.n
        moments[own, -1] += c.x - c.n * mean
        moments[-1, own] += c.x - c.n * mean
        moments[-1, -1] += c.xx - 2 * mean * c.x + c.n * mean**2
        right[own] += c.y
        right[-1] += c.xy - mean * c.y
    scale = 1 / np.sqrt(np.maximum(np.diag(moments), 1e-12))
    scaled = moments * scale[:, None] * scale
    inverse = np.linalg.pinv(scaled, rcond=1e-10, hermitian=True)
    effects, kept = scale * (inverse @ (scale * right)), inverse @ scaled
    out: dict[str, float | None] = {REFERENCE_CLASS: 0.0}
    for name, value in names:
        if name == "class":
            row = kept[at[name, value]].copy()
            row[at[name, value]] -= 1
            out[value] = float(effects[at[name, value]]) if np.abs(row).max() < 1e-6 else None
    return out


def energy_class_premium(enriched_ads: DataFrame, sale_ids: DataFrame) -> DataFrame:
    """How much dearer each class is than class D at equal region, building type and area.

    Logarithms of price and area are fitted by least squares, for sales and
    rentals and for both kinds of class. Ads named in ``sale_ids`` are left out:
    their classes are random draws. Spark sums up the ads of each region, type
    and class; only these sums, a few thousand at most, are fitted.
    """
    used = (enriched_ads.join(sale_ids, "id", "left_anti")
            .where((F.col("price") > 0) & (F.col("area") > 0) & is_finite(F.col("price")) & is_finite(F.col("area")))
            .select("is_rental", "building_type", F.coalesce("region_insee_code", F.lit("")).alias("region"),
                    F.log("area").alias("x"), F.log("price").alias("y"),
                    F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("class")) for k in CLASS_KINDS])).alias("c"))
            .where(F.col("c.class").isin(*ENERGY_CLASSES)))
    cells = used.groupBy("is_rental", "c.kind", "c.class", "building_type", "region").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("x"), F.sum(F.col("x") * F.col("x")).alias("xx"),
        F.sum("y").alias("y"), F.sum(F.col("x") * F.col("y")).alias("xy")).collect()
    rows = []
    for market in sorted({(c.is_rental, c.kind) for c in cells}):
        own = [c for c in cells if (c.is_rental, c.kind) == market]
        effects = class_effects(own)
        for name in sorted({c["class"] for c in own}):
            effect = effects[name]
            rows.append((*market, name, sum(c.n for c in own if c["class"] == name),
                         None if effect is None else float(np.exp(effect))))
    return enriched_ads.sparkSession.createDataFrame(rows, RESULT)

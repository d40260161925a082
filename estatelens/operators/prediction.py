"""Predicting DPE and GES classes for open-register sales from scraped listings.

Sales carry no energy class; instead of random draws, each class is predicted
from listings that share a cell: the same commune, the same level of price per
m2, or the same type of home, level of price and size. The model is a smoothed
class distribution per cell: the score of class ``c`` in cell ``k`` is
``n(k, c) + m * p(c)``, where ``p`` is the overall class share and ``m`` the
prior weight, so a cell with few listings falls back to the overall most
frequent class. Which cells to use, or none, is decided on a validation split.
Training is two aggregations; prediction is one join with the cells' winners.
Listings whose id hashes to a final MD5 digit of 0 or 1 are held out for
evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions import codes

CLASS_KINDS = ("energy_consumption", "ges")
PRIOR_WEIGHT = 20.0


def is_held_out(ad_id) -> F.Column:
    """Evaluation rows: the MD5 hex of the id ends in 0 or 1."""
    return F.substring(F.md5(ad_id), 32, 1).isin("0", "1")


def _level(value: str, steps: int) -> F.Column:
    """The power of two of a positive number, in ``steps`` parts; null otherwise."""
    return F.when(F.col(value) > 0, F.floor(F.log2(value) * steps))


def cells() -> dict[str, F.Column]:
    """How ads may be grouped for prediction."""
    price = _level("price_per_m2", 2)
    return {
        "commune": F.col("city_insee_code"),
        "price": F.concat_ws(":", F.col("is_rental"), price),
        "home": F.concat_ws(":", F.col("is_rental"), F.col("building_type"), price, _level("area", 1), F.col("rooms_count")),
    }


def fit_class_model(train: DataFrame, kind: str, cell: str, prior_weight: float = PRIOR_WEIGHT) -> tuple[DataFrame, str | None]:
    """Predicted class of ``kind`` per ``cell`` and the overall most frequent class.

    The overall shares have one row per class (seven at most), so they are
    brought to the driver as literals; cells are never crossed with classes.
    """
    labelled = train.filter(F.col(kind).isNotNull())
    counted = labelled.groupBy(cells()[cell].alias("cell"), F.col(kind).alias("class")).agg(F.count(F.lit(1)).alias("n"))
    counts = {r["class"]: r["n"] for r in counted.groupBy("class").agg(F.sum("n").alias("n")).collect()}
    total = sum(counts.values())
    if not total:
        return counted.select("cell", F.lit(None).cast("string").alias("predicted")).limit(0), None
    share = {c: n / total for c, n in counts.items()}
    mode = sorted(counts, key=lambda c: (-counts[c], c))[0]
    p = codes.literal_map(share)
    scored = counted.withColumn("score", F.col("n") + F.lit(prior_weight) * F.element_at(p, F.col("class")))
    best = scored.groupBy("cell").agg(
        F.max_by(F.struct("class", "score"), F.struct("score", F.element_at(p, F.col("class")),
                                                      F.ascii(F.col("class")) * -1)).alias("_best"),
        F.count_if(F.col("class") == mode).alias("_has_mode"))
    mode_score = prior_weight * share[mode]
    predicted = F.when((F.col("_has_mode") > 0) | (F.col("_best.score") > mode_score), F.col("_best.class")) \
        .otherwise(F.lit(mode))
    return best.select("cell", predicted.alias("predicted")), mode


def is_validation(ad_id) -> F.Column:
    """Rows of the training set kept aside to choose the cells (MD5 ends in 2 or 3)."""
    return F.substring(F.md5(ad_id), 32, 1).isin("2", "3")


def choose_cell(train: DataFrame, kind: str) -> str | None:
    """The cells with the best validation accuracy, if they beat always predicting the most
    frequent class by more than two standard errors; otherwise None."""
    fit, val = train.filter(~is_validation(F.col("id"))), train.filter(is_validation(F.col("id")))
    val = val.filter(F.col(kind).isNotNull())
    found = {}
    for cell, column in cells().items():
        by_cell, mode = fit_class_model(fit, kind, cell)
        hits = val.select(column.alias("cell"), F.col(kind).alias("_true")).join(by_cell, "cell", "left").agg(
            F.avg((F.coalesce("predicted", F.lit(mode)) == F.col("_true")).cast("double")).alias("accuracy"),
            F.avg((F.lit(mode) == F.col("_true")).cast("double")).alias("baseline"), F.count(F.lit(1)).alias("n")).first()
        if hits.n and mode is not None:
            margin = 2 * (hits.baseline * (1 - hits.baseline) / hits.n) ** 0.5
            found[cell] = hits.accuracy - hits.baseline - margin
    best = max(found, key=found.get, default=None)
    return best if best and found[best] > 0 else None


def predict_classes(train: DataFrame, targets: DataFrame) -> DataFrame:
    """``id, energy_consumption, ges`` predicted for every target row."""
    out = targets.select("id", *[c.alias(f"_{name}") for name, c in cells().items()])
    for kind in CLASS_KINDS:
        cell = choose_cell(train, kind)
        by_cell, mode = fit_class_model(train, kind, cell or "price")
        if cell:
            out = out.join(by_cell.select(F.col("cell").alias(f"_{cell}"), F.col("predicted").alias(f"_new_{kind}")),
                           f"_{cell}", "left")
            out = out.withColumn(kind, F.coalesce(F.col(f"_new_{kind}"), F.lit(mode)))
        else:
            out = out.withColumn(kind, F.lit(mode).cast("string"))
    return out.select("id", *CLASS_KINDS)


def holdout_accuracy(listings: DataFrame) -> DataFrame:
    """Held-out exact-class accuracy per kind, against always predicting the training mode."""
    train, test = listings.filter(~is_held_out(F.col("id"))), listings.filter(is_held_out(F.col("id")))
    preds = predict_classes(train, test)
    rows = []
    for kind in CLASS_KINDS:
        _, mode = fit_class_model(train, kind, "price")
        joined = test.select("id", F.col(kind).alias("_true")).join(preds.select("id", kind), "id")
        rows.append(joined.agg(
            F.lit(kind).alias("kind"), F.count(F.lit(1)).alias("rows"),
            F.avg((F.col(kind) == F.col("_true")).cast("double")).alias("accuracy"),
            F.avg((F.lit(mode) == F.col("_true")).cast("double")).alias("baseline_accuracy")))
    return rows[0].unionByName(rows[1])

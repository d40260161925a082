"""Cleaning both message feeds into stored ads.

Every message is tagged, never dropped: one narrow projection adds the parse,
the feed, the casts, the thresholds, the class imputation, the validation and
the outcome (``reject_reason``) as columns. Ads, quarantine, reports and
counts are all selections or aggregates of that one tagged DataFrame, so the
cleaning path has no shuffle and runs unchanged on a batch table or inside a
streaming micro-batch.

Feed rules:

* open-register sales (``dvf`` feed, topic ``dvf-property-ads``): numeric
  casts with absent keys as 0, price and size thresholds, seeded class
  imputation around a per-city class, cheap sales labelled rentals, and
  non-finite numbers scrubbed;
* scraped listings (every other topic): enum names mapped to codes, both
  energy classes required, the listing stamp used as publication date.

Both then pass the stored-ad rules and get scores and price per m2.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions import codes
from estatelens.functions.dates import iso_text_to_utc, is_iso_date_text
from estatelens.functions.hashing import seeded_hash
from estatelens.functions.json_text import (integer_value, is_json_text, object_keys, parse_object, plain_text,
                                            single_object, variant_text)
from estatelens.operators.common import spread
from estatelens.functions.numbers import (is_finite, is_number_text, price_per_m2,
                                          to_double, trunc_to_int)
from estatelens.schemas import CLEANED_AD_COLUMNS, DVF_TOPIC, PAYLOAD_KEYS

# Clock used when the caller gives none: fixed, so that a replayed batch
# produces equal rows. Pass the run's own time for production stamps.
FIXED_NOW = datetime(2025, 1, 1, tzinfo=timezone.utc)
IMPUTATION_SEED = 42
RENTAL_MAX_PRICE = 5000.0
DVF_MIN_PRICE = 200.0          # exclusive
DVF_MAX_PRICE = 10_000_000.0   # exclusive
DVF_TYPES = (1, 2)

# Payload keys whose values may be numbers, and those where it matters whether they are texts.
NUMERIC_KEYS = ("building_type", "price", "area", "latitude", "longitude", "rooms_count", "city_insee_code")
KIND_KEYS = ("building_type", "rooms_count", "city_insee_code")
REASONS = ("filter_conditions", "invalid_json", "missing_fields")
CLASS_KINDS = ("energy_consumption", "ges")


def _now(now) -> Column:
    if now is None:
        now = FIXED_NOW
    return now if isinstance(now, Column) else F.lit(now).cast("timestamp")


def message_id(topic: Column, partition: Column, offset: Column) -> Column:
    """The ad id of a message: its coordinate ``topic:partition:offset``."""
    return F.concat_ws(":", topic, partition.cast("string"), offset.cast("string"))


# ---------------------------------------------------------------- parse, route

def parse_messages(messages: DataFrame) -> DataFrame:
    """Envelope columns plus ``id``, ``valid_json`` and each payload key as text.

    ``id`` is the message coordinate ``topic:partition:offset`` unless the
    input already carries an ``id`` (rows that are not broker messages).

    ``valid_json`` holds only for one complete JSON object; payload columns
    are null when the key is absent, JSON null, or the value is not valid.
    ``<key>_is_text`` tells texts from numbers for building type, rooms and city.
    """
    parsed = parse_object(F.col("value"), PAYLOAD_KEYS, NUMERIC_KEYS)
    valid = (F.col("value").isNotNull() & parsed.isNotNull() & parsed["_corrupt"].isNull()
             & single_object(F.col("value")))
    texts = F.transform(F.array(*[F.col("_j")[k] for k in NUMERIC_KEYS]), variant_text)
    df = messages.withColumns({"_j": parsed}).withColumns({"valid_json": F.coalesce(valid, F.lit(False)), "_texts": texts})
    fields = {k: F.when(F.col("valid_json"), F.col("_texts")[NUMERIC_KEYS.index(k)] if k in NUMERIC_KEYS else plain_text(F.col("_j")[k]))
              for k in PAYLOAD_KEYS}
    fields |= {f"{k}_is_text": is_json_text(F.col("_j")[k]) for k in KIND_KEYS}
    if "id" not in messages.columns:
        fields["id"] = message_id(F.col("topic"), F.col("partition"), F.col("offset"))
    return df.withColumns(fields).drop("_j", "_texts")


def route_by_topic(messages: DataFrame, dvf_topic: str = DVF_TOPIC) -> DataFrame:
    """Adds ``feed``: ``dvf`` for the sales topic, ``scraper`` for every other topic."""
    return messages.withColumns(
        {"feed": F.when(F.col("topic") == dvf_topic, F.lit("dvf")).otherwise(F.lit("scraper"))})


# ---------------------------------------------------------------- sales feed

def coerce_dvf(df: DataFrame) -> DataFrame:
    """Casts price, area, rooms and type of sales messages; ``coerce_ok`` flags failures.

    An absent key counts as 0; JSON null or a non-number text fails the
    message, as does a non-finite rooms count or type.
    """
    is_sale = (F.col("feed") == "dvf") & F.col("valid_json")
    # Keys are listed only when a field is null, to tell an absent key from JSON null.
    some_null = (F.col("price").isNull() | F.col("area").isNull() | F.col("rooms_count").isNull()
                 | F.col("building_type").isNull())
    keys = F.when(is_sale & some_null, object_keys(F.col("value")))
    oks, values = [], {}
    for name in ("price", "area", "rooms_count", "building_type"):
        present = F.col(name).isNotNull() | F.coalesce(F.array_contains(keys, name), F.lit(False))
        text = F.col(name)
        number = F.when(~present, F.lit(0.0)).otherwise(to_double(text))
        ok = ~present | is_number_text(text)
        if name in ("rooms_count", "building_type"):
            number = trunc_to_int(number)
            ok = ok & number.isNotNull()
        oks.append(ok)
        values[name] = number
    coerce_ok = F.when(is_sale, oks[0] & oks[1] & oks[2] & oks[3])
    df = df.withColumns({"coerce_ok": coerce_ok})
    return df.withColumns({f"dvf_{k}": F.when(F.col("coerce_ok"), v) for k, v in values.items()})


def filter_dvf(df: DataFrame, min_price: float = DVF_MIN_PRICE, max_price: float = DVF_MAX_PRICE,
               types=DVF_TYPES) -> DataFrame:
    """Adds ``dvf_passed``: price strictly inside the bounds, positive area and rooms,
    an accepted type and a non-empty city. Null for rows that are not cast sales."""
    price, area = F.col("dvf_price"), F.col("dvf_area")
    passed = ((price > min_price) & (price < max_price) & (area > 0) & (F.col("dvf_rooms_count") > 0)
              & F.col("dvf_building_type").isin(*types)
              & F.col("city_insee_code").isNotNull() & (F.col("city_insee_code") != ""))
    return df.withColumns({"dvf_passed": F.when(F.col("coerce_ok"), F.coalesce(passed, F.lit(False)))})


def imputed_class(kind: str, city: Column, row_id: Column, seed: int = IMPUTATION_SEED) -> Column:
    """Reproducible class for one row: the city's class three times in four, else a fresh draw.

    The city class is ``L(h(seed:kind:city) % 7)``; the row keeps it when
    ``h(seed:kind:keep:id) % 4 < 3`` and otherwise takes
    ``L(h(seed:kind:draw:id) % 7)``. No state, so partitioning and replays
    change nothing; about 78.6% of rows end on their city's class.
    """
    letters = F.lit(codes.ENERGY_CLASSES)

    def letter(h: Column) -> Column:
        return F.substr(letters, (h % 7 + 1).cast("int"), F.lit(1))

    city_class = letter(seeded_hash(seed, kind, city))
    keep = (seeded_hash(seed, kind, "keep", row_id) % 4) < 3
    return F.when(keep, city_class).otherwise(letter(seeded_hash(seed, kind, "draw", row_id)))


def impute_energy_classes(df: DataFrame, seed: int = IMPUTATION_SEED) -> DataFrame:
    """Adds ``dvf_energy_consumption`` and ``dvf_ges`` for sales that passed the thresholds."""
    return df.withColumns({
        f"dvf_{kind}": F.when(F.col("dvf_passed"), imputed_class(kind, F.col("city_insee_code"),
                                                                 F.col("id"), seed))
        for kind in CLASS_KINDS})


def shape_dvf_ads(df: DataFrame, now=None, rental_max_price: float = RENTAL_MAX_PRICE,
                  keep_event_date: bool = False) -> DataFrame:
    """Projects passing sales onto ad fields. A sale at or under ``rental_max_price`` is
    labelled a rental; the publication date is ``now`` unless ``keep_event_date``."""
    ok = F.col("dvf_passed")
    if keep_event_date:
        published = F.to_timestamp(F.try_to_date(F.col("publication_date")))
    else:
        published = _now(now)
    return df.withColumns({
        "dvf_is_rental": F.when(ok, F.col("dvf_price") <= rental_max_price),
        "dvf_publication_date": F.when(ok, published),
        "dvf_latitude": F.when(ok, to_double(F.col("latitude"))),
        "dvf_longitude": F.when(ok, to_double(F.col("longitude")))})


def scrub_non_finite(df: DataFrame) -> DataFrame:
    """NaN or infinite price and area become 0.0; non-finite coordinates become null."""
    cols = {c: F.when(F.col(c).isNull(), None).when(is_finite(F.col(c)), F.col(c)).otherwise(F.lit(0.0))
            for c in ("dvf_price", "dvf_area")}
    cols.update({c: F.when(is_finite(F.col(c)), F.col(c)) for c in ("dvf_latitude", "dvf_longitude")})
    return df.withColumns(cols)


# ---------------------------------------------------------------- scraper feed

def conform_scraped(df: DataFrame) -> DataFrame:
    """Scraper payloads in ad terms: enum name to code (case-sensitive, other values kept),
    ``is_rent`` as ``is_rental``, a non-empty ``last_seen`` as publication date."""
    is_listing = (F.col("feed") == "scraper") & F.col("valid_json")
    code = codes.lookup(codes.BUILDING_TYPES, F.col("building_type")).cast("string")
    published = F.when(F.col("last_seen").isNotNull() & (F.col("last_seen") != ""),
                       F.col("last_seen")).otherwise(F.col("publication_date"))
    return df.withColumns({
        "scr_building_type": F.when(is_listing, F.coalesce(code, F.col("building_type"))),
        "scr_is_rental": F.when(is_listing, F.col("is_rent")),
        "scr_publication_date": F.when(is_listing, published)})


def filter_scraped(df: DataFrame) -> DataFrame:
    """Adds ``missing_classes`` and ``scr_passed``: completeness rules, no thresholds."""
    is_listing = (F.col("feed") == "scraper") & F.col("valid_json")
    missing = F.col("energy_consumption").isNull() | F.col("ges").isNull()
    bt = F.col("scr_building_type")
    zero_type = (is_number_text(bt, blanks=False) & (to_double(bt, blanks=False) == 0)
                 & ~F.col("building_type_is_text"))
    pub = F.col("scr_publication_date")
    non_finite = F.lit(False)
    for c in ("price", "area", "latitude", "longitude"):
        non_finite = non_finite | F.coalesce(~is_finite(to_double(F.col(c))), F.lit(False))
    passed = (~missing & bt.isNotNull() & (bt != "") & ~F.coalesce(zero_type, F.lit(False))
              & F.col("scr_is_rental").isNotNull() & pub.isNotNull() & (pub != "") & ~non_finite)
    return df.withColumns({"missing_classes": F.when(is_listing, missing),
                           "scr_passed": F.when(is_listing, F.coalesce(passed, F.lit(False)))})


# ---------------------------------------------------------------- both feeds

def validate_ads(df: DataFrame) -> DataFrame:
    """Stored-ad rules checked on candidates of both feeds.

    Adds ``violations`` (sorted broken field names) and ``valid`` for rows that
    passed their feed's filter; null elsewhere.
    """
    sale = F.col("dvf_passed")
    listing = F.col("scr_passed")

    def null_or_number(c: str) -> Column:
        return F.col(c).isNull() | is_number_text(F.col(c))

    def null_or_class(c: Column) -> Column:
        return c.isNull() | codes.is_energy_class(c)

    bt_code = integer_value(F.col("scr_building_type"), F.col("building_type_is_text"))
    rooms = integer_value(F.col("rooms_count"), F.col("rooms_count_is_text"))
    city_is_text = F.col("city_insee_code_is_text")
    scr_checks = {
        "area": is_number_text(F.col("area")),
        "building_type": F.coalesce(bt_code.between(1, 9), F.lit(False)),
        "city_insee_code": city_is_text,
        "energy_consumption": null_or_class(F.col("energy_consumption")),
        "ges": null_or_class(F.col("ges")),
        "is_rental": F.col("scr_is_rental").isin("true", "false"),
        "latitude": null_or_number("latitude"),
        "longitude": null_or_number("longitude"),
        "price": is_number_text(F.col("price")),
        "publication_date": is_iso_date_text(F.col("scr_publication_date"))
        & iso_text_to_utc(F.col("scr_publication_date")).isNotNull(),
        "rooms_count": F.col("rooms_count").isNull() | rooms.isNotNull(),
    }
    dvf_checks = {
        "area": F.col("dvf_area").isNotNull(),
        "building_type": F.col("dvf_building_type").between(1, 9),
        "city_insee_code": city_is_text,
        "energy_consumption": null_or_class(F.col("dvf_energy_consumption")),
        "ges": null_or_class(F.col("dvf_ges")),
        "is_rental": F.col("dvf_is_rental").isNotNull(),
        "latitude": null_or_number("latitude"),
        "longitude": null_or_number("longitude"),
        "price": F.col("dvf_price").isNotNull(),
        "publication_date": F.col("dvf_publication_date").isNotNull(),
        "rooms_count": F.col("dvf_rooms_count").isNotNull(),
    }
    names = sorted(scr_checks)

    def broken(checks: dict) -> Column:
        return F.array_compact(F.array(*[F.when(~F.coalesce(checks[n], F.lit(False)), F.lit(n))
                                         for n in names]))

    violations = F.when(sale, broken(dvf_checks)).when(listing, broken(scr_checks))
    df = df.withColumns({"violations": violations})
    return df.withColumns({"valid": F.when(F.col("violations").isNotNull(),
                                           F.size(F.col("violations")) == 0)})


def classify_rejects(df: DataFrame) -> DataFrame:
    """Adds ``reject_reason``, first match wins; null means accepted.

    ``invalid_json`` for anything but one JSON object; ``missing_fields`` for a
    listing without both classes; ``filter_conditions`` for any other failure.
    """
    sale = F.col("feed") == "dvf"
    failed_sale = (~F.col("coerce_ok")) | (~F.col("dvf_passed")) | (~F.coalesce(F.col("valid"), F.lit(False)))
    failed_listing = (~F.col("scr_passed")) | (~F.coalesce(F.col("valid"), F.lit(False)))
    reason = (F.when(~F.col("valid_json"), F.lit("invalid_json"))
              .when(~sale & F.col("missing_classes"), F.lit("missing_fields"))
              .when(sale & failed_sale, F.lit("filter_conditions"))
              .when(~sale & failed_listing, F.lit("filter_conditions")))
    return df.withColumns({"reject_reason": reason})


def finish_ads(df: DataFrame, now=None) -> DataFrame:
    """Final ad fields of accepted rows of both feeds: scores, price per m2, stamps."""
    sale = F.col("feed") == "dvf"
    accepted = F.col("reject_reason").isNull()

    def pick(dvf_value: Column, scraper_value: Column) -> Column:
        return F.when(accepted, F.when(sale, dvf_value).otherwise(scraper_value))

    price = pick(F.col("dvf_price"), to_double(F.col("price")))
    area = pick(F.col("dvf_area"), to_double(F.col("area")))
    ec = pick(F.col("dvf_energy_consumption"), F.col("energy_consumption"))
    ges = pick(F.col("dvf_ges"), F.col("ges"))
    cols = {
        "ad_city_insee_code": pick(F.col("city_insee_code"), F.col("city_insee_code")),
        "ad_building_type": pick(F.col("dvf_building_type"),
                                 integer_value(F.col("scr_building_type"), F.col("building_type_is_text"))),
        "ad_is_rental": pick(F.col("dvf_is_rental"), F.col("scr_is_rental") == "true"),
        "ad_price": price,
        "ad_area": area,
        "ad_publication_date": pick(F.col("dvf_publication_date"),
                                    iso_text_to_utc(F.col("scr_publication_date"))),
        "ad_rooms_count": pick(F.col("dvf_rooms_count"),
                               integer_value(F.col("rooms_count"), F.col("rooms_count_is_text"))),
        "ad_longitude": pick(F.col("dvf_longitude"), to_double(F.col("longitude"))),
        "ad_latitude": pick(F.col("dvf_latitude"), to_double(F.col("latitude"))),
        "ad_energy_consumption": ec,
        "ad_ges": ges,
        "ad_energy_consumption_score": codes.class_score(ec),
        "ad_ges_score": codes.class_score(ges),
        "ad_price_per_m2": price_per_m2(price, area),
        "ad_classes_imputed": F.when(accepted, sale),
        "ad_inserted_at": F.when(accepted, _now(now)),
    }
    return df.withColumns(cols)


# Columns the ad, quarantine and report writers need from the tagged messages.
OUTCOME_COLUMNS = ("id", "topic", "partition", "offset", "timestamp", "value", "feed", "source_id",
                   "reject_reason")


def tag_messages(messages: DataFrame, now=None, seed: int = IMPUTATION_SEED,
                 rental_max_price: float = RENTAL_MAX_PRICE, keep_event_date: bool = False,
                 dvf_topic: str = DVF_TOPIC, steps: bool = True, feed: str | None = None) -> DataFrame:
    """All cleaning steps on message envelopes (``topic, partition, offset, value``).

    With ``feed`` (``dvf`` or ``scraper``) only its messages are cleaned: they are
    picked by topic before anything is parsed, and the optimizer drops the other
    feed's rules.

    One row per input message with the outcome and the final ``ad_*`` fields
    of accepted rows; with ``steps`` every intermediate column is kept too.
    A narrow projection: no shuffle beyond spreading a small input over the
    cores. The column expressions are built once per session and parameter
    set and replayed, so a micro-batch does not pay for building them again.
    """
    if feed:
        is_sale = F.col("topic").eqNullSafe(dvf_topic)
        messages = messages.filter(is_sale if feed == "dvf" else ~is_sale)
    params = (now, seed, rental_max_price, keep_event_date, dvf_topic, feed, steps, tuple(messages.columns))
    recipe = _record(params) if isinstance(now, Column) else _recipe(messages.sparkSession, params)
    df = spread(messages)
    for method, args in recipe:
        df = getattr(df, method)(*args)
    return df


_RECIPES: dict = {}


def _recipe(spark, params):
    key = (id(spark._jsparkSession), params)
    if key not in _RECIPES:
        _RECIPES[key] = _record(params)
    return _RECIPES[key]


class _Recorder:
    """Stands in for a DataFrame while the steps build their columns, noting each call."""

    def __init__(self, columns):
        self.columns = list(columns)
        self.calls = []

    def withColumns(self, cols):
        self.calls.append(("withColumns", (dict(cols),)))
        self.columns += [c for c in cols if c not in self.columns]
        return self

    def drop(self, *names):
        self.calls.append(("drop", names))
        self.columns = [c for c in self.columns if c not in names]
        return self

    def select(self, *cols):
        self.calls.append(("select", cols))
        self.columns = [c if isinstance(c, str) else None for c in cols]
        return self


def _record(params):
    now, seed, rental_max_price, keep_event_date, dvf_topic, feed, steps, columns = params
    df = _Recorder(columns)
    df = parse_messages(df)
    df = df.withColumns({"feed": F.lit(feed)}) if feed else route_by_topic(df, dvf_topic)
    df = coerce_dvf(df)
    df = filter_dvf(df)
    df = impute_energy_classes(df, seed)
    df = shape_dvf_ads(df, now, rental_max_price, keep_event_date)
    df = scrub_non_finite(df)
    df = conform_scraped(df)
    df = filter_scraped(df)
    df = validate_ads(df)
    df = classify_rejects(df)
    df = finish_ads(df, now)
    if not steps:
        df = df.select(*[c for c in OUTCOME_COLUMNS if c in df.columns],
                       *[c for c in df.columns if c.startswith("ad_")])
    df = fence(df)
    return df.calls


def fence(df: DataFrame) -> DataFrame:
    """Keep later filters from being pushed into the tagging steps.

    Pushing a filter on an outcome column down through the stacked steps
    inlines every step's expression at each of its uses: the plan grows
    multiplicatively and the JSON would be parsed again inside the filter.
    Predicate pushdown does not cross a projection holding a
    non-deterministic term, so every column is guarded by
    ``spark_partition_id() >= 0``, which always holds: values are unchanged,
    and the guard survives column pruning because each column carries it.

    The projection is too large to be compiled together with its neighbours.
    Spark tries in vain for each new plan, unless a term has no compiled form;
    the guard of the outcome is such a term.
    """
    keep = F.spark_partition_id() >= 0
    uncompiled = F.exists(F.array(F.spark_partition_id()), lambda part: part >= 0)
    return df.select(*[F.when(uncompiled if c == "reject_reason" else keep, F.col(c)).alias(c) for c in df.columns])


def accepted_ads(tagged: DataFrame) -> DataFrame:
    """The stored-ad rows of accepted messages (both feeds, duplicates kept)."""
    return (tagged.filter(F.col("reject_reason").isNull())
            .select("id", "feed", *[F.col(f"ad_{c}").alias(c) for c in CLEANED_AD_COLUMNS[2:]]))


def rejected_messages(tagged: DataFrame) -> DataFrame:
    """Quarantine rows: the envelope, the feed and why the message was refused."""
    return (tagged.filter(F.col("reject_reason").isNotNull())
            .select("id", "topic", "partition", "offset", "value", "feed", "reject_reason"))


def report_measures() -> list[Column]:
    """What a batch report is made of, as aggregates that can be observed while a batch is written."""
    return [F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reject_reason").isNull()).alias("accepted_messages"),
            *[F.count_if(F.col("reject_reason") == r).alias(r) for r in REASONS]]


def report_of(measures: DataFrame) -> DataFrame:
    """The report row of a batch from its measures.

    ``accepted`` when any message is; otherwise ``discard_reason`` lists the
    distinct reasons sorted and comma-joined, or ``no_records`` for an empty batch.
    """
    accepted = F.col("accepted_messages") > 0
    reasons = F.concat_ws(",", *[F.when(F.col(r) > 0, F.lit(r)) for r in REASONS])
    return measures.select(
        F.lit(True).alias("success"), accepted.alias("accepted"),
        F.when(accepted, F.lit(None).cast("string"))
        .when(reasons == "", F.lit("no_records")).otherwise(reasons).alias("discard_reason"), "messages")


def analysis_report(tagged: DataFrame) -> DataFrame:
    """One report row for a batch of tagged messages."""
    return report_of(tagged.agg(*report_measures()))


def reject_counts(tagged: DataFrame) -> DataFrame:
    """Messages per feed, payload source and outcome (null reason = accepted)."""
    return (tagged.groupBy("feed", "source_id", "reject_reason")
            .agg(F.count(F.lit(1)).alias("messages")))


# Reference SQL (DuckDB dialect, tables as views under their names).
ROUTE_BY_TOPIC_SQL = """
SELECT topic || ':' || "partition" || ':' || "offset" AS id, topic,
       CASE WHEN topic = 'dvf-property-ads' THEN 'dvf' ELSE 'scraper' END AS feed
FROM ad_messages
"""

"""Bulk changes to the three run-report tables from a log of change requests.

Requests apply one at a time in order of ``received_at`` then ``request_id``. A
report keeps its id, so what the log does to it follows from its own requests:
the last valid ``PUT`` before its first ``DELETE``. Each table is thus one
aggregate over its requests and one join, whatever the length of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions.dates import iso_text_to_utc
from estatelens.functions.json_text import parse_object, single_object, variant_text
from estatelens.operators.changes import exact_id, request_order
from estatelens.session import shared_dir

KEPT = ("id", "inserted_at")
MAY_BE_NULL = ("discard_reason",)


def _typed(value: Column, kind: T.DataType) -> Column:
    """A JSON value, given as ``text`` and ``form``, as a column of type ``kind``, null when it isn't one.

    Numbers in texts don't count.
    """
    text, form = value.text, value.form
    is_text = form == "STRING"
    number = (form == "BIGINT") | (form == "DOUBLE") | form.startswith("DECIMAL")
    if isinstance(kind, T.StringType):
        return F.when(is_text, text)
    if isinstance(kind, T.BooleanType):
        return F.when(form == "BOOLEAN", text == "true")
    if isinstance(kind, T.TimestampType):
        return F.when(is_text, iso_text_to_utc(text))
    if isinstance(kind, T.DoubleType):
        return F.when(number, text.try_cast("double"))
    return F.when(number & text.rlike(r"^-?\d+(\.0)?$"), F.regexp_replace(text, r"\.0$", "").try_cast(kind))


def parse_report_payloads(requests: DataFrame, table: T.StructType) -> DataFrame:
    """Adds ``new``, the payload as columns of ``table``, and ``payload_valid``.

    A valid payload is one JSON object with a value of the right type for
    every column but ``id`` and ``inserted_at``; a discard reason may be null or absent.
    """
    fields = [f for f in table.fields if f.name not in KEPT]
    names = [f.name for f in fields]
    parsed = requests.withColumn("_p", parse_object(F.col("payload"), names, names))
    read = F.transform(F.array(*[F.col("_p")[n] for n in names]),
                       lambda v: F.struct(variant_text(v).alias("text"), F.schema_of_variant(v).alias("form")))
    typed = parsed.withColumn("_read", read).withColumn(
        "new", F.struct(*[_typed(F.col("_read")[i], f.dataType).alias(f.name) for i, f in enumerate(fields)]))
    valid = F.col("_p").isNotNull() & F.col("_p._corrupt").isNull() & single_object(F.col("payload"))
    for i, f in enumerate(fields):
        empty = F.coalesce(F.col("_read")[i].form == "VOID", F.lit(True))
        valid &= F.col("new")[f.name].isNotNull() | (empty if f.name in MAY_BE_NULL else F.lit(False))
    return typed.withColumn("payload_valid", F.coalesce(valid, F.lit(False))).drop("_p", "_read")


def apply_report_requests(reports: DataFrame, requests: DataFrame, now, target: str) -> tuple[DataFrame, DataFrame]:
    """The reports of one table after the log, and an outcome for each of its requests.

    Outcomes are ``applied``, ``invalid`` and ``unknown_key``. A ``PUT`` replaces all
    columns but ``id`` and ``inserted_at``. A ``POST`` adds a report whose id follows from
    its request, so a rerun gives the same table.
    """
    shared_dir(reports.sparkSession)
    asked = (parse_report_payloads(requests.where(F.col("target") == target), reports.schema)
             .withColumns({"_id": exact_id(F.col("target_key")), "_order": request_order(requests)}).checkpoint())
    known = reports.select(F.col("id").alias("_id"), F.lit(True).alias("_known")).join(asked.select("_id").distinct(), "_id")
    deleted = asked.where("method = 'DELETE'").groupBy("_id").agg(F.min("_order").alias("_end"))
    there = F.coalesce(F.col("_known"), F.lit(False)) & (F.col("_end").isNull() | (F.col("_order") <= F.col("_end")))
    outcome = (F.when((F.col("method") != "POST") & ~there, "unknown_key")
               .when((F.col("method") != "DELETE") & ~F.col("payload_valid"), "invalid").otherwise("applied"))
    done = asked.join(known, "_id", "left").join(deleted, "_id", "left").withColumn("outcome", outcome)
    applied = done.where("outcome = 'applied'")
    last = applied.where("method <> 'POST'").groupBy(F.col("_id").alias("id")).agg(
        F.max_by("new", F.when(F.col("method") == "PUT", F.col("_order"))).alias("_new"),
        F.bool_or(F.col("method") == "DELETE").alias("_gone"))
    names = reports.columns
    changed = (reports.join(last, "id", "left").where(~F.coalesce("_gone", F.lit(False)))
               .select(*[F.col(c) if c in KEPT else F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c)
                         for c in names]))
    base = reports.agg(F.coalesce(F.max("id"), F.lit(0)).alias("last")).first()["last"]
    added = applied.where("method = 'POST'").select(
        *[(F.lit(base) + F.col("request_id")).alias(c) if c == "id" else F.lit(now).cast("timestamp").alias(c) if c == "inserted_at"
          else F.col("new")[c].alias(c) for c in names])
    return changed.unionByName(added), done.select("request_id", "method", "target", "target_key", "outcome")

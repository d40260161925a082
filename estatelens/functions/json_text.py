"""Reading JSON text into text columns, the way a Python feed writer meant it.

Spark's JSON reader does all the parsing. It accepts trailing text after the
first object (``{...} junk``), which is refused here. Members that may be numbers
or texts are read as variants, which keep the kind of a value and the digits of
a number. Numbers with an exponent are shown in the form the feeds write
(``10000000.0``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions.numbers import INTEGER_TEXT, is_finite, is_number_text, to_double

# One JSON string literal, escapes included; possessive so long texts do not
# exhaust the regex engine's stack.
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'

# A number as Java prints it in scientific form: 1.0E7, -9.73E-4.
_JAVA_SCIENTIFIC = r"^(-?)(\d)\.(\d+)E(-?\d+)$"

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                "allowNonNumericNumbers": "true", "columnNameOfCorruptRecord": "_corrupt"}


def parse_object(value: Column, keys, variants=()) -> Column:
    """``from_json`` of ``value`` into text fields named ``keys``, or variants for those in ``variants``.

    ``_corrupt`` holds what can't be parsed.
    """
    fields = [T.StructField(k, T.VariantType() if k in variants else T.StringType()) for k in keys]
    return F.from_json(value, T.StructType([*fields, T.StructField("_corrupt", T.StringType())]), JSON_OPTIONS)


def single_object(value: Column) -> Column:
    """True when the text holds exactly one top-level JSON object.

    With string literals blanked out, the text must start with ``{``, end
    with ``}``, and its brackets may return to depth zero only at the end.
    Meant for texts whose leading object ``from_json`` already accepted.
    """
    # Fast path: a flat object, whose only braces are its first and last character.
    trimmed = F.trim(value, F.lit(" \t\n\r"))
    flat = trimmed.startswith("{") & (F.locate("{", trimmed, 2) == 0) & (F.locate("}", trimmed) == F.length(trimmed))
    skeleton = F.regexp_replace(F.regexp_replace(value, _STRING_LITERAL, '""'), r"^\s+|\s+$", "")
    brackets = F.regexp_replace(skeleton, r"[^\[\]{}]", "")
    closes_once = F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("depth"), F.lit(False).alias("early"), F.lit(0).alias("seen")),
        lambda acc, ch: F.struct(
            (acc["depth"] + F.when(ch.isin("{", "["), 1)
             .when(ch.isin("}", "]"), -1).otherwise(0)).alias("depth"),
            (acc["early"] | ((acc["depth"] == 0) & (acc["seen"] > 0) & (ch != ""))).alias("early"),
            (acc["seen"] + 1).alias("seen")),
        lambda acc: ~acc["early"])
    return F.when(flat, True).otherwise(skeleton.startswith("{") & skeleton.endswith("}") & ((brackets == "{}") | closes_once))


def plain_number_text(text: Column) -> Column:
    """Render a number Java printed as ``d.dddE±x`` in Python's shortest form.

    Positional from 1e-4 up to 1e16 (``10000000.0``, ``0.000973``): the text
    is read as an exact decimal, so no digit changes. Outside that range,
    ``1e+16`` / ``1.5e-07``. Any other text is returned unchanged.
    """
    exp = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    positional = F.regexp_replace(text.try_cast("decimal(38,20)").cast("string"), r"0+$", "")
    positional = F.regexp_replace(positional, r"\.$", ".0")
    scientific = F.regexp_replace(text, r"\.0E", "E")
    scientific = F.regexp_replace(scientific, r"E(\d)$", "e+0$1")
    scientific = F.regexp_replace(scientific, r"E(\d\d+)$", "e+$1")
    scientific = F.regexp_replace(scientific, r"E-(\d)$", "e-0$1")
    scientific = F.regexp_replace(scientific, r"E-(\d\d+)$", "e-$1")
    return (F.when(~text.rlike(_JAVA_SCIENTIFIC), text)
            .when((exp >= -4) & (exp < 16), positional)
            .otherwise(scientific))


def plain_text(text: Column) -> Column:
    """A member that is read as text: bare NaN and Infinity come quoted, and lose the quotes here."""
    return F.when(text.isin('"NaN"', '"Infinity"', '"-Infinity"'), F.replace(text, F.lit('"'), F.lit(""))).otherwise(text)


def variant_text(value: Column) -> Column:
    """A variant as text: strings unchanged, numbers as written, NaN as NaN, nested values as JSON."""
    text, kind = F.try_variant_get(value, "$", "string"), F.schema_of_variant(value)
    return (F.when(kind == "DOUBLE", plain_number_text(text))
            .when(kind.startswith("DECIMAL") & kind.endswith(",0)"), F.concat(text, F.lit(".0")))  # 100.0, not 100
            .otherwise(text))


def is_json_text(value: Column) -> Column:
    """True when a variant is a string, not a number, truth value, array or object."""
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def integer_value(text: Column, is_text: Column) -> Column:
    """The 32-bit integer in a JSON value, given as text with its kind, else null.

    That is an integer text, or a number without a fraction.
    """
    number = to_double(text, blanks=False)
    return (F.when(text.rlike(f"^{INTEGER_TEXT}$"), text.try_cast("int"))
            .when(~is_text & is_number_text(text, blanks=False) & is_finite(number) & (number == F.floor(number)),
                  number.try_cast("int")))


# A bare non-finite number token in value position, with what precedes it.
_BARE_NON_FINITE = r"([:\[,]\s*)[+-]?(?:NaN|Infinity)(?=\s*[,\]}])"


def object_keys(value: Column) -> Column:
    """Top-level keys of a JSON object, also when it holds bare NaN or Infinity.

    ``json_object_keys`` uses a strict parser, so those tokens are replaced by
    ``0`` first (only in texts that contain them); replacing text inside a
    string literal cannot change the keys.
    """
    has_token = value.contains("NaN") | value.contains("Infinity")
    cleaned = F.when(has_token, F.regexp_replace(value, _BARE_NON_FINITE, "$10")).otherwise(value)
    return F.json_object_keys(cleaned)

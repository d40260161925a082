"""Date texts: the accepted ISO shapes and their reading as UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, optionally followed by T or a blank, HH:MM, optional :SS with up
# to six decimals, and an optional Z or +HH:MM / -HH:MM offset.
ISO_DATE_TEXT = (r"^\d{4}-\d{2}-\d{2}"
                 r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?$")


def is_iso_date_text(text: Column) -> Column:
    return F.coalesce(text.rlike(ISO_DATE_TEXT), F.lit(False))


def iso_text_to_utc(text: Column) -> Column:
    """The instant an ISO date text names; naive texts are UTC, a bare date is midnight.

    Null when the text does not have an accepted shape or names no real date.
    Requires the session time zone to be UTC for naive texts.
    """
    normalized = F.regexp_replace(F.regexp_replace(text, " ", "T"), "Z$", "+00:00")
    return F.when(is_iso_date_text(text), F.try_to_timestamp(normalized))


def utc_iso_text(ts: Column) -> Column:
    """An instant as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``, fraction omitted when zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.concat(base, F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit("")),
                    F.lit("+00:00"))


def staging_stamp_text(ts: Column) -> Column:
    """An instant as ``YYYY-MM-DD HH:MM:SS[.ffffff]``, fraction omitted when zero."""
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.concat(base, F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit("")))

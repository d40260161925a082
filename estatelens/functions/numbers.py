"""Numeric text checks and rounding that match the feeds' writers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or scientific number written as text, optionally signed.
DECIMAL_TEXT = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
# Non-finite spellings a float parser accepts, case-insensitively.
NON_FINITE_TEXT = r"[+-]?(nan|inf|infinity)"
INTEGER_TEXT = r"[+-]?\d+"


def is_number_text(text: Column, blanks: bool = True, nan: bool = True) -> Column:
    """True when ``text`` parses as a float: decimal, scientific, NaN or infinity.

    Surrounding white space is allowed when ``blanks`` is true; ``nan=False``
    refuses NaN spellings. Spark's own
    string-to-double cast is more lenient (``1d``, hex floats), so the shape
    is checked first.
    """
    pad = r"\s*" if blanks else ""
    specials = NON_FINITE_TEXT if nan else r"[+-]?(inf|infinity)"
    pattern = f"^{pad}({DECIMAL_TEXT}|(?i:{specials})){pad}$"
    return F.coalesce(text.rlike(pattern), F.lit(False))


def to_double(text: Column, blanks: bool = True, nan: bool = True) -> Column:
    """The float a number text holds; null when it is not a number text."""
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "") if blanks else text
    return F.when(is_number_text(text, blanks, nan), stripped.try_cast("double"))


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def trunc_to_int(x: Column) -> Column:
    """Integer part toward zero of a finite double; null if non-finite or too large."""
    return F.when(is_finite(x), x.try_cast("int"))


def round_half_even_exact(x: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals as Python's ``round`` does.

    The decision is made on the exact binary value of ``x``, not on its
    shortest decimal form: ``2.675`` is stored just below 2.675 and rounds to
    2.67. ``y = x * 10**d`` carries a rounding error, recovered exactly with
    Dekker's split of ``x`` into a 26-bit head and a tail; only when ``y`` is
    exactly halfway does that error decide the direction, and a true tie goes
    to the even neighbour. Values too large to carry decimals, and
    non-finite values, are returned unchanged.
    """
    scale = float(10 ** digits)
    y = x * F.lit(scale)
    f = F.floor(y).cast("double")
    split = x * F.lit(134217729.0)
    hi = split - (split - x)
    err = (hi * F.lit(scale) - y) + (x - hi) * F.lit(scale)
    frac = y - f
    up = (F.when(frac > 0.5, True)
          .when(frac < 0.5, False)
          .when(err > 0, True)
          .when(err < 0, False)
          .otherwise(F.pmod(f, F.lit(2.0)) == 1.0))
    rounded = F.when(up, f + 1.0).otherwise(f) / F.lit(scale)
    return F.when(x.isNull(), None).when(~is_finite(x) | (F.abs(x) >= 1e15), x).otherwise(rounded)


def price_per_m2(price: Column, area: Column) -> Column:
    """Price over area rounded to cents; null when the area is zero or missing."""
    return F.when(area != 0, round_half_even_exact(price / area, 2))

"""Lenient parsing, rounding and exact-decimal helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as the sheets write it: optional sign, digits with an optional
# fractional part, optional exponent. Anything else ('1,5', 'R$ 10') is not a number.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A transaction date: YYYY-MM-DD or YYYY/MM/DD, optionally followed by a time.
DATE_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})"
    r"([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"
)


def parse_decimal(c: Column, precision: int, scale: int) -> Column:
    """Text to DECIMAL(p, s), rounding half away from zero; other text or overflow is NULL."""
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast(f"decimal({precision},{scale})"))


def parse_rounded_int(c: Column) -> Column:
    """Text to INT: the number rounded half away from zero ('1998.5' -> 1999)."""
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("decimal(38,0)").try_cast("int"))


def parse_date(c: Column) -> Column:
    """Text to DATE for YYYY-MM-DD or YYYY/MM/DD (time optional); invalid calendar dates are NULL."""
    day = F.translate(F.substring(c, 1, 10), "/", "-")
    return F.when(c.rlike(DATE_TEXT), day.try_cast("date"))


def round_half_away(x: Column, scale: int) -> Column:
    """Round a double half away from zero to ``scale`` decimals, as a double."""
    factor = float(10 ** scale)
    return F.round(x * F.lit(factor), 0) / F.lit(factor)


def safe_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """num / den as doubles, rounded to ``scale``; NULL when den is NULL or 0."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    return F.when(den.isNotNull() & (den != 0), round_half_away(ratio, scale))


def relative_change_pct(cur: Column, prev: Column, scale: int = 4) -> Column:
    """(cur - prev) / prev * 100 as a double, rounded half away from zero.

    The difference is taken in the input type; NULL when either side is
    NULL or the base is 0.
    """
    diff = (cur - prev).cast("double")
    pct = F.try_divide(diff, prev.cast("double")) * F.lit(100.0)
    return F.when(prev.isNotNull() & (prev != 0) & cur.isNotNull(), round_half_away(pct, scale))


def to_cents(c: Column) -> Column:
    """A two-decimal value as whole cents, held in a double (exact below 2**53)."""
    return (c.cast("decimal(38,2)") * F.lit(100)).cast("double")


def exact_mean(c: Column) -> Column:
    """Mean of a two-decimal double column, summed exactly as decimal, divided as double.

    The exact sum makes the mean independent of partitioning.
    """
    total = F.sum(c.cast("decimal(38,2)"))
    return F.try_divide(total.cast("double"), F.count(c).cast("double"))

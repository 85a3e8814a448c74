"""Formatting and calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def iso_instant_millis(ts: Column) -> Column:
    """``2026-03-30T08:15:02.120Z``: UTC instant with milliseconds."""
    micros = F.unix_micros(ts)
    day_micros = F.pmod(micros, F.lit(MICROS_PER_DAY))
    millis = F.floor(day_micros / 1000)
    return F.concat(
        utc_date(ts).cast("string"), F.lit("T"),
        F.format_string("%02d:%02d:%02d.%03d",
                        (millis / 3_600_000).cast("int"),
                        (F.pmod(millis, F.lit(3_600_000)) / 60_000).cast("int"),
                        (F.pmod(millis, F.lit(60_000)) / 1000).cast("int"),
                        F.pmod(millis, F.lit(1000)).cast("int")),
        F.lit("Z"))


def plain_number(x: Column) -> Column:
    """Shortest round-trip decimal text of a double with no exponent.

    Integral values print without a fraction (``8``, not ``8.0``), ``-0`` prints
    ``0``, ``1.0E7`` prints ``10000000`` and ``1.0E-4`` prints ``0.0001``. For the
    exponent forms the point is moved within the digits, so numbers of any size keep them all.
    """
    s = x.cast("string")
    digits = F.regexp_replace(F.translate(F.substring_index(s, "E", 1), "-.", ""), "0+$", "")
    power = F.substring_index(s, "E", -1).try_cast("int")
    whole = power + 1
    large = F.when(F.length(digits) <= whole, F.rpad(digits, whole, F.lit("0"))).otherwise(
        F.concat(F.substring(digits, F.lit(1), whole), F.lit("."), F.substring(digits, whole + 1, F.length(digits))))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(x == 0, F.lit("0"))
            .when(~s.contains("E"), F.regexp_replace(s, r"\.0$", ""))
            .otherwise(F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), F.when(power < 0, small).otherwise(large))))


def float_as_decimal_double(x: Column) -> Column:
    """Double of a stored 32-bit float's shortest decimal text (so 8.1f reads 8.1)."""
    return x.cast("string").try_cast("double")


def non_empty(c: Column) -> Column:
    """Null for null or empty strings, else the value (JavaScript-style 'or' default)."""
    return F.when(c.isNotNull() & (c != F.lit("")), c)

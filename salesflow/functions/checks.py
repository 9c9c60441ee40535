"""Field rules as native column expressions: emails, national id numbers, numbers, whole numbers, dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# local@domain.tld: ASCII letters, digits and ._%+- before the @; letters, digits, dots and hyphens
# after it; then a dot and two or more letters.  (?d) makes $ accept only a final line feed.
EMAIL_PATTERN = r"(?d)^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"

# PESEL check-digit weights for digits 1 to 10.
PESEL_WEIGHTS = (1, 3, 7, 9, 1, 3, 7, 9, 1, 3)

# A decimal number as text: optional sign, digits with an optional point, optional exponent, or
# nan / inf / infinity in any case, with optional surrounding white space.
NUMBER_PATTERN = r"(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*$"
FINITE_PATTERN = r"(?i)^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?\s*$"
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def is_valid_email(email: Column) -> Column:
    """True when ``email`` has the form local@domain.tld (a single final line feed allowed); null stays null."""
    return F.when(email.isNotNull(), email.rlike(EMAIL_PATTERN))


def is_valid_pesel(pesel: Column) -> Column:
    """Eleven ASCII digits whose last is (10 - weighted sum of the first ten mod 10) mod 10; null stays null."""
    digits = [F.substring(pesel, i + 1, 1).cast("int") for i in range(11)]
    total = sum(w * d for w, d in zip(PESEL_WEIGHTS, digits))
    shape = (F.length(pesel) == 11) & pesel.rlike(r"^[0-9]{11}$")
    return F.when(pesel.isNull(), F.lit(None).cast("boolean")).when(~shape, F.lit(False)).otherwise(
        digits[10] == F.pmod(10 - F.pmod(total, 10), 10))


def is_number_text(v: Column) -> Column:
    return v.rlike(NUMBER_PATTERN)


def is_negative_number_text(v: Column) -> Column:
    """A number text below zero: a minus sign and a non-zero mantissa, or minus infinity."""
    mantissa = F.regexp_extract(v, r"^\s*-\s*([0-9.]*)", 1)
    return (v.rlike(r"(?i)^\s*-\s*(inf|infinity)\s*$")
            | (v.rlike(r"^\s*-") & mantissa.rlike("[1-9]")))


def finite_decimal(v: Column, scale: int = 2, limit: float = 1e8) -> Column:
    """Finite number text below ``limit`` in absolute value, rounded half up to ``scale`` places; else null."""
    # The cast rounds the text half up, once; rounding to more places before would move ties.
    rounded = F.when(v.rlike(FINITE_PATTERN), F.trim(v).try_cast(f"decimal(38,{scale})"))
    return F.when(F.abs(rounded) < F.lit(limit), rounded.try_cast(f"decimal(10,{scale})"))


def whole_number(v: Column) -> Column:
    """Integer text (optional sign, surrounding spaces) as BIGINT; else null."""
    return F.when(v.rlike(INTEGER_PATTERN), F.trim(v).try_cast("long"))


def iso_date(v: Column) -> Column:
    """year-month-day with dashes as a DATE (invalid calendar dates give null)."""
    return F.when(v.rlike(DATE_PATTERN), F.try_to_date(v, "yyyy-M-d"))

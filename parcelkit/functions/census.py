"""Packed census codes: full padded text and its fixed-width parts.

A code such as 60371011.101001 packs county, tract and block into one
decimal number.  Its text form is the shortest plain decimal that reads back as
the same double (never exponent form, at least one digit after the point),
right-padded with '0' to 18 characters and never cut.  Everything is a native
Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width the padded code text reaches, and the 1-based (start, length) of its parts.
PADDED_WIDTH = 18
TRACT = (5, 7)
BLOCK = (12, 4)
EXTRA_START = 16


def plain_decimal_text(x: Column) -> Column:
    """Shortest round-trip text of a double in plain (not exponent) notation.

    Spark prints large and small doubles as ``d.dddE±n``; the mantissa digits
    are moved around the point by the exponent, trailing zeros of the fraction
    are removed and one fraction digit is always kept.
    """
    a = F.abs(x).cast("string")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    mant = F.substring_index(a, "E", 1)
    exp = F.substring_index(a, "E", -1).cast("int")
    digits = F.regexp_replace(mant, r"\.", "")
    point = exp + 1
    int_part = F.when(F.length(digits) >= point, F.substring(digits, F.lit(1), point)).otherwise(
        F.rpad(digits, point, "0")
    )
    frac_pos = F.regexp_replace(F.substring(digits, point + 1, 400), "0+$", "")
    frac_pos = F.when(frac_pos == "", F.lit("0")).otherwise(frac_pos)
    frac_neg = F.regexp_replace(F.concat(F.repeat(F.lit("0"), -exp - 1), digits), "0+$", "")
    sci = F.when(exp >= 0, F.concat(int_part, F.lit("."), frac_pos)).otherwise(F.concat(F.lit("0."), frac_neg))
    text = F.when(F.instr(a, "E") > 0, sci).otherwise(a)
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(F.concat(sign, text))


def padded_code(x: Column) -> Column:
    """The code text right-padded with '0' to 18 characters; longer text is kept whole."""
    t = plain_decimal_text(x)
    return F.rpad(t, F.greatest(F.lit(PADDED_WIDTH), F.length(t)), "0")


def code_tract(full: Column) -> Column:
    return F.substring(full, *TRACT)


def tract_of(x: Column) -> Column:
    """``code_tract(padded_code(x))``, read off a decimal number where that has the same digits.

    A double from 1 up has at most 16 digits after the point, so 18 of them hold it exactly.
    """
    exact = F.abs(x).between(1.0, 1e19)
    return code_tract(F.when(exact, x.cast("decimal(38,18)").cast("string")).otherwise(padded_code(x)))


def code_block(full: Column) -> Column:
    return F.substring(full, *BLOCK)


def code_extra(full: Column) -> Column:
    return F.substring(full, F.lit(EXTRA_START), F.greatest(F.length(full) - EXTRA_START + 1, F.lit(0)))

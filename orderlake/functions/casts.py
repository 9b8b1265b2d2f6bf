"""Lenient text casts used by cleaning.

Bad text becomes NULL instead of failing the job, whatever the session's ANSI
setting.  Each rule first checks the text against the accepted form, then uses
Spark's own ``try_`` parsers, so everything stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign, digits, optional '.' fraction (cut toward zero).
INT_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Floating text: decimal or exponent notation; 'NaN' is accepted separately.
DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Timestamp text: a date, optionally followed by ' ' or 'T', a time and a zone offset.
TIMESTAMP_TEXT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
                  r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([+-][0-9]{2}:[0-9]{2}|Z)?)?$")


def _text(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """'2.0' -> 2, ' -7 ' -> -7, '1.5' -> 1; blank, exponents, commas, overflow -> NULL."""
    t = F.trim(_text(c))
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(t.rlike(INT_TEXT), whole.try_cast("int")).cast("int")


def lenient_double(c: Column | str) -> Column:
    """' 12.50 ' -> 12.5, '1e2' -> 100.0, 'NaN' -> NaN; blank, '12,50', 'free' -> NULL."""
    t = F.trim(_text(c))
    return (F.when(t == "NaN", F.lit(float("nan")))
            .when(t.rlike(DOUBLE_TEXT), t.try_cast("double"))
            .cast("double"))


def lenient_timestamp(c: Column | str) -> Column:
    """A valid 'yyyy-MM-dd[( |T)HH:mm:ss[offset]]' gives its instant, else NULL.

    Text without an offset is read in the session time zone (UTC).
    """
    t = _text(c)
    spaced = F.regexp_replace(t, "T", " ")
    with_zone = F.when(F.substring(t, -1, 1) == "Z",
                       F.concat(F.substring(spaced, 1, 19), F.lit("+00:00"))).otherwise(spaced)
    parsed = (F.when(F.length(t) == 10, F.try_to_timestamp(t, F.lit("yyyy-MM-dd")))
              .when(F.length(t) == 19, F.try_to_timestamp(spaced, F.lit("yyyy-MM-dd HH:mm:ss")))
              .otherwise(F.try_to_timestamp(with_zone, F.lit("yyyy-MM-dd HH:mm:ssXXX"))))
    return F.when(t.rlike(TIMESTAMP_TEXT), parsed).cast("timestamp")


def is_blank(c: Column | str) -> Column:
    """True for NULL or text that is empty after trimming spaces."""
    t = _text(c)
    return t.isNull() | (F.trim(t) == "")

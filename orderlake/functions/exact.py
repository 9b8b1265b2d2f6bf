"""Exact aggregate arithmetic with half-up rounding.

Money and measures are stored as doubles, but KPI results must not depend on
summation order.  Values are summed as decimals (every input double converts to
the decimal of its shortest text, so '12.50' sums as 12.50 exactly) and a mean or
ratio is rounded half up by integer division on the exact fraction.  A NaN or
infinite input makes the result follow IEEE double arithmetic instead, so NaN
propagates as it would in a plain double sum; so does a value of 1e20 or more.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal used per value: 20 integer digits and 8 fraction digits.
VALUE_SCALE = 8
VALUE_DECIMAL = f"decimal(28,{VALUE_SCALE})"
# Sums widen to 38 digits, keeping the scale.
SUM_DECIMAL = f"decimal(38,{VALUE_SCALE})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def special(c: Column | str) -> Column:
    """True for values a decimal cannot hold: NaN, +-Infinity and 1e20 or more."""
    x = _col(c)
    return F.isnan(x) | (F.abs(x) >= F.lit(1e20))


def as_decimal(c: Column | str) -> Column:
    """Exact decimal of a double; NULL for NULL and for special values."""
    x = _col(c)
    return F.when(~special(x), x.try_cast(VALUE_DECIMAL))


def any_special(c: Column | str) -> Column:
    """Aggregate: 1 when a group holds a NaN or infinite value, 0 or NULL otherwise."""
    return F.max(special(c).cast("int"))


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact decimal sum of the non-NULL finite values."""
    return F.sum(as_decimal(c)).cast(SUM_DECIMAL)


def round_half_up(c: Column, places: int) -> Column:
    """Half-up rounding of an exact decimal, returned as double."""
    return F.round(c, places).cast("double")


def sum_half_up(c: Column | str, places: int) -> Column:
    """Aggregate: exact sum rounded half up; NULL without values, NaN if any NaN."""
    x = _col(c)
    return (F.when(any_special(x) == 1, F.sum(x))
            .otherwise(round_half_up(exact_sum(x), places)))


def _quotient(num: Column, den: Column) -> Column:
    """Integer quotient of two integer decimals of at most 38 digits, as a decimal."""
    return ((num - num % den) / den).cast("decimal(38,0)")


def ratio_half_up(numerator: Column, denominator: Column, places: int,
                  scale: int = 0) -> Column:
    """Half-up rounding of the exact fraction numerator / denominator.

    ``numerator`` is an exact decimal or integer holding ``scale`` fraction
    digits; ``denominator`` a positive integer.  The quotient is rounded with
    integral division, so no intermediate rounding can move it across a tie.
    NULL when either side is NULL or the denominator is 0.
    """
    unscaled = (numerator * F.lit(10 ** scale)).cast("decimal(38,0)")
    den = F.when(denominator > 0, denominator).cast("decimal(38,0)") * F.lit(10 ** scale)
    num = F.abs(unscaled) * F.lit(2 * 10 ** places) + den
    quotient = _quotient(num, den * F.lit(2))
    signed = F.when(unscaled < 0, -quotient).otherwise(quotient)
    return signed.cast("double") / F.lit(float(10 ** places))


def mean_half_up(c: Column | str, places: int) -> Column:
    """Aggregate: exact mean of non-NULL values rounded half up.

    NULL without values; a NaN or infinite value gives the double mean.
    """
    x = _col(c)
    return (F.when(any_special(x) == 1, F.avg(x))
            .otherwise(ratio_half_up(exact_sum(x), F.count(x), places, VALUE_SCALE)))


def int_mean_half_up(c: Column | str, places: int) -> Column:
    """Aggregate: exact mean of an integer column rounded half up; NULL when empty."""
    x = _col(c)
    return ratio_half_up(F.sum(x.cast("long")), F.count(x), places, 0)


def percent_half_up(part: Column, whole: Column, places: int = 2) -> Column:
    """part / whole * 100 from integer counts, rounded half up."""
    return ratio_half_up(part.cast("decimal(38,0)") * F.lit(100), whole, places, 0)


# The same rules in reference SQL (DuckDB), used by tests as an independent check.
def sql_decimal(x: str) -> str:
    return f"(CASE WHEN NOT (isnan({x}) OR isinf({x})) THEN ({x})::DECIMAL(28,8) END)"


def sql_sum_half_up(x: str, places: int) -> str:
    return (f"(CASE WHEN max(CASE WHEN isnan({x}) OR isinf({x}) THEN 1 ELSE 0 END) = 1 "
            f"THEN sum({x}) ELSE round(sum({sql_decimal(x)}), {places})::DOUBLE END)")


def sql_ratio_half_up(num: str, den: str, places: int, scale: int = 0) -> str:
    a = f"(({num}) * {10 ** scale})::HUGEINT"
    d = f"(NULLIF({den}, 0)::HUGEINT * {10 ** scale})"
    return (f"(sign({a}) * ((2 * abs({a}) * {10 ** places} + {d}) // (2 * {d}))"
            f")::DOUBLE / {10 ** places}")


def sql_mean_half_up(x: str, places: int) -> str:
    return (f"(CASE WHEN max(CASE WHEN isnan({x}) OR isinf({x}) THEN 1 ELSE 0 END) = 1 "
            f"THEN avg({x}) ELSE "
            f"{sql_ratio_half_up(f'sum({sql_decimal(x)})', f'count({x})', places, VALUE_SCALE)} END)")


def sql_int_mean_half_up(x: str, places: int) -> str:
    return sql_ratio_half_up(f"sum({x})", f"count({x})", places, 0)


def sql_percent_half_up(part: str, whole: str, places: int = 2) -> str:
    return sql_ratio_half_up(f"({part}) * 100", whole, places, 0)


def unscaled(c: Column, scale: int = VALUE_SCALE) -> Column:
    """An exact decimal with ``scale`` fraction digits as an integer decimal."""
    return (c * F.lit(10 ** scale)).cast("decimal(38,0)")


def decimal_ratio_half_up(numerator: Column, denominator: Column, places: int,
                          factor: int = 1) -> Column:
    """Half-up rounding of factor * numerator / denominator for two exact decimals
    of the same scale; NULL when the denominator is 0 or NULL."""
    a = unscaled(numerator) * F.lit(factor)
    b = unscaled(denominator)
    b_abs = F.when(b != 0, F.abs(b))
    q = _quotient(F.abs(a) * F.lit(2 * 10 ** places) + b_abs, b_abs * F.lit(2))
    negative = (a < 0) != (b < 0)
    signed = F.when(negative & (a != 0), -q).otherwise(q)
    return signed.cast("double") / F.lit(float(10 ** places))


def double_sum(c: Column | str) -> Column:
    """Aggregate: the sum as a double, by IEEE arithmetic where a value is special."""
    return F.when(any_special(c) == 1, F.sum(_col(c))).otherwise(exact_sum(c).cast("double"))


def plain_exact_sum(c: Column | str) -> Column:
    """Aggregate: the exact sum, NULL where a value is special.

    Behind :func:`double_sum` it ranks sums that are equal as doubles, and leaves two
    NaN or infinite sums equal.
    """
    return F.when(F.coalesce(any_special(c), F.lit(0)) == 0, exact_sum(c))


def sql_sum_order(x: str) -> str:
    """Reference SQL: largest sum first, NaN sums before all others and equal."""
    flag = f"coalesce({sql_nan_flag(x)}, 0)"
    exact = f"sum({sql_decimal(x)})"
    return (f"(CASE WHEN {flag} = 1 THEN sum({x}) ELSE {exact}::DOUBLE END) DESC NULLS LAST, "
            f"(CASE WHEN {flag} = 0 THEN {exact} END) DESC NULLS LAST")


def sql_nan_flag(x: str) -> str:
    return f"max(CASE WHEN isnan({x}) OR isinf({x}) THEN 1 ELSE 0 END)"


def sql_decimal_ratio_half_up(num: str, den: str, places: int, factor: int = 1) -> str:
    """Reference SQL: factor * num / den for two exact decimals of scale VALUE_SCALE."""
    a = f"(({num}) * {factor} * {10 ** VALUE_SCALE})::HUGEINT"
    b = f"(NULLIF(({den}) * {10 ** VALUE_SCALE}, 0))::HUGEINT"
    return (f"(sign({a}) * sign({b}) * ((2 * abs({a}) * {10 ** places} + abs({b})) "
            f"// (2 * abs({b})))::DOUBLE / {10 ** places})")

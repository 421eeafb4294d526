"""Exact decimal arithmetic and rounding.

Spark's ``avg`` of a decimal rounds to six places before any final rounding,
and integer ratios go through doubles, so a mean or a percentage can end one
unit off next to a tie.  The helpers here scale both operands to integers,
divide with ``div`` (an exact integral division on decimals) and round once,
either half away from zero (SQL ``ROUND``) or half to even (NumPy/pandas).
Everything stays a built-in expression inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_UP = "half_up"
HALF_EVEN = "half_even"


def _power(k: int) -> Column:
    """10**k as an exact decimal literal of the smallest precision."""
    return F.lit(Decimal(10) ** k).cast(f"decimal({k + 1},0)")


def exact_amount(amount: Column, scale: int = 4) -> Column:
    """A double amount as the decimal it was written as, to ``scale`` places.

    The cast goes through the shortest decimal text of the double, so an
    amount written with at most ``scale`` decimals is kept exactly.
    """
    return amount.cast(f"decimal({20 + scale},{scale})")


def cents(amount: Column, precision: int = 38) -> Column:
    """A double rounded half away from zero to two places, as a decimal.

    ``null`` when the value does not fit the precision.
    """
    return amount.try_cast(f"decimal({precision},2)")


def exact_ratio(
    numerator: Column,
    denominator: Column,
    places: int,
    mode: str = HALF_UP,
    factor: int = 1,
    scale: int = 4,
    precision: int = 20,
) -> Column:
    """``factor * numerator / denominator`` rounded once to ``places`` decimals.

    Both operands must be exact values (decimals or integers) with at most
    ``scale`` fractional digits.  The result is ``null`` when either operand is
    ``null`` or the denominator is zero, and has type
    ``decimal(precision, places)``.
    """
    n = (numerator * _power(scale + places) * F.lit(factor).cast("decimal(10,0)")).cast("decimal(38,0)")
    d = (denominator * _power(scale)).cast("decimal(38,0)")
    a = F.abs(n)
    b = F.abs(d)
    q = F.call_function("div", a, b)
    r = a % b
    if mode == HALF_UP:
        up = r * 2 >= b
    elif mode == HALF_EVEN:
        up = (r * 2 > b) | ((r * 2 == b) & (q % 2 == 1))
    else:
        raise ValueError(f"unknown rounding mode {mode!r}")
    magnitude = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    unit = F.lit(Decimal(1).scaleb(-places)).cast(f"decimal({places + 1},{places})")
    value = (signed.cast("decimal(20,0)") * unit).cast(f"decimal({precision},{places})")
    return F.when(d != 0, value)


def exact_mean(values: Column, places: int, mode: str = HALF_UP, factor: int = 1, scale: int = 2,
               precision: int = 20) -> Column:
    """Mean of the non-null ``values`` (an aggregate), rounded once to ``places``.

    ``values`` must be exact with at most ``scale`` fractional digits; the mean
    over no value is ``null``.
    """
    return exact_ratio(F.sum(values), F.count(values), places, mode=mode, factor=factor, scale=scale,
                       precision=precision)


def plain_number_text(value: Column) -> Column:
    """A double as positional text of its shortest decimal digits (``1e9`` gives ``1000000000.0``)."""
    fixed = value.try_cast("decimal(38,10)").cast("string")
    stripped = F.regexp_replace(F.regexp_replace(fixed, "0+$", ""), "\\.$", ".0")
    return F.coalesce(stripped, value.cast("string"))


def round_metric(value: Column, places: int, mode: str = HALF_UP) -> Column:
    """Round an exact (decimal) value once: half away from zero, as SQL does, or half to even."""
    if mode == HALF_UP:
        return F.round(value, places)
    if mode == HALF_EVEN:
        return F.bround(value, places)
    raise ValueError(f"unknown rounding mode {mode!r}")

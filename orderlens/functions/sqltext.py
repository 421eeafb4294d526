"""DuckDB text for exact rounding, used by the SQL twins that check the jobs.

The SQL twins restate what a job returns in plain SQL over the same tables.
Their rounding follows :mod:`orderlens.functions.rounding`: scale to
integers, divide with integer arithmetic and round once.
"""

from __future__ import annotations

HALF_UP = "half_up"
HALF_EVEN = "half_even"


def sql_exact_ratio(num: str, den: str, places: int, mode: str = HALF_UP, factor: int = 1, scale: int = 4,
                    precision: int = 20) -> str:
    """``factor * num / den`` rounded once to ``places``; both operands exact with at most ``scale`` decimals."""
    n = f"((({num}) * {10 ** (scale + places)} * {factor})::HUGEINT)"
    d = f"((({den}) * {10 ** scale})::HUGEINT)"
    a, b = f"abs({n})", f"abs({d})"
    q, r = f"({a} // {b})", f"({a} % {b})"
    if mode == HALF_UP:
        up = f"(2 * {r} >= {b})"
    else:
        up = f"(2 * {r} > {b} OR (2 * {r} = {b} AND {q} % 2 = 1))"
    mag = f"({q} + CASE WHEN {up} THEN 1 ELSE 0 END)"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{mag} ELSE {mag} END)"
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return f"(CASE WHEN {d} <> 0 THEN ({signed}::DECIMAL(38,0) * {unit})::DECIMAL({precision},{places}) END)"


def sql_exact_mean(values: str, places: int, mode: str = HALF_UP, factor: int = 1, scale: int = 2) -> str:
    """Mean of the non-null values, rounded once."""
    return sql_exact_ratio(f"sum({values})", f"count({values})", places, mode, factor, scale)


def sql_amount(column: str) -> str:
    """A double amount as the decimal it was written as (through its shortest text)."""
    return f"({column})::VARCHAR::DECIMAL(24,4)"


def sql_cents(column: str) -> str:
    """A double rounded half away from zero to cents (through its shortest text)."""
    return f"TRY_CAST(({column})::VARCHAR AS DECIMAL(38,2))"

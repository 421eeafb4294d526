"""Date parsing of export text and calendar conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.schemas import DATE_FORMATS

_MICROS_PER_DAY = 86_400_000_000


def parse_date(text: Column, formats: list[tuple[str, str]] = DATE_FORMATS) -> Column:
    """Parse date text in the first accepted format it has the shape of.

    Each format comes with a regular expression of its exact shape, so
    ``M/d/yyyy`` accepts one or two digit months and days but not a five-digit
    year, and text with surrounding spaces is not a date.  Impossible calendar
    dates such as ``2025-02-30`` give ``null``; so do ``null`` and any other text.
    """
    return F.coalesce(*[F.when(text.rlike(shape), F.try_to_date(text, fmt)) for shape, fmt in formats])


def is_bad_date(text: Column, formats: list[tuple[str, str]] = DATE_FORMATS) -> Column:
    """True for non-null text that is not a valid date in any accepted format."""
    return text.isNotNull() & parse_date(text, formats).isNull()


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def parse_dates(df, columns: list[str] = ("order_date", "ship_date"), formats: list[tuple[str, str]] = DATE_FORMATS):
    """Replace date text columns of a DataFrame by dates (null where the text is not a date)."""
    return df.select(*[parse_date(F.col(c), formats).alias(c) if c in columns else F.col(c) for c in df.columns])

"""Normalisation of export header names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATORS = re.compile(r"[ \-/]")


def normalize_name(name: str) -> str:
    """Strip surrounding white space, then turn each space, ``-`` and ``/`` into ``_``.

    Case is kept and runs are not merged: ``' Order Date '`` gives
    ``'Order_Date'`` and ``'Postal  Code'`` gives ``'Postal__Code'``.
    """
    return _SEPARATORS.sub("_", name.strip())


def normalize_name_column(name: Column) -> Column:
    """The same normalisation as :func:`normalize_name`, as a Spark expression."""
    trimmed = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"[ /\-]", "_")


def normalize_columns(df):
    """Rename every column of a DataFrame by :func:`normalize_name`; two names that collide are an error."""
    names = [normalize_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalisation: {names}")
    return df.toDF(*names)

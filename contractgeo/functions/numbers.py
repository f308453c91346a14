"""Money and coordinate parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contractgeo.functions.text import col_of, strip_outer
from contractgeo.schemas import MONEY, MONEY_TOTAL


def amount(c="federal_action_obligation") -> Column:
    """Obligation text as ``decimal(20,2)``; invalid text gives NULL."""
    return col_of(c).try_cast(MONEY)


def money_total(c) -> Column:
    return col_of(c).cast(MONEY_TOTAL)


def coerce_numeric(c) -> Column:
    """Trimmed text as a double; empty, invalid or NaN gives NULL."""
    v = strip_outer(col_of(c)).try_cast("double")
    return F.when(~F.isnan(v), v)


def split_lonlat(c) -> tuple[Column, Column]:
    """``lon,lat`` text split at the first comma, longitude first."""
    parts = F.split(col_of(c), ",", 2)
    return coerce_numeric(F.get(parts, 0)), coerce_numeric(F.get(parts, 1))

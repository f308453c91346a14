"""Date parsing, fiscal years, archive dates and Congress windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contractgeo.functions.text import col_of


def parse_date(c) -> Column:
    """``yyyy-MM-dd`` text as a date; invalid text gives NULL."""
    return F.try_to_date(col_of(c), "yyyy-MM-dd")


def fiscal_year(d) -> Column:
    """Federal fiscal year of a date: the calendar year, plus one from October 1."""
    return F.year(F.add_months(col_of(d), 3))


def archive_date(name) -> Column:
    """The eight digits before a final ``.zip`` (any case) as a date; NULL if absent or invalid."""
    digits = F.regexp_extract(col_of(name), r"(?i)([0-9]{8})\.zip\z", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def archive_fiscal_year(name) -> Column:
    """The fiscal year written after the leading ``FY`` of an archive name."""
    return F.regexp_extract(col_of(name), r"^FY([0-9]+)", 1).try_cast("int")


def congress_start_year(congress: int) -> int:
    return 1789 + 2 * (congress - 1)


def congress_of(d) -> Column:
    """Number of the Congress sitting on a date; each starts on January 3."""
    return (F.floor((F.year(F.date_sub(col_of(d), 2)) - 1789) / 2) + 1).cast("int")


def in_congress(d, congress: int) -> Column:
    """True when the date lies in [Jan 3 of the first year, Jan 3 two years later)."""
    start = congress_start_year(congress)
    d = col_of(d)
    return (d >= F.make_date(F.lit(start), F.lit(1), F.lit(3))) & (
        d < F.make_date(F.lit(start + 2), F.lit(1), F.lit(3))
    )

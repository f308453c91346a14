"""Display labels for districts, representatives, committees and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contractgeo.functions.text import col_of, collapse_spaces


def ordinal(n) -> Column:
    """1st, 2nd, 3rd, 4th ... with 11th-13th (and 10th-20th) always ``th``."""
    n = col_of(n)
    suffix = (
        F.when((n % 100 >= 10) & (n % 100 <= 20), "th")
        .when(n % 10 == 1, "st")
        .when(n % 10 == 2, "nd")
        .when(n % 10 == 3, "rd")
        .otherwise("th")
    )
    return F.concat(n.cast("string"), suffix)


def rep_name(first, middle, last) -> Column:
    """First, middle and last name joined by single spaces; all NULL gives ''."""
    return collapse_spaces(F.concat_ws(" ", col_of(first), col_of(middle), col_of(last)))


def district_pretty(state_name, office_id) -> Column:
    """State name for at-large seats (``00``), else state name and ordinal district number."""
    digits = F.substring(col_of(office_id), 3, 2)
    number = digits.try_cast("int")
    return F.when(digits == "00", col_of(state_name)).otherwise(
        F.concat(col_of(state_name), F.lit(" "), ordinal(number))
    )


def committee_slug(c) -> Column:
    """Lower-case, runs outside a-z0-9 become ``_``, outer ``_`` removed."""
    s = F.regexp_replace(F.lower(col_of(c)), "[^a-z0-9]+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def committee_list(c) -> Column:
    """Sorted distinct non-empty committee slugs of a ``;``-joined list; NULL gives []."""
    tokens = F.split(col_of(c), ";")
    slugs = F.filter(F.transform(tokens, committee_slug), lambda s: s != "")
    return F.coalesce(F.array_sort(F.array_distinct(slugs)), F.array().cast("array<string>"))


def obligation_label(v) -> Column:
    """Legend label: billions with one decimal and a ``B`` from 1e9, else whole millions."""
    v = col_of(v).cast("decimal(38,2)")
    # Rounded before the division, which keeps only a few decimals and would round a second time.
    billions = (F.round(v, -8) / F.lit(1_000_000_000)).cast("decimal(38,1)").cast("string")
    billions = F.concat(F.regexp_replace(billions, r"\.0$", ""), F.lit("B"))
    millions = (F.round(v, -6) / F.lit(1_000_000)).cast("decimal(38,0)").cast("string")
    return F.when(v.isNull(), F.lit(None).cast("string")).when(
        F.abs(v) >= F.lit(1_000_000_000), billions
    ).otherwise(millions)

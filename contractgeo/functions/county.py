"""County-name normalization that keys the county centroid lookup."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from contractgeo.functions.text import col_of, normalize_text

# Suffixes of which one final occurrence is dropped from a county name.
COUNTY_SUFFIXES = [
    "COUNTY",
    "MUNICIPIO",
    "BOROUGH",
    "PARISH",
    "CENSUS AREA",
    "MUNICIPALITY",
    "CITY AND BOROUGH",
    "PLANNING REGION",
    "CITY",
]


def fold_accents_text(value: str | None) -> str | None:
    """Compatibility decomposition with combining marks removed (reference implementation)."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """(from, to) strings for ``translate``: every Basic Multilingual Plane character whose
    decomposition is one base character plus combining marks maps to that base; combining
    marks themselves map to nothing. Derived from the running Python's Unicode database."""
    src, dst, drop = [], [], []
    for cp in range(0x80, min(sys.maxunicode, 0xFFFF) + 1):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        if unicodedata.combining(ch):
            drop.append(ch)
            continue
        folded = fold_accents_text(ch)
        if folded != ch and len(folded) == 1:
            src.append(ch)
            dst.append(folded)
    return "".join(src + drop), "".join(dst)


def fold_accents(c) -> Column:
    """JVM-side accent folding with the rule-derived translation table.

    Equal to NFKD with combining marks dropped for every character that decomposes to a
    single base character; compatibility expansions into several characters (ligatures,
    fractions) are outside the table and pass through unchanged.
    """
    src, dst = accent_table()
    return F.translate(col_of(c), src, dst)


def normalize_county(c) -> Column:
    """Upper-case, strip, fold accents, parentheses to spaces, drop one suffix, keep A-Z0-9.

    A closing parenthesis leaves a trailing space that blocks the suffix rule, so
    ``Richmond (City)`` becomes ``RICHMONDCITY`` while ``Richmond city`` becomes ``RICHMOND``.
    """
    s = fold_accents(normalize_text(col_of(c)))
    s = F.translate(s, "()", "  ")
    s = F.regexp_replace(s, r"\s+(?:" + "|".join(COUNTY_SUFFIXES) + r")\z", "")
    return F.regexp_replace(s, "[^A-Z0-9]", "")


def county_key(state, county) -> Column:
    """``STATE|NORMALIZEDNAME``; NULL when either part is NULL."""
    return F.concat(normalize_text(col_of(state)), F.lit("|"), normalize_county(county))

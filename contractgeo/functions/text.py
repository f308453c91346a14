"""Text normalization for country, recipient and address fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contractgeo.schemas import NULL_TOKENS, US_COUNTRY_VALUES

# Whitespace stripped from both ends: ASCII and Unicode spaces, separators and the
# information-separator controls that Python's str.strip also removes.
_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
_WORD = "A-Za-z0-9_"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c) -> Column:
    """Remove all outer whitespace (spaces, tabs, no-break spaces); inner text is kept."""
    return F.regexp_replace(col_of(c), rf"^{_WS}+|{_WS}+$", "")


def normalize_text(c) -> Column:
    """Outer whitespace removed and upper-cased."""
    return F.upper(strip_outer(c))


def null_tokens(c) -> Column:
    """Raw missing-value tokens (N/A, NA, null, None, empty) become NULL."""
    c = col_of(c)
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_us(code, name) -> Column:
    """True when the country code or name marks the United States; both NULL is false."""
    values = US_COUNTRY_VALUES
    return F.coalesce(normalize_text(code).isin(values), F.lit(False)) | F.coalesce(
        normalize_text(name).isin(values), F.lit(False)
    )


# Street-line rewrites applied after trimming and upper-casing, in this order.
UNIT_WORDS = ["STE", "SUITE", "UNIT", "APT", "APARTMENT", "BLDG", "BLDNG"]
STREET_ABBREVIATIONS = [
    ("STREET", "ST"),
    ("AVENUE", "AVE"),
    ("HIGHWAY", "HWY"),
    ("ROAD", "RD"),
    ("PLACE", "PL"),
    ("BOULEVARD", "BLVD"),
    ("DRIVE", "DR"),
    ("LANE", "LN"),
    ("CIRCLE", "CIR"),
]
DIRECTION_ABBREVIATIONS = [("NORTH", "N"), ("SOUTH", "S"), ("EAST", "E"), ("WEST", "W")]


def clean_address(c) -> Column:
    """Standardized street line used as the address identity.

    Every comma and period is removed; the first unit designator and the first ``#`` cut
    the rest of the line; each street-type and direction word is abbreviated at its first
    whole-word occurrence only. Inner spaces are kept and there is no final trim.

    The cuts run first (abbreviating never creates or moves a unit word or ``#``, and a first
    occurrence past a cut is cut anyway). The line is then split into runs of word and
    non-word characters, so each word run is a whole word; a run is abbreviated when it is
    the first run equal to itself. This costs three regular-expression passes instead of one
    per rule.
    """
    s = normalize_text(c)
    s = F.regexp_replace(s, "[,.]", "")
    s = F.regexp_replace(s, r"(?s)\s+(?:" + "|".join(UNIT_WORDS) + rf")(?![{_WORD}]).*", "")
    s = F.regexp_replace(s, r"(?s)\s*#.*", "")
    runs = F.regexp_extract_all(s, F.lit(rf"[{_WORD}]+|[^{_WORD}]+"), 0)
    short = F.create_map(*[F.lit(x) for pair in STREET_ABBREVIATIONS + DIRECTION_ABBREVIATIONS for x in pair])
    rewritten = F.transform(
        runs,
        lambda t, i: F.when(
            short[t].isNotNull() & (F.array_position(runs, t) == i + 1), short[t]
        ).otherwise(t),
    )
    return F.when(s.isNotNull(), F.array_join(rewritten, ""))


def clean_zip(c) -> Column:
    """First five characters of the trimmed ZIP or ZIP+4, without padding."""
    return F.substring(strip_outer(c), 1, 5)


def clean_key_columns(prefix: str = "") -> dict[str, Column]:
    """The six cleaned recipient keys derived from the raw recipient columns."""
    p = prefix
    return {
        "clean_uei": strip_outer(F.col(f"{p}recipient_uei")),
        "clean_name": strip_outer(F.col(f"{p}recipient_name")),
        "clean_address": clean_address(F.col(f"{p}recipient_address_line_1")),
        "clean_city": normalize_text(F.col(f"{p}recipient_city_name")),
        "clean_state": normalize_text(F.col(f"{p}recipient_state_code")),
        "clean_zip": clean_zip(F.col(f"{p}recipient_zip_4_code")),
    }


def collapse_spaces(c) -> Column:
    """Whitespace runs become one space, outer whitespace removed."""
    return strip_outer(F.regexp_replace(col_of(c), rf"{_WS}+", " "))

"""Literal cases for the column functions."""

import datetime

import pytest
from pyspark.sql import functions as F

from contractgeo.functions import county, dates, labels, numbers, text


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_address(spark):
    got = one_col(spark, [
        "100 North Main Street, Suite 4", "5 West West Road", "9 Elm Avenue #12", "1 Steele Drive",
        "Suite 5", "P.O. Box 7", " \t12 East Circle Apt 3", "7 Northway Lane", None,
    ], text.clean_address)
    assert got == [
        "100 N MAIN ST", "5 W WEST RD", "9 ELM AVE", "1 STEELE DR", "SUITE 5", "PO BOX 7", "12 E CIR", "7 NORTHWAY LN", None,
    ]


def test_clean_zip_and_strip(spark):
    assert one_col(spark, ["012345678", "1234", " 12345-6789 ", None], text.clean_zip) == ["01234", "1234", "12345", None]
    assert one_col(spark, ["  Acme Co\t", "x"], text.strip_outer) == ["Acme Co", "x"]


def test_us_rows(spark):
    df = spark.createDataFrame(
        [("usa", None), ("DEU", "United States"), (None, None), (" US\t", None), ("DEU", "Germany")], "a string, b string"
    )
    assert [r[0] for r in df.select(text.is_us("a", "b")).collect()] == [True, True, False, True, False]


@pytest.mark.parametrize("name,expected", [
    ("Doña Ana County", "DONAANA"), ("Juneau City and Borough", "JUNEAU"), ("St. Mary's County", "STMARYS"),
    ("Baltimore County", "BALTIMORE"), ("Baltimore city", "BALTIMORE"), ("James City County", "JAMESCITY"),
    ("James City", "JAMES"), ("Richmond (City)", "RICHMONDCITY"), ("Añasco Municipio", "ANASCO"),
])
def test_normalize_county(spark, name, expected):
    assert one_col(spark, [name], county.normalize_county) == [expected]


def test_accent_table_agrees_with_decomposition():
    src, dst = county.accent_table()
    for ch in "ÀÉÎÕÜÇÑŠŽŁ":
        if ch in src:
            i = src.index(ch)
            assert (dst[i] if i < len(dst) else "") == county.fold_accents_text(ch)


def test_split_lonlat_and_numbers(spark):
    df = spark.createDataFrame([("-77.5,38.25",), (None,), ("NaN,1",), ("",), ("1,2,3",)], "c string")
    lon, lat = numbers.split_lonlat("c")
    assert [tuple(r) for r in df.select(lon, lat).collect()] == [(-77.5, 38.25), (None, None), (None, 1.0), (None, None), (1.0, None)]
    assert one_col(spark, ["12.50", "N/A", "-3"], numbers.amount) == [pytest.approx(12.5), None, pytest.approx(-3)]


def test_dates(spark):
    d = dates.parse_date
    assert one_col(spark, ["2024-09-30", "2024-10-01", "bad"], lambda c: dates.fiscal_year(d(c))) == [2024, 2025, None]
    assert one_col(spark, ["2025-01-02", "2025-01-03"], lambda c: dates.congress_of(d(c))) == [118, 119]
    assert one_col(spark, ["x_20240229.ZIP", "x_20230229.zip", "x.zip"], dates.archive_date) == [
        datetime.date(2024, 2, 29), None, None,
    ]
    assert one_col(spark, ["FY2019_9700_Contracts_Full_20191211.zip", "x"], dates.archive_fiscal_year) == [2019, None]


def test_labels(spark):
    assert one_col(spark, [1, 2, 3, 11, 12, 13, 21, 112], labels.ordinal, "int") == [
        "1st", "2nd", "3rd", "11th", "12th", "13th", "21st", "112th",
    ]
    df = spark.createDataFrame([("Ada", None, "Quill"), (None, None, None), (" Bo ", " X  Y ", None)], "a string, b string, c string")
    assert [r[0] for r in df.select(labels.rep_name("a", "b", "c")).collect()] == ["Ada Quill", "", "Bo X Y"]
    df = spark.createDataFrame([("Virginia", "VA08"), ("Alaska", "AK00"), (None, "VA01"), ("Texas", "TXZZ")], "s string, o string")
    assert [r[0] for r in df.select(labels.district_pretty("s", "o")).collect()] == ["Virginia 8th", "Alaska", None, None]
    assert one_col(spark, [" Science, Space, and Technology"], labels.committee_slug) == ["science_space_and_technology"]
    assert one_col(spark, ["Budget; Budget;Rules", None], labels.committee_list) == [["budget", "rules"], []]
    assert one_col(spark, [260_000_000.0, 1_300_000_000.0, 2_000_000_000.0, -1_250_000_000.0, None], labels.obligation_label, "double") == [
        "260", "1.3B", "2B", "-1.3B", None,
    ]

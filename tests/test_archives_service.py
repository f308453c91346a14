"""Archive folders, the geocoding service and large members, on files that the tests write."""

import csv
import io
import os
import zipfile

import pytest
from contractgeo.plans.service import geocode_with_service
from contractgeo.schemas import STANDARD_COLUMNS

LISTING = "file_name string, url string, fiscal_year int, updated_date string"


def member(rows):
    """Rows as (key, country, description), quoted, behind a byte-order mark."""
    text = io.StringIO()
    out = csv.writer(text, quoting=csv.QUOTE_ALL, lineterminator="\n")
    out.writerow(["unknown", *reversed(STANDARD_COLUMNS)])
    for key, country, description in rows:
        values = {"contract_transaction_unique_key": key, "recipient_country_code": country, "transaction_description": description}
        out.writerow(["x", *(values.get(c, "") for c in reversed(STANDARD_COLUMNS))])
    return "﻿" + text.getvalue()


def write_zip(path, rows):
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as out:
        out.writestr("a.CSV", member(rows))
        out.writestr("notes.txt", "no table")
        out.writestr("empty.csv", "")


def keys(store):
    return sorted(r[0] for r in store.read().select("contract_transaction_unique_key").collect())


class Service:
    """Finds addresses in town X. Calls are files in a folder, since every task has its own copy of the object."""

    def __init__(self, folder, failures=0, bad=None):
        self.folder, self.failures, self.bad = str(folder), failures, bad

    def __call__(self, lines):
        assert len(lines) <= 3
        if self.failures or self.bad in [line[1] for line in lines]:
            self.failures -= 1
            raise ConnectionError
        for line in lines:
            with open(os.path.join(self.folder, line[0]), "a") as calls:
                calls.write("x")
        return [(line[0], "", "Match", "Exact", "", "1.5,-2.25", None, None) if line[2] == "X" else
                (line[0], "", "No_Match", *[None] * 5) for line in reversed(lines)]


def test_service_replies_are_saved_before_use(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    rows = [(f"{k} ST", "X" if k % 2 else None, "S", "1") for k in range(10)]
    schema = "address string, city string, state string, zip string"
    addresses, root = spark.createDataFrame(rows, schema), str(tmp_path / "root")
    with pytest.raises(Exception, match="failed 3 times on batch-"):
        geocode_with_service(addresses, Service(calls, bad="7 ST"), root, limit=3)
    expected = sorted(((*r, "Match", "Exact", -2.25, 1.5) if r[1] else (*r, "No_Match", None, None, None) for r in rows), key=repr)
    for failures in (2, 99):  # the last run finds all replies saved
        got = geocode_with_service(addresses, Service(calls, failures), root, limit=3).collect()
        assert sorted(map(tuple, got), key=repr) == expected
    assert [(calls / name).read_text() for name in os.listdir(calls)] == ["x"] * 10
    assert geocode_with_service(addresses.limit(0), Service(calls), str(tmp_path / "none")).count() == 0

"""File readers: Esri feature JSON, headerless geocoder replies, address CSVs."""

import json

import pandas as pd
import pytest

from contractgeo.operators import geocode as geo
from contractgeo.sources.gazetteers import county_centroids, read_delimited, zcta_centroids


def test_resolver_runs_per_batch(spark):
    batches = spark.createDataFrame([("a", 0, 1, "1 A ST"), ("b", 0, 2, "2 B ST"), ("c", 1, 1, "3 C ST")],
                                    "address_id string, batch_id int, line int, street string")

    def resolver(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"address_id": pdf["address_id"], "batch_size": len(pdf)})

    out = {r.address_id: r.batch_size for r in geo.resolve_batches(batches, resolver, "address_id string, batch_size long").collect()}
    assert out == {"a": 2, "b": 2, "c": 1}


def test_pipe_delimited_gazetteers(spark, tmp_path):
    (tmp_path / "zcta.txt").write_text("GEOID|ALAND|INTPTLAT|INTPTLONG   \n00601|1|18.18|-66.75   \n00602|1||\n", encoding="utf-8")
    (tmp_path / "county.txt").write_text(
        "USPS|GEOID|NAME|INTPTLAT|INTPTLONG\nNM|35013|Doña Ana County|32.35|-106.83\n", encoding="utf-8")
    zips = zcta_centroids(read_delimited(spark, str(tmp_path / "zcta.txt"))).collect()
    assert sorted(map(tuple, zips)) == [("00601", 18.18, -66.75), ("00602", None, None)]
    county, = county_centroids(read_delimited(spark, str(tmp_path / "county.txt"))).collect()
    assert tuple(county) == ("NM|DONAANA", 32.35, -106.83)

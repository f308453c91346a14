"""Fallback tiers, null-safety rules and batching on made-up locations."""

from pyspark.sql import functions as F

from contractgeo.operators import cascade as cas
from contractgeo.operators import geocode as geo
from contractgeo.sources import gazetteers

LOC = "uei string, name string, address string, city string, state string, zip string, cd string, county string, lat double, lon double, match string"


def test_each_tier_is_reached_in_order(spark):
    # Made-up recipients: donors carry direct matches; each pending row is built to hit one tier first.
    rows = [
        ("U1", "n", "1 A ST", "X", "VA", "11111", "VA-01", "DONA ANA", 1.0, 1.0, "Match"),
        ("U2", "n", "2 B ST", "Y", "VA", "22222", "VA-02", "DONA ANA", 2.0, 2.0, "Match"),
        ("U1", "m", "1 A ST", "X", "VA", "99999", "VA-09", None, None, None, None),      # UEI + Address
        ("U1", "n", "9 Z ST", "Q", "VA", "11111", "VA-09", None, None, None, None),      # UEI + Zip
        ("U1", "n", "9 Z ST", "X", "VA", "99999", "VA-09", None, None, None, None),      # UEI + City
        ("U1", "n", "9 Z ST", "Q", "MD", "99999", "VA-01", None, None, None, None),      # UEI + CD
        ("U1", "n", "9 Z ST", "Q", "VA", "99999", "VA-09", None, None, None, None),      # UEI + State
        ("U9", "n", "9 Z ST", "Q", "MD", "22222", "VA-02", None, None, None, None),      # CD + Zip
        ("U9", "n", "9 Z ST", "Y", "MD", "99999", "VA-02", None, None, None, None),      # CD + City
        ("U9", "n", "9 Z ST", "Q", "MD", "11111", "MD-05", None, None, None, None),      # Zip Only
        ("U9", "n", "9 Z ST", "Q", "MD", "33333", "MD-05", None, None, None, None),      # ZCTA Centroid
        ("U9", "n", "9 Z ST", "Q", "NM", "44444", "NM-05", "Doña Ana County", None, None, None),  # County Centroid
        ("U9", "n", "9 Z ST", "Q", "NM", "44444", "VA-01", "NOWHERE", None, None, None),  # CD Only
        ("U9", "n", "9 Z ST", "Q", "NM", "44444", "NM-07", "NOWHERE", None, None, None),  # unresolved
        (None, "n", "1 A ST", "X", None, None, None, None, None, None, None),             # NULL keys never match
    ]
    located = spark.createDataFrame(rows, LOC)
    zcta = gazetteers.zcta_centroids(spark.createDataFrame([("33333", "3.5", " 3.25 "), ("44444", "NaN", "1")], "GEOID string, INTPTLAT string, INTPTLONG string"))
    counties = gazetteers.county_centroids(spark.createDataFrame(
        [("NM", "Doña Ana County", "4.5", "4.5"), ("NM", "Doña Ana city", "0.5", "0.5")], "USPS string, NAME string, INTPTLAT string, INTPTLONG string"
    ))
    out = cas.geocode_cascade(located, zcta, counties).collect()
    by_row = {(r.uei, r.name, r.address, r.city, r.state, r.zip, r.cd, r.county): r for r in out}
    labels = [by_row[tuple(r[:8])].match for r in rows]
    assert labels == [
        "Match", "Match", "UEI + Address", "UEI + Zip", "UEI + City", "UEI + CD", "UEI + State", "CD + Zip",
        "CD + City", "Zip Only", "ZCTA Centroid", "County Centroid", "CD Only", None, None,
    ]
    ranks = [by_row[tuple(r[:8])].match_rank for r in rows]
    assert ranks == [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, None, None]
    county_row = by_row[tuple(rows[11][:8])]
    assert (county_row.lat, county_row.lon) == (4.5, 4.5)
    assert len(out) == len(rows)


def test_imputed_rows_never_donate(spark):
    rows = [
        ("U1", "n", "1 A ST", "X", "VA", "11111", "VA-01", None, None, None, None),
        ("U1", "n", "2 A ST", "X", "VA", "11111", "VA-01", None, 5.0, 5.0, "Zip Only"),
    ]
    located = spark.createDataFrame(rows, LOC).withColumn("lat", F.when(F.col("match") == "Match", F.col("lat")))
    empty = spark.createDataFrame([], "zip string, lat double, lon double")
    no_counties = spark.createDataFrame([], "county_key string, lat double, lon double")
    assert all(r.lat is None for r in cas.geocode_cascade(located, empty, no_counties).collect())


def test_single_tier_equals_cascade_prefix(spark):
    rows = [
        ("U1", "n", "1 A ST", "X", "VA", "11111", "VA-01", None, 1.0, 2.0, "Match"),
        ("U1", "n", "1 A ST", "X", "VA", "11111", "VA-01", None, 1.5, 0.0, "Match"),
        ("U1", "z", "9 Z ST", "Q", "VA", "11111", "VA-09", None, None, None, None),
    ]
    located = spark.createDataFrame(rows, LOC)
    lookup = cas.donor_lookup(located, ["uei", "zip"]).collect()
    assert [(r.uei, r.zip, r.lat, r.lon) for r in lookup] == [("U1", "11111", 1.0, 2.0)]
    filled = {r.name: r for r in cas.donor_fill(located, ["uei", "zip"], "UEI + Zip").collect()}
    assert (filled["z"].lat, filled["z"].lon, filled["z"].match) == (1.0, 2.0, "UEI + Zip")


def test_new_addresses_null_safe(spark):
    master = spark.createDataFrame(
        [("1 A ST", "X", "VA", None), ("2 B ST", "X", "VA", "22222"), ("2 B ST", "X", "VA", "22222")],
        "clean_address string, clean_city string, clean_state string, clean_zip string",
    )
    history = spark.createDataFrame([("1 A ST", "X", "VA", None)], "clean_address string, clean_city string, clean_state string, clean_zip string")
    assert [tuple(r) for r in geo.new_addresses(master, history).collect()] == [("2 B ST", "X", "VA", "22222")]
    rerun_history = history.unionByName(master)
    assert geo.new_addresses(master, rerun_history).count() == 0


def test_address_ids_and_batches(spark):
    addrs = spark.createDataFrame(
        [(f"{i} A ST", "X", "VA", None if i % 7 == 0 else str(10000 + i)) for i in range(2345)] + [("", "X", "VA", None), (None, "X", "VA", None)],
        "address string, city string, state string, zip string",
    )
    ids = geo.address_ids(addrs)
    again = {tuple(r[1:]): r[0] for r in geo.address_ids(addrs.repartition(5)).collect()}
    first = {tuple(r[1:]): r[0] for r in ids.collect()}
    assert first == again and len(set(first.values())) == addrs.count()
    batches = geo.address_batches(ids, limit=500, buckets=6).collect()
    assert len(batches) == addrs.count()
    per = {}
    for r in batches:
        per.setdefault(r.batch_id, []).append(r.line)
    assert sorted(per) == list(range(5))
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 500 for v in per.values())


def test_replies_parse_and_attach(spark):
    # Made-up geocoder replies, including a repeated line and a reply with no coordinates.
    replies = spark.createDataFrame([
        ("result_1.csv", "1", "a", "Match", "Exact", "a", "-77.5,38.25", "9", "L"),
        ("result_1.csv", "1", "a", "Match", "Exact", "a", "-77.5,38.25", "9", "L"),
        ("result_1.csv", "2", "b", "Tie", None, None, None, None, None),
    ], "result_file string, id string, input_address string, match string, match_type string, matched_address string, lonlat string, tiger_line_id string, side string")
    requests = spark.createDataFrame([("batch_1.csv", "1", "s", "c", "VA", "1"), ("batch_1.csv", "2", "s", "c", "VA", "2"), ("batch_1.csv", "3", "s", "c", "VA", "3")],
                                     "batch_file string, id string, street string, city string, state string, zip string")
    parsed = geo.parse_geocoder_replies(replies).collect()
    assert len(parsed) == 2
    attached = {r.id: r for r in geo.attach_geocoder_results(requests, replies).collect()}
    assert (attached["1"].lon, attached["1"].lat) == (-77.5, 38.25)
    assert attached["2"].match == "Tie" and attached["2"].lat is None and attached["3"].match is None
    assert [r.id for r in geo.resume_geocode_batches(requests, replies).collect()] == ["3"]

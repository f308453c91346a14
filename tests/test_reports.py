"""District reports: totals conservation, brute-force top-k, sketch error bounds, held-out accuracy."""

import math
from decimal import Decimal

from pyspark.sql import functions as F

from contractgeo.functions.numbers import amount
from contractgeo.operators.geometry import reproject_installations
from contractgeo.operators.ingest import align_columns
from contractgeo.operators.prediction import holdout_accuracy
from contractgeo.operators.reports import archive_changes, coordinate_changes
from contractgeo.operators.summaries import district_agency_pivot
from contractgeo.plans import jobs
from contractgeo.plans.chain import ContractChain
from contractgeo.schemas import MASTER_LOCATION_COLUMNS


def test_enrichment_preserves_rows_and_obligation(spark, sf001):
    c = ContractChain(spark, sf001)
    m = c.master.agg(F.count("*"), F.sum(amount())).first()
    e = c.enriched.agg(F.count("*"), F.sum(amount())).first()
    assert tuple(m) == tuple(e)


def test_district_totals_plus_unassigned_equal_window_total(spark, sf001):
    c = ContractChain(spark, sf001)
    summary_total = c.summary.agg(F.sum("total_obligation")).first()[0] or 0
    window_total = c.window.agg(F.sum(amount())).first()[0] or 0
    assigned = c.window_assignments.where("GEOID is not null").withColumn("placed", F.lit(True))
    unplaced = c.window.join(assigned, ["lon", "lat"], "left").where("placed is null")
    unplaced_total = unplaced.agg(F.sum(amount())).first()[0] or 0
    assert summary_total + unplaced_total == window_total


def test_top_vendors_match_brute_force(spark, sf001):
    c = ContractChain(spark, sf001)
    got = {(r.GEOID, r.rank): (r.uei, r.obligation) for r in jobs.top_vendor_per_district(spark, sf001).collect()}
    rows = c.window_placed.where(F.col("clean_uei").isNotNull()).select("GEOID", "clean_uei", amount().alias("a")).collect()
    sums = {}
    for r in rows:
        key = (r.GEOID, r.clean_uei)
        prev = sums.get(key)
        sums[key] = r.a if prev is None else (prev if r.a is None else prev + r.a)
    expected = {}
    for g in {k[0] for k in sums}:
        vendors = sorted(((u, s) for (gg, u), s in sums.items() if gg == g), key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
        for i, (u, s) in enumerate(vendors[:5], start=1):
            expected[(g, i)] = (u, s)
    assert got == expected


def test_approx_recipients_within_bound(spark, sf001):
    exact = {r.GEOID: r.recipients for r in ContractChain(spark, sf001).summary.collect()}
    est = {r.GEOID: r.est_recipients for r in jobs.approx_recipients_per_district(spark, sf001).collect()}
    assert set(est) == set(exact)
    good = sum(1 for g, n in exact.items() if abs(est[g] - n) <= 0.05 * max(n, 1))
    assert good >= 0.95 * len(exact)


def test_approx_quantiles_rank_error(spark, sf001):
    master = ContractChain(spark, sf001).master
    values = {}
    for r in master.select("awarding_sub_agency_name", amount().cast("double").alias("a")).where("a IS NOT NULL").collect():
        values.setdefault(r.awarding_sub_agency_name, []).append(r.a)
    for r in jobs.approx_obligation_quantiles(spark, sf001).collect():
        xs = sorted(values[r.agency])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_top_recipients_cover_heavy_hitters(spark, sf001):
    master = ContractChain(spark, sf001).master
    rows = master.select("clean_uei", amount().alias("a")).where("clean_uei IS NOT NULL AND a IS NOT NULL").collect()
    abs_total = sum(abs(float(r.a)) for r in rows)
    signed = {}
    absolute = {}
    for r in rows:
        signed[r.clean_uei] = signed.get(r.clean_uei, 0.0) + float(r.a)
        absolute[r.clean_uei] = absolute.get(r.clean_uei, 0.0) + abs(float(r.a))
    got = {r.uei: r.est_obligation for r in jobs.approx_top_recipients(spark, sf001).collect()}
    assert len(got) <= 20
    for u, w in absolute.items():
        if w > abs_total / 20:
            assert u in got
    for u, est in got.items():
        assert abs(est - signed[u]) <= 0.01 * abs_total


def test_match_prediction_beats_chance_on_held_out_rows(spark, sf001):
    predictions = jobs.address_match_prediction(spark, sf001)
    acc = holdout_accuracy(predictions).first()
    assert acc.n > 0
    assert acc.accuracy > acc.majority_accuracy + 0.05


def test_geojson_features_parse_back(spark, sf0001):
    import json

    from contractgeo.operators import districts as dis

    c = ContractChain(spark, sf0001)
    vocabulary = dis.committee_vocabulary(c.table("districts"))
    layer = {r.GEOID: r for r in c.layer.collect()}
    features = jobs.export_district_layer(spark, sf0001).collect()
    assert len(features) == len(layer)
    for row in features:
        f = json.loads(row.feature)
        source = layer[row.GEOID]
        assert f["type"] == "Feature" and f["geometry"]["type"] == "Polygon"
        assert f["geometry"]["coordinates"] == [[list(v) for v in ring] for ring in source.rings]
        assert f["properties"]["rep_name"] == source.rep_name and f["properties"]["district_pretty"] == source.district_pretty
        assert {k for k in vocabulary if f["properties"][k] == 1} == set(source.committees)


def test_pivot_conserves_totals(spark, sf001):
    pivot = jobs.district_agency_pivot(spark, sf001)
    summary = {r.GEOID: r.total_obligation for r in ContractChain(spark, sf001).summary.collect()}
    total_cols = [c for c in pivot.columns if c.endswith("__total")]
    assert total_cols
    for r in pivot.collect():
        got = sum((r[c] or 0) for c in total_cols)
        assert got == (summary[r.GEOID] or 0)


def test_archive_changes(spark):
    listing = spark.createDataFrame(
        [(f"FY2020_All_Contracts_Full_{d}.zip", "u", 2020) for d in ("20210101", "20220101", "20230101")]
        + [("FY2021_All_Contracts_Full_20230101.zip", "u", 2021)], "file_name string, url string, fiscal_year int")
    oldest, old, new = (f"FY2020_All_Contracts_Full_{d}.zip" for d in ("20210101", "20220101", "20230101"))
    # Key, amount, name and archive of made-up actions.
    rows = [
        ("same", "1.00", None, old), ("same", "1.00", None, old), ("same", "1.00", None, new),
        ("gone", "2.00", "A", old), ("come", "N/A", "A", new), ("early", "9.00", "A", oldest),
        ("edit", "3.00", None, old), ("edit", "4.00", "", new), ("edit", "5.00", "", new),
        ("other year", "1.00", "A", "FY2021_All_Contracts_Full_20230101.zip"),
    ]
    short = spark.createDataFrame(rows, "contract_transaction_unique_key string, federal_action_obligation string, recipient_name string, archive_name string")
    found = archive_changes(align_columns(short, keep=["archive_name"]), listing).collect()
    got = {r[1]: (r[0], r.change, r.old_obligation, r.new_obligation, r.changed_columns) for r in found}
    assert len(found) == len(got) and got == {
        "gone": (2020, "removed", 2, None, []),
        "come": (2020, "added", None, None, []),
        "edit": (2020, "changed", 3, 9, ["federal_action_obligation", "recipient_name"]),
    }


def test_obligation_near_installations_matches_brute_force(spark, sf001):
    installations = ContractChain(spark, sf001).table("installations")
    lands = {r.land_id: r.rings for r in reproject_installations(installations).select("land_id", "rings").collect()}
    rows = ContractChain(spark, sf001).window.where("lat is not null and lon is not null").select(
        "lon", "lat", "clean_uei", amount().alias("a")).collect()

    def is_near(lon, lat, rings):
        scale, odd = 111.32 * math.cos(math.radians(lat)), False
        for ring in rings:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                odd ^= (y1 > lat) != (y2 > lat) and lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
                a, b = complex((x1 - lon) * scale, (y1 - lat) * 111.32), complex((x2 - lon) * scale, (y2 - lat) * 111.32)
                t = min(1, max(0, -(a * (b - a).conjugate()).real / abs(b - a) ** 2)) if a != b else 0
                if abs(a + t * (b - a)) <= 10:
                    return True
        return odd

    points = {(r.lon, r.lat) for r in rows}
    got = {r.land_id: r for r in jobs.obligation_near_installations(spark, sf001).collect()}
    assert got.keys() == lands.keys() and any(r.transactions for r in got.values())
    for land_id, rings in lands.items():
        near = {p for p in points if is_near(*p, rings or [])}
        mine = [r for r in rows if (r.lon, r.lat) in near]
        amounts = [r.a for r in mine if r.a is not None]
        assert tuple(got[land_id])[2:] == (
            len(mine), len({r.clean_uei for r in mine} - {None}), sum(amounts) if amounts else None)


def test_pivot_takes_agencies_that_read_alike(spark):
    rows = [("01", "Dept. X", Decimal(1), "a"), ("01", "DEPT X", Decimal(2), "b"), ("02", "Dept X`s", Decimal(3), "c")]
    summary = spark.createDataFrame(rows, "GEOID string, agency string, total_obligation decimal(38,2), top_recipient string").withColumns(
        {"transactions": F.lit(1).cast("long"), "recipients": F.lit(1).cast("long")})
    got = {r.GEOID: r for r in district_agency_pivot(summary).collect()}
    assert (got["01"].dept_x__total, got["01"].dept_x_2__total, got["01"].dept_x_s__total) == (2, 1, 0)


def test_coordinate_changes(spark):
    columns = [*MASTER_LOCATION_COLUMNS, "lat", "lon", "match"]
    schema = ", ".join(f"{c} {'double' if c in ('lat', 'lon') else 'string'}" for c in columns)

    def rows(*places):
        return spark.createDataFrame([(key, *[None] * 7, *place) for key, *place in places for _ in range(2)], schema)

    before = rows(("same", 1.0, 2.0, "Match"), ("gone", None, None, None), (None, 1.0, 2.0, "Match"), ("found", None, None, None))
    after = rows(("same", 1.0, 2.0, "Match"), ("new", None, None, None), (None, 1.0, 2.0, "Zip Only"), ("found", 3.0, 4.0, "Match"))
    got = {r.uei: tuple(r)[8:] for r in coordinate_changes(before, after).collect()}
    assert got == {"gone": ("removed", *[None] * 6), "new": ("added", *[None] * 6), None: ("changed", 1.0, 2.0, "Match", 1.0, 2.0, "Zip Only"),
                   "found": ("changed", None, None, None, 3.0, 4.0, "Match")}

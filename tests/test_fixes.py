"""Cases with expected rows written by hand: borders, labels, files and streams."""

import re
import zipfile

import pytest
from pyspark.sql import functions as F

from contractgeo.functions.labels import obligation_label
from contractgeo.operators import spatial
from contractgeo.operators.cascade import enrich_transactions
from contractgeo.schemas import LOCATION_KEYS, MASTER_LOCATION_COLUMNS
from contractgeo.session import new_work_dir
from contractgeo.streaming.ingest import contract_stream

RINGS = "rings array<array<array<double>>>"


def box(x, y, width, height):
    return [[[x, y], [x, y + height], [x + width, y + height], [x + width, y], [x, y]]]


def test_overlap_along_shared_borders(spark):
    lands = spark.createDataFrame([
        (1, box(0.0, 0.0, 1.0, 1.0)),  # the district itself
        (2, box(0.0, 0.0, 0.5, 1.0)),  # its left half
        (3, [[[0.5, 0.0], [0.0, 0.5], [0.5, 1.0], [1.0, 0.5], [0.5, 0.0]]]),  # a diamond touching all sides
        (4, box(1.0, 0.0, 1.0, 1.0)),  # a neighbor that only touches
    ], f"land_id long, {RINGS}")
    district = spark.createDataFrame([("A", box(0.0, 0.0, 1.0, 1.0))], f"GEOID string, {RINGS}")
    assert {r.land_id for r in spatial.lands_in_districts(lands, district).collect()} == {1, 2, 3}


def test_labels_round_once(spark):
    rows = spark.createDataFrame([(1, "1249999900"), (2, "259499999.99"), (3, "1250000000"), (4, "-500000"), (5, None)], "id int, v string")
    got = {r.id: r.label for r in rows.select("id", obligation_label(F.col("v").cast("decimal(38,2)")).alias("label")).collect()}
    assert got == {1: "1.2B", 2: "259", 3: "1.3B", 4: "-1", 5: None}


def test_stream_reads_files_and_folders(spark, tmp_path):
    folder = new_work_dir(spark, "stream")
    rows = spark.range(30)
    rows.repartition(3).write.parquet(f"{folder}/parts.parquet")
    part = spark.read.parquet(f"{folder}/parts.parquet").inputFiles()
    assert len(part) == 3
    single = part[0].removeprefix("file://")
    (tmp_path / "one.parquet").write_bytes(open(single, "rb").read())
    expected = spark.read.parquet(single).count()
    for k, (source, table, limit, count) in enumerate((
            (folder, "parts", None, 30), (folder, "parts", 1, 30), (str(tmp_path), "one", None, expected))):
        out = f"{folder}/out-{k}"
        stream = contract_stream(spark, source, table, limit)
        stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{out}-progress").trigger(
            availableNow=True).start().awaitTermination()
        assert spark.read.parquet(out).count() == count


def test_wide_rows_are_shuffled_once_and_not_sorted(spark):
    keys = dict(zip(MASTER_LOCATION_COLUMNS, "UNASCZDP"))
    rows = [("t1", *keys.values()), ("t1", *keys.values()), ("t2", None, *list(keys.values())[1:]), ("t3", "X", "N", "B", "S", "C", "Z", None, None)]
    master = spark.createDataFrame(rows, ["id", *keys])
    cascade = spark.createDataFrame([(*keys.values(), 1.0, 2.0, "Match"), (None, *list(keys.values())[1:], None, None, None)],
                                    ", ".join(f"{k} string" for k in LOCATION_KEYS) + ", lat double, lon double, match string")
    imputed = spark.createDataFrame([("A", "S", "C", "Z", 3.0, 4.0, "Zip Only")],
                                    "address string, city string, state string, zip string, lat double, lon double, match string")
    got = enrich_transactions(master, cascade, imputed)
    assert got.columns == ["id", *keys, "lat", "lon", "match", "match_rank"]
    assert sorted(tuple(r) for r in got.select("id", "lat", "match", "match_rank").collect()) == [
        ("t1", 1.0, "Match", 0), ("t1", 1.0, "Match", 0), ("t2", 3.0, "Zip Only", 8), ("t3", None, None, None)]
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert len(re.findall(r"Join .*", plan)) == 3 and "ShuffledHashJoin" in plan.splitlines()[1] + plan.splitlines()[2]

"""Snapshot store restarts and streaming results that do not depend on arrival order."""

import datetime
import os

from pyspark.sql import functions as F

from contractgeo.operators import ingest
from contractgeo.plans import jobs
from contractgeo.session import new_work_dir
from contractgeo.streaming.ingest import StreamingDistrictTotals, StreamingMaster, StreamingNewAddresses, contract_stream
from tests.compare import normalized


def rows_of(df):
    return normalized([tuple(r) for r in df.collect()], df.columns, df.columns)


def _split_copies(spark, sf0001, order):
    """The table split into three files written in the given order (made-up arrival order)."""
    folder = new_work_dir(spark, "arrivals")
    actions = spark.read.parquet(os.path.join(sf0001, "contract_actions.parquet"))
    parts = actions.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i in order:
        parts[i].coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder, actions


def _stream_over(spark, folder):
    schema = spark.read.parquet(f"{folder}/part0").schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_streaming_master_matches_newest_per_key_in_any_order(spark, sf0001):
    results = []
    for order in ([0, 1, 2], [2, 0, 1]):
        folder, actions = _split_copies(spark, sf0001, order)
        job = StreamingMaster(spark, new_work_dir(spark, "stream-master-test"))
        job.run(_stream_over(spark, folder)).awaitTermination()
        results.append(rows_of(job.master()))
    assert results[0] == results[1]
    whole = jobs.streaming_master_ingest(spark, sf0001)
    assert rows_of(whole) == results[0]
    keys = whole.groupBy("contract_transaction_unique_key").count().where("count > 1").count()
    assert keys == 0


def test_streaming_totals_equal_batch_totals_and_survive_restart(spark, sf0001):
    folder, actions = _split_copies(spark, sf0001, [0, 1, 2])
    root = new_work_dir(spark, "stream-totals-test")
    job = StreamingDistrictTotals(spark, root)
    job.run(_stream_over(spark, folder)).awaitTermination()
    rerun = StreamingDistrictTotals(spark, root)
    rerun.run(_stream_over(spark, folder)).awaitTermination()
    streamed = rows_of(rerun.totals())
    master = jobs.streaming_master_ingest(spark, sf0001)
    expected = master.groupBy(F.col("prime_award_transaction_recipient_cd_current").alias("cd")).agg(
        F.count("*").alias("transactions"),
        F.sum(F.col("federal_action_obligation").try_cast("decimal(20,2)")).cast("decimal(38,2)").alias("total_obligation"),
    )
    assert streamed == rows_of(expected)


def test_streaming_new_addresses_once(spark, sf0001):
    folder, actions = _split_copies(spark, sf0001, [1, 0, 2])
    root = new_work_dir(spark, "stream-addresses-test")
    history = spark.read.parquet(os.path.join(sf0001, "geocoded_history.parquet"))
    StreamingNewAddresses(spark, root).run(_stream_over(spark, folder), history).awaitTermination()
    job = StreamingNewAddresses(spark, root)
    job.run(_stream_over(spark, folder), history).awaitTermination()
    out = job.addresses()
    assert out.count() == out.distinct().count()
    assert rows_of(out) == rows_of(jobs.streaming_new_addresses(spark, sf0001))


def _stored_files(root):
    """Files with rows of a job's folder; its list of versions is left out."""
    found = {os.path.join(at, name) for at, _, names in os.walk(root) for name in names if name.endswith(".parquet")}
    return {path for path in found if "/manifest/" not in path}


def test_jobs_continue_from_their_folder(spark, sf0001):
    for job in (jobs.build_master_table, jobs.geocode_addresses, jobs.streaming_district_totals):
        root = new_work_dir(spark, "continued")
        first = rows_of(job(spark, sf0001, root))
        stored = _stored_files(root)
        assert rows_of(job(spark, sf0001, root)) == first
        assert sum(spark.read.parquet(path).count() for path in _stored_files(root) - stored) == 0


def test_streamed_totals_are_not_summed_in_one_task(spark):
    versions = "versions array<struct<has_date: boolean, archive_date: date, content: string, cd: string, amount: string, ts: timestamp>>"
    now = datetime.datetime(2024, 1, 1)
    updated = spark.createDataFrame([([(False, None, c, cd, "1.50", now)],) for c, cd in (("a", "CA-01"), ("b", "CA-01"), ("c", None))], versions)
    folded = StreamingDistrictTotals(spark, new_work_dir(spark, "no-totals"))._folded(updated, 0)
    assert {(r.cd, r.rows, str(r.amount)) for r in folded.collect()} == {("CA-01", 2, "3.00"), (None, 1, "1.50")}
    assert "Repartition 1, true" in folded._jdf.queryExecution().optimizedPlan().toString()

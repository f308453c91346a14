"""Streaming ingest: a deduplicated master, running district totals and never-seen addresses.

Every job reads contract rows with ``readStream`` and keeps its progress in a checkpoint
folder under the shared folder, so a restart resumes after the last committed micro-batch
without skipping or repeating rows. Results do not depend on arrival order: the newest
archive (by the date in its name) wins for each transaction key, whatever order rows come in.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contractgeo.functions.dates import archive_date
from contractgeo.functions.numbers import amount
from contractgeo.operators.geocode import null_safe_on
from contractgeo.operators.ingest import align_columns, filter_us_rows, with_clean_keys, with_null_tokens
from contractgeo.schemas import ADDRESS_KEYS, MASTER_ADDRESS_KEYS, MASTER_COLUMNS, STANDARD_COLUMNS

KEY = "contract_transaction_unique_key"


def contract_stream(spark: SparkSession, data_dir: str, table: str = "contract_actions", max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of one table, a single file or a folder of part files, read as a file stream.

    Files that arrive in a folder later are picked up. ``max_files_per_trigger`` bounds a
    micro-batch; by default one takes all files that are there.
    """
    # A pattern, since a file stream takes a single file only as a match of one.
    path = f"{data_dir.rstrip('/')}/{table}.[p]arquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def prepared_rows(stream: DataFrame) -> DataFrame:
    """US rows with missing-value tokens nulled, cleaned keys and a version order.

    The version order is (archive date, content hash): newer archives win, and equal dates
    fall back to a deterministic pick among differing lines.
    """
    rows = with_clean_keys(filter_us_rows(with_null_tokens(align_columns(stream, keep=["archive_name"]))))
    content = F.sha2(F.to_json(F.struct(*STANDARD_COLUMNS, "archive_name")), 256)
    return rows.select(*MASTER_COLUMNS, archive_date("archive_name").alias("_archive_date"), content.alias("_content"))


def newest_per_key(rows: DataFrame) -> DataFrame:
    best = rows.groupBy(KEY).agg(
        F.max(F.struct(F.col("_archive_date").isNotNull(), "_archive_date", "_content", F.struct(*MASTER_COLUMNS).alias("row"))).alias("_b")
    )
    return best.select(F.col("_b.row.*"), F.col("_b._archive_date").alias("_archive_date"), F.col("_b._content").alias("_content"))


def _read(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


class StreamingMaster:
    """Upserts each micro-batch by transaction key into a merge-on-read log.

    A batch writes its newest row per key into ``log/batch=<id>`` with overwrite, so a
    replayed batch replaces its own output instead of doubling it. Reading the master
    reduces the log to the newest row per key; ``compact`` writes that as a snapshot.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_dir = f"{self.root}/log"
        self.checkpoint_dir = f"{self.root}/_checkpoint"

    def _upsert(self, batch: DataFrame, batch_id: int) -> None:
        newest_per_key(batch).write.mode("overwrite").parquet(f"{self.log_dir}/batch={batch_id}")

    def run(self, stream: DataFrame, available_now: bool = True):
        writer = prepared_rows(stream).writeStream.foreachBatch(self._upsert).option("checkpointLocation", self.checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def master(self) -> DataFrame:
        log = _read(self.spark, self.log_dir)
        if log is None:
            schema = T.StructType([T.StructField(c, T.StringType()) for c in MASTER_COLUMNS])
            return self.spark.createDataFrame([], schema)
        return newest_per_key(log.drop("batch")).select(*MASTER_COLUMNS)

    def compact(self, path: str) -> DataFrame:
        self.master().write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)


# ---- running district totals ------------------------------------------------------------

def _version_key(v):
    """Versions order by dated-ness, archive date and content hash; cd and amount ride along."""
    return F.struct(v["has_date"], v["archive_date"], v["content"], v["cd"], v["amount"])


def _amount_of(side: str):
    return F.col(f"{side}.amount").cast("decimal(38,2)")


class StreamingDistrictTotals:
    """Running transactions and obligation per reported district.

    A streaming aggregation keeps, per transaction key, the set of versions seen so far, each
    tagged with the timestamp of the micro-batch it arrived in (``current_timestamp`` is fixed
    per micro-batch and restored when a batch is replayed). For every key a batch touches,
    the update output therefore holds both the newest version now and the newest version
    before this batch; when they differ, the old contribution is retracted and the new one
    added. All of it runs in the JVM; each micro-batch folds its deltas into a small versioned
    totals table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.totals_dir = f"{self.root}/totals"
        self.checkpoint_dir = f"{self.root}/_checkpoint"

    def _previous(self, batch_id: int) -> DataFrame | None:
        all_versions = _read(self.spark, self.totals_dir)
        if all_versions is None:
            return None
        prior = all_versions.where(F.col("batch") < batch_id)
        last = prior.agg(F.max("batch")).first()[0]
        return None if last is None else prior.where(F.col("batch") == last).drop("batch")

    @staticmethod
    def _deltas(updated: DataFrame) -> DataFrame:
        versions = F.col("versions")
        batch_ts = F.array_max(F.transform(versions, lambda v: v["ts"]))
        newest = F.array_max(F.transform(versions, _version_key))
        before = F.array_max(F.transform(F.filter(versions, lambda v: v["ts"] < batch_ts), _version_key))
        keyed = updated.select(newest.alias("new"), before.alias("old"))
        same = keyed["old"].isNotNull() & (
            F.struct(keyed["old.has_date"], keyed["old.archive_date"], keyed["old.content"])
            == F.struct(keyed["new.has_date"], keyed["new.archive_date"], keyed["new.content"])
        )
        def change(version: str, sign: int) -> Column:
            valid = F.col(f"{version}.amount").isNotNull().cast("int")
            return F.struct(F.col(f"{version}.cd").alias("cd"), F.lit(sign).alias("d_rows"), (valid * sign).alias("d_valid"),
                            (_amount_of(version) if sign > 0 else -_amount_of(version)).alias("d_amount"))

        # What a key adds now and what it added before come from one pass over the updated keys.
        changes = F.array_compact(F.array(change("new", 1), F.when(F.col("old").isNotNull(), change("old", -1))))
        return keyed.where(~same).select(F.inline(changes))

    def _folded(self, updated: DataFrame, batch_id: int) -> DataFrame:
        """The totals after a micro-batch, in one small partition."""
        change = self._deltas(updated).groupBy("cd").agg(
            F.sum("d_rows").alias("rows"), F.sum("d_valid").alias("valid"), F.sum("d_amount").alias("amount")
        )
        previous = self._previous(batch_id)
        if previous is not None:
            change = previous.unionByName(change).groupBy("cd").agg(
                F.sum("rows").alias("rows"), F.sum("valid").alias("valid"), F.sum("amount").alias("amount")
            )
        # Coalescing would sum all partitions in one task, which keeps the memory of each sum until it ends.
        return change.repartition(1)

    def _apply(self, updated: DataFrame, batch_id: int) -> None:
        self._folded(updated, batch_id).write.mode("overwrite").parquet(f"{self.totals_dir}/batch={batch_id}")

    def run(self, stream: DataFrame, available_now: bool = True):
        rows = prepared_rows(stream).select(
            KEY,
            F.struct(
                F.col("_archive_date").isNotNull().alias("has_date"),
                F.col("_archive_date").alias("archive_date"),
                F.col("_content").alias("content"),
                F.col("prime_award_transaction_recipient_cd_current").alias("cd"),
                amount().cast("string").alias("amount"),
                F.current_timestamp().alias("ts"),
            ).alias("v"),
        )
        updated = rows.groupBy(KEY).agg(F.collect_set("v").alias("versions"))
        writer = updated.writeStream.outputMode("update").foreachBatch(self._apply).option("checkpointLocation", self.checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def totals(self) -> DataFrame:
        latest = self._previous(1 << 62)
        if latest is None:
            return self.spark.createDataFrame([], "cd string, transactions long, total_obligation decimal(38,2)")
        return latest.where(F.col("rows") > 0).select(
            "cd",
            F.col("rows").cast("long").alias("transactions"),
            F.when(F.col("valid") > 0, F.col("amount")).cast("decimal(38,2)").alias("total_obligation"),
        )


# ---- never-seen addresses ---------------------------------------------------------------

class StreamingNewAddresses:
    """Emits each cleaned address absent from the geocoding history exactly once.

    The stream is anti-joined to the (static) history with NULL-safe keys, then deduplicated
    with state kept in the checkpoint; the file sink commits each batch once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.out_dir = f"{self.root}/addresses"
        self.checkpoint_dir = f"{self.root}/_checkpoint"

    def run(self, stream: DataFrame, history: DataFrame, available_now: bool = True):
        rows = prepared_rows(stream).select(*[F.col(m).alias(k) for m, k in zip(MASTER_ADDRESS_KEYS, ADDRESS_KEYS)])
        seen = history.select(*[F.col(m).alias(f"_h_{k}") for m, k in zip(MASTER_ADDRESS_KEYS, ADDRESS_KEYS)]).distinct()
        fresh = rows.join(seen, null_safe_on(rows, seen, ADDRESS_KEYS, [f"_h_{k}" for k in ADDRESS_KEYS]), "left_anti")
        unique = fresh.dropDuplicates(ADDRESS_KEYS)
        writer = unique.writeStream.format("parquet").option("path", self.out_dir).option("checkpointLocation", self.checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def addresses(self) -> DataFrame:
        schema = T.StructType([T.StructField(k, T.StringType()) for k in ADDRESS_KEYS])
        found = _read(self.spark, self.out_dir, schema)
        return found if found is not None else self.spark.createDataFrame([], schema)

"""Geocode addresses through a service that the caller supplies, saving every reply before it is used."""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractgeo.operators import geocode as geo
from contractgeo.schemas import ADDRESS_KEYS, DIRECT_MATCH
from contractgeo.session import materialize
from contractgeo.sources.files import REPLY_COLUMNS, REQUEST_COLUMNS
from contractgeo.sources.zip_archives import storage

ATTEMPTS = 3
Line = tuple[str | None, ...]
REPLY_SCHEMA = ", ".join(f"{c} string" for c in REPLY_COLUMNS)


def ask_and_save(lines: list[Line], geocoder: Callable[[list[Line]], list[Line]], folder: str, attempts: int = ATTEMPTS) -> str:
    """Save the replies to one batch under a name that its ids decide, unless they are there, and return the name.

    A file gets its name when it is complete, so a task that Spark repeats finds the replies or none.
    """
    name = "batch-" + sha256("\n".join(sorted(line[0] for line in lines)).encode()).hexdigest()[:32]
    files, path = storage(folder)
    final = f"{path}/{name}.parquet"
    if files.get_file_info(final).type == FileType.File:
        return name
    for attempt in range(1, attempts + 1):
        try:
            replies = geocoder(lines)
            break
        except Exception as error:
            if attempt == attempts:
                raise RuntimeError(f"the geocoder failed {attempts} times on {name}") from error
    columns = list(zip(*replies)) or [()] * len(REPLY_COLUMNS)
    table = pa.table([pa.array(c, pa.string()) for c in columns], REPLY_COLUMNS)
    files.create_dir(path, recursive=True)
    part = f"{path}/_{name}-{pd.Timestamp.now().value}"
    with files.open_output_stream(part) as out:
        pq.write_table(table, out)
    files.move(part, final)
    return name


def geocode_with_service(addresses: DataFrame, geocoder: Callable[[list[Line]], list[Line]], root: str,
                         limit: int = geo.BATCH_LIMIT, attempts: int = ATTEMPTS) -> DataFrame:
    """Each address with the service's ``match, match_type, lat, lon``; NULL without a reply.

    ``geocoder`` takes at most ``limit`` request lines (id, street, city, state, zip) and returns reply
    lines in any order. It runs inside Spark tasks, one call per batch at a time, and is tried up to
    ``attempts`` times before the job fails with the name of the batch. Replies are saved under
    ``root``, and addresses with a saved reply are never sent again.
    """
    spark = addresses.sparkSession
    folder = f"{root.rstrip('/')}/replies"
    files, path = storage(folder)
    files.create_dir(path, recursive=True)

    def saved() -> DataFrame:
        return spark.read.schema(REPLY_SCHEMA).parquet(folder)

    known = materialize(geo.address_ids(addresses), "addresses")
    pending = known.join(saved().select(F.col("id").alias("address_id")), "address_id", "left_anti")
    batches = materialize(geo.address_batches(pending, limit), "batches")
    count = (batches.agg(F.max("batch_id")).first()[0] or 0) + 1

    def ask(batch: pd.DataFrame) -> pd.DataFrame:
        texts = batch.sort_values("line")[["address_id", *REQUEST_COLUMNS[1:]]].astype(object)
        lines = list(texts.where(texts.notna(), None).itertuples(index=False, name=None))
        return pd.DataFrame({"name": [ask_and_save(lines, geocoder, folder, attempts)]})

    # A given number of partitions keeps small batches from being joined into one task.
    batches.repartition(count, "batch_id").groupBy("batch_id").applyInPandas(ask, "name string").count()

    replies = geo.parse_geocoder_replies(saved().withColumn("result_file", F.lit("")))
    placed = F.col("match") == DIRECT_MATCH
    results = known.join(replies.withColumnRenamed("id", "address_id"), "address_id", "left").select(
        *ADDRESS_KEYS, "match", "match_type", F.when(placed, F.col("lat")).alias("lat"), F.when(placed, F.col("lon")).alias("lon"))
    results = materialize(results, "service-results")
    counts = results.agg(F.count("*").alias("processed"), F.count_if(placed).alias("matched")).first()
    rate = f"{counts.matched / counts.processed:.1%}" if counts.processed else "n/a"
    print(f"processed={counts.processed} matched={counts.matched} match_rate={rate}")
    return results

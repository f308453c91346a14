"""Address sets, request batches, geocoder replies and the address-point resolver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contractgeo.functions.numbers import split_lonlat
from contractgeo.schemas import ADDRESS_KEYS, DIRECT_MATCH, LOCATION_KEYS, MASTER_ADDRESS_KEYS, MASTER_LOCATION_COLUMNS

BATCH_LIMIT = 10_000
NO_MATCH = "No_Match"
REPLY_FIELDS = ["input_address", "match", "match_type", "matched_address", "lonlat", "tiger_line_id", "side"]


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str], right_keys: list[str] | None = None) -> Column:
    """Join condition where NULL equals NULL on every key."""
    right_keys = right_keys or keys
    cond = None
    for lk, rk in zip(keys, right_keys):
        term = left[lk].eqNullSafe(right[rk])
        cond = term if cond is None else cond & term
    return cond


def smallest_point(lat: str = "lat", lon: str = "lon") -> Column:
    """Sort key giving the smallest (lat, lon) with NULL coordinates last."""
    return F.struct(F.col(lat).isNull(), F.col(lat), F.col(lon).isNull(), F.col(lon))


def distinct_addresses(master: DataFrame) -> DataFrame:
    """Distinct cleaned (address, city, state, zip); NULL parts group together."""
    return master.select(*[F.col(m).alias(k) for m, k in zip(MASTER_ADDRESS_KEYS, ADDRESS_KEYS)]).distinct()


def seen_addresses(history: DataFrame) -> DataFrame:
    return distinct_addresses(history)


def new_addresses(master: DataFrame, history: DataFrame) -> DataFrame:
    """Master addresses absent from every earlier run, NULL equal to NULL.

    Earlier failures count as seen. The anti-join is null-safe, which a plain Spark
    anti-join is not.
    """
    current = distinct_addresses(master)
    seen = seen_addresses(history)
    return current.join(seen, null_safe_on(current, seen, ADDRESS_KEYS), "left_anti")


def address_id(keys: list[str] = ADDRESS_KEYS) -> Column:
    """Stable content-derived id: SHA-256 over the parts with a marker that keeps NULL apart from ''."""
    parts = [F.when(F.col(k).isNull(), F.lit("\u0000N")).otherwise(F.concat(F.lit("\u0000V"), F.col(k))) for k in keys]
    return F.sha2(F.concat(*parts), 256)


def address_ids(addresses: DataFrame) -> DataFrame:
    return addresses.select(address_id().alias("address_id"), *ADDRESS_KEYS)


def address_batches(with_ids: DataFrame, limit: int = BATCH_LIMIT, buckets: int | None = None) -> DataFrame:
    """Request batches of at most ``limit`` lines, as few as the limit allows.

    Ranks addresses by id inside hash buckets (a window per bucket, never one global sort),
    then turns (bucket, rank) into a dense global position from per-bucket counts, which is a
    tiny table of one row per bucket.
    """
    buckets = buckets or max(1, with_ids.sparkSession.sparkContext.defaultParallelism)
    bucketed = with_ids.withColumn("_bucket", F.pmod(F.xxhash64("address_id"), F.lit(buckets)))
    ranked = bucketed.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_bucket").orderBy("address_id")) - 1
    )
    counts = bucketed.groupBy("_bucket").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_bucket", "_offset")
    global_pos = F.col("_offset") + F.col("_pos")
    return (
        ranked.join(F.broadcast(offsets), "_bucket")
        .select(
            "address_id",
            (global_pos / limit).cast("int").alias("batch_id"),
            (global_pos % limit + 1).cast("int").alias("line"),
            F.col("address").alias("street"),
            "city",
            "state",
            "zip",
        )
    )


def write_request_files(batches: DataFrame, folder: str) -> None:
    """Headerless request CSVs, one folder per batch, columns id, street, city, state, zip."""
    (
        batches.select("batch_id", "line", F.col("address_id").alias("id"), "street", "city", "state", "zip")
        .repartition("batch_id")
        .sortWithinPartitions("batch_id", "line")
        .drop("line")
        .write.mode("errorifexists")
        .partitionBy("batch_id")
        .option("header", "false")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(folder)
    )


def parse_geocoder_replies(replies: DataFrame) -> DataFrame:
    """One typed row per (result_file, id) with lon/lat split out of ``lon,lat`` text."""
    lon, lat = split_lonlat("lonlat")
    parsed = replies.select(
        "result_file", "id", *[F.col(c) for c in REPLY_FIELDS if c != "lonlat"], lon.alias("lon"), lat.alias("lat")
    )
    fields = ["input_address", "match", "match_type", "matched_address", "lon", "lat", "tiger_line_id", "side"]
    one = parsed.groupBy("result_file", "id").agg(F.min(F.struct(*fields)).alias("_r"))
    return one.select("result_file", "id", *[F.col(f"_r.{f}").alias(f) for f in fields])


def reply_file_for(batch_file) -> Column:
    """The reply file answering a request file: its leading ``batch`` becomes ``result``."""
    return F.regexp_replace(F.col(batch_file) if isinstance(batch_file, str) else batch_file, "^batch", "result")


def _with_reply_key(requests: DataFrame) -> DataFrame:
    return requests.withColumn("_result_file", reply_file_for("batch_file"))


def resume_geocode_batches(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Submitted requests that still have no saved reply."""
    answered = replies.select(F.col("result_file").alias("_result_file"), F.col("id").alias("_id")).distinct()
    keyed = _with_reply_key(requests)
    pending = keyed.join(
        answered, (keyed["_result_file"] == answered["_result_file"]) & (keyed["id"] == answered["_id"]), "left_anti"
    )
    return pending.select("batch_file", "id", "street", "city", "state", "zip")


def attach_geocoder_results(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Each request with its parsed reply; coordinates only for a ``Match``."""
    parsed = parse_geocoder_replies(replies).select(
        F.col("result_file").alias("_result_file"), F.col("id").alias("_id"), "match", "match_type", "lon", "lat"
    )
    keyed = _with_reply_key(requests)
    joined = keyed.join(
        parsed, (keyed["_result_file"] == parsed["_result_file"]) & (keyed["id"] == parsed["_id"]), "left"
    )
    is_match = F.col("match") == DIRECT_MATCH
    return joined.select(
        "batch_file",
        "id",
        "street",
        "city",
        "state",
        "zip",
        "match",
        "match_type",
        F.when(is_match, F.col("lon")).alias("lon"),
        F.when(is_match, F.col("lat")).alias("lat"),
    )


def point_lookup(address_points: DataFrame) -> DataFrame:
    """One coordinate per exact address: the point with the smallest point_id."""
    return address_points.groupBy(*ADDRESS_KEYS).agg(
        F.min(F.struct("point_id", "lat", "lon")).alias("_p")
    ).select(*ADDRESS_KEYS, F.col("_p.lat").alias("lat"), F.col("_p.lon").alias("lon"))


def geocode_addresses(addresses: DataFrame, address_points: DataFrame, key_map: dict[str, str] | None = None) -> DataFrame:
    """Resolve addresses against known address points (exact text, NULL never matches).

    ``key_map`` maps the address table's columns onto address, city, state and zip.
    Both sides grow with the data, so this is a shuffled equi-join that AQE may turn into a
    broadcast at runtime when the point table turns out small.
    """
    key_map = key_map or {k: k for k in ADDRESS_KEYS}
    points = point_lookup(address_points)
    cond = None
    for k in ADDRESS_KEYS:
        term = addresses[key_map[k]] == points[k]
        cond = term if cond is None else cond & term
    joined = addresses.join(points, cond, "left")
    matched = points["lat"].isNotNull()
    return joined.select(
        *[addresses[c] for c in addresses.columns],
        points["lat"].alias("lat"),
        points["lon"].alias("lon"),
        F.when(matched, F.lit(DIRECT_MATCH)).otherwise(F.lit(NO_MATCH)).alias("match"),
    )


def distinct_locations(master: DataFrame) -> DataFrame:
    """Distinct recipient locations (eight keys, NULL equal to NULL)."""
    return master.select(*[F.col(m).alias(k) for m, k in zip(MASTER_LOCATION_COLUMNS, LOCATION_KEYS)]).distinct()


def address_coordinates(geocoded: DataFrame, history: DataFrame) -> DataFrame:
    """One coordinate per address: this run's match first, else the smallest earlier direct match."""
    this_run = geocoded.where(F.col("lat").isNotNull()).select(*ADDRESS_KEYS, F.lit(0).alias("_src"), "lat", "lon", "match")
    earlier = history.where(F.col("match") == DIRECT_MATCH).select(
        *[F.col(m).alias(k) for m, k in zip(MASTER_ADDRESS_KEYS, ADDRESS_KEYS)],
        F.lit(1).alias("_src"),
        "lat",
        "lon",
        "match",
    )
    both = this_run.unionByName(earlier)
    best = both.groupBy(*ADDRESS_KEYS).agg(
        F.min(F.struct("_src", F.col("lat").isNull(), "lat", F.col("lon").isNull(), "lon", "match")).alias("_b")
    )
    return best.select(*ADDRESS_KEYS, F.col("_b.lat").alias("lat"), F.col("_b.lon").alias("lon"), F.col("_b.match").alias("match"))


def locate_recipients(master: DataFrame, geocoded: DataFrame, history: DataFrame) -> DataFrame:
    """Each distinct location with the coordinate of its address, or NULLs."""
    locations = distinct_locations(master)
    coords = address_coordinates(geocoded, history).select(
        *[F.col(k).alias(f"_a_{k}") for k in ADDRESS_KEYS], "lat", "lon", "match"
    )
    joined = locations.join(coords, null_safe_on(locations, coords, ADDRESS_KEYS, [f"_a_{k}" for k in ADDRESS_KEYS]), "left")
    return joined.select(*LOCATION_KEYS, "lat", "lon", "match")


def resolve_batches(batches: DataFrame, resolver, result_schema: str) -> DataFrame:
    """Run a caller's resolver (pandas DataFrame in, DataFrame out) once per request batch.

    Batches hold at most 10,000 addresses, so each group is bounded; Spark runs batches in
    parallel up to the number of tasks, which also caps concurrent calls to an external
    service. Results should be appended to a ledger before use, since Spark may rerun a task.
    """
    return batches.groupBy("batch_id").applyInPandas(resolver, result_schema)

"""ZIP and county centroid lookups built from the census gazetteers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractgeo.functions.county import county_key
from contractgeo.functions.numbers import coerce_numeric


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """A pipe-delimited gazetteer or state file with a header, as published.

    All values stay text, so codes keep their leading zeros. Spaces around column names are removed.
    """
    rows = spark.read.options(sep="|", header=True, quote="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    return rows.toDF(*(name.strip("\ufeff ") for name in rows.columns))


def zcta_centroids(zcta_gazetteer: DataFrame) -> DataFrame:
    """zip (leading zeros kept), lat, lon; unparsable coordinates are NULL."""
    return zcta_gazetteer.select(
        F.col("GEOID").alias("zip"), coerce_numeric("INTPTLAT").alias("lat"), coerce_numeric("INTPTLONG").alias("lon")
    )


def county_centroids(county_gazetteer: DataFrame) -> DataFrame:
    """One centroid per ``STATE|NORMALIZEDNAME`` key.

    A county and an independent city can share a normalized key; the county wins, then the
    smallest (lat, lon) with NULL coordinates last.
    """
    rows = county_gazetteer.select(
        county_key("USPS", "NAME").alias("county_key"),
        F.lower(F.col("NAME")).endswith(" city").alias("_is_city"),
        coerce_numeric("INTPTLAT").alias("lat"),
        coerce_numeric("INTPTLONG").alias("lon"),
    )
    best = rows.groupBy("county_key").agg(
        F.min(F.struct("_is_city", F.col("lat").isNull(), "lat", F.col("lon").isNull(), "lon")).alias("_b")
    )
    return best.select("county_key", F.col("_b.lat").alias("lat"), F.col("_b.lon").alias("lon"))

"""Files of exact bytes, written and read by Spark on whatever storage it reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark's writer ends every row with a separator; one zero byte is padding to gzip and to our formats.
PADDING = "\0"


def write_files(contents: DataFrame, path: str) -> None:
    """Write each row of a one-column table of bytes as a file of its own, plus one padding byte.

    A row is one file in memory, so callers bound its size. File names are Spark's.
    """
    column = contents.columns[0]
    as_text = contents.selectExpr(f"cast(`{column}` as string) as value")
    as_text.write.option("lineSep", PADDING).option("maxRecordsPerFile", 1).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``content`` (binary) of every non-empty file below a folder."""
    return spark.read.format("binaryFile").load(path).where("length > 0").select("content")

"""Archive selection, schema alignment, the US filter and the cleaned master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contractgeo.functions.dates import archive_date
from contractgeo.functions.text import clean_key_columns, is_us, null_tokens
from contractgeo.schemas import CLEAN_COLUMNS, MASTER_COLUMNS, STANDARD_COLUMNS

FIRST_FISCAL_YEAR = 2008
ARCHIVE_KIND = "Contracts_Full"


def ranked_archives(archive_files: DataFrame, first_year: int = FIRST_FISCAL_YEAR, last_year: int = 2027) -> DataFrame:
    """Full-contracts archives with their ``rank`` within the fiscal year, newest date in the name first.

    Names without a valid ``yyyyMMdd`` date before ``.zip`` are left out; ties go to the
    smallest file name. The listing is tiny, so the window runs on a handful of rows per year.
    """
    candidates = (
        archive_files.where(F.col("file_name").contains(ARCHIVE_KIND))
        .withColumn("archive_date", archive_date("file_name"))
        .where(F.col("archive_date").isNotNull())
        .where(F.col("fiscal_year").between(first_year, last_year))
    )
    newest = Window.partitionBy("fiscal_year").orderBy(F.col("archive_date").desc(), F.col("file_name").asc())
    return candidates.select(
        F.col("fiscal_year").cast("int"), "file_name", "url", "archive_date", F.row_number().over(newest).alias("rank")
    )


def select_archives(archive_files: DataFrame, first_year: int = FIRST_FISCAL_YEAR, last_year: int = 2027) -> DataFrame:
    """One full-contracts archive per fiscal year: the one with the newest date in its name."""
    return ranked_archives(archive_files, first_year, last_year).where("rank = 1").drop("rank")


def align_columns(df: DataFrame, columns: list[str] = STANDARD_COLUMNS, keep: list[str] = ()) -> DataFrame:
    """The fixed column list by exact name: absent columns become NULL text, extras are dropped."""
    present = set(df.columns)
    out = [F.col(c).cast("string").alias(c) if c in present else F.lit(None).cast("string").alias(c) for c in columns]
    return df.select(*out, *[F.col(c) for c in keep])


def filter_us_rows(df: DataFrame) -> DataFrame:
    """Rows whose recipient country code or name marks the United States, unchanged."""
    return df.where(is_us("recipient_country_code", "recipient_country_name"))


def with_null_tokens(df: DataFrame, columns: list[str] = STANDARD_COLUMNS) -> DataFrame:
    return df.withColumns({c: null_tokens(c) for c in columns})


def with_clean_keys(df: DataFrame) -> DataFrame:
    """Adds clean_uei, clean_name, clean_address, clean_city, clean_state and clean_zip."""
    return df.withColumns(clean_key_columns())


def master_rows(contract_actions: DataFrame, chosen_archives: DataFrame) -> DataFrame:
    """Cleaned US-only master rows of the chosen archives, one per input row.

    The chosen-archive list has at most one row per fiscal year, so it is broadcast and the
    whole path from scan to output runs without a shuffle.
    """
    chosen = F.broadcast(chosen_archives.select(F.col("file_name").alias("archive_name")).distinct())
    return cleaned_rows(contract_actions.join(chosen, "archive_name", "left_semi"))


def cleaned_rows(rows: DataFrame) -> DataFrame:
    """US rows with missing-value tokens as NULL and the six cleaned keys, in the master's columns."""
    us_rows = filter_us_rows(with_null_tokens(align_columns(rows, keep=["archive_name"])))
    return with_clean_keys(us_rows).select(*MASTER_COLUMNS)


def clean_address_lines(contract_actions: DataFrame) -> DataFrame:
    """Each distinct raw street line with its cleaned form."""
    from contractgeo.functions.text import clean_address

    lines = contract_actions.select("recipient_address_line_1").where(F.col("recipient_address_line_1").isNotNull())
    return lines.distinct().withColumn("clean_address", clean_address("recipient_address_line_1"))


def clean_recipient_keys(contract_actions: DataFrame) -> DataFrame:
    """The six cleaned keys for every raw row (repeats kept)."""
    return with_clean_keys(contract_actions).select("contract_transaction_unique_key", *CLEAN_COLUMNS)

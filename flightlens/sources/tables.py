"""Loaded tables (one Parquet table per name under a folder) and yearly selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_START_YEAR = 1987


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_flight_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw delivered records: the 29 layout fields as text plus source_file and loaded_at."""
    return read_table(spark, folder, "flight_records")


def read_flight_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unparsed file lines: line_id, source_file, line."""
    return read_table(spark, folder, "flight_lines")


def read_carrier_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "carrier_codes")


def read_airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "airport_codes")


def year_files(num_years: int, start_year: int = DEFAULT_START_YEAR) -> list[str]:
    """File names ``<year>.csv`` of ``num_years`` consecutive years."""
    if num_years <= 0:
        raise ValueError(f"num_years must be positive, got {num_years}")
    return [f"{start_year + i}.csv" for i in range(num_years)]


def select_year_files(records: DataFrame, num_years: int,
                      start_year: int = DEFAULT_START_YEAR) -> DataFrame:
    """Rows delivered in the listed yearly files, chosen by file name (never by
    the Year field). Lazy; the filter is pushed into the scan."""
    return records.where(F.col("source_file").isin(year_files(num_years, start_year)))


def scan_year_range(records: DataFrame, num_years: int,
                    start_year: int = DEFAULT_START_YEAR) -> DataFrame:
    """Like :func:`select_year_files`, but fails when a listed yearly file has
    no rows, so a missing delivery is an error rather than a smaller report.

    The check reads only the dictionary-encoded ``source_file`` column and
    brings back at most ``num_years`` names."""
    files = year_files(num_years, start_year)
    selected = records.where(F.col("source_file").isin(files))
    present = {r[0] for r in selected.select("source_file").distinct().collect()}
    missing = [f for f in files if f not in present]
    if missing:
        raise FileNotFoundError(f"yearly files not found: {', '.join(missing)}")
    return selected

"""Yearly CSV files read by position or by header.

Positional reading treats each file as text lines split at every comma: no
quote handling, no trimming, 'NA' as the only missing value and '' kept as a
value. That keeps three cases apart that a typed CSV reader merges: a missing
value, an empty one and junk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.schema import LAYOUT
from flightlens.sources.lines import parse_lines
from flightlens.sources.tables import DEFAULT_START_YEAR, year_files


def read_positional_csv(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Comma-separated lines as the 29 layout fields of text, plus
    ``source_file``: the nearest path component ending in ``.csv`` (a yearly
    file, or a folder of part files named like one), else the file name.
    Blank lines are skipped and short lines padded with ''. A listed path that
    does not exist fails the read."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    text = spark.read.text(paths)
    path = F.col("_metadata.file_path")
    yearly = F.regexp_extract(path, r"([^/=]+\.csv)(/[^/]*)?$", 1)
    base = F.regexp_extract(path, r"([^/]+)$", 1)
    lines = text.select(F.when(yearly != "", yearly).otherwise(base).alias("_file"),
                        F.col("value").alias("line"))
    parsed = parse_lines(lines)
    return parsed.select(*LAYOUT, F.col("_file").alias("source_file"))


def read_yearly_csv(spark: SparkSession, folder: str, num_years: int,
                    start_year: int = DEFAULT_START_YEAR) -> DataFrame:
    """``num_years`` consecutive files ``<folder>/<year>.csv`` as one table,
    chosen by file name. A missing file is an error, never an empty result."""
    paths = [f"{folder.rstrip('/')}/{name}" for name in year_files(num_years, start_year)]
    return read_positional_csv(spark, paths)


def read_header_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A CSV file with a header line and inferred column types; 'NA' is missing.
    Type inference skips lines identical to the header, but a repeated header
    line is still read as a row (null in its numeric fields). For exploring a
    delivery, not for the reports, which read by position."""
    return spark.read.csv(path, header=True, inferSchema=True, nullValue="NA")


def write_positional_csv(records: DataFrame, folder: str) -> None:
    """Write records as headerless comma-separated lines, 'NA' for null, one
    folder ``<folder>/source_file=<year>.csv`` of part files per yearly file.
    Refuses an existing folder."""
    line = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("NA")) for c in LAYOUT])
    (records.select(F.col("source_file"), line.alias("value"))
     .write.partitionBy("source_file").mode("errorifexists").text(folder))

"""Raw text lines of yearly files: cleaning, positional split and line classes.

Lines are split at every comma with no quote handling, as the files were
written; a quoted value holding a comma therefore shifts the later fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.text import INT_PATTERN
from flightlens.schema import LAYOUT

BOM = "﻿"

# Fields whose text must be NA or an integer for a line to load.
NUMERIC_CHECK_FIELDS = ["Year", "Month", "DayofMonth", "ArrDelay", "DepDelay",
                        "TaxiIn", "TaxiOut"]


def strip_cr(c: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(c, r"\r\z", "")


def clean_line(c: Column) -> Column:
    """The line without one trailing carriage return and one leading byte-order mark."""
    return F.regexp_replace(strip_cr(c), f"^{BOM}", "")


def split_line(c: Column) -> Column:
    """Pieces of a line split at every comma, trailing empty pieces kept."""
    return F.split(c, ",", -1)


def parse_lines(lines: DataFrame, line_col: str = "line", keep_empty: bool = False) -> DataFrame:
    """One row per non-empty line (every line with ``keep_empty``) with
    ``n_fields`` and the 29 layout fields as text. A missing piece is '',
    pieces beyond the layout are dropped and a piece equal to 'NA' becomes
    null. Other columns of ``lines`` are kept."""
    keep = [c for c in lines.columns if c != line_col]
    cleaned = lines.select(*keep, clean_line(F.col(line_col)).alias("_text"))
    if not keep_empty:
        cleaned = cleaned.where(F.col("_text") != "")
    pieces = cleaned.select(*keep, split_line(F.col("_text")).alias("_p"))
    # Padded and with its nulls set as a whole, which leaves little code for each field.
    padded = F.concat(F.coalesce("_p", F.array().cast("array<string>")), F.array_repeat(F.lit(""), len(LAYOUT)))
    values = F.transform(padded, lambda x: F.nullif(x, F.lit("NA")))
    valued = pieces.select(*keep, F.size("_p").alias("n_fields"), values.alias("_values"))
    return valued.select(*keep, "n_fields", *[F.get("_values", F.lit(i)).alias(name) for i, name in enumerate(LAYOUT)])


def line_class(line: Column) -> Column:
    """Loadability class of a raw line, the first that applies:
    'blank', 'header', 'field_count', 'bad_number' or 'ok'."""
    text = clean_line(line)
    p = split_line(text)
    bad_number = F.lit(False)
    for name in NUMERIC_CHECK_FIELDS:
        piece = F.get(p, LAYOUT.index(name))
        bad_number = bad_number | ~((piece == "NA") | piece.rlike(INT_PATTERN))
    return (F.when(text.rlike("^ *$"), "blank")
            .when(text.startswith("Year,"), "header")
            .when(F.size(p) != len(LAYOUT), "field_count")
            .when(bad_number, "bad_number")
            .otherwise("ok"))


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``lines`` with a ``class`` column (see :func:`line_class`)."""
    return lines.withColumn("class", line_class(F.col(line_col)))

"""Row-level preparation: projection, guards, flags, casts and the taxi unpivot.

Every function maps a DataFrame to a DataFrame with built-in expressions only,
so the work stays inside whole-stage code generation and runs before any
shuffle.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.flights import ON_TIME_THRESHOLD, on_time, on_time_guard
from flightlens.functions.text import decimal_or_null, int32_or_null, is_present, strict_int
from flightlens.schema import INTENDED_TAXI, LAYOUT


def project_fields(df: DataFrame, positions: Iterable[int]) -> DataFrame:
    """Select layout fields by zero-based position (0 is Year, 8 UniqueCarrier...)."""
    return df.select(*[LAYOUT[p] for p in positions])


def drop_header_rows(df: DataFrame, cols: Sequence[str] = ("Year",)) -> DataFrame:
    """Drop rows where any of ``cols`` equals its own column name: repeated
    header lines, wherever they sit in a file."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~F.col(c).cast("string").eqNullSafe(F.lit(c))
    return df.where(cond)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is missing: the text 'NA', or null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_present(F.col(c).cast("string"))
    return df.where(cond)


def cancelled_with_reason(df: DataFrame) -> DataFrame:
    """Cancelled flights (flag exactly '1') with a reason code that is not
    missing, empty or the header word. Any other code text counts as is."""
    code = F.col("CancellationCode").cast("string")
    return df.where((F.col("Cancelled").cast("string") == "1")
                    & is_present(code, "CancellationCode")
                    & (code != ""))


def cast_int_strict(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace ``cols`` by their 32-bit integer values; any text that is not an
    optionally signed integer fails the job. Apply after the guards."""
    return df.withColumns({c: strict_int(F.col(c).cast("string"), c) for c in cols})


def cast_double_or_drop(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Convert ``col`` to a double, dropping the rows whose text is not a
    decimal number."""
    out = out or col
    return (df.withColumn(out, decimal_or_null(F.col(col).cast("string")))
            .where(F.col(out).isNotNull()))


def flag_on_time(df: DataFrame, threshold: int = ON_TIME_THRESHOLD,
                 keys: Sequence[str] = ("UniqueCarrier",), strict: bool = True) -> DataFrame:
    """``keys`` plus ``on_time`` (1 or 0) for every guarded row.

    Rows with a missing or header value in Year, carrier or either delay are
    dropped first. With ``strict`` a remaining delay that is not a 32-bit
    integer fails the job; otherwise such rows are skipped."""
    guarded = df.where(on_time_guard())
    if strict:
        arr = strict_int("ArrDelay")
        dep = strict_int("DepDelay")
        return guarded.select(*keys, on_time(arr, dep, threshold).alias("on_time"))
    arr = int32_or_null("ArrDelay")
    dep = int32_or_null("DepDelay")
    return (guarded.where(arr.isNotNull() & dep.isNotNull())
            .select(*keys, on_time(arr, dep, threshold).alias("on_time")))


def taxi_guard(pairs=INTENDED_TAXI) -> F.Column:
    """Rows the taxi reports read: Year and both taxi values present.

    With the intended binding a header row is dropped by its Year. With any
    other binding the guard tests the first key against the header word
    'Origin', as a reader shifted by one field does; header rows then vanish
    because their values are not numbers."""
    (k1, v1), (k2, v2) = pairs
    cond = (is_present("Year") & is_present(F.col(v1).cast("string"))
            & is_present(F.col(v2).cast("string")))
    if k1 == "Origin":
        cond = cond & ~F.col("Year").eqNullSafe(F.lit("Year"))
    else:
        cond = cond & ~F.col(k1).cast("string").eqNullSafe(F.lit("Origin"))
    return cond


def unpivot_taxi(df: DataFrame, pairs=INTENDED_TAXI,
                 endpoints: Sequence[str] = ("out", "in"), number=decimal_or_null) -> DataFrame:
    """One row per (airport, taxi) observation, up to two per flight, in a
    single key space: ``endpoint``, ``airport`` and ``taxi`` as a double.

    An observation whose value is not a decimal number (or whatever ``number``
    reads) is dropped alone; the flight's other observation survives. A missing airport keeps the key 'NA'."""
    structs = []
    for (key, value), end in zip(pairs, endpoints):
        structs.append(F.struct(
            F.lit(end).alias("endpoint"),
            F.coalesce(F.col(key).cast("string"), F.lit("NA")).alias("airport"),
            number(F.col(value).cast("string")).alias("taxi")))
    return (df.select(F.inline(F.array(*structs)))
            .where(F.col("taxi").isNotNull()))


def taxi_observations_of(df: DataFrame, pairs=INTENDED_TAXI, number=decimal_or_null) -> DataFrame:
    """The guarded rows of ``df`` unpivoted into taxi observations."""
    return unpivot_taxi(df.where(taxi_guard(pairs)), pairs, number=number)


def distinct_values(df: DataFrame, col: str = "TaxiOut") -> DataFrame:
    """Distinct texts of a column as ``value``; 'NA' counts as missing and
    appears once, as null."""
    c = F.col(col).cast("string")
    return df.select(F.when(c == "NA", F.lit(None).cast("string")).otherwise(c)
                     .alias("value")).distinct()

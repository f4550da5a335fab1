"""Flight-level column expressions: header detection, the on-time rule,
clock times and delivery lag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightlens.functions.text import int32_or_null, is_present

# A flight is on time when arrival plus departure delay is at most this many minutes.
ON_TIME_THRESHOLD = 15

# The fields the on-time rule reads.
ON_TIME_FIELDS = ["Year", "UniqueCarrier", "ArrDelay", "DepDelay"]


def is_header_row(col: str = "Year") -> Column:
    """True on a repeated header line, detected by a field equal to its own name."""
    return F.col(col).eqNullSafe(F.lit(col))


def not_header(col: str = "Year") -> Column:
    """True on every row that is not a repeated header line."""
    return ~is_header_row(col)


def on_time_guard() -> Column:
    """Rows the on-time rule considers: year, carrier and both delays present
    and none of them a header word."""
    cond = F.lit(True)
    for c in ON_TIME_FIELDS:
        cond = cond & is_present(c, c)
    return cond


def on_time_base() -> Column:
    """Guarded rows whose two delays are both 32-bit integer text; rows failing
    only the integer test are skipped rather than failing the job."""
    return (on_time_guard()
            & int32_or_null("ArrDelay").isNotNull()
            & int32_or_null("DepDelay").isNotNull())


def on_time(arr: Column, dep: Column, threshold: int = ON_TIME_THRESHOLD) -> Column:
    """1 when arrival plus departure delay is at most ``threshold``, else 0.
    Sums in 64 bits so two large 32-bit delays cannot wrap."""
    return ((arr.cast("long") + dep.cast("long")) <= F.lit(threshold)).cast("int")


def valid_hhmm(c) -> Column:
    """Unsigned integer text v with 0 <= v <= 2400 and v mod 100 < 60."""
    col = F.col(c) if isinstance(c, str) else c
    v = F.when(col.rlike(r"^[0-9]+\z"), col.try_cast("int"))
    return v.isNotNull() & (v <= 2400) & ((v % 100) < 60)


def hhmm_minutes(c) -> Column:
    """Minutes after midnight of an hhmm integer text (null if not integer text)."""
    v = int32_or_null(c)
    return (F.floor(v / 100) * 60 + (v % 100)).cast("int")


def lag_days_after_month_end(year: str = "Year", month: str = "Month",
                             loaded_at: str = "loaded_at") -> Column:
    """Whole days, rounded down, from the midnight that ends the flight month to
    the delivery time. Null unless year and month are integer text, month 1..12.
    Works on zone-less timestamps, so the session time zone does not matter."""
    y = int32_or_null(year)
    m = int32_or_null(month)
    ok = y.between(1, 9998) & m.between(1, 12)
    next_y = F.when(m == 12, y + 1).otherwise(y)
    next_m = F.when(m == 12, F.lit(1)).otherwise(m + 1)
    month_end = F.make_timestamp_ntz(next_y, next_m, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    micros = F.timestamp_diff("MICROSECOND", month_end, F.col(loaded_at).cast("timestamp_ntz"))
    return F.when(ok, F.floor(micros / F.lit(86_400_000_000)).cast("long"))

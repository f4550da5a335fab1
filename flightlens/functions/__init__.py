"""Column expressions shared by the operators and queries."""

from flightlens.functions.text import (
    decimal_or_null,
    int32_or_null,
    is_decimal_text,
    is_int32_text,
    is_int_text,
    is_present,
    strict_int,
)
from flightlens.functions.flights import (
    hhmm_minutes,
    is_header_row,
    lag_days_after_month_end,
    not_header,
    on_time,
    on_time_base,
    valid_hhmm,
)

__all__ = [
    "decimal_or_null", "int32_or_null", "is_decimal_text", "is_int32_text",
    "is_int_text", "is_present", "strict_int",
    "hhmm_minutes", "is_header_row", "lag_days_after_month_end", "not_header",
    "on_time", "on_time_base", "valid_hhmm",
]

"""Readers and writers: loaded tables, yearly CSV files, raw lines, report sinks."""

from flightlens.sources.tables import (
    read_airport_codes,
    read_carrier_codes,
    read_flight_lines,
    read_flight_records,
    read_table,
    scan_year_range,
    select_year_files,
    table_path,
    year_files,
)
from flightlens.sources.lines import classify_lines, clean_line, parse_lines, split_line
from flightlens.sources.csv_files import (
    read_header_csv,
    read_positional_csv,
    read_yearly_csv,
    write_positional_csv,
)

__all__ = [
    "read_airport_codes", "read_carrier_codes", "read_flight_lines", "read_flight_records",
    "read_table", "scan_year_range", "select_year_files", "table_path", "year_files",
    "classify_lines", "clean_line", "parse_lines", "split_line",
    "read_header_csv", "read_positional_csv", "read_yearly_csv", "write_positional_csv",
]

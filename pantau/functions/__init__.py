"""Column-level functions: shares, exact text-to-number reads and run-date parts."""

from pantau.functions.scalar import (
    as_of_timestamp,
    blank_to_null,
    parse_year,
    percent_share,
    reads_exactly,
    run_date_parts,
    stamp_modified,
    year_label,
)

__all__ = [
    "as_of_timestamp", "blank_to_null", "parse_year", "percent_share", "reads_exactly",
    "run_date_parts", "stamp_modified", "year_label",
]

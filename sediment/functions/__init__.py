"""Column-level helpers: text cleaning, strict parsing, time, WKB geometry and JSON payloads."""

from sediment.functions.payloads import (
    completion_event_value,
    entries_total,
    order_entries,
    two_decimals,
)
from sediment.functions.temporal import (
    compact_minute_failure,
    iso_utc_text,
    parse_compact_minute,
    parse_iso_date,
    utc_date,
    utc_wall_clock,
    utc_month_start,
)
from sediment.functions.text import (
    normalise_email,
    parse_int32,
    parse_plain_decimal,
    revenue_or_zero,
)

__all__ = [
    "compact_minute_failure", "completion_event_value", "entries_total", "iso_utc_text",
    "normalise_email", "order_entries", "parse_compact_minute", "parse_int32", "parse_iso_date",
    "parse_plain_decimal", "revenue_or_zero", "two_decimals", "utc_date", "utc_wall_clock",
    "utc_month_start",
]

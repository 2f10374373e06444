"""Column expressions for naive meter times and decimal values."""
from meterwise.functions.times import (
    batch_label,
    billing_day,
    billing_month,
    cut_to_minute,
    dayfirst_text,
    floor_to_slot,
    is_month_end,
    iso_minute_text,
    is_on_slot,
    next_slot,
    ntz,
    parse_minute_text,
    run_cutoff,
)

__all__ = [
    "batch_label",
    "billing_day",
    "billing_month",
    "cut_to_minute",
    "dayfirst_text",
    "floor_to_slot",
    "is_month_end",
    "is_on_slot",
    "iso_minute_text",
    "next_slot",
    "ntz",
    "parse_minute_text",
    "run_cutoff",
]

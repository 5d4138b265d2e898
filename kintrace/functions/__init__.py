"""Column expressions: decoding, names, addresses, days, ages and reporting periods."""

from kintrace.functions.exprs import (
    absent, address, age_years, day, decode, decode_or_blank, full_name, in_days, live, matches_any,
    present, reporting_period, today, yes_no,
)

__all__ = [
    "absent", "address", "age_years", "day", "decode", "decode_or_blank", "full_name", "in_days", "live",
    "matches_any", "present", "reporting_period", "today", "yes_no",
]

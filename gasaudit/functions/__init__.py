"""Column helpers shared by all checks: rounding, safe division, text and dates."""

from gasaudit.functions.columns import (
    clean_text,
    days_in_month,
    first_by_seq,
    month_key,
    parse_day,
    round_half_away,
    safe_div,
    sum_or_zero,
)

__all__ = [
    "clean_text",
    "days_in_month",
    "first_by_seq",
    "month_key",
    "parse_day",
    "round_half_away",
    "safe_div",
    "sum_or_zero",
]

"""Column expressions shared by the models: surrogate keys, text parsing, rounding and calendars."""

from gamepulse.functions.columns import (
    calendar_months_between,
    day_text,
    instant_text,
    md5_key,
    parse_instant,
    parse_plain_number,
)

__all__ = [
    "calendar_months_between",
    "day_text",
    "instant_text",
    "md5_key",
    "parse_instant",
    "parse_plain_number",
]

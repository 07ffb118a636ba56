"""Column expressions shared by the validation, cleaning and report code."""

from ridewise.functions.parse import (
    flag_is_set,
    flag_to_int,
    parse_booking_date,
    parse_booking_time,
    parse_number,
)
from ridewise.functions.stats import distance_band, pearson, percent_of_total
from ridewise.functions.text import (
    null_if_token,
    standardize_category,
    standardize_id,
    strip_text,
    title_case,
)

__all__ = [
    "distance_band",
    "flag_is_set",
    "flag_to_int",
    "null_if_token",
    "parse_booking_date",
    "parse_booking_time",
    "parse_number",
    "pearson",
    "percent_of_total",
    "standardize_category",
    "standardize_id",
    "strip_text",
    "title_case",
]

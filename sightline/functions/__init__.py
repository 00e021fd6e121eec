"""Column expressions shared by the jobs."""

from sightline.functions.columns import (
    anchor_date,
    count_label,
    decimal_text_id,
    instant,
    is_json_object,
    midnight,
    month_day,
    percent_label,
)

__all__ = [
    "anchor_date",
    "count_label",
    "decimal_text_id",
    "instant",
    "is_json_object",
    "midnight",
    "month_day",
    "percent_label",
]

"""Column expressions shared by the operators."""

from payrecon.functions.text import (
    decimal_from_text,
    date_from_text,
    flow_of,
    json_long,
    minute_from_text,
    strict_object,
    timestamp_from_text,
    utf8_text,
    without_group_commas,
)

__all__ = [
    "decimal_from_text",
    "date_from_text",
    "flow_of",
    "json_long",
    "minute_from_text",
    "strict_object",
    "timestamp_from_text",
    "utf8_text",
    "without_group_commas",
]

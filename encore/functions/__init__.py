"""Column expressions used by the feature stages.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from encore.functions.columns import (
    booleans_to_int,
    clean_zip,
    first_present,
    match_flag,
    null_if_nan,
    null_if_token,
    parse_integer,
    parse_number,
    positive_flag,
    presence_flag,
    safe_ratio,
    season_start_year,
    timestamp_text,
    yes_flag,
)

__all__ = [
    "booleans_to_int",
    "clean_zip",
    "first_present",
    "match_flag",
    "null_if_nan",
    "null_if_token",
    "parse_integer",
    "parse_number",
    "positive_flag",
    "presence_flag",
    "safe_ratio",
    "season_start_year",
    "timestamp_text",
    "yes_flag",
]

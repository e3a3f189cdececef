"""Column expressions shared by the jobs. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from orderlake.functions.cleaning import (
    MISSING_TOKENS,
    null_missing_tokens,
    parse_timestamp,
    parse_zip_prefix,
    title_case,
)
from orderlake.functions.money import money_sum, ms_between, revenue

__all__ = [
    "MISSING_TOKENS",
    "money_sum",
    "ms_between",
    "null_missing_tokens",
    "parse_timestamp",
    "parse_zip_prefix",
    "revenue",
    "title_case",
]

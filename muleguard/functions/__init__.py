"""Scalar column expressions: parsing, flags, safe arithmetic."""

from muleguard.functions.flags import (
    HOME_BANK_CODE,
    HOME_CURRENCY,
    OTHER_BANK_CODE,
    SELF_TRANSFER_FLAG,
    flag_equals,
    hour_of,
    is_foreign,
    is_night,
    is_weekend,
)
from muleguard.functions.parsing import (
    MISSING_TOKENS,
    NUMBER_PATTERN,
    code_rank,
    finite_or_zero,
    format_code,
    is_number_text,
    null_if_missing,
    pad_code,
    parse_integer_or_zero,
    parse_number,
    parse_number_or,
    safe_divide,
    zero_if_null,
)

__all__ = [
    "HOME_BANK_CODE", "HOME_CURRENCY", "OTHER_BANK_CODE", "SELF_TRANSFER_FLAG",
    "MISSING_TOKENS", "NUMBER_PATTERN", "code_rank", "finite_or_zero", "flag_equals",
    "format_code", "hour_of", "is_foreign", "is_night", "is_number_text", "is_weekend",
    "null_if_missing", "pad_code", "parse_integer_or_zero", "parse_number",
    "parse_number_or", "safe_divide", "zero_if_null",
]

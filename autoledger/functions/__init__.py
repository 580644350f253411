"""Column expressions: null tokens, date parsing, safe casts, hash keys, display text."""

from autoledger.functions.dates import DATE_FORMATS, matched_date_format, parse_sale_date
from autoledger.functions.formatting import (
    currency_text,
    month_label,
    one_decimal_text,
    thousands_text,
    whole_dollar_text,
)
from autoledger.functions.keys import KEY_NULL_SENTINEL, surrogate_key
from autoledger.functions.nulls import NULL_TOKENS, null_if_token
from autoledger.functions.numbers import safe_decimal, safe_int, safe_timestamp
from autoledger.functions.text import fold_spelling

__all__ = [
    "DATE_FORMATS",
    "KEY_NULL_SENTINEL",
    "NULL_TOKENS",
    "currency_text",
    "fold_spelling",
    "matched_date_format",
    "month_label",
    "null_if_token",
    "one_decimal_text",
    "parse_sale_date",
    "safe_decimal",
    "safe_int",
    "safe_timestamp",
    "surrogate_key",
    "thousands_text",
    "whole_dollar_text",
]

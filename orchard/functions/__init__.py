"""Reusable column expressions built only from Spark built-ins (no Python UDFs)."""

from orchard.functions.numeric import (
    exact_money,
    int_or_zero,
    decimal_or_zero,
    ratio_rounded,
    round_money,
    tenths_celsius_to_fahrenheit,
)
from orchard.functions.text import (
    NON_WORD_RUN,
    blank_trimmed,
    normalized_words,
    space_tokens,
)

__all__ = [
    "NON_WORD_RUN",
    "blank_trimmed",
    "decimal_or_zero",
    "exact_money",
    "int_or_zero",
    "normalized_words",
    "ratio_rounded",
    "round_money",
    "space_tokens",
    "tenths_celsius_to_fahrenheit",
]

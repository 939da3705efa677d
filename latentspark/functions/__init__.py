"""Column expressions: text parsing, seeded factors and vector arithmetic."""

from latentspark.functions.columns import (
    INTEGER_PATTERN,
    dot,
    no_negative_zero,
    parse_int,
    parse_long,
    seeded_unit,
    seeded_vector,
    squared_norm,
    strip_one_cr,
    trim_blanks,
    trim_spaces,
)

__all__ = [
    "INTEGER_PATTERN",
    "dot",
    "no_negative_zero",
    "parse_int",
    "parse_long",
    "seeded_unit",
    "seeded_vector",
    "squared_norm",
    "strip_one_cr",
    "trim_blanks",
    "trim_spaces",
]

"""Column expressions: missing-value rules, strict number parsing, keys and losses."""

from glycoflow.functions.columns import (
    ASCII_SPACE,
    bce_with_logits,
    clean_double,
    is_missing,
    numeric_literal,
    parse_number,
    sigmoid,
    site_key,
    trim_ascii,
)

__all__ = [
    "ASCII_SPACE",
    "bce_with_logits",
    "clean_double",
    "is_missing",
    "numeric_literal",
    "parse_number",
    "sigmoid",
    "site_key",
    "trim_ascii",
]

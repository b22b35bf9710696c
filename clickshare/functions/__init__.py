"""Column expressions shared by the operators and jobs."""

from clickshare.functions.tokens import (
    ascii_digits,
    fits_long,
    token_at,
    tokenize_expr,
    validate_index,
)
from clickshare.functions.shares import share_expr, share_text_expr

__all__ = [
    "ascii_digits",
    "fits_long",
    "share_expr",
    "share_text_expr",
    "token_at",
    "tokenize_expr",
    "validate_index",
]

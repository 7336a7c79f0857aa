"""Column expressions shared by readers and operators."""

from graphloom.functions.numbers import (
    is_blank,
    parse_int64,
    signed_mod,
    to_ascii_digits,
)

__all__ = ["is_blank", "parse_int64", "signed_mod", "to_ascii_digits"]

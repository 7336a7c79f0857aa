"""Integer parsing and arithmetic as JVM-side Column expressions.

Delivered text files carry ids written with digits from any script (for
example Arabic-Indic), optional signs and stray characters.  ``parse_int64``
turns a string Column into a signed 64-bit integer or NULL without leaving
whole-stage codegen: digits are mapped to ASCII with ``translate``, the shape
is checked with a regular expression and ``try_cast`` rejects values outside
the signed 64-bit range.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def _digit_translation() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII digit.

    Built from the Unicode database by rule (general category ``Nd``), so
    every script's digits read by their value.
    """
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def to_ascii_digits(col: Column) -> Column:
    """Replace every Unicode decimal digit by the ASCII digit of equal value."""
    src, dst = _digit_translation()
    return F.translate(col, src, dst)


def parse_int64(col: Column) -> Column:
    """Parse ``[+-]?digits`` (any script) into a bigint; NULL when invalid.

    Nothing else may appear: no blanks, separators or fractions.  Values
    outside the signed 64-bit range are NULL.
    """
    ascii_col = to_ascii_digits(col)
    return F.when(ascii_col.rlike(r"^[+-]?[0-9]+\z"), ascii_col.try_cast("bigint"))


def is_blank(col: Column) -> Column:
    """True for an empty line or one made only of white space (any script)."""
    return col.rlike(r"(?U)^\s*$")


def signed_mod(col: Column, modulus: int) -> Column:
    """Remainder with the sign of the dividend (-205 % 100 = -5)."""
    return col % F.lit(modulus).cast("bigint")

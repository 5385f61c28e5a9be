"""Strict integer parsing of text.

Input lines carry numbers as text. A value counts as an integer only if it is
an optional '-' followed by ASCII digits, with no spaces, signs or decimals,
and fits the target width. ``try_cast`` alone is not enough: it accepts
surrounding spaces and rounds nothing but still differs between engines on
text such as '1.5'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^-?[0-9]+\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def strict_int(text: Column, bits: int = 32) -> Column:
    """The integer written in ``text``, or null if it is not a strict integer."""
    target = "int" if bits == 32 else "bigint"
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(target))

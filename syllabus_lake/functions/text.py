"""Text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def leading_digits(text: Column | str, max_digits: int = 6) -> Column:
    """The leftmost run of one to ``max_digits`` digits as an integer; NULL when there is none."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_substr(c, F.lit(f"[0-9]{{1,{max_digits}}}")).cast("int")


def as_int_text(text: Column | str) -> Column:
    """Code text read as an integer; non-numeric text gives NULL ('007' gives 7)."""
    c = F.col(text) if isinstance(text, str) else text
    return c.try_cast("bigint")


def char_length(text: Column | str) -> Column:
    """Length in Unicode characters, spaces included."""
    c = F.col(text) if isinstance(text, str) else text
    return F.char_length(c)

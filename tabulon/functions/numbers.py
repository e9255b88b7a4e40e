"""Strict parsing of numbers held as text, and exact money arithmetic.

Under ANSI mode a bad cast fails the whole query, so text is first matched
against the exact shape it must have and only then converted with
``try_cast`` (which also turns out-of-range values into NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and digits.
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# An optional minus sign and digits.
SIGNED_DIGITS = r"^-?[0-9]+\z"
# An optional sign, digits and at most one decimal point, with a digit somewhere.
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"

# Money is summed with this many digits and rounded afterwards, so that totals are exact.
MONEY_TYPE = "decimal(38,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(text: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def int_text(text: Column | str, *, signs: str = SIGNED_DIGITS, trim: bool = True) -> Column:
    """Text as a 32-bit int when it is a sign and digits within range, else NULL."""
    c = strip_spaces(text) if trim else _col(text)
    return F.when(c.rlike(signs), c.try_cast("int"))


def long_text(text: Column | str, *, signs: str = WHOLE_NUMBER, trim: bool = True) -> Column:
    """Text as a 64-bit integer when it is a sign and digits within range, else NULL."""
    c = strip_spaces(text) if trim else _col(text)
    return F.when(c.rlike(signs), c.try_cast("bigint"))


def decimal_text(text: Column | str, *, trim: bool = True) -> Column:
    """Text as a double when it is a plain decimal number, else NULL."""
    c = strip_spaces(text) if trim else _col(text)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def money(amount: Column | str) -> Column:
    """A double amount as an exact decimal, not rounded to cents.

    The double's shortest decimal form is used, so 48.94 stays 48.94.
    """
    return _col(amount).cast(MONEY_TYPE)


def round_half_up(value: Column | str, places: int) -> Column:
    """Round half away from zero and return a double."""
    return F.round(_col(value), places).cast("double")

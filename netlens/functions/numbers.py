"""Column functions for strict numeric parsing and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netlens.functions.columns import ColumnOrName, column

_DECIMAL_NUMBER = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_VELTKAMP_SPLIT_FACTOR = float(2**27 + 1)
_MAX_EXACT_DECIMALS = 7


def parse_digits(text: ColumnOrName, max_digits: int = 9) -> Column:
    """Parse 1 to ``max_digits`` ASCII digits as a long. Return null for any other input."""
    text = column(text)
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("long"))


def parse_double(text: ColumnOrName) -> Column:
    """Parse a decimal number with optional sign, exponent and padding. Unlike a cast, rejects ``NaN`` and ``1d``."""
    text = column(text)
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def round_exact(value: ColumnOrName, decimals: int) -> Column:
    """Round a double half to even using its exact binary value, matching Python's ``round``.

    ``bround`` uses the decimal representation, so it rounds 0.0025 down although the binary value is just above the
    midpoint. Here, the rounding error from scaling (Dekker, 1971) distinguishes exact ties from apparent ones.
    """
    if not 0 <= decimals <= _MAX_EXACT_DECIMALS:
        raise ValueError(f"decimals must be between 0 and {_MAX_EXACT_DECIMALS}")
    value, scale = column(value), float(10**decimals)
    scaled = value * scale
    shifted = value * _VELTKAMP_SPLIT_FACTOR
    high = shifted - (shifted - value)
    error = (high * scale - scaled) + (value - high) * scale
    is_apparent_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    return (
        F.rint(F.when(is_apparent_tie, scaled + F.signum(error) / 4).otherwise(scaled))
        / scale
    )

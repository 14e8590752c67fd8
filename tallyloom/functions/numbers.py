"""Strict integer parsing and 32-bit two's complement arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only.  \A and \z anchor at the
# very ends of the text; ``$`` would also match before a trailing CR.
STRICT_INT_PATTERN = r"\A[+-]?[0-9]+\z"

INT32_MIN = -(2**31)
INT32_RANGE = 2**32


def strict_int(text: Column) -> Column:
    """Parse text as a 32-bit signed integer, NULL unless it is an optional
    sign plus ASCII digits that fit.  Blanks, decimal points, CR, non-ASCII
    digits and overflow all give NULL; leading zeros are accepted."""
    return F.when(text.rlike(STRICT_INT_PATTERN), text.try_cast("int"))


def wrap_int32(total: Column) -> Column:
    """Reduce a 64-bit integer to a signed 32-bit one by two's complement,
    which is what summing in a Java ``int`` produces."""
    low = total.bitwiseAND(F.lit(INT32_RANGE - 1))
    return F.when(low >= F.lit(2**31), low - F.lit(INT32_RANGE)).otherwise(low).cast("int")
